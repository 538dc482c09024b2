"""Event-time streams over the arriving clickstream, with a lateness limit.

Arrivals are judged by the UTC hour in which the collector received them. The
watermark of an arrival hour is the latest event time of all earlier hours minus
the allowed lateness; rows without an event time or below it are late and dropped.
Because the rule looks at arrival hours and not at micro-batches, working off a
backlog in a few large batches gives the same result as following it live. Files
must land in the order of their arrival hours; an hour may span several batches.

Each job keeps its tables in one folder:

* ``closed``: results the watermark has passed, each written once, by batch id;
* ``open``: results that later events may still change, replaced by every batch;
* ``state-0`` and ``state-1``: what the next batch needs. Batches alternate between
  them, so a batch that is repeated after a failure finds its predecessor's state intact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions import utc_date, utc_hour
from clickscope.functions.timeexpr import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div
from clickscope.operators.funnel import funnel_counts
from clickscope.operators.quality import dedup_events as dedup_batch
from clickscope.operators.sessions import sessionize
from clickscope.streaming.jobs import start_stream, write_batch

# The first instant of year 1: the watermark while no event time is known.
NO_WATERMARK = -62_135_596_800 * MICROS_PER_SECOND
ARRIVALS = "_hour BIGINT, _latest BIGINT, _now BOOLEAN"


def _state(folder: str, batch_id: int) -> str:
    return f"{folder}/state-{batch_id % 2}"


def _watermarks(batch: DataFrame, folder: str, batch_id: int, lateness_hours: float) -> DataFrame:
    """``_hour``, ``_now`` (does this batch hold rows of it) and ``_watermark`` in epoch
    microseconds. One small row per arrival hour so far, whatever the volume."""
    hours = (batch.select(floor_div(F.unix_micros("received_at"), MICROS_PER_HOUR).alias("_hour"),
                          F.unix_micros("timestamp").alias("_t"))
             .groupBy("_hour").agg(F.max("_t").alias("_latest")).withColumn("_now", F.lit(True)))
    spark = batch.sparkSession
    if batch_id:
        before = spark.read.schema(ARRIVALS).parquet(f"{_state(folder, batch_id - 1)}/arrivals")
        hours = (hours.unionByName(before.withColumn("_now", F.lit(False)))
                 .groupBy("_hour").agg(F.max("_latest").alias("_latest"), F.max("_now").alias("_now")))
    path = f"{_state(folder, batch_id)}/arrivals"
    hours.coalesce(1).write.mode("overwrite").parquet(path)
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.max("_latest").over(earlier) - F.lit(int(lateness_hours * MICROS_PER_HOUR))
    return spark.read.schema(ARRIVALS).parquet(path).select(
        "_hour", "_now", F.coalesce(limit, F.lit(NO_WATERMARK)).alias("_watermark"))


def _follow(events: DataFrame, folder: str, checkpoint: str, lateness_hours: float,
            process: Callable[[DataFrame, int, int, int], None], available_now: bool) -> StreamingQuery:
    """Call ``process(rows, batch_id, lowest, reached)`` with the punctual rows of every
    micro-batch, its lowest watermark and the one that all later rows are held to."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        marks = _watermarks(batch, folder, batch_id, lateness_hours)
        bounds = marks.agg(F.min(F.when(F.col("_now"), F.col("_watermark"))).alias("lowest"),
                           F.max("_watermark").alias("reached")).first()
        hour = floor_div(F.unix_micros("received_at"), MICROS_PER_HOUR)
        punctual = (batch.withColumn("_hour", hour).join(marks.where("_now").drop("_now"), "_hour")
                    .where(F.unix_micros("timestamp") >= F.col("_watermark")).select(*batch.columns))
        process(punctual, batch_id, bounds["lowest"], bounds["reached"])

    return start_stream(events.writeStream.foreachBatch(judge), checkpoint, available_now)


def _windows(events: DataFrame, folder: str, checkpoint: str, lateness_hours: float,
             summarize: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
             end: Column, available_now: bool, publish: Callable[[DataFrame], DataFrame] = lambda w: w) -> StreamingQuery:
    """Keep windows open until the watermark passes their ``end`` (epoch microseconds),
    then write them once.

    ``summarize`` turns a batch's rows into partial windows, ``merge`` joins partial
    windows of the same key, and ``publish`` shapes finished ones for readers.
    """

    def process(rows: DataFrame, batch_id: int, lowest: int, reached: int) -> None:
        spark = rows.sparkSession
        parts = summarize(rows)
        schema = parts.withColumn("_closed", F.lit(False)).schema
        if batch_id:
            before = spark.read.schema(schema).parquet(f"{_state(folder, batch_id - 1)}/windows")
            parts = parts.unionByName(before.where(~F.col("_closed")).drop("_closed"))
        path = f"{_state(folder, batch_id)}/windows"
        merge(parts).withColumn("_closed", end < F.lit(reached)).write.mode("overwrite").parquet(path)
        merged = spark.read.schema(schema).parquet(path)
        write_batch(publish(merged.where("_closed").drop("_closed")), f"{folder}/closed", batch_id)
        publish(merged.where(~F.col("_closed")).drop("_closed")).write.mode("overwrite").parquet(f"{folder}/open")

    return _follow(events, folder, checkpoint, lateness_hours, process, available_now)


def results(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows and those still open, as of the last batch."""
    still_open = spark.read.parquet(f"{folder}/open")
    closed = spark.read.schema(still_open.schema).parquet(f"{folder}/closed")
    return closed.select(*still_open.columns).unionByName(still_open)


def daily_active_users(events: DataFrame, folder: str, checkpoint: str, lateness_hours: float = 24,
                       available_now: bool = True) -> StreamingQuery:
    """Distinct users per UTC day. The state holds each user once per open day."""
    return _windows(events, folder, checkpoint, lateness_hours,
                    summarize=lambda rows: rows.select(utc_date("timestamp").alias("day"), "user_id").distinct(),
                    merge=lambda parts: parts.distinct(),
                    end=(F.unix_date("day").cast("long") + 1) * MICROS_PER_DAY,
                    publish=lambda w: w.groupBy("day").agg(F.count("user_id").alias("active_users")),
                    available_now=available_now)


def hourly_funnel(events: DataFrame, products: DataFrame, folder: str, checkpoint: str, lateness_hours: float = 6,
                  available_now: bool = True) -> StreamingQuery:
    """Views, cart adds and purchases per UTC hour, category, device and referrer."""
    keys, counts = ["window_start", "category", "device", "referrer"], ["views", "adds", "purchases"]

    def summarize(rows: DataFrame) -> DataFrame:
        return funnel_counts(rows, products, period=utc_hour("timestamp"),
                             period_name="window_start").select(*keys, *counts)

    return _windows(events, folder, checkpoint, lateness_hours, summarize,
                    merge=lambda parts: parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]),
                    end=F.unix_micros("window_start") + MICROS_PER_HOUR, available_now=available_now)


def session_windows(events: DataFrame, folder: str, checkpoint: str, gap_minutes: int = 30,
                    lateness_hours: float = 1, available_now: bool = True) -> StreamingQuery:
    """Sessions per user, ended by a pause of more than ``gap_minutes``: first event, last
    event plus the gap, and row count. Rows without a user belong to no session."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def summarize(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("user_id").isNotNull())
        return (sessionize(known, timeout_minutes=gap_minutes, whole_seconds=False, id_col="_session")
                .groupBy("user_id", "_session")
                .agg(F.min("timestamp").alias("session_start"), (F.max("timestamp") + gap).alias("session_end"),
                     F.count(F.lit(1)).alias("events")).drop("_session"))

    def merge(parts: DataFrame) -> DataFrame:
        # A user has at most one part per gap of open time from each side, however many events.
        user = Window.partitionBy("user_id").orderBy("session_start", "session_end")
        reach = F.max("session_end").over(user.rowsBetween(Window.unboundedPreceding, -1))
        return (parts.withColumn("_new", F.when(F.col("session_start") <= reach, 0).otherwise(1))
                .withColumn("_session", F.sum("_new").over(user.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_id", "_session")
                .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                     F.sum("events").alias("events")).drop("_session"))

    return _windows(events, folder, checkpoint, lateness_hours, summarize, merge,
                    end=F.unix_micros("session_end"), available_now=available_now)


def dedup_events(events: DataFrame, folder: str, checkpoint: str, lateness_hours: float = 24,
                 available_now: bool = True) -> StreamingQuery:
    """Append each event once to ``closed``, as first received; later copies (equal but for
    ``received_at``) are dropped. Only written events that a punctual row can still repeat
    are compared."""
    keys = [c for c in events.columns if c != "received_at"]

    def process(rows: DataFrame, batch_id: int, lowest: int, reached: int) -> None:
        new, target = dedup_batch(rows), f"{folder}/closed"
        if batch_id:
            written = appended_events(rows.sparkSession, folder, rows.schema)
            # A repeated batch must not meet its own first attempt.
            seen = written.where((F.col("batch_id") < batch_id)
                                 & (F.col("timestamp") >= F.timestamp_micros(F.lit(lowest))))
            new = new.join(seen, [new[c].eqNullSafe(seen[c]) for c in keys], "left_anti")
        write_batch(new, target, batch_id)

    return _follow(events, folder, checkpoint, lateness_hours, process, available_now)


def appended_events(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The events that :func:`dedup_events` has written, with the ``batch_id`` that wrote them."""
    dated = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(dated).parquet(f"{folder}/closed")


_PUNCTUAL_SQL = """
WITH b AS (
  SELECT floor(epoch_us(received_at) / 3600000000) AS batch, max(epoch_us("timestamp")) AS mx
  FROM site_events GROUP BY 1),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - {lateness} AS wm FROM b),
k AS (
  SELECT e.* FROM site_events e JOIN w ON floor(epoch_us(e.received_at) / 3600000000) = w.batch
  WHERE e."timestamp" IS NOT NULL AND (w.wm IS NULL OR epoch_us(e."timestamp") >= w.wm))
"""

# Reference SQL (DuckDB): distinct users per day among rows that are not late (24 hours).
STREAM_DAILY_ACTIVE_USERS_SQL = _PUNCTUAL_SQL.format(lateness=24 * MICROS_PER_HOUR) + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM k GROUP BY 1
"""

# Reference SQL (DuckDB): deduplicated events among rows that are not late (24 hours).
STREAM_DEDUP_EVENTS_SQL = _PUNCTUAL_SQL.format(lateness=24 * MICROS_PER_HOUR) + """
SELECT user_id, "timestamp", event_type, product_id, session_id, device, referrer, min(received_at) AS received_at
FROM k GROUP BY ALL
"""

# Reference SQL (DuckDB): hourly funnel among rows that are not late (6 hours).
STREAM_HOURLY_FUNNEL_SQL = _PUNCTUAL_SQL.format(lateness=6 * MICROS_PER_HOUR) + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', k."timestamp"))) AS window_start,
       p.category, k.device, k.referrer,
       CAST(count(*) FILTER (WHERE k.event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE k.event_type = 'add_to_cart') AS BIGINT) AS adds,
       CAST(count(*) FILTER (WHERE k.event_type = 'purchase') AS BIGINT) AS purchases
FROM k JOIN products p ON k.product_id = p.product_id GROUP BY 1, 2, 3, 4
"""

# Reference SQL (DuckDB): gap sessions among rows that are not late (1 hour).
STREAM_SESSION_WINDOWS_SQL = _PUNCTUAL_SQL.format(lateness=MICROS_PER_HOUR) + """
, g AS (
  SELECT user_id, "timestamp",
         CASE WHEN lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp") IS NULL
                OR epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp")
                   > 1800000000 THEN 1 ELSE 0 END AS st
  FROM k WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY "timestamp"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY user_id, sid
"""
