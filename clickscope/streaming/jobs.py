"""Structured Streaming jobs over the arriving clickstream and raw drops.

Every job reads a streaming source, keeps its progress and state in a
checkpoint folder on shared storage, and writes to a sink that is exactly-once
across restarts:

* file sinks (Parquet) commit each micro-batch through their metadata log;
* ``foreachBatch`` writers key their output by batch id and overwrite that key,
  so a batch replayed after a failure replaces its own earlier attempt.

Jobs that judge rows by event time are in :mod:`clickscope.streaming.eventtime`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions import safe_ratio
from clickscope.operators.anomalies import conversion_anomalies
from clickscope.operators.attribution import ATTRIBUTION_COLUMNS, best_touch_per_order_row, pick_winner_per_order
from clickscope.operators.funnel import funnel_counts
from clickscope.sources import landing


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1,
                  fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over files landing in ``source``, oldest first."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).load(source))


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_type_counts(events: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running row counts per exact event_type (NULL included), no lateness limit.

    The aggregation state lives in the checkpoint; after each batch the full
    count table replaces ``target`` (overwrite is idempotent if a batch replays).
    """
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return start_stream(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def append_events(events: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every arriving row to a Parquet table exactly once (file sink)."""
    return start_stream(events.writeStream.format("parquet").option("path", target).outputMode("append"),
                        checkpoint, available_now)


def ingest_drops(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                 bytes_per_batch: int = 1 << 30, available_now: bool = True) -> StreamingQuery:
    """Ingest raw drop files as they land: typed rows appended to ``events``,
    ``orders`` and ``catalog`` tables, rejected lines to ``quarantine`` and per-drop
    counts to ``drop_counts`` under ``out_root``.

    A micro-batch takes as many waiting drops as ``bytes_per_batch`` holds, and at least one, so
    their number grows with the volume and not with the number of small files.
    Large drops are read by many tasks, and lines keep their numbers. Every output is
    partitioned by batch id and written with dynamic partition overwrite, so a
    replayed batch replaces its own earlier attempt: each file lands exactly once.
    """
    root = source.rstrip("/")
    files = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
             .option("maxBytesPerTrigger", bytes_per_batch).load(source))
    # A drop is named by its path below the watched folder.
    name = F.regexp_extract("drop_name", re.escape(root) + "/(.*)$", 1)
    lines = landing.raw_lines(files).withColumn("drop_name", name)

    def write(df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out_root}/{name}"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each line is parsed once per batch; the five outputs reuse the parsed lines.
        checked = {k: c.persist() for k, c in landing.checked_drops(landing.number_lines(batch)).items()}
        try:
            write(landing.kept_rows(checked["events.csv"], "events.csv"), "events", batch_id)
            write(landing.kept_rows(checked["orders.csv"], "orders.csv"), "orders", batch_id)
            write(landing.kept_rows(checked["catalog.csv"], "catalog.csv"), "catalog", batch_id)
            write(landing.quarantined(checked), "quarantine", batch_id)
            write(landing.line_counts(checked), "drop_counts", batch_id)
        finally:
            for c in checked.values():
                c.unpersist()

    return start_stream(lines.writeStream.foreachBatch(process), checkpoint, available_now)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id``; a replayed batch replaces itself."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def attribute_arriving_orders(orders: DataFrame, read_events: Callable[[], DataFrame], target: str, checkpoint: str,
                              lookback_hours: float = 24, available_now: bool = True) -> StreamingQuery:
    """Last-touch attribution of orders as they arrive, against the landed clickstream.

    ``read_events`` opens the events table; each micro-batch calls it anew, so it sees
    what has landed since, and reads only the time that its orders look back on.

    Each micro-batch emits every order row's best touch; :func:`attributed_orders`
    picks the winner per order_id over everything emitted, so corrected order rows
    arriving in later batches compete as they would in one batch run.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        o = batch.select("order_id", "user_id", "timestamp", "total_amount")
        # Only the buyers in this batch need their clickstream.
        buyers = o.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        span = o.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
        earliest = F.lit(span["first"]) - F.make_dt_interval(hours=F.lit(math.ceil(lookback_hours)))
        recent = F.col("timestamp").between(earliest, F.lit(span["last"]))
        relevant = read_events().where(recent).join(buyers, "user_id", "left_semi")
        write_batch(best_touch_per_order_row(relevant, o, lookback_hours), target, batch_id)

    return start_stream(orders.writeStream.foreachBatch(process), checkpoint, available_now)


def attributed_orders(spark: SparkSession, target: str) -> DataFrame:
    """The current attribution table: one winning touch per order_id."""
    pairs = spark.read.parquet(target).drop("batch_id")
    return pick_winner_per_order(pairs).select(*ATTRIBUTION_COLUMNS)


def conversion_alerts(events: DataFrame, products: DataFrame, deltas: str, alerts: str, checkpoint: str,
                      history_rows: int = 7, threshold: float = 0.3,
                      available_now: bool = True) -> StreamingQuery:
    """Conversion anomaly alerts on the funnel while its days are still filling.

    Each micro-batch writes its own funnel counts per (category, device, referrer,
    event_date) under its batch id (idempotent on replay). The running funnel is the
    sum over all batches so far; every series-day the batch touched is compared
    with the mean add-to-purchase rate of the series' previous ``history_rows``
    rows, and flagged rows are appended as alerts stamped with the batch id.
    The deltas grow with the number of batches; a long-running stream should fold
    old batches into one snapshot partition from time to time.
    """
    series = ["category", "device", "referrer"]

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = funnel_counts(batch, products)
        write_batch(delta, deltas, batch_id)
        spark = batch.sparkSession
        # The schema is given, as a first batch that matches no product writes no file.
        written = spark.read.schema(delta.withColumn("batch_id", F.lit(0)).schema).parquet(deltas)
        touched = written.where(F.col("batch_id") == batch_id).select(*series, "event_date")
        all_deltas = written.where(F.col("batch_id") <= batch_id)
        touched_series = touched.select(*series).distinct()
        running = (all_deltas
                   .join(touched_series, [all_deltas[c].eqNullSafe(touched_series[c]) for c in series], "left_semi")
                   .groupBy(*series, "event_date")
                   .agg(F.sum("views").alias("views"), F.sum("adds").alias("adds"),
                        F.sum("purchases").alias("purchases"))
                   .select(*series, "event_date", "views", "adds", "purchases",
                           safe_ratio("adds", "views").alias("view_to_add_rate"),
                           safe_ratio("purchases", "adds").alias("add_to_purchase_rate")))
        flagged = conversion_anomalies(running, history_rows=history_rows, threshold=threshold)
        keys = [*series, "event_date"]
        now = flagged.join(touched, [flagged[c].eqNullSafe(touched[c]) for c in keys], "left_semi")
        write_batch(now, alerts, batch_id)

    return start_stream(events.writeStream.foreachBatch(process), checkpoint, available_now)
