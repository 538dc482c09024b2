"""KPIs, activity counts and product rankings.

Scalar KPIs are computed as one aggregate over a tagged union of the inputs,
so each table is scanned once and nothing is collected to the driver or
cross-joined. Distinct counts deduplicate map-side before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import safe_ratio, utc_date, utc_hour, week_start
from clickscope.functions.timeexpr import MICROS_PER_DAY, floor_div

KPI_COLUMNS = ["run_id", "run_timestamp", "total_events", "total_orders", "total_revenue",
               "average_order_value", "conversion_rate"]


def run_id_for(run_ts: dt.datetime) -> str:
    """ISO-8601 UTC text of a run instant ending in Z; fractional seconds only when non-zero."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    t = run_ts.astimezone(dt.timezone.utc)
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    if t.microsecond:
        frac = f"{t.microsecond:06d}"
        frac = frac[:3] if frac.endswith("000") else frac
        base += "." + frac
    return base + "Z"


def _tagged_union(events: DataFrame, orders: DataFrame, key=None) -> DataFrame:
    """Events and orders as one narrow relation: (key, is_event, is_order, amount)."""
    k_e = [key(events).alias("_key")] if key else []
    k_o = [key(orders).alias("_key")] if key else []
    e = events.select(*k_e, F.lit(1).alias("_e"), F.lit(0).alias("_o"),
                      F.lit(None).cast("double").alias("_amount"))
    o = orders.select(*k_o, F.lit(0).alias("_e"), F.lit(1).alias("_o"),
                      F.col("total_amount").cast("double").alias("_amount"))
    return e.unionByName(o)


def _kpi_aggs():
    return [F.sum("_e").cast("long").alias("events"), F.sum("_o").cast("long").alias("orders"),
            F.sum("_amount").alias("revenue")]


def kpi_snapshot(events: DataFrame, orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row: event and order row counts, revenue, average order value, conversion,
    stamped with the run's id and instant."""
    return _stamped(_tagged_union(events, orders).agg(*_kpi_aggs()), run_ts)


def add_snapshots(snapshots: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One snapshot of all rows that several snapshots of different rows cover."""
    return _stamped(snapshots.agg(F.sum("total_events").alias("events"), F.sum("total_orders").alias("orders"),
                                  F.sum("total_revenue").alias("revenue")), run_ts)


def _stamped(agg: DataFrame, run_ts: dt.datetime) -> DataFrame:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return agg.select(
        F.lit(run_id_for(run_ts)).alias("run_id"),
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        safe_ratio("revenue", "orders").alias("average_order_value"),
        safe_ratio("orders", "events").alias("conversion_rate"),
    )


def total_events(events: DataFrame) -> DataFrame:
    """One row: the number of clickstream rows."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def total_orders(orders: DataFrame) -> DataFrame:
    """One row: the number of order rows (not distinct order ids)."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: the sum of non-NULL order amounts, NULL when there is none."""
    return orders.agg(F.sum(F.col("total_amount").cast("double")).alias("total_revenue"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """One row: revenue over all order rows, rows with a NULL amount included."""
    return orders.agg(safe_ratio(F.sum(F.col("total_amount").cast("double")), F.count(F.lit(1)))
                      .alias("average_order_value"))


def conversion_rate(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: order rows per clickstream row, NULL when there are no events."""
    return _tagged_union(events, orders).agg(
        safe_ratio(F.sum("_o"), F.sum("_e")).alias("conversion_rate"))


def daily_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The KPI snapshot per UTC day of event and order time (NULL time is its own day)."""
    agg = (_tagged_union(events, orders, key=lambda df: utc_date(df["timestamp"]))
           .groupBy("_key").agg(*_kpi_aggs()))
    return agg.select(
        F.col("_key").alias("day"), "events", "orders", "revenue",
        safe_ratio("revenue", "orders").alias("average_order_value"),
        safe_ratio("orders", "events").alias("conversion_rate"))


def events_by_type(events: DataFrame) -> DataFrame:
    """Rows per exact event_type value, NULL included, in no particular order."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def _with_catalog(counts: DataFrame, products: DataFrame) -> DataFrame:
    catalog = products.select("product_id", F.col("brand").alias("product_name"), "category", "price")
    return counts.join(catalog, "product_id", "left").select(
        "product_id", "product_name", "category", "price", "sold_count")


def top_products_placeholder(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Best sellers as the original job computes them: orders carry no product, so
    every order row is credited to product 1, then matched to the catalog.

    One row per catalog row of product 1 (or one row with NULL attributes when
    the catalog lacks it), each with the order row count; empty without orders.
    The count is a scalar subquery, so no join is planned.
    """
    return credited_to_first_product(orders.agg(F.count(F.lit(1))).scalar(), products)


def credited_to_first_product(sold: Column, products: DataFrame) -> DataFrame:
    """``sold`` orders credited to product 1, as :func:`top_products_placeholder` does."""
    listed = (products.where(F.col("product_id") == F.lit(1))
              .select("product_id", F.col("brand").alias("product_name"), "category", "price"))
    unlisted = (products.sparkSession.range(1)
                .select(F.lit(1).cast("long").alias("product_id"), F.lit(None).cast("string").alias("product_name"),
                        F.lit(None).cast("string").alias("category"), F.lit(None).cast("double").alias("price"))
                .where(~listed.exists()))
    return (listed.unionByName(unlisted).where(sold > 0)
            .withColumn("sold_count", sold).orderBy(F.col("sold_count").desc()))


def top_products_by_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by order-line count (quantity ignored) with catalog attributes.
    The whole ranking is returned, sorted by count descending then product_id."""
    counts = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold_count"))
    return _with_catalog(counts, products).orderBy(
        F.col("sold_count").desc(), F.col("product_id").asc_nulls_last())


def daily_active_users(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct active users (with an event) and buyers (with an order row) per UTC day."""
    def side(df, tag):
        return (df.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
                .select(utc_date("timestamp").alias("day"), "user_id", F.lit(tag).alias("_src")))
    both = side(events, "e").unionByName(side(orders, "o")).distinct()
    return both.groupBy("day").agg(
        F.count_if(F.col("_src") == "e").alias("active_users"),
        F.count_if(F.col("_src") == "o").alias("buyers"))


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct session tokens per UTC hour, device and referrer."""
    return events.groupBy(utc_hour("timestamp").alias("event_hour"), "device", "referrer").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"))


def top_users_by_events(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most rows (ties to the smaller id), with their share
    of all rows and their number of active days."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.countDistinct(utc_date("timestamp")).alias("days")))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    total = events.agg(F.count(F.lit(1))).scalar()
    # The window ranks the n rows left after the limit.
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "events",
        safe_ratio(F.col("events"), total).alias("share"), "days")


def user_rfm(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary value per buyer; exact repeated rows count once."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    rows = orders.distinct().where(F.col("user_id").isNotNull())
    agg = rows.groupBy("user_id").agg(
        F.max("timestamp").alias("last_order_at"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("total_amount").alias("monetary"))
    recency = floor_div(F.lit(as_of_micros) - F.unix_micros("last_order_at"), MICROS_PER_DAY).cast("int")
    return agg.select("user_id", "last_order_at", recency.alias("recency_days"), "frequency", "monetary")


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week (weeks start Monday UTC), how many are active
    ``week_offset`` weeks later."""
    user_weeks = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
                  .select("user_id", week_start(utc_date("timestamp")).alias("week"))
                  .distinct())
    by_user = Window.partitionBy("user_id")
    cohorts = user_weeks.withColumn("cohort_week", F.min("week").over(by_user))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = cohorts.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users"))
    by_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(by_cohort)
    return active.select("cohort_week", "week_offset", "active_users",
                         size.alias("cohort_users"),
                         safe_ratio("active_users", size).alias("retention"))


def category_daily_units(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and list-price value per catalog category and UTC order day.

    Lines are first reduced to (product, day) totals, so the catalog join sees one
    row per product and day instead of every line.
    """
    order_day = (orders.where(F.col("timestamp").isNotNull())
                 .groupBy("order_id").agg(F.min("timestamp").alias("_first")))
    per_product = (
        order_lines.join(order_day, "order_id", "left")
        .groupBy("product_id", utc_date("_first").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    )
    catalog = products.where(F.col("product_id").isNotNull()).select("product_id", "category", "price")
    paired = per_product.join(catalog, "product_id", "left")
    return paired.groupBy("category", "order_date").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_units").cast("long").alias("units"),
        F.sum(F.col("_units") * F.col("price")).alias("list_value"))


# Reference SQL (DuckDB): rows per event type.
EVENTS_BY_TYPE_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS count FROM site_events GROUP BY event_type
"""

# Reference SQL (DuckDB): the KPI snapshot for run instant 2024-02-01T00:00:00Z.
KPI_SNAPSHOT_SQL = """
WITH e AS (SELECT count(*) AS n FROM site_events),
o AS (SELECT count(*) AS n, sum(total_amount) AS rev FROM shop_orders)
SELECT '2024-02-01T00:00:00Z' AS run_id, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS run_timestamp,
       CAST(e.n AS BIGINT) AS total_events, CAST(o.n AS BIGINT) AS total_orders, o.rev AS total_revenue,
       o.rev / NULLIF(o.n, 0) AS average_order_value, CAST(o.n AS DOUBLE) / NULLIF(e.n, 0) AS conversion_rate
FROM e, o
"""

# Reference SQL (DuckDB): clickstream row count.
TOTAL_EVENTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_events FROM site_events"

# Reference SQL (DuckDB): order row count.
TOTAL_ORDERS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_orders FROM shop_orders"

# Reference SQL (DuckDB): revenue.
TOTAL_REVENUE_SQL = "SELECT sum(total_amount) AS total_revenue FROM shop_orders"

# Reference SQL (DuckDB): average order value over all order rows.
AVERAGE_ORDER_VALUE_SQL = "SELECT sum(total_amount) / NULLIF(count(*), 0) AS average_order_value FROM shop_orders"

# Reference SQL (DuckDB): order rows per clickstream row.
CONVERSION_RATE_SQL = """
SELECT CAST((SELECT count(*) FROM shop_orders) AS DOUBLE) / NULLIF((SELECT count(*) FROM site_events), 0)
       AS conversion_rate
"""

# Reference SQL (DuckDB): KPIs per UTC day.
DAILY_KPIS_SQL = """
WITH u AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, 1 AS e, 0 AS o, CAST(NULL AS DOUBLE) AS a FROM site_events
  UNION ALL
  SELECT CAST(timezone('UTC', "timestamp") AS DATE), 0, 1, total_amount FROM shop_orders)
SELECT day, CAST(sum(e) AS BIGINT) AS events, CAST(sum(o) AS BIGINT) AS orders, sum(a) AS revenue,
       sum(a) / NULLIF(sum(o), 0) AS average_order_value, CAST(sum(o) AS DOUBLE) / NULLIF(sum(e), 0) AS conversion_rate
FROM u GROUP BY day
"""

# Reference SQL (DuckDB): every order row credited to product 1.
TOP_PRODUCTS_PLACEHOLDER_SQL = """
WITH c AS (SELECT CAST(1 AS BIGINT) AS product_id, CAST(count(*) AS BIGINT) AS sold_count
           FROM shop_orders HAVING count(*) > 0)
SELECT c.product_id, p.brand AS product_name, p.category, p.price, c.sold_count
FROM c LEFT JOIN products p ON c.product_id = p.product_id
"""

# Reference SQL (DuckDB): products ranked by order lines.
TOP_PRODUCTS_BY_LINES_SQL = """
WITH c AS (SELECT product_id, CAST(count(*) AS BIGINT) AS sold_count FROM order_lines GROUP BY product_id)
SELECT c.product_id, p.brand AS product_name, p.category, p.price, c.sold_count
FROM c LEFT JOIN products p ON c.product_id = p.product_id
ORDER BY sold_count DESC, product_id ASC NULLS LAST
"""

# Reference SQL (DuckDB): distinct active users and buyers per UTC day.
DAILY_ACTIVE_USERS_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT user_id) AS n
           FROM site_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT user_id) AS n
      FROM shop_orders WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1)
SELECT coalesce(e.day, o.day) AS day, CAST(coalesce(e.n, 0) AS BIGINT) AS active_users,
       CAST(coalesce(o.n, 0) AS BIGINT) AS buyers
FROM e FULL OUTER JOIN o ON e.day = o.day
"""

# Reference SQL (DuckDB): traffic per UTC hour, device and referrer.
HOURLY_TRAFFIC_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS event_hour, device, referrer,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM site_events GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): the 100 most active accounts.
TOP_USERS_BY_EVENTS_SQL = """
WITH u AS (
  SELECT user_id, count(*) AS events, count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS days
  FROM site_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM site_events) AS share,
       CAST(days AS BIGINT) AS days
FROM u ORDER BY events DESC, user_id LIMIT 100
"""

# Reference SQL (DuckDB): RFM per buyer as of 2024-02-01T00:00:00Z.
USER_RFM_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders WHERE user_id IS NOT NULL)
SELECT user_id, max("timestamp") AS last_order_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(max("timestamp"))) / 86400000000.0) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, sum(total_amount) AS monetary
FROM d GROUP BY user_id
"""

# Reference SQL (DuckDB): weekly retention cohorts.
WEEKLY_RETENTION_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week
  FROM site_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM uw),
a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM c GROUP BY 1, 2)
SELECT cohort_week, week_offset, CAST(active_users AS BIGINT) AS active_users,
       CAST(max(active_users) FILTER (WHERE week_offset = 0) OVER (PARTITION BY cohort_week) AS BIGINT) AS cohort_users,
       active_users / max(active_users) FILTER (WHERE week_offset = 0) OVER (PARTITION BY cohort_week) AS retention
FROM a
"""

# Reference SQL (DuckDB): units and list value per category and order day.
CATEGORY_DAILY_UNITS_SQL = """
WITH d AS (SELECT order_id, min("timestamp") AS first_ts FROM shop_orders GROUP BY order_id),
l AS (SELECT l.product_id, l.quantity, CAST(timezone('UTC', d.first_ts) AS DATE) AS order_date
      FROM order_lines l LEFT JOIN d ON l.order_id = d.order_id)
SELECT p.category, l.order_date, CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(l.quantity * p.price) AS list_value
FROM l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2
"""
