"""Data-quality reports and cleaning steps for the shop's tables.

Each report is one or two aggregations; wherever a report needs a join (orphans,
buyers without events) both sides are reduced to one row per key first, so the
join moves aggregates rather than raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions import CATEGORIES, DEVICES, EVENT_TYPES, REFERRERS, safe_ratio, utc_date
from clickscope.functions.timeexpr import MICROS_PER_HOUR


def null_profile(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, NULL count and NULL share for every column of every table given.

    Each table is scanned once: one aggregate holds all its column counts, which
    ``stack`` then turns into one row per column. Empty strings are not NULL.
    """
    parts = []
    for name, df in named_tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack_args = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name", f"stack({len(cols)}, {stack_args}) AS (column_name, nulls)", "_rows"))
    allp = reduce(DataFrame.unionByName, parts)
    return allp.select("table_name", "column_name", F.col("_rows").cast("long").alias("rows"),
                       F.col("nulls").cast("long").alias("nulls"),
                       safe_ratio("nulls", "_rows").alias("null_share"))


def vocabulary_violations(events: DataFrame, products: DataFrame) -> DataFrame:
    """(column, value, rows) for every non-NULL value outside the documented vocabularies
    of event_type, device, referrer and category; values are compared exactly."""
    allowed = {"event_type": EVENT_TYPES, "device": DEVICES, "referrer": REFERRERS}
    ev = events.groupBy(*allowed).agg(F.count(F.lit(1)).alias("_n"))
    parts = [ev.select(F.lit(c).alias("column_name"), F.col(c).alias("value"), "_n")
             .where(F.col("value").isNotNull() & ~F.col("value").isin(vals))
             for c, vals in allowed.items()]
    parts.append(products.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
                 .select(F.lit("category").alias("column_name"), F.col("category").alias("value"), "_n")
                 .where(F.col("value").isNotNull() & ~F.col("value").isin(CATEGORIES)))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("column_name", "value").agg(F.sum("_n").cast("long").alias("rows")))


def canonical_events(events: DataFrame) -> DataFrame:
    """Fold event_type and device to the documented values: trim spaces, lower-case,
    '-' to '_' in event types; anything still outside the vocabulary becomes NULL."""
    et = F.regexp_replace(F.lower(F.trim(F.col("event_type"))), "-", "_")
    dv = F.lower(F.trim(F.col("device")))
    return events.withColumn("event_type", F.when(et.isin(EVENT_TYPES), et)).withColumn(
        "device", F.when(dv.isin(DEVICES), dv))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event: rows equal in every column but received_at collapse, keeping
    the earliest received_at (NULL equals NULL)."""
    keys = [c for c in events.columns if c != "received_at"]
    return events.groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*events.columns)


def order_corrections(orders: DataFrame) -> DataFrame:
    """Order ids with two or more distinct rows: versions, copies and the amount range."""
    distinct_rows = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast("long").alias("copies"),
        F.min("total_amount").alias("min_amount"), F.max("total_amount").alias("max_amount"))
        .where(F.col("versions") >= 2))


def orphan_event_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids named by events but absent from the catalog, with event rows and first time."""
    per_product = (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen")))
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_product.join(known, "product_id", "left_anti")


def orphan_order_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids of order lines whose header is missing, with line count and units."""
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"))
    return per_order.join(orders.select("order_id").distinct(), "order_id", "left_anti")


def duplicate_catalog_keys(products: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with distinct categories and the price range."""
    return (products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("category").alias("categories"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where(F.col("listings") >= 2))


def buyers_without_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers with order rows but no clickstream rows: distinct orders and revenue."""
    per_buyer = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.countDistinct("order_id").alias("orders"), F.sum("total_amount").alias("revenue")))
    seen = events.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return per_buyer.join(seen, "user_id", "left_anti")


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows over 1 hour and 24 hours late, and the largest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return (events.select(utc_date("timestamp").alias("event_date"), delay.alias("_d"))
            .groupBy("event_date").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("_d") > F.lit(MICROS_PER_HOUR)).alias("late_1h"),
                F.count_if(F.col("_d") > F.lit(24 * MICROS_PER_HOUR)).alias("late_24h"),
                (F.max("_d") / F.lit(1e6)).alias("max_delay_seconds")))


def _in(col: str, vals) -> str:
    return f"{col} IN (" + ", ".join("'" + v + "'" for v in vals) + ")"


# Reference SQL (DuckDB): values outside the documented vocabularies.
VOCABULARY_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM site_events "
     f"WHERE {c} IS NOT NULL AND NOT {_in(c, v)} GROUP BY {c}"
     for c, v in (("event_type", EVENT_TYPES), ("device", DEVICES), ("referrer", REFERRERS))]
    + [f"SELECT 'category', category, CAST(count(*) AS BIGINT) FROM products "
       f"WHERE category IS NOT NULL AND NOT {_in('category', CATEGORIES)} GROUP BY category"])

# Reference SQL (DuckDB): the clickstream with event_type and device folded to the vocabulary.
CANONICAL_EVENTS_SQL = f"""
SELECT user_id, "timestamp",
       CASE WHEN {_in("replace(lower(trim(event_type, ' ')), '-', '_')", EVENT_TYPES)}
            THEN replace(lower(trim(event_type, ' ')), '-', '_') END AS event_type,
       product_id, session_id,
       CASE WHEN {_in("lower(trim(device, ' '))", DEVICES)} THEN lower(trim(device, ' ')) END AS device,
       referrer, received_at
FROM site_events
"""

# Reference SQL (DuckDB): events deduplicated, earliest arrival kept.
DEDUP_EVENTS_SQL = """
SELECT user_id, "timestamp", event_type, product_id, session_id, device, referrer, min(received_at) AS received_at
FROM site_events GROUP BY ALL
"""

# Reference SQL (DuckDB): order ids with differing rows.
ORDER_CORRECTIONS_SQL = """
WITH d AS (SELECT order_id, user_id, "timestamp", total_amount, count(*) AS c FROM shop_orders GROUP BY ALL)
SELECT order_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM d GROUP BY order_id HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): event products missing from the catalog.
ORPHAN_EVENT_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS events, min("timestamp") AS first_seen
FROM site_events WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

# Reference SQL (DuckDB): order lines whose header is missing.
ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
GROUP BY order_id
"""

# Reference SQL (DuckDB): catalog ids listed more than once.
DUPLICATE_CATALOG_KEYS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT category) AS BIGINT) AS categories,
       min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY product_id HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): buyers with no clickstream rows.
BUYERS_WITHOUT_EVENTS_SQL = """
SELECT user_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(total_amount) AS revenue
FROM shop_orders WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM site_events WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

# Reference SQL (DuckDB): lateness per event day.
LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us("timestamp") > 3600000000) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us("timestamp") > 86400000000) AS BIGINT) AS late_24h,
       max(epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS max_delay_seconds
FROM site_events GROUP BY 1
"""

# Reference SQL (DuckDB): NULL profile of the five shop tables.
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / NULLIF(count(*), 0) AS null_share FROM {t}"
    for t, cols in (
        ("site_events", ["user_id", "timestamp", "event_type", "product_id", "session_id", "device",
                         "referrer", "received_at"]),
        ("shop_orders", ["order_id", "user_id", "timestamp", "total_amount"]),
        ("order_lines", ["order_id", "line_number", "product_id", "quantity"]),
        ("products", ["product_id", "category", "brand", "price"]),
        ("landing_lines", ["line_id", "drop_name", "line_number", "line"]),
    ) for c in cols)
