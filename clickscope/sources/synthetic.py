"""Deterministic synthetic shop data generated as Spark jobs.

Row ``i`` (from 1) of each table is a pure function of ``i``, so the tables
are built from ``spark.range`` with built-in expressions: generation runs on
every executor in parallel, any partitioning gives the same rows, and a lost
task simply recomputes its slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions import CATEGORIES, DEVICES, EVENT_TYPES, REFERRERS

# Every generated time counts minutes from 2024-01-01T00:00:00Z.
EPOCH_2024_MICROS = 1_704_067_200 * 1_000_000
MICROS_PER_MINUTE = 60 * 1_000_000

CATALOG_ROWS = 250_000
CLICKSTREAM_ROWS = 10_000_000
ORDER_ROWS = 2_500_000
USER_POOL = 1_500_000
FIRST_USER_ID = 100_000


def _pick(values: list[str], index) -> F.Column:
    """values[index], index counted from 0."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + F.lit(1)).cast("int"))


def _ids(spark: SparkSession, n: int, rows_per_partition: int = 1_000_000) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-n // rows_per_partition))
    return spark.range(1, n + 1, numPartitions=parts).withColumnRenamed("id", "i")


def _minutes_after_2024(minutes) -> F.Column:
    return F.timestamp_micros(F.lit(EPOCH_2024_MICROS) + minutes * F.lit(MICROS_PER_MINUTE))


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Cast to a target table's column types (matching columns by name)."""
    if schema is None:
        return df
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def synth_catalog(spark: SparkSession, n: int = CATALOG_ROWS, schema: T.StructType | None = None) -> DataFrame:
    """Product ``i``: category (7i mod 20), brand 'brand' + letter (11i mod 26),
    price 8 + (37i mod 300000) / 37 rounded to the cent."""
    i = F.col("i")
    numerator = (F.lit(8 * 37) + F.pmod(37 * i, F.lit(300_000))) * F.lit(100)
    cents = F.floor((numerator * 2 + F.lit(37)) / F.lit(74))  # round half up of numerator / 37
    letter = F.pmod(11 * i, F.lit(26))
    df = _ids(spark, n).select(
        i.alias("product_id"),
        _pick(CATEGORIES, F.pmod(7 * i, F.lit(20))).alias("category"),
        F.concat(F.lit("brand"), F.char(letter + F.lit(65))).alias("brand"),
        (cents / F.lit(100.0)).alias("price"),
    )
    return _conform(df, schema)


def session_token(i) -> F.Column:
    """``i`` as 32 lower-case hex digits with hyphens after digits 8, 12, 16 and 20."""
    h = F.lpad(F.lower(F.hex(i)), 32, "0")
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def synth_clickstream(spark: SparkSession, n: int = CLICKSTREAM_ROWS,
                      schema: T.StructType | None = None) -> DataFrame:
    """Event ``i``: user 100000 + (17i mod 1500000), time (13i mod 260000) minutes into
    2024, type (19i mod 7), product 1 + (29i mod 250000), token from ``i``, device
    (5i mod 3), referrer (23i mod 13)."""
    i = F.col("i")
    df = _ids(spark, n).select(
        (F.lit(FIRST_USER_ID) + F.pmod(17 * i, F.lit(USER_POOL))).alias("user_id"),
        _minutes_after_2024(F.pmod(13 * i, F.lit(260_000))).alias("timestamp"),
        _pick(EVENT_TYPES, F.pmod(19 * i, F.lit(7))).alias("event_type"),
        (F.lit(1) + F.pmod(29 * i, F.lit(CATALOG_ROWS))).alias("product_id"),
        session_token(i).alias("session_id"),
        _pick(DEVICES, F.pmod(5 * i, F.lit(3))).alias("device"),
        _pick(REFERRERS, F.pmod(23 * i, F.lit(13))).alias("referrer"),
    )
    if schema is not None:
        schema = T.StructType([f for f in schema.fields if f.name != "received_at"])
    return _conform(df, schema)


def synth_orders(spark: SparkSession, n: int = ORDER_ROWS, schema: T.StructType | None = None) -> DataFrame:
    """Order ``i``: user 100000 + (31i mod 1500000), time 2 (7i mod 140000) minutes into
    2024, amount 25 + (97i mod 250000) / 10 + 0.13 (i mod 17), computed in whole cents."""
    i = F.col("i")
    cents = F.lit(2500) + F.pmod(97 * i, F.lit(250_000)) * F.lit(10) + F.lit(13) * F.pmod(i, F.lit(17))
    df = _ids(spark, n).select(
        i.alias("order_id"),
        (F.lit(FIRST_USER_ID) + F.pmod(31 * i, F.lit(USER_POOL))).alias("user_id"),
        _minutes_after_2024(F.lit(2) * F.pmod(7 * i, F.lit(140_000))).alias("timestamp"),
        (cents / F.lit(100.0)).alias("total_amount"),
    )
    return _conform(df, schema)


# Reference SQL (DuckDB): the synthetic catalog.
SYNTH_CATALOG_SQL = """
SELECT i AS product_id,
       ['electronics','fashion','beauty','home','sports','toys','books','grocery','automotive','garden',
        'health','pets','office','gaming','music','travel','baby','luxury','outdoor','fitness'][(7 * i) % 20 + 1]
         AS category,
       'brand' || chr(65 + CAST((11 * i) % 26 AS INTEGER)) AS brand,
       floor(((8 * 37 + (37 * i) % 300000) * 100 * 2 + 37) / 74) / 100.0 AS price
FROM range(1, 250001) t(i)
"""

# Reference SQL (DuckDB): the synthetic order table.
SYNTH_ORDERS_SQL = """
SELECT i AS order_id, 100000 + (31 * i) % 1500000 AS user_id,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_minutes(CAST(2 * ((7 * i) % 140000) AS BIGINT)) AS "timestamp",
       (2500 + ((97 * i) % 250000) * 10 + 13 * (i % 17)) / 100.0 AS total_amount
FROM range(1, 2500001) t(i)
"""

# Reference SQL (DuckDB): the synthetic clickstream.
SYNTH_CLICKSTREAM_SQL = """
SELECT 100000 + (17 * i) % 1500000 AS user_id,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_minutes(CAST((13 * i) % 260000 AS BIGINT)) AS "timestamp",
       ['view','add_to_cart','purchase','search','wishlist','share','direct'][(19 * i) % 7 + 1] AS event_type,
       1 + (29 * i) % 250000 AS product_id,
       substr(lpad(lower(hex(i)), 32, '0'), 1, 8) || '-' || substr(lpad(lower(hex(i)), 32, '0'), 9, 4) || '-' ||
       substr(lpad(lower(hex(i)), 32, '0'), 13, 4) || '-' || substr(lpad(lower(hex(i)), 32, '0'), 17, 4) || '-' ||
       substr(lpad(lower(hex(i)), 32, '0'), 21, 12) AS session_id,
       ['desktop','mobile','tablet'][(5 * i) % 3 + 1] AS device,
       ['direct','google','facebook','instagram','email','affiliate','newsletter','tiktok','youtube','partner',
        'bing','x','reddit'][(23 * i) % 13 + 1] AS referrer
FROM range(1, 10000001) t(i)
"""
