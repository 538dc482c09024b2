"""Declared schemas and readers for the shop's columnar tables.

Every input has a declared ``StructType``; readers never infer types. Each
reader selects only the declared columns, so Catalyst prunes the Parquet scan
to the columns a job actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITE_EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SHOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("total_amount", T.DoubleType()),
])

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("drop_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType(
    [T.StructField("file_name" if f.name == "drop_name" else f.name, f.dataType) for f in LANDING_LINES_SCHEMA.fields])

# Clickstream columns as the raw drops carry them (no collector arrival time).
EVENT_COLUMNS = [f.name for f in SITE_EVENTS_SCHEMA.fields if f.name != "received_at"]

SCHEMAS = {
    "site_events": SITE_EVENTS_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables from ``folder/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def site_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_events")


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def table_schema(spark: SparkSession, folder: str, name: str) -> T.StructType:
    """The stored schema of a table, read from Parquet footers only (no row scan)."""
    return spark.read.parquet(table_path(folder, name)).schema
