"""The current product table, kept up to date by catalog drops.

Files cannot be updated in place, so each merge writes the whole table next to the
one it read (two folders take turns) and then notes the drop in ``applied``. A merge
that stops before its note leaves the noted table as it was and is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.catalog import upsert_latest
from clickscope.plans.history import path_exists
from clickscope.plans.sinks import write_table

APPLIED = "version BIGINT, drop_name STRING"


def _applied(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(APPLIED).parquet(f"{table}/applied")


def _save(products: DataFrame, table: str, version: int, drop_name: str | None) -> None:
    write_table(products, f"{table}/products-{version % 2}")
    note = products.sparkSession.range(1).select(F.lit(version).cast("long").alias("version"),
                                                 F.lit(drop_name).cast("string").alias("drop_name"))
    write_table(note, f"{table}/applied", mode="append")


def current_products(spark: SparkSession, table: str) -> DataFrame:
    """The product table after the last applied drop."""
    version = _applied(spark, table).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table}/products-{version % 2}")


def merge_drops(spark: SparkSession, initial: DataFrame, drops: DataFrame, table: str) -> list[str]:
    """Merge every drop not yet applied into ``table``, in name order; returns their names.

    ``initial`` fills a table that does not exist yet. ``drops`` holds typed catalog rows
    with ``drop_name`` and ``line_number``; a drop replaces all rows of the products that
    it names, its highest line winning.
    """
    if not path_exists(spark, f"{table}/applied"):
        _save(initial, table, 0, None)
    pending = drops.select("drop_name").distinct().join(_applied(spark, table), "drop_name", "left_anti")
    names = sorted(r.drop_name for r in pending.collect())
    version = _applied(spark, table).agg(F.max("version")).first()[0]
    for name in names:
        merged = upsert_latest(current_products(spark, table), drops.where(F.col("drop_name") == name))
        version += 1
        _save(merged, table, version, name)
    return names
