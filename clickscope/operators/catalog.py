"""Keyed upserts of catalog drops into the current product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_latest(current: DataFrame, changes: DataFrame, key: str = "product_id",
                  order_cols=("drop_name", "line_number")) -> DataFrame:
    """Apply keyed change rows to ``current``, in ``order_cols`` order, the last one winning.

    Applying drops one after another, each replacing every current row of the
    keys it names, leaves for each named key the row of the latest drop (its
    highest line), and leaves unnamed keys untouched, duplicates included. That
    final state is computed here in one pass: a ranking per key over the change
    rows, and an anti-join for the untouched keys. Change rows with a NULL key
    are ignored. Applying the same changes again gives the same table.
    """
    cols = current.columns
    named = changes.where(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols])
    winners = (named.withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).select(*cols))
    untouched = current.join(named.select(key).distinct(), key, "left_anti").select(*cols)
    return untouched.unionByName(winners)


# Reference SQL (DuckDB) template: {drops} yields typed catalog rows with drop_name and line_number.
CATALOG_UPSERT_SQL_TEMPLATE = """
WITH n AS (SELECT * FROM ({drops}) WHERE product_id IS NOT NULL),
w AS (SELECT product_id, category, brand, price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY drop_name DESC, line_number DESC) AS rn
        FROM n) WHERE rn = 1)
SELECT product_id, category, brand, price FROM products WHERE product_id NOT IN (SELECT product_id FROM n)
UNION ALL SELECT * FROM w
"""


def _catalog_upsert_sql() -> str:
    from clickscope.sources.landing import PRODUCTS_SCHEMA, _loader_sql
    drops = _loader_sql("catalog.csv", PRODUCTS_SCHEMA).replace(
        "SELECT CASE", "SELECT drop_name, line_number, CASE", 1)
    return CATALOG_UPSERT_SQL_TEMPLATE.format(drops=drops)


# Reference SQL (DuckDB): the product table after all catalog drops.
CATALOG_UPSERT_SQL = _catalog_upsert_sql()
