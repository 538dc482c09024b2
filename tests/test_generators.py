"""Synthetic generators against DuckDB range() queries, worked examples and laws."""

import datetime as dt

from pyspark.sql import functions as F

from clickscope.sources import synthetic
from clickscope.sources.landing import read_tsv
from clickscope.sources.tables import PRODUCTS_SCHEMA
from tests.oracle import assert_same, duck


def test_catalog_matches_sql(spark, small_dir):
    assert_same(synthetic.synth_catalog(spark), duck(small_dir), synthetic.SYNTH_CATALOG_SQL)


def test_catalog_first_row(spark):
    row = synthetic.synth_catalog(spark, n=1).first()
    assert (row.product_id, row.category, row.brand, row.price) == (1, "grocery", "brandL", 9.0)


def test_clickstream_first_row(spark):
    row = synthetic.synth_clickstream(spark, n=1).first()
    assert tuple(row) == (100017, dt.datetime(2024, 1, 1, 0, 13), "share", 30,
                          "00000000-0000-0000-0000-000000000001", "tablet", "bing")


def test_clickstream_checksum_matches_sql(spark, small_dir):
    n = 200_000
    sql = synthetic.SYNTH_CLICKSTREAM_SQL.replace("10000001", str(n + 1))
    want = duck(small_dir).execute(
        f"SELECT count(*), sum(user_id), sum(product_id), sum(epoch(\"timestamp\")), count(DISTINCT session_id), "
        f"sum(length(event_type) + length(device) * 3 + length(referrer) * 7) FROM ({sql})").fetchone()
    df = synthetic.synth_clickstream(spark, n=n)
    got = df.agg(F.count(F.lit(1)), F.sum("user_id"), F.sum("product_id"), F.sum(F.unix_seconds("timestamp")),
                 F.countDistinct("session_id"),
                 F.sum(F.length("event_type") + F.length("device") * 3 + F.length("referrer") * 7)).first()
    assert [int(x) for x in got] == [int(x) for x in want]


def test_event_types_spread_evenly(spark):
    counts = {r.event_type: r["count"] for r in synthetic.synth_clickstream(spark).groupBy("event_type").count().collect()}
    assert counts == {"add_to_cart": 1428572, "search": 1428572, "share": 1428572, "view": 1428571,
                      "purchase": 1428571, "wishlist": 1428571, "direct": 1428571}


def test_orders_law_and_first_row(spark):
    df = synthetic.synth_orders(spark)
    total = df.agg(F.sum(F.col("total_amount").cast("decimal(20,2)"))).first()[0]
    assert str(total) == "31314974999.09"
    row = df.where("order_id = 1").first()
    assert (row.user_id, row.timestamp, row.total_amount) == (100031, dt.datetime(2024, 1, 1, 0, 14), 34.83)
