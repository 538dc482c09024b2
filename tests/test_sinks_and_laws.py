"""Writers and their laws: save modes, reruns that replace, partition-only rewrites,
append-once history, and idempotent cleaning steps."""

import datetime as dt

import pytest
from clickscope.operators.catalog import upsert_latest
from clickscope.operators.metrics import kpi_snapshot
from clickscope.operators.quality import canonical_events, dedup_events
from clickscope.plans.catalog import current_products, merge_drops
from clickscope.sources import landing, tables
from clickscope.sparkenv import scratch_path

UTC = dt.timezone.utc


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_steps_are_idempotent(spark, odd_dir):
    events = tables.site_events(spark, odd_dir)
    once = dedup_events(events)
    assert _same(dedup_events(once), once)
    keys = [c for c in events.columns if c != "received_at"]
    assert once.count() == once.select(*keys).distinct().count() == events.select(*keys).distinct().count()
    canon = canonical_events(events)
    assert _same(canonical_events(canon), canon)


def test_catalog_upsert_is_idempotent(spark, odd_dir):
    drops = landing.load_drops(tables.landing_lines(spark, odd_dir), "catalog.csv", with_position=True)
    once = upsert_latest(tables.products(spark, odd_dir), drops)
    twice = upsert_latest(once, drops)
    assert _same(once, twice)
    named = drops.where("product_id IS NOT NULL").select("product_id").distinct()
    per_id = once.join(named, "product_id").groupBy("product_id").count()
    assert per_id.where("count <> 1").count() == 0


def test_each_drop_is_merged_once_and_in_order(spark):
    # Made-up catalog rows: product 1 twice in the table and in both drops, the later line winning.
    products = "product_id BIGINT, category STRING, brand STRING, price DOUBLE"
    initial = spark.createDataFrame([(1, "a", "x", 1.0), (1, "a", "x", 2.0), (2, "b", "y", 3.0)], products)
    drops = spark.createDataFrame(
        [(1, "a", "x", 9.0, "d1", 2), (1, "a", "x", 5.0, "d2", 2), (1, "a", "x", 6.0, "d2", 3),
         (3, "c", "z", 4.0, "d1", 3), (None, "c", "z", 4.0, "d1", 4)],
        products + ", drop_name STRING, line_number INT")
    table = scratch_path(spark, "products")
    assert merge_drops(spark, initial, drops.where("drop_name = 'd1'"), table) == ["d1"]
    assert sorted(r.price for r in current_products(spark, table).collect()) == [3.0, 4.0, 9.0]
    assert merge_drops(spark, initial, drops, table) == ["d2"]
    assert merge_drops(spark, initial, drops, table) == []
    assert sorted(r.price for r in current_products(spark, table).collect()) == [3.0, 4.0, 6.0]
