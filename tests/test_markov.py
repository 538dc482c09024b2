"""Markov-chain attribution: the bucketed predecessor equals a plain window, and a
tiny hand-solved journey set gives the expected removal effects."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickscope.operators.markov import markov_attribution, with_previous
from clickscope.sources import tables

UTC = dt.timezone.utc


def test_previous_value_equals_plain_window(spark, odd_dir):
    raw = tables.site_events(spark, odd_dir)
    # The tie-break hashes every column, so only fully identical rows can tie.
    ev = (raw.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
          .select("user_id", "timestamp", F.coalesce("referrer", F.lit("-")).alias("channel"),
                  F.xxhash64(*raw.columns).alias("_tie")))
    got = with_previous(ev, "user_id", "timestamp", "channel", "_tie", bucket_micros=600_000_000)
    w = Window.partitionBy("user_id").orderBy("timestamp", "_tie")
    want = ev.select("*", F.lag("channel").over(w).alias("prev_value"), (F.row_number().over(w) > 1).alias("has_prev"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_removal_effects_on_hand_solved_journeys(spark):
    # Made-up journeys: u1 google -> buys; u2 email -> no order; u3 google, email -> buys.
    def t(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    rows = [(1, t(1), "google"), (2, t(1), "email"), (3, t(1), "google"), (3, t(2), "email")]
    events = spark.createDataFrame(
        [(u, ts, "view", 1, None, "mobile", r) for u, ts, r in rows],
        "user_id long, timestamp timestamp, event_type string, product_id long, session_id string, "
        "device string, referrer string")
    orders = spark.createDataFrame([(1, 1, t(3), 10.0), (2, 3, t(3), 30.0)],
                                   "order_id long, user_id long, timestamp timestamp, total_amount double")
    got = {r.referrer: r for r in markov_attribution(events, orders).collect()}
    # start -> google 2/3, email 1/3; google -> conv 1/2, email 1/2; email -> conv 1/2, null 1/2.
    # P(conv) = 2/3 (1/2 + 1/2 * 1/2) + 1/3 * 1/2 = 2/3; without google 1/6; without email 1/3.
    assert abs(got["google"].removal_effect - 0.75) < 1e-12
    assert abs(got["email"].removal_effect - 0.5) < 1e-12
    assert abs(got["google"].share - 0.6) < 1e-12
    assert abs(got["google"].attributed_conversions - 1.2) < 1e-12
    assert abs(got["email"].attributed_revenue - 16.0) < 1e-9


def test_touches_after_the_order_earn_nothing(spark):
    # Made-up journeys: u1 google -> buys, then email; u2 google -> no order.
    def t(h):
        return dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    events = spark.createDataFrame(
        [(u, ts, "view", 1, None, "mobile", r) for u, ts, r in [(1, t(1), "google"), (1, t(5), "email"), (2, t(1), "google")]],
        "user_id long, timestamp timestamp, event_type string, product_id long, session_id string, "
        "device string, referrer string")
    orders = spark.createDataFrame([(1, 1, t(3), 10.0)],
                                   "order_id long, user_id long, timestamp timestamp, total_amount double")
    got = {r.referrer: r for r in markov_attribution(events, orders).collect()}
    assert got["google"].removal_effect == 1 and abs(got["email"].removal_effect) < 1e-12
