"""Data-driven multi-touch attribution with a first-order Markov chain of channels.

Each user's journey is the sequence of referrers (channels) of their events in
time order, starting in ``(start)`` and ending in ``(conversion)`` when the user
has an order, else in ``(null)``. Transition counts between consecutive
channels are aggregated over all journeys; a channel's removal effect is the
relative drop in the probability of reaching ``(conversion)`` from
``(start)`` when that channel is removed (its visits lead to ``(null)``).
Conversions and revenue are credited to channels in proportion to their
removal effects.

Plan: consecutive pairs need each row's predecessor, which a per-user window
would compute in one task for a crawler. :func:`with_previous` instead runs the
window per (user, time bucket) and takes a bucket's first predecessor from a
small per-bucket summary, as sessionization does. The transition table has one
row per pair of channels, so it is bounded by the channel vocabulary, not by
the data; only it reaches the driver, where the absorbing chain (a few dozen
states) is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.timeexpr import MICROS_PER_HOUR, floor_div

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def with_previous(df: DataFrame, key: str, time_col: str, value_col: str, tie_col: str,
                  bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``df`` plus ``prev_value`` and ``has_prev``: the value of the row before each row
    of the same ``key`` in (time, tie) order. Rows need non-NULL key and time."""
    t = F.unix_micros(F.col(time_col))
    base = df.withColumn("_t", t).withColumn("_b", floor_div(F.col("_t"), bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy("_t", tie_col)
    local = (base.withColumn("_lag", F.lag(value_col).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    last = base.groupBy(key, "_b").agg(
        F.max(F.struct("_t", tie_col, F.col(value_col).alias("_v"))).getField("_v").alias("_last"))
    wk = Window.partitionBy(key).orderBy("_b")
    prev_bucket = last.select(key, "_b", F.lag("_last").over(wk).alias("_pl"),
                              F.lag("_b").over(wk).isNotNull().alias("_hp"))
    joined = local.join(prev_bucket, [key, "_b"])
    first = F.col("_rn") == 1
    return joined.select(
        *df.columns,
        F.when(first, F.col("_pl")).otherwise(F.col("_lag")).alias("prev_value"),
        F.when(first, F.col("_hp")).otherwise(F.lit(True)).alias("has_prev"))


def transition_counts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) over all user journeys, self-loops dropped.

    A journey ends at the order that it leads to; what the user does later starts
    another one, which ends unconverted unless an order follows. Orders without a
    touch since the last one end no journey.
    """
    touches = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
               .select("user_id", "timestamp", F.coalesce("referrer", F.lit("(none)")).alias("channel"),
                       F.shiftrightunsigned(F.xxhash64(*events.columns), 1).alias("_tie")))
    # Orders are steps too, after touches of the same instant.
    buys = (orders.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", "timestamp", F.lit(CONVERSION).alias("channel"), F.lit(2 ** 63 - 1).alias("_tie")).distinct())
    steps = touches.unionByName(buys)
    seq = with_previous(steps, "user_id", "timestamp", "channel", "_tie")
    begins = ~F.col("has_prev") | (F.col("prev_value") == CONVERSION)
    inner = (seq.where(~(begins & (F.col("channel") == CONVERSION)))
             .select(F.when(begins, F.lit(START)).otherwise(F.col("prev_value")).alias("from_state"),
                     F.col("channel").alias("to_state")))
    last = (steps.groupBy("user_id")
            .agg(F.max(F.struct("timestamp", "_tie", "channel")).getField("channel").alias("from_state"))
            .where(F.col("from_state") != CONVERSION)
            .select("from_state", F.lit(NULL).alias("to_state")))
    return (inner.unionByName(last).where(F.col("from_state") != F.col("to_state"))
            .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("transitions")))


def _conversion_probability(states: list[str], counts: dict, removed: str | None = None) -> float:
    ix = {s: i for i, s in enumerate(states)}
    n = len(states)
    p = np.zeros((n, n))
    for (a, b), c in counts.items():
        if a == removed:
            continue
        p[ix[a], ix[NULL if b == removed else b]] += c
    rows = p.sum(axis=1, keepdims=True)
    p = np.divide(p, rows, out=np.zeros_like(p), where=rows > 0)
    transient = [s for s in states if s not in (CONVERSION, NULL) and s != removed]
    ti = [ix[s] for s in transient]
    q = p[np.ix_(ti, ti)]
    r = p[np.ix_(ti, [ix[CONVERSION]])]
    absorb = np.linalg.lstsq(np.eye(len(ti)) - q, r, rcond=None)[0]
    return float(absorb[transient.index(START), 0]) if START in transient else 0.0


def markov_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel: removal effect, its share of all removal effects, and the
    conversions (buyers with events) and their revenue credited by that share."""
    spark = events.sparkSession
    counts = {(r.from_state, r.to_state): r.transitions for r in transition_counts(events, orders).collect()}
    states = sorted({s for pair in counts for s in pair} | {START, CONVERSION, NULL})
    channels = [s for s in states if s not in (START, CONVERSION, NULL)]
    base = _conversion_probability(states, counts)
    effects = {c: (1.0 - _conversion_probability(states, counts, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    rows = [(c, effects[c], effects[c] / total if total > 0 else None) for c in channels]
    schema = T.StructType([T.StructField("referrer", T.StringType()), T.StructField("removal_effect", T.DoubleType()),
                           T.StructField("share", T.DoubleType())])
    shares = spark.createDataFrame(rows, schema)
    active = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("user_id").distinct()
    converted = orders.where(F.col("user_id").isNotNull()).join(active, "user_id", "left_semi")
    conversions = converted.agg(F.countDistinct("user_id")).scalar()
    revenue = converted.agg(F.sum("total_amount")).scalar()
    return shares.select(
        F.when(F.col("referrer") == "(none)", F.lit(None)).otherwise(F.col("referrer")).alias("referrer"),
        "removal_effect", "share",
        (F.col("share") * conversions).alias("attributed_conversions"),
        (F.col("share") * revenue).alias("attributed_revenue"))
