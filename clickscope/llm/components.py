"""Connected components of links that may form chains, stars or very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for the nodes of ``links``.

    ``links`` has two long columns, ``a`` and ``b``, in any direction, with
    repeats; links with a NULL end or from a node to itself are ignored, so nodes
    that have no others are missing from the result.

    Each pass points every node at the smallest neighbour of its neighbours. A
    node's minimum is aggregated before the shuffle, and links then look it up by
    a join that adaptive execution can split, so no task holds a large group.
    Each pass is checkpointed, as its plan would otherwise repeat all before it.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = saved(links.where("a <> b").select(high, low).distinct())
    while True:
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        above = least.select(F.col("high").alias("low"), F.col("least").alias("lower"))
        joined = stars.join(least, "high").join(above, "low", "left")
        open_ends = F.col("lower").isNotNull() | (F.col("low") != F.col("least"))
        to_least = F.struct("high", F.least("least", F.coalesce("lower", "low")).alias("low"))
        low_to_least = F.struct(F.col("low").alias("high"), F.least("least", F.coalesce("lower", "low")).alias("low"))
        pairs = joined.select(open_ends.alias("open"), F.explode(F.array(to_least, low_to_least)).alias("pair"))
        other = pairs.where("pair.high <> pair.low")
        passed = saved(other.groupBy("pair.high", "pair.low").agg(F.max("open").alias("open")))
        if passed.where("open").isEmpty():
            return passed.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                passed.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        stars = passed.select("high", "low")
