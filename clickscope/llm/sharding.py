"""Documents dealt to shards by a weighted hash tree of regions, racks and shards.

On each level a document draws a number for every child of its node, from a hash
of its id and the child's name, scaled by the child's weight; the shortest draw
wins. A child's draws do not depend on its siblings. So if a weight changes, documents
move only into or out of the subtrees that hold it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together; a shard has as many such groups as its size asks for.
GROUP_ROWS = 2000


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> list[Shard]:
    """Shards 0, 1, ... of equal weight in a tree of equal branches."""
    places = [(f"region{r}", f"rack{k}") for r in range(regions) for k in range(racks) for _ in range(shards)]
    return [Shard(region, rack, number) for number, (region, rack) in enumerate(places)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard, in a region of its own: documents move only into it."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{number}", "rack0", number, weight)]


def draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw: the least of several is the child's with a chance in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + 1) / float(2**53 + 1)
    return -F.log(uniform) / weight


def descend(key: Column, shards: list[Shard], level: int = 0) -> Column:
    """The number of the shard that ``key`` reaches from the node that holds ``shards``."""
    if level == 3 or len(shards) == 1:
        return F.lit(shards[0].number)
    children: dict[tuple, list[Shard]] = {}
    for shard in shards:
        children.setdefault(shard[: level + 1], []).append(shard)
    if len(children) == 1:
        return descend(key, shards, level + 1)
    draws = [
        F.struct(draw(key, "/".join(map(str, path)), sum(s.weight for s in below)).alias("draw"), F.lit(at).alias("child"))
        for at, (path, below) in enumerate(children.items())
    ]
    if all(len(below) == 1 for below in children.values()):
        numbers = F.array(*(F.lit(below[0].number) for below in children.values()))
        return F.get(numbers, F.least(*draws)["child"])
    nearest = F.least(*draws)["child"]
    below = [F.when(nearest == at, descend(key, b, level + 1)) for at, b in enumerate(children.values())]
    return F.coalesce(*below)


def assign(documents: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` of every document.

    Only ``doc_id`` and the tree decide the shard; ``grown_shard`` is the one in
    ``grown``. ``size`` is the text's bytes in UTF-8 and 8 more; a NULL text has none.
    Slots number a shard's rows from 0 without gaps: rows are numbered in small
    groups, and each group starts where the ones before it end. Rows with a NULL
    ``doc_id`` are placed by their text, so that many of them don't meet.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    key = F.coalesce("doc_id", F.xxhash64(F.lit("text"), "text_crc32"))
    groups = max(1, documents.count() // (GROUP_ROWS * len(tree)))
    placed = rows.select(
        "*", descend(key, tree).alias("shard"), (descend(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("group"), "doc_id", "text_crc32"), F.lit(groups)).alias("group"),
    )
    sizes = placed.groupBy("shard", "group").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("group")) - F.col("rows")
    starts = sizes.select("shard", "group", before.alias("start"))
    order = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("number", F.row_number().over(order) - 1)
    slot = (F.col("start") + F.col("number")).alias("slot")
    return numbered.join(starts, ["shard", "group"]).select("doc_id", "size", "text_crc32", "shard", slot, "grown_shard")
