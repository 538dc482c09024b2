"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared at anchor points. The two 32-bit halves of a
fingerprint are points of a space that a perfect Hamming code covers with
radius 1 (one bit is left free, so that 31 are coded). If two fingerprints differ
in at most three bits, then one of their halves differs in at most one. So each
half stays at home at the anchor within distance 1, and is copied to the (at most
17) anchors within distance 2. A copy then meets every home that it may link to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, arrow_schema, ddl, map_columns, saved
from clickscope.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Homes at one anchor that a task compares at once; more are split over tasks.
BLOCK = 4096

HALF_BITS = 32
#: Bits whose position has bit j set: their parity is bit j of a half's syndrome.
CHECKS = [np.uint64(sum(1 << i for i in range(1, HALF_BITS) if i >> j & 1)) for j in range(5)]
#: For each syndrome s, the pairs of positions i, j with i xor j = s.
PAIRS = [[(1 << i) | (1 << (i ^ s)) for i in range(1, HALF_BITS) if i < i ^ s] for s in range(1, HALF_BITS)]
#: For each syndrome, what leads to the anchors within distance 2, the home first.
STEPS = [np.array([0, 1], np.uint64)] + [
    np.array([1 << s, 1 << s | 1, *PAIRS[s - 1]], np.uint64) for s in range(1, HALF_BITS)
]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``bits``, the fingerprint as a signed long."""

    def run(columns: Columns) -> Columns:
        prints = np.array([fingerprint(t, shingle_words) for t in columns["text"]], np.uint64).view(np.int64)
        return {"doc_id": columns["doc_id"], "text_key": columns["text_key"], "bits": prints}

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return map_columns(rows, {"doc_id": "long", "text_key": "long", "bits": "long"}, run)


def at_anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row of ``bits`` and whether it is a copy, for all homes and copies of both halves."""
    anchors, rows, copies = [], [], []
    for half in (0, 1):
        part = bits >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        syndromes = sum((np.bitwise_count(part & check) & 1).astype(np.int64) << j for j, check in enumerate(CHECKS))
        side = np.uint64(half << 32)
        for syndrome in np.unique(syndromes):
            at = np.flatnonzero(syndromes == syndrome)
            steps = STEPS[syndrome]
            anchors += part[at] ^ steps[0] | side, (part[at, None] ^ steps | side).ravel()
            rows += at, np.repeat(at, len(steps))
            copies += np.zeros(len(at), bool), np.ones(len(at) * len(steps), bool)
    return np.concatenate(anchors), np.concatenate(rows), np.concatenate(copies)


def spanning_links(homes: np.ndarray, copies: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is joined by pairs of a home and a copy, fewer than there are points.

    Returns for each home, then for each copy, the first home of its group
    (its own index if a home has no link, -1 if a copy has none).
    """
    near = np.bitwise_count(homes[None, :] ^ copies[:, None]) <= max_bits
    none = len(homes)
    of_home = np.arange(none)
    while True:
        of_copy = np.where(near, of_home[None, :], none).min(axis=1)
        lower = np.minimum(of_home, np.where(near, of_copy[:, None], none).min(axis=0))
        if np.array_equal(lower, of_home):
            return of_home, np.where(of_copy == none, -1, of_copy)
        of_home = lower


def links_at_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the homes and copies of each anchor; rows come by anchor and block, homes first."""
    current, homes, owners = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        anchor, block, copy, bits, owner = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        bits = bits.view(np.uint64)
        if not len(anchor):
            continue
        starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])])
        stops = np.r_[starts[1:], len(anchor)]
        kept = (stops - starts > 1) & ~copy[starts]
        kept[0] = kept[-1] = True  # these may go on from or into another batch
        for start, stop in zip(starts[kept], stops[kept], strict=True):
            at = start + int(np.count_nonzero(~copy[start:stop]))
            if (key := (anchor[start], block[start])) == current:
                homes, owners = np.r_[homes, bits[start:at]], np.r_[owners, owner[start:at]]
            else:
                current, homes, owners = key, bits[start:at], owner[start:at]
            for first in range(at, stop, BLOCK) if len(homes) else ():
                last = min(stop, first + BLOCK)
                of_home, of_copy = spanning_links(homes, bits[first:last], max_bits)
                linked = of_copy >= 0
                yield (
                    np.r_[owners, owner[first:last][linked]],
                    np.r_[owners[of_home], owners[of_copy[linked]]],
                )


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of ``points`` within ``max_bits``.

    ``points`` has distinct ``bits`` with a long ``owner`` each. At most three
    bits may differ, as the anchors cover no more.
    """
    if max_bits > 3:
        raise ValueError("the anchors find fingerprints that differ in at most 3 bits")

    def place(columns: Columns) -> Columns:
        bits = np.array(columns["bits"], np.int64)
        anchors, rows, copies = at_anchors(bits.view(np.uint64))
        owners = np.array(columns["owner"], np.int64)
        return {"anchor": anchors.view(np.int64), "copy": copies, "bits": bits[rows], "owner": owners[rows]}

    fields = {"anchor": "long", "copy": "boolean", "bits": "long", "owner": "long"}
    placed = map_columns(points.select("bits", "owner"), fields, place)
    crowded = placed.where("not copy").groupBy("anchor").count().where(F.col("count") > BLOCK)
    blocks = crowded.select("anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own_block = F.array(F.expr("cast(pmod(xxhash64(bits), blocks) as int)"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(F.col("copy"), all_blocks).otherwise(own_block)
    dealt = placed.join(blocks, "anchor", "left").select("anchor", F.explode(block).alias("block"), "copy", "bits", "owner")
    sorted_rows = dealt.repartition("anchor", "block").sortWithinPartitions("anchor", "block", "copy")
    schema = arrow_schema({"a": "long", "b": "long"})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in links_at_anchors(batches, max_bits):
            if (other := a != b).any():
                yield pa.RecordBatch.from_arrays([pa.array(a[other]), pa.array(b[other])], schema=schema)

    return sorted_rows.mapInArrow(link, ddl({"a": "long", "b": "long"}))


def grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprints, each with the ``component_id`` of its document."""
    prints = saved(fingerprints(documents, shingle_words))
    points = prints.groupBy("bits").agg(F.min("doc_id").alias("owner"))
    groups = components(near_links(points.where("owner is not null"), max_bits))
    classes = points.join(groups, points["owner"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "owner").alias("component_id")
    )
    return prints.join(classes, "bits")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``max_bits``; a
    component's id is the smallest ``doc_id`` that links reach. Equal fingerprints
    are one point, so copies never make pairs. Texts without a word (NULL, empty or
    blank) have fingerprint 0 and link like any others. Rows with a NULL ``doc_id``
    keep their fingerprint and have a NULL component unless others share it.
    """
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return grouped(documents, shingle_words, max_bits).select("doc_id", digits, "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group; rows with a NULL ``doc_id`` stay.

    Groups are of texts, not of ids: an id that comes with several unrelated texts
    may keep each of them. Of equal rows of id and text, one is kept.
    """
    prints = saved(fingerprints(documents, shingle_words))
    row = F.struct("doc_id", "text_key")
    points = prints.where("doc_id is not null").groupBy("bits").agg(F.min(row).alias("first"))
    groups = components(near_links(points.select("bits", F.col("bits").alias("owner")), max_bits))
    named = points.join(groups, points["bits"] == groups["node"], "left").select("first", F.coalesce("component", "bits").alias("group"))
    first = saved(named.groupBy("group").agg(F.min("first").alias("first")).select("first.*"))
    same_row = (documents["doc_id"] == first["doc_id"]) & (F.xxhash64(documents["text"]) == first["text_key"])
    kept = documents.join(first, same_row, "left_semi")
    if not prints.join(first, ["doc_id", "text_key"]).groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.union(documents.where("doc_id is null"))
