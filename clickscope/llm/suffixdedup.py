"""Removal of byte strings that earlier documents already hold, by suffix arrays.

Every string of 50 bytes has an anchor: the 16 bytes in it with the least hash. Equal
strings have equal anchors, so strings can be compared anchor by anchor, in parallel.
Neighbouring strings mostly share their anchor, and travel as one segment.

1. Anchors are counted over all documents; most occur once and need no more work.
2. Segments with repeated anchors are dealt by anchor. Each task sorts the suffixes of its
   segments in two stages: it sorts only those smaller than their successors, and induces
   the others by scanning buckets. Neighbours with 50 common bytes are equal strings.
3. Each document drops what a smaller ``doc_id`` holds.

Documents are handled in groups of some megabytes. A group sends each different segment
once, however many of its documents hold it, so passages that very many documents
share stay small everywhere.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import arrow_schema, ddl

LENGTH = 50
ANCHOR = 16
#: Text that a task handles at once, and text whose segments meet in one task.
GROUP_BYTES = 4_000_000
BUCKET_BYTES = 4_000_000
PLACE_BITS = 26
#: Places whose anchors are found at once: few enough for a processor's cache.
CHUNK = 1 << 16
#: Bytes of a suffix that are compared: whole words, at least one byte more than LENGTH.
KEY = 56
LAST_ID = np.iinfo(np.int64).max

MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number; zero bytes follow the end."""
    return windows(np.r_[text, np.zeros(16 + 7, np.uint8)], "<u8").copy()


def windows(text: np.ndarray, kind: str) -> np.ndarray:
    """The bytes from each place on as a value of type ``kind``, without a copy."""
    kind, text = np.dtype(kind), np.ascontiguousarray(text)
    return np.ndarray(max(0, len(text) - kind.itemsize + 1), kind, text, strides=(1,))


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = numbers * MIX
    numbers ^= numbers >> np.uint64(32)
    numbers *= MIX2
    return numbers


class Segments(NamedTuple):
    """Runs of strings with one anchor: where the first starts, how many there are, and hashes."""

    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments(text: np.ndarray, ends: np.ndarray) -> Segments:
    """The segments of documents that lie side by side in ``text``; strings cross no end."""
    codes = words(text)
    inside = np.ones(len(text), bool)
    for back in range(1, LENGTH):
        places = ends - back
        inside[places[places >= 0]] = False
    starts, counts, anchors = [], [], []
    reach = LENGTH - ANCHOR + 1
    for begin in range(0, len(text), CHUNK):
        part = codes[begin : begin + CHUNK + LENGTH + 8]
        part = mixed(part[:-8] ^ mixed(part[8:]))
        least = part >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        rest = reach - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
        places = np.flatnonzero(inside[begin : begin + min(CHUNK, len(least))])
        if not len(places):
            continue
        place = (least[places] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (places[1:] != places[:-1] + 1)])
        starts.append(places[first] + begin)
        counts.append(np.diff(np.r_[first, len(places)]))
        anchors.append(part[place[first]])
    if not starts:
        nothing = np.zeros(0, np.int64)
        return Segments(nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64))
    start, strings, anchor = np.concatenate(starts), np.concatenate(counts), np.concatenate(anchors)
    return Segments(start, strings, anchor, contents(codes, start, strings))


def contents(codes: np.ndarray, start: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """A hash of each segment's bytes."""
    last = strings + LENGTH - 1 - 8
    found = strings.astype(np.uint64)
    for offset in range(0, 2 * LENGTH - ANCHOR, 8):
        found = mixed(found ^ codes[start + np.minimum(offset, last)])
    return found


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places in ``wanted`` in the order of their suffixes (by ``KEY`` bytes or more)."""
    size = len(text)
    text = np.r_[text, np.array([0, 255], np.uint8), np.zeros(KEY, np.uint8)]
    step = np.sign(np.diff(text[: size + 2].astype(np.int16)))
    # Equal bytes go by the next different ones; the two bytes behind the end are the last.
    different = np.flatnonzero(step)
    smaller = np.repeat(step[different] > 0, np.diff(different, prepend=-1))[: size + 1]
    # A suffix that is greater than its successor needs it, up to one that is smaller.
    direct = np.flatnonzero(smaller)
    after = np.repeat(direct + 1, np.diff(direct, prepend=-1))
    change = np.bincount(wanted, minlength=size + 2) - np.bincount(after[wanted], minlength=size + 2)
    needed = np.cumsum(change)[: size + 1] > 0
    places = np.flatnonzero(needed & smaller)
    places = places[np.argsort(windows(text, f"S{KEY}")[places], kind="stable")]
    induced = needed & ~smaller
    edges = np.searchsorted(text[places], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[induced[before]]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            limits = np.cumsum(np.bincount(first, minlength=256))
            for byte in np.unique(first):
                buckets[byte].append(before[limits[byte - 1] if byte else 0 : limits[byte]])

    for byte in range(256):
        while buckets[byte]:
            greater = np.concatenate(buckets[byte])
            buckets[byte] = []
            order.append(greater)
            induce(greater)
        order.append(places[edges[byte] : edges[byte + 1]])
        induce(order[-1])
    every = np.concatenate(order)
    asked = np.zeros(size + 1, bool)
    asked[wanted] = True
    return every[asked[every]]


def least_holders(text: np.ndarray, wanted: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For the string at each place of ``wanted``, the least of the ``holders`` of equal strings."""
    by_place = np.zeros(len(text), np.int64)
    by_place[wanted] = np.arange(len(wanted))
    order = sorted_suffixes(text, wanted)
    keys = windows(np.r_[text, np.zeros(KEY - LENGTH, np.uint8)], f"V{KEY}")
    new = np.ones(len(order), bool)
    for begin in range(1, len(order), 1 << 14):
        strings = keys[order[begin - 1 : begin + (1 << 14)]].view("<u8").reshape(-1, KEY // 8)
        strings[:, -1] &= np.uint64((1 << 8 * (LENGTH + 8 - KEY)) - 1)
        new[begin : begin + len(strings) - 1] = reduce(np.logical_or, (column[1:] != column[:-1] for column in strings.T))
    rows, first = by_place[order], np.flatnonzero(new)
    found = np.empty(len(wanted), np.int64)
    found[rows] = np.repeat(np.minimum.reduceat(holders[rows], first), np.diff(np.r_[first, len(order)]))
    return found


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each start, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Group(NamedTuple):
    """Some documents side by side, their segments, and each different segment once."""

    ids: np.ndarray
    joined: bytes
    ends: np.ndarray
    segments: Segments
    holder: np.ndarray  # the id of each segment's document
    first: np.ndarray  # a segment for each different content, sorted by content
    least: np.ndarray  # the least id that holds it
    which: np.ndarray  # for each segment, its row in ``first``


def read_group(table: pa.Table) -> Group:
    texts = [(t or "").encode() for t in table["text"].to_pylist()]
    ids = np.array([LAST_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    joined = b"".join(texts)
    found = segments(np.frombuffer(joined, np.uint8), ends)
    holder = ids[np.searchsorted(ends, found.start, "right")]
    _, first, which = np.unique(found.content, return_index=True, return_inverse=True)
    least = np.full(len(first), LAST_ID)
    np.minimum.at(least, which, holder)
    return Group(ids, joined, ends, found, holder, first, least, which)


def by_bucket(anchor: np.ndarray, buckets: int):
    """(bucket, rows) for the anchors' buckets; within one, 32 other bits tell anchors apart."""
    bucket = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    limits = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0]) if len(order) else []
    for rows in np.split(order, limits[1:]) if len(order) else ():
        yield int(bucket[rows[0]]), rows


def short(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.uint32)


def numbers(values: list[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(column: pa.ChunkedArray) -> list[bytes]:
    return [zstandard.decompress(v) for v in column.to_pylist()]


ANCHORS = {"bucket": "int", "part": "int", "anchors": "binary"}
REPEATED = {"part": "int", "bucket": "int", "anchors": "binary"}
SEGMENTS = {"bucket": "int", "part": "int", "anchors": "binary", "strings": "binary", "least": "binary", "bytes": "binary"}
ANSWERS = {"part": "int", "content": "binary", "start": "binary", "stop": "binary", "least": "binary"}
RESULT = {"doc_id": "long", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}


def table(rows: list[tuple], fields: dict[str, str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(fields)
    return pa.Table.from_pydict(dict(zip(fields, columns, strict=True)), schema=arrow_schema(fields))


def repeated_anchors(rows: pa.Table) -> pa.Table:
    """For each group of documents, which of its anchors in this bucket occur more than once."""
    lists = [np.frombuffer(a, np.uint32) for a in rows["anchors"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    bucket = rows["bucket"][0].as_py()
    again = np.split((counts > 1)[which], np.cumsum([len(a) for a in lists])[:-1])
    found = ((part, np.unique(a[kept])) for part, a, kept in zip(rows["part"].to_pylist(), lists, again, strict=True))
    return table([(part, bucket, a.tobytes()) for part, a in found if len(a)], REPEATED)


def compare(rows: pa.Table) -> pa.Table:
    """Where a bucket's segments hold strings that a smaller id of another segment holds."""
    strings, anchors = numbers(unpack(rows["strings"]), np.uint8).astype(np.int64), numbers(unpack(rows["anchors"]), np.uint32)
    least = numbers(unpack(rows["least"]), np.int64)
    text = numbers(unpack(rows["bytes"]), np.uint8)
    sizes = [len(zstandard.decompress(s)) for s in rows["strings"].to_pylist()]
    part = np.repeat(rows["part"].to_numpy(), sizes)
    lengths = strings + LENGTH - 1
    starts = np.cumsum(lengths) - lengths
    content = contents(words(text), starts, strings)
    # Segments of one anchor lie side by side, so that each slice of the bucket holds all equal strings.
    order = np.argsort(anchors, kind="stable")
    same = np.flatnonzero(np.r_[True, np.diff(anchors[order].astype(np.int64)) > 0, True])
    slices, begin = [], 0
    bytes_before = np.r_[0, np.cumsum(lengths[order])]
    while begin < len(same) - 1:
        stop = max(begin + 1, int(np.searchsorted(bytes_before[same], bytes_before[same[begin]] + GROUP_BYTES, "right")) - 1)
        slices.append(order[same[begin] : same[stop]])
        begin = stop
    out = []
    for some in slices:
        piece = text[ranges(starts[some], lengths[some])]
        at = np.cumsum(lengths[some]) - lengths[some]
        segment = np.repeat(np.arange(len(some)), strings[some])
        wanted = ranges(at, strings[some])
        found = least_holders(piece, wanted, least[some][segment])
        earlier = np.flatnonzero(found < least[some][segment])
        if not len(earlier):
            continue
        owner, offset, holder = segment[earlier], (wanted - at[segment])[earlier], found[earlier]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1) | (holder[1:] != holder[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(owner)] - 1
        rows_of = some[owner[first]]
        out.append((part[rows_of], content[rows_of], offset[first].astype(np.uint8), offset[last].astype(np.uint8), holder[first]))
    if not out:
        return table([], ANSWERS)
    parts, *columns = (np.concatenate(c) for c in zip(*out, strict=True))
    return table([(int(p), *(pack(c[parts == p]) for c in columns)) for p in np.unique(parts)], ANSWERS)


def finish(group: Group, answers: pa.Table) -> pa.Table:
    """What is left of each document of a group."""
    found, size = group.segments, len(group.joined)
    later = group.holder > group.least[group.which]
    starts, stops = [found.start[later]], [(found.start + found.strings + LENGTH - 1)[later]]
    if len(answers):
        content, holder = numbers(unpack(answers["content"]), np.uint64), numbers(unpack(answers["least"]), np.int64)
        start, stop = (numbers(unpack(answers[c]), np.uint8).astype(np.int64) for c in ("start", "stop"))
        # Every document of the group that holds the segment gets its answers.
        held = np.argsort(group.which, kind="stable")
        limits = np.searchsorted(group.which[held], np.arange(len(group.first) + 1))
        row = np.searchsorted(found.content[group.first], content)
        counts = limits[row + 1] - limits[row]
        segment, answer = held[ranges(limits[row], counts)], np.repeat(np.arange(len(row)), counts)
        segment, answer = (x[group.holder[segment] > holder[answer]] for x in (segment, answer))
        starts.append(found.start[segment] + start[answer])
        stops.append(found.start[segment] + stop[answer] + LENGTH)
    change = np.bincount(np.concatenate(starts), minlength=size + 1) - np.bincount(np.concatenate(stops), minlength=size + 1)
    removed = np.cumsum(change)[:size] > 0
    text, begin, out = np.frombuffer(group.joined, np.uint8), 0, []
    for doc_id, end in zip(group.ids.tolist(), group.ends.tolist(), strict=True):
        gone = removed[begin:end]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
        kept = hashlib.sha256(text[begin:end][~gone].tobytes()).hexdigest()
        out.append((None if doc_id == LAST_ID else doc_id, end - begin, int(np.count_nonzero(gone)), spans, kept))
        begin = end
    return table(out, RESULT)


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    Removed is each byte (of UTF-8) that lies in a string of 50 bytes which also starts
    in a document with a smaller id, as the documents were given. A NULL text is
    empty; a NULL ``doc_id`` counts as larger than all others. Documents with equal ids
    remove nothing from each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = (1 + size // most for most in (GROUP_BYTES, BUCKET_BYTES))
    part = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(parts)).cast("int").alias("part")
    texts = documents.select(part, F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchors(rows: pa.Table) -> pa.Table:
        group, number = read_group(rows), rows["part"][0].as_py()
        anchor = group.segments.anchor[group.first]
        return table([(b, number, short(anchor[r]).tobytes()) for b, r in by_bucket(anchor, buckets)], ANCHORS)

    def repeated_segments(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(rows) or not len(repeated):
            return table([], SEGMENTS)
        group, number = read_group(rows), rows["part"][0].as_py()
        shared = dict(zip(repeated["bucket"].to_pylist(), repeated["anchors"].to_pylist(), strict=True))
        found, out = group.segments, []
        anchor = found.anchor[group.first]
        for bucket, some in by_bucket(anchor, buckets):
            if bucket in shared:
                some = some[np.isin(short(anchor[some]), np.frombuffer(shared[bucket], np.uint32))]
                chosen = group.first[some]
                start, strings = found.start[chosen], found.strings[chosen]
                text = b"".join(map(group.joined.__getitem__, map(slice, start.tolist(), (start + strings + LENGTH - 1).tolist())))
                packed = short(anchor[some]), strings.astype(np.uint8), group.least[some]
                out.append((bucket, number, *map(pack, packed), zstandard.compress(text, 1)))
        return table(out, SEGMENTS)

    def left(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return finish(read_group(rows), answers) if len(rows) else table([], RESULT)

    grouped = texts.groupBy("part")
    repeated = grouped.applyInArrow(anchors, ddl(ANCHORS)).groupBy("bucket").applyInArrow(repeated_anchors, ddl(REPEATED))
    sent = grouped.cogroup(repeated.groupBy("part")).applyInArrow(repeated_segments, ddl(SEGMENTS))
    answers = sent.groupBy("bucket").applyInArrow(compare, ddl(ANSWERS))
    return grouped.cogroup(answers.groupBy("part")).applyInArrow(left, ddl(RESULT))
