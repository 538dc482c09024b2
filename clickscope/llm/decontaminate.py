"""Benchmark passages in documents, also edited ones, by q-gram counts and banded alignment.

An item of m bytes that a text repeats with at most k edits shares at least
m - q + 1 - k q of its q-grams with the text, all near one diagonal. So shared
q-grams are counted in overlapping diagonal bands, and only bands that reach the bound
are aligned. The filter loses nothing; the alignment decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, map_columns

Q = 10
#: Edits allowed for each byte of an item.
MAX_EDITS = 0.08
#: Benchmark text that is searched for at once; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
#: Document text that is read at once.
CHUNK_BYTES = 4_000_000
#: Places that equal q-grams of a text and the items share, counted at once.
PLACES_AT_ONCE = 2_000_000
FILTER_BITS = 20

#: Ids and texts of benchmark items.
Items = tuple[tuple[int, str], ...]


def codes(text: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each byte; zero bytes follow the end."""
    found = np.zeros(len(text) + 16, np.uint64)
    found[: len(text)] = text
    found[:-1] |= found[1:] << np.uint64(8)
    pairs = found[8 : len(text) + 8].copy()
    found[:-2] |= found[2:] << np.uint64(16)
    found[:-4] |= found[4:] << np.uint64(32)
    return found[: len(text)] * np.uint64(0x9E3779B97F4A7C15) + pairs * np.uint64(0xC2B2AE3D27D4EB4F)


def slots(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - FILTER_BITS)


def budget(length: int, max_edits: float) -> int:
    """The edits allowed for an item: its share, but no more than leave a q-gram to count."""
    return min(int(length * max_edits), (length - Q) // Q)


class Match(NamedTuple):
    item: int
    start: int
    end: int
    edits: int


def align(item: bytes, text: bytes, first: int, last: int, most: int) -> tuple[int, int, int] | None:
    """The fewest edits (up to ``most``) that turn ``item`` into a piece of ``text``, with its start and end.

    The piece starts between ``first`` and ``last``. For each number of edits, the
    furthest byte reached is kept on each diagonal of the band.
    """
    size = len(item)
    low, high = first - most, last + most
    reached = {s: (0, s) for s in range(max(0, first), min(last, len(text)) + 1)}
    for edits in range(most + 1):
        if edits:
            before, reached = reached, {}
            for s in range(low, high + 1):
                ways = []
                if s in before:
                    ways.append((before[s][0] + 1, before[s][1]))
                if s - 1 in before:
                    ways.append(before[s - 1])
                if s + 1 in before:
                    ways.append((before[s + 1][0] + 1, before[s + 1][1]))
                ways = [w for w in ways if w[0] <= size and 0 <= w[0] + s <= len(text)]
                if ways:
                    reached[s] = max(ways)
        for s, (at, start) in reached.items():
            while at + 32 <= size and item[at : at + 32] == text[at + s : at + s + 32]:
                at += 32
            while at < size and at + s < len(text) and item[at] == text[at + s]:
                at += 1
            reached[s] = at, start
            if at == size:
                return edits, start, at + s
    return None


def ends(item: bytes, text: bytes, most: int) -> list[int]:
    """Where pieces of ``text`` end that differ from ``item`` by at most ``most`` edits.

    Bits hold how the table of edits changes from one byte of the item to the next (Myers, 1999).
    """
    places: dict[int, int] = {}
    for i, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << i
    every, top = (1 << len(item)) - 1, len(item) - 1
    up, down, edits, found = every, 0, len(item), []
    for at, byte in enumerate(text, 1):
        same = places.get(byte, 0)
        across = (((same & up) + up) ^ up) | same
        more, fewer = down | (every & ~(across | up)), up & across
        edits += (more >> top & 1) - (fewer >> top & 1)
        if edits <= most:
            found.append(at)
        more, same = more << 1 & every, same | down
        up, down = (fewer << 1 & every) | (every & ~(same | more)), more & same
    return found


class Finder:
    """The q-grams of benchmark items, ready to be looked for."""

    def __init__(self, items: Items, max_edits: float):
        self.items = [(i, text.encode().lower()) for i, text in items if len(text.encode()) >= Q]
        self.sizes = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = np.array([budget(n, max_edits) for n in self.sizes], np.int64)
        self.least = self.sizes - Q + 1 - Q * self.edits
        grams = [codes(np.frombuffer(t, np.uint8))[: len(t) - Q + 1] for _, t in self.items]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.grams, self.starts = np.unique(every[order], return_index=True)
        self.counts = np.diff(np.r_[self.starts, len(every)])
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else every.astype(np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[slots(self.grams)] = True
        short: dict[bytes, list[int]] = {}
        for i, text in items:
            if text.strip() and len(content := text.encode().lower()) < Q:
                short.setdefault(content, []).append(i)
        self.short = ahocorasick.Automaton()
        for content, ids in short.items():
            self.short.add_word(content.decode("latin-1"), (len(content), ids))
        if short:
            self.short.make_automaton()

    def bands(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(item, band) where enough q-grams are shared. Band b holds diagonals from b (k + 1), 2 (k + 1) of them."""
        grams = codes(text)
        at = np.flatnonzero(self.filter[slots(grams)])
        rank = np.minimum(np.searchsorted(self.grams, grams[at]), max(0, len(self.grams) - 1))
        same = self.grams[rank] == grams[at] if len(self.grams) else np.zeros(len(at), bool)
        at, rank = at[same], rank[same]
        counts = self.counts[rank]
        # Repetitive texts share very many places with an item, so only some are held at once.
        pieces = np.flatnonzero(np.diff(np.cumsum(counts) // PLACES_AT_ONCE, prepend=-1))
        keys, shared, found = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for first, last in pairwise([*pieces, len(at)]):
            new, more = np.unique(self.banded(at[first:last], rank[first:last]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            shared = np.bincount(place, np.concatenate([shared, more]), len(keys)).astype(np.int64)
            item, band = keys >> 40, (keys & (1 << 40) - 1) - (1 << 38)
            # Text that is still to come adds to a band as long as it is not past the item's end there.
            end = (band + 2) * (self.edits[item] + 1) + self.sizes[item]
            done = end <= at[last] if last < len(at) else np.ones(len(keys), bool)
            enough = done & (shared >= self.least[item])
            found += zip(item[enough].tolist(), band[enough].tolist(), strict=True)
            keys, shared = keys[~done], shared[~done]
        return found

    def banded(self, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Item and band, as one number, of each place of the q-grams ``rank`` that stand ``at`` places of a text."""
        counts = self.counts[rank]
        entries = np.repeat(self.starts[rank] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = self.item[entries]
        # Diagonals start below zero where a text lacks an item's begin.
        band = (np.repeat(at, counts) - self.place[entries]) // (self.edits[item] + 1) + (1 << 38)
        return np.concatenate([item << 40 | band, item << 40 | band - 1])

    def possible(self, bands: list[tuple[int, int]], text: bytes) -> Iterator[tuple[int, int]]:
        """The bands in which a piece close enough to the item ends.

        In repetitive texts nearly every band shares enough q-grams. Neighbouring bands
        are therefore read together, once, before any of them is aligned.
        """
        bands = sorted(bands)
        breaks = [i for i in range(1, len(bands)) if bands[i][0] != bands[i - 1][0] or bands[i][1] > bands[i - 1][1] + 1]
        for a, b in pairwise([0, *breaks, len(bands)] if bands else []):
            number = bands[a][0]
            edits, size = int(self.edits[number]), int(self.sizes[number])
            width = edits + 1
            first = max(0, bands[a][1] * width - edits)
            last = (bands[b - 1][1] + 2) * width + size + edits
            near = np.array(ends(self.items[number][1], text[first:last], edits), np.int64) + first
            for _, band in bands[a:b]:
                low, high = band * width + size - edits, (band + 2) * width - 1 + size + edits
                if np.searchsorted(near, low) < np.searchsorted(near, high, "right"):
                    yield number, band

    def find_short(self, text: bytes) -> Iterator[Match]:
        """Exact repeats of items too short for a q-gram. Letters and digits at their ends must end a word."""
        if not len(self.short):
            return
        for last, (size, items) in self.short.iter(text.decode("latin-1")):
            start, end = last + 1 - size, last + 1
            if not any(0 < p < len(text) and text[p - 1 : p + 1].isalnum() for p in (start, end)):
                yield from (Match(item, start, end, 0) for item in items)

    def find(self, texts: list[bytes]) -> list[set[Match]]:
        """The matches in each text. Texts are read side by side, with zero bytes between."""
        gap = bytes(Q)
        begins = np.cumsum([0, *(len(t) + Q for t in texts)])
        found: list[set[Match]] = [set() for _ in texts]
        joined = gap.join([*texts, b""])
        for item, band in self.possible(self.bands(np.frombuffer(joined, np.uint8)), joined):
            number, content = self.items[item]
            edits = int(self.edits[item])
            first, last = band * (edits + 1), (band + 2) * (edits + 1) - 1
            # A piece can start in one text only; a band may lie across two.
            for at in range(max(0, np.searchsorted(begins, first - edits, "right") - 1), len(texts)):
                start = int(begins[at])
                if start > last + edits:
                    break
                if best := align(content, texts[at], first - start, last - start, edits):
                    found[at].add(Match(number, best[1], best[2], best[0]))
        for at, text in enumerate(texts):
            found[at].update(self.find_short(text))
        return found


@cache
def finder(items: Items, max_edits: float) -> Finder:
    """One table of q-grams per worker process."""
    return Finder(items, max_edits)


def find_passages(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of each benchmark item that a document repeats.

    Offsets are code points of the text, the end exclusive; ASCII case is ignored.
    Overlapping finds of one item count once, the one with the fewest edits. NULL and
    empty texts and blank items match nothing. Items under 10 bytes are found where a text repeats
    them exactly, as whole words. A clean document has no row.
    """
    passages = [find_block(documents, items, max_edits) for items in item_blocks(benchmark)]
    return reduce(DataFrame.union, passages)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``; an empty benchmark is one empty block."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield tuple(sorted((r["item_id"], r["text"]) for r in rows))


def find_block(documents: DataFrame, items: Items, max_edits: float) -> DataFrame:
    known = documents.sparkSession.sparkContext.broadcast(items)

    def run(columns: Columns) -> Columns:
        out: Columns = {name: [] for name in fields}
        search = finder(known.value, max_edits)
        for ids, texts in chunks(columns["doc_id"], columns["text"]):
            for doc_id, text, matches in zip(ids, texts, search.find(texts), strict=True):
                kept: list[Match] = []
                for match in sorted(matches, key=lambda m: (m.edits, m.start, m.item)):
                    if all(match.item != m.item or match.start >= m.end or match.end <= m.start for m in kept):
                        kept.append(match)
                for match in sorted(kept, key=lambda m: (m.start, m.item)):
                    start = len(text[: match.start].decode(errors="ignore"))
                    length = len(text[match.start : match.end].decode(errors="ignore"))
                    for name, value in zip(fields, (doc_id, match.item, start, start + length, match.edits), strict=True):
                        out[name].append(value)
        return out

    fields = {"doc_id": "long", "item_id": "long", "start": "long", "end": "long", "edits": "int"}
    return map_columns(documents.select("doc_id", "text"), fields, run)


def chunks(ids: list, texts: list):
    """Documents in groups of bounded size, texts as lower-case bytes."""
    group: tuple[list, list] = ([], [])
    size = 0
    for doc_id, text in zip(ids, texts, strict=True):
        content = (text or "").encode().lower()
        group[0].append(doc_id)
        group[1].append(content)
        size += len(content)
        if size >= CHUNK_BYTES:
            yield group
            group, size = ([], []), 0
    if group[0]:
        yield group


def without_benchmark(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``documents`` without those that repeat a benchmark item, judged by their text alone; all columns stay.

    Items under 10 bytes remove nothing: a word or two is no sign that a text was copied.
    """
    for items in item_blocks(benchmark):
        documents = documents.where(holds_none(documents, items, max_edits))
    return documents


def holds_none(documents: DataFrame, items: Items, max_edits: float) -> Column:
    """Whether a document's text repeats none of ``items``."""
    known = documents.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        search = finder(known.value, max_edits)
        found = (matches for _, group in chunks(texts, texts) for matches in search.find(group))
        return pd.Series([all(m.end - m.start < Q for m in matches) for matches in found], dtype=bool)

    return clean("text")
