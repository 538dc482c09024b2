"""Aligns the tokens of two tokenizers over the same texts.

A byte-level tokenizer (A) and a sentence-piece tokenizer (B) read a space and
the text. Where tokens of both end at the same byte, the text is cut; what lies
between two cuts is a group, and its last A token and last B token are linked.

Finding common ends is merging two sorted lists of ends. A diagonal of the merge
grid holds all ways to have merged the same number of ends, and a binary search
finds the one that the merge passes. Diagonals at equal distances cut the merge into
pieces of equal work that need nothing from each other. A piece emits the ends that
both its lists hold. An end whose two copies fell into neighbouring pieces
is added when the pieces are stitched together.

How often a pair of ids is linked is counted over all texts. The tokens of a link
end together, so one is the end of the other: there are at most as many pairs as
the tokens of both vocabularies have characters. This bound, a few hundred thousand,
lets the counts be sent to every executor.

NULL and empty texts have no tokens, nor have those whose tokens don't spell them
exactly (such as texts with the character that B writes for a space).
Repeated rows are aligned one by one. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm.batches import Columns, map_columns
from clickscope.llm.bpe import byte_alphabet
from clickscope.sparkenv import scratch_path

#: Ends that a piece of a merge holds, groups written out at once, characters aligned at once.
PIECE, WRITTEN, TOGETHER = 1 << 16, 1 << 14, 1 << 20
#: Words kept in a worker's memory with their tokens; beyond it, only those used since then stay.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 200_000, 64
#: Documents whose tokens, and documents whose links, are held in memory at once.
ALIGNED_ROWS, COUNTED_ROWS = 500, 2_000
#: The mark of B's ids among those of both, and what stands for a word that B doesn't spell.
FROM_B, UNKNOWN = np.uint32(1 << 31), np.uint32((1 << 32) - 1)
UNSPELLED = UNKNOWN.tobytes()
#: New words encoded as one text.
ENCODED = 1_000
PIECE_SPACE = "▁"
#: Neither tokenizer has a token that goes on over a space after a visible character.
CUT, UNCLEAR = re.compile(r"(?<=\S) "), re.compile(r"\s ")
#: How byte-level tokenizers split a text, and characters whose classes no library's Unicode version changes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PLAIN = re.compile(r"[\x00-\u024f]*")
PIECE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` a merge of both lists has taken where it crosses each diagonal (``a`` first among equals)."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        at = np.where(open_, middle, 0)
        before = open_ & (a[np.minimum(at, len(a) - 1)] <= b[np.clip(diagonals - at - 1, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b``, two strictly rising lists, of the values that both hold."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = merge_path(a, b, diagonals)
    in_b = diagonals - in_a
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:], strict=True):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:
            found_a.append([a0 - 1])
            found_b.append([b0])
        if a0 < a1 and b0 < b1:
            at = np.searchsorted(b[b0:b1], a[a0:a1])
            here = np.flatnonzero(b[b0 + np.minimum(at, b1 - b0 - 1)] == a[a0:a1])
            found_a.append(a0 + here)
            found_b.append(b0 + at[here])
    return np.concatenate(found_a).astype(np.int64), np.concatenate(found_b).astype(np.int64)


def decimal_digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of the numbers below ``size``, aligned to the right, and how many each has."""
    width = len(str(size))
    powers = 10 ** np.arange(width - 1, -1, -1)
    numbers = np.arange(size)[:, None]
    return (numbers // powers % 10 + ord("0")).astype(np.uint8), np.maximum(1, (numbers >= powers).sum(1))


class Aligned(NamedTuple):
    n_a: int
    n_b: int
    links: np.ndarray
    digest: str


class Aligner:
    """Both tokenizers, with what is known of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        value = {character: byte for byte, character in enumerate(byte_alphabet())}
        model = json.loads(byte_tokenizer)["model"]
        vocabulary = model["vocab"]
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(value.__getitem__, token))
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        merged = set(made)
        #: The same tokenizer in a faster library, which needs ids in the order of the merges.
        self.fast_a = None
        if all(i < j for i, j in pairwise(made)):
            ranks = {self.a_bytes[i]: i for i in vocabulary.values() if len(self.a_bytes[i]) == 1 or i in merged}
            self.fast_a = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = [
            bytes([int(found[1], 16)]) if (found := PIECE_BYTE.fullmatch(piece)) else piece.replace(PIECE_SPACE, " ").encode()
            for piece in map(self.b.id_to_piece, range(self.b.get_piece_size()))
        ]
        self.a_length, self.b_length = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        self.digits, self.width = decimal_digits(max(len(self.a_bytes), len(self.b_bytes)))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def tokens(self, words: list[str]) -> list[bytes]:
        """The ids of both tokenizers for a space and each word, as unsigned 32-bit integers, those of B marked.

        The words are encoded as one text, whose tokens are then dealt to them by length.
        """
        text = " ".join(words)
        spelled = (" " + text).encode()
        if self.fast_a and PLAIN.fullmatch(text):
            of_a = self.fast_a.encode_ordinary(" " + text)
        else:
            of_a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        # B adds the space itself, except before nothing.
        ids = self.b.encode(text, num_threads=1) if text else [self.b.piece_to_id(PIECE_SPACE)]
        if b"".join(map(self.b_bytes.__getitem__, ids)) != spelled:
            half = len(words) // 2
            return self.tokens(words[:half]) + self.tokens(words[half:]) if half else [UNSPELLED]
        a, b = np.array(of_a, np.uint32), np.array(ids, np.uint32)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        # A stable sort by word puts each word's A tokens before its B tokens.
        word = np.concatenate([np.searchsorted(ends, np.cumsum(n[x])) for x, n in ((a, self.a_length), (b, self.b_length))])
        packed = np.concatenate([a, b | FROM_B])[np.argsort(word, kind="stable")].tobytes()
        stops = (4 * np.cumsum(np.bincount(word))).tolist()
        return [packed[i:j] for i, j in zip([0, *stops], stops, strict=False)]

    def learn(self, words: set[str]) -> None:
        """Adds the tokens of new words to those in memory."""
        again = words & self.older.keys()
        self.words.update((w, self.older[w]) for w in again)
        # White space at a word's end would join the next word's space.
        alone = [w for w in words - again if not w or w[-1].isspace()]
        others = sorted((words - again).difference(alone), key=str.isascii)
        for run in [[w] for w in alone] + [others[i : i + ENCODED] for i in range(0, len(others), ENCODED)]:
            self.words.update(zip(run, self.tokens(run), strict=True))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers for a space and each text, word by word; none for empty texts and those not spelled exactly."""
        split = [CUT.split(t) if t[:1] == " " or UNCLEAR.search(t) else t.split(" ") for t in texts]
        new = set().union(*split).difference(self.words)
        self.learn(new)
        found = []
        for text, words in zip(texts, split, strict=True):
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)) if text else b"", np.uint32)
            of_b = ids >= FROM_B
            if of_b.any() and ids.max() == UNKNOWN:
                ids, of_b = ids[:0], of_b[:0]
            found.append((ids[~of_b], ids[of_b] ^ FROM_B))
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]
        if len(self.words) > REMEMBERED_WORDS:
            self.older, self.words = self.words, {}
        return found

    def align(self, texts: list[str]) -> list[Aligned]:
        """Every text's tokens, links (as ``a * size of B + b``) and the digest of its groups."""
        encoded = self.encode(texts)
        a, b = (np.concatenate([x[side] for x in encoded]).astype(np.int64) for side in (0, 1))
        cut_a, cut_b = common_ends(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        links = a[cut_a] * len(self.b_bytes) + b[cut_b]
        # Texts end where both have a token that ends, so no group lies in two texts.
        until = np.searchsorted(cut_a, np.cumsum([len(x) for x, _ in encoded]))
        digests = self.group_digests(a, b, cut_a, cut_b, until)
        starts = np.concatenate([[0], until[:-1]])
        return [
            Aligned(len(x), len(y), links[start:stop], digest)
            for (x, y), start, stop, digest in zip(encoded, starts, until, digests, strict=True)
        ]

    def group_digests(self, a, b, cut_a, cut_b, until) -> list[str]:
        """Each text's SHA-256 digest of its groups, written as ``a1,a2|b1;a3|b2,b3``, or '' without groups."""
        hashes = [hashlib.sha256() for _ in until]
        text = 0
        for first in range(0, len(cut_a), WRITTEN):
            last = min(first + WRITTEN, len(cut_a))
            written, ends = self.write_groups(a, b, cut_a, cut_b, first, last)
            at = 0
            while first < last:
                while until[text] <= first:
                    text += 1
                stop = min(last, until[text])
                end = ends[stop - 1 - (last - len(ends))]
                # A text's last group has no mark behind it.
                hashes[text].update(written[at : end - (stop == until[text])])
                first, at = stop, end
        counts = np.diff(until, prepend=0)
        return [h.hexdigest() if n else "" for h, n in zip(hashes, counts, strict=True)]

    def write_groups(self, a, b, cut_a, cut_b, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The groups from ``first`` to before ``last`` as text, each closed by a semicolon, and where each ends."""
        a0, b0 = (cut_a[first - 1] + 1, cut_b[first - 1] + 1) if first else (0, 0)
        stop_a, stop_b = cut_a[first:last] + 1 - a0, cut_b[first:last] + 1 - b0
        size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        # A group's A tokens come before its B tokens.
        place_a = np.arange(stop_a[-1]) + np.repeat(stop_b - size_b, size_a)
        place_b = np.arange(stop_b[-1]) + np.repeat(stop_a, size_b)
        ids = np.empty(len(place_a) + len(place_b), np.int64)
        marks = np.full(len(ids), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a[a0 : a0 + len(place_a)], b[b0 : b0 + len(place_b)]
        marks[place_a[stop_a - 1]], marks[place_b[stop_b - 1]] = ord("|"), ord(";")
        wide = self.digits.shape[1]
        letters = np.column_stack([self.digits[ids], marks])
        used = np.arange(wide + 1) >= wide - self.width[ids][:, None]
        return letters[used], np.cumsum(self.width[ids] + 1)[place_b[stop_b - 1]]


@cache
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(byte_tokenizer, piece_model)


def runs(texts: list[str], size: int = TOGETHER) -> Iterator[list[str]]:
    """``texts`` in runs of about ``size`` characters, so that memory follows the longest text, not a batch of them."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= size:
            yield run
            run, held = [], 0
    if run:
        yield run


ALIGNED = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "links": "binary", "groups_sha256": "string"}


def align(documents: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Per document its numbers of tokens and groups, the links as packed 64-bit integers, and a digest of the groups."""
    files = documents.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))

    def run(columns: Columns) -> Columns:
        both = aligner(*files.value)
        found = [x for texts in runs([t or "" for t in columns["text"]]) for x in both.align(texts)]
        return {
            "doc_id": columns["doc_id"],
            "n_a": [x.n_a for x in found],
            "n_b": [x.n_b for x in found],
            "n_groups": [len(x.links) for x in found],
            "links": [x.links.tobytes() for x in found],
            "groups_sha256": [x.digest for x in found],
        }

    return map_columns(documents.select("doc_id", "text"), ALIGNED, run, ALIGNED_ROWS)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair: ``pair`` and ``n``. Batches are counted before the shuffle."""

    def run(columns: Columns) -> Columns:
        pairs, n = np.unique(np.frombuffer(b"".join(columns["links"]), np.int64), return_counts=True)
        return {"pair": pairs, "n": n}

    counted = map_columns(aligned.select("links"), {"pair": "long", "n": "long"}, run, COUNTED_ROWS)
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def link_support(documents: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Per document its tokens, groups and links, and how well all documents support the links.

    ``count_sum`` adds up the counts of the links' pairs. ``n_best`` counts the links
    whose pair is the most frequent one of its B token, ties included.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "alignment")
    align(documents, byte_tokenizer, piece_model).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counted = link_counts(aligned).toPandas().sort_values("pair")
    pairs, n = counted["pair"].to_numpy(), counted["n"].to_numpy()
    of_b = pairs % aligner(byte_tokenizer, piece_model).b.get_piece_size()
    highest = np.zeros(of_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, of_b, n)
    counts = spark.sparkContext.broadcast((pairs, n, n == highest[of_b]))

    def run(columns: Columns) -> Columns:
        pairs, n, best = counts.value
        places = [np.searchsorted(pairs, np.frombuffer(x, np.int64)) for x in columns["links"]]
        return {name: columns[name] for name in ALIGNED if name != "links"} | {
            "n_links": columns["n_groups"],
            "n_best": [int(best[x].sum()) for x in places],
            "count_sum": [int(n[x].sum()) for x in places],
        }

    fields = {name: kind for name, kind in ALIGNED.items() if name != "links"}
    return map_columns(aligned, fields | {"n_links": "long", "n_best": "long", "count_sum": "long"}, run, COUNTED_ROWS)
