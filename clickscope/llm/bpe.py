"""Byte-pair encoding and decoding with a merge automaton.

The merges of a tokenizer file are compiled into a deterministic automaton over
tokens. A state stands for the last token read; an arc labelled with a token
leads to the next state. At first every base symbol may follow every other.
Each merge ``x y -> z``, taken in order, adds one gadget: the state after ``x``
loses its ``y`` arc, every state with an ``x`` arc gains a ``z`` arc, and the
state after ``z`` starts as a copy of the state after ``y``. A word's encoding is
then the only path through the automaton that spells the word.

Arcs are never stored one by one. Tokens are numbered so that a removed arc,
together with the longer arcs that would have grown from it, is one interval of
numbers. A state is a sorted list of such intervals, and a transition is one
binary search in it.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from array import array
from bisect import bisect_right
from functools import cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from clickscope.llm.batches import Columns, map_columns

#: Words kept in a worker's memory with their encodings; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
REMEMBERED_ARCS = 1_000_000

#: White space of the tokenizer's normalizer. ``str.split`` also splits at U+001C to U+001F.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
EXTRA_SPLITS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@cache
def character_class(major: str) -> str:
    """The characters of a major Unicode category ("L", "N") as ranges for a regular expression."""
    matches = regex.compile(rf"\p{{{major}}}").match
    inside = [matches(chr(c)) is not None for c in range(sys.maxunicode + 1)]
    edges = [c for c in range(len(inside) + 1) if (c < len(inside) and inside[c]) != (c > 0 and inside[c - 1])]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2], strict=True))


@cache
def word_pattern() -> re.Pattern:
    letters, numbers = character_class("L"), character_class("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{SPACE}{letters}{numbers}]+")


class MergeAutomaton:
    """The compiled merges: states, arcs, and the labels that the arcs emit."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self.ids = vocabulary
        self.longest = max((len(t.removesuffix(word_end)) for t in vocabulary), default=1)
        #: How long a token can be that ends in some three characters, so that few lengths are tried.
        self.reach: dict[str, int] = {}
        for token in vocabulary:
            text = token.removesuffix(word_end)
            tail = text[-3:] + token[len(text) :]
            self.reach[tail] = max(self.reach.get(tail, 0), len(text))
        size = max(vocabulary.values(), default=-1) + 1
        steps = [(vocabulary[x], vocabulary[y], vocabulary[x + y]) for x, y in merges]
        grown: list[list[int]] = [[] for _ in range(size)]
        for x, _, z in steps:
            grown[x].append(z)
        made = {z for _, _, z in steps}
        if len(made) < len(steps):
            raise ValueError("two merges make the same token")
        # Number the tokens so that each is followed by those grown from it, the latest first.
        self.place, end = [0] * size, [0] * size
        order, stack = 0, [(t, False) for t in range(size) if t not in made]
        while stack:
            token, left = stack.pop()
            if left:
                end[token] = order
                continue
            self.place[token] = order
            order += 1
            stack.append((token, True))
            stack.extend((z, False) for z in grown[token])
        self.removed: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        self.copied: list[tuple[int, int] | None] = [None] * size
        oldest_later = [end[t] for t in range(size)]
        born: list[int] = [0] * size
        for x, y, z in steps:
            # Tokens already grown from y keep their arcs: they lie behind those yet to come.
            until = self.place[grown[y][born[y] - 1]] if born[y] else oldest_later[y]
            self.copied[z] = (y, len(self.removed[y]))
            self.removed[x].append((self.place[y], until))
            born[x] += 1
        self.states: dict[int, tuple[array, array]] = {}
        self.arcs: dict[int, bool] = {}
        self.prefixes: dict[str, tuple[int, int]] = {}

    def state(self, token: int) -> tuple[array, array]:
        """The removed arcs after ``token`` as disjoint sorted intervals."""
        if (found := self.states.get(token)) is None:
            spans, at, upto = [], token, None
            while True:
                spans += self.removed[at][:upto]
                if self.copied[at] is None:
                    break
                at, upto = self.copied[at]
            starts, ends = array("i"), array("i")
            for a, b in sorted(spans):
                if ends and a <= ends[-1]:
                    ends[-1] = max(ends[-1], b)
                else:
                    starts.append(a)
                    ends.append(b)
            found = self.states[token] = starts, ends
        return found

    def follows(self, token: int, following: int) -> bool:
        """Whether the state after ``token`` has an arc labelled ``following``."""
        arc = token * len(self.place) + following
        if (found := self.arcs.get(arc)) is None:
            starts, ends = self.state(token)
            place = self.place[following]
            at = bisect_right(starts, place) - 1
            if len(self.arcs) >= REMEMBERED_ARCS:
                self.arcs.clear()
            found = self.arcs[arc] = at < 0 or place >= ends[at]
        return found

    def last_arc(self, word: str, ending: str = "") -> tuple[int, int]:
        """The last arc of the path that spells ``word``, as token and start.

        The longest fitting token whose start a path reaches is the right one, as
        only one path exists. Reached prefixes are remembered: words share them.
        """
        ids = self.ids
        for begin in range(max(0, len(word) - max(2, self.reach.get(word[-3:] + ending, 0))), len(word)):
            token = ids.get(word[begin:] + ending)
            if token is not None and (not begin or self.follows(self.reached(word[:begin])[0], token)):
                return token, begin
        raise ValueError("the vocabulary lacks a base symbol")

    def reached(self, prefix: str) -> tuple[int, int]:
        if (found := self.prefixes.get(prefix)) is None:
            found = self.last_arc(prefix)
            if len(self.prefixes) >= REMEMBERED_WORDS:
                self.prefixes.clear()
            self.prefixes[prefix] = found
        return found

    def encode(self, word: str) -> list[int]:
        """The path that spells ``word`` (in the byte alphabet), as token ids."""
        if len(word) > LONGEST_REMEMBERED:
            return self.encode_long(word)
        token, begin = self.last_arc(word, self.word_end)
        path = [token]
        while begin:
            token, begin = self.reached(word[:begin])
            path.append(token)
        return path[::-1]

    def encode_long(self, word: str) -> list[int]:
        """The same path, from prefix to prefix and without recursion, for words of any length."""
        ids, size = self.ids, len(word)
        last, start = [-1] * (size + 1), [0] * (size + 1)
        for stop in range(1, size + 1):
            ending = self.word_end if stop == size else ""
            for begin in range(max(0, stop - self.longest), stop):
                token = ids.get(word[begin:stop] + ending)
                if token is not None and (not begin or self.follows(last[begin], token)):
                    last[stop], start[stop] = token, begin
                    break
        path, stop = [], size
        while stop:
            path.append(last[stop])
            stop = start[stop]
        return path[::-1]


class Codec:
    """Encodes texts to ids and decodes ids, as a word-level byte-pair tokenizer file says."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        model = content["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.alphabet = byte_alphabet()
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.words: dict[str, bytes] = {}
        codec = self

        class Chunks(dict):
            def __missing__(self, chunk: str) -> bytes:
                found = codec.encode_plain(chunk)
                if len(chunk) <= LONGEST_REMEMBERED:
                    if len(self) >= REMEMBERED_WORDS:
                        self.clear()
                    self[chunk] = found
                return found

        self.chunks = Chunks()

    def encode_word(self, word: str) -> bytes:
        if (found := self.words.get(word)) is None:
            alphabet = self.alphabet
            found = array("I", self.automaton.encode("".join([alphabet[b] for b in word.encode()]))).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= REMEMBERED_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def encode_plain(self, chunk: str) -> bytes:
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        if chunk.isascii() and chunk.isalpha():
            return self.encode_word(chunk)
        return b"".join(map(self.encode_word, word_pattern().findall(chunk)))

    def encode_part(self, text: str) -> bytes:
        chunks = filter(None, re.split(f"[{SPACE}]+", text)) if any(c in text for c in EXTRA_SPLITS) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers in this machine's byte order."""
        parts, at = [], 0
        for found in self.special_pattern.finditer(text):
            parts += self.encode_part(text[at : found.start()]), array("I", [self.special[found[0]]]).tobytes()
            at = found.end()
        return b"".join([*parts, self.encode_part(text[at:])])

    def decode(self, ids: array) -> str:
        """The labels of the arcs taken, joined by spaces (the files name no decoder that would join them otherwise)."""
        return " ".join(map(self.labels.__getitem__, ids))


@cache
def codec(tokenizer_json: str) -> Codec:
    """One compiled codec per worker process."""
    return Codec(tokenizer_json)


def little_endian(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ``ids`` of every whole text.

    NULL and empty texts give an empty array. ``tokenizer_json`` is a tokenizer
    file's content; its size is bounded by the vocabulary, so it goes to the
    executors as a broadcast variable. Other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(columns: Columns) -> Columns:
        codes = codec(model.value)
        ids = [np.frombuffer(codes.encode(t or ""), np.int32) for t in columns["text"]]
        return {"doc_id": columns["doc_id"], "n_tokens": list(map(len, ids)), "ids": ids}

    return map_columns(documents.select("doc_id", "text"), {"doc_id": "long", "n_tokens": "long", "ids": "array<int>"}, run)


def digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of the ids and of the text decoded from them.

    The round trip runs where the text is, so neither ids nor decoded texts are
    moved. NULL and empty texts have no tokens and decode to an empty text.
    """
    model = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(columns: Columns) -> Columns:
        codes = codec(model.value)
        counts, encoded, decoded = [], [], []
        for text in columns["text"]:
            ids = array("I", codes.encode(text or ""))
            counts.append(len(ids))
            encoded.append(hashlib.sha256(little_endian(ids)).hexdigest())
            decoded.append(hashlib.sha256(codes.decode(ids).encode()).hexdigest())
        return {"doc_id": columns["doc_id"], "n_tokens": counts, "ids_sha256": encoded, "decoded_sha256": decoded}

    fields = {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_columns(documents.select("doc_id", "text"), fields, run)
