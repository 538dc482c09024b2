"""Toxicity of texts by a weighted grammar over clauses.

Words are read as a few symbols: insult, threat, target, negation, speech report.
Small transducers, one for each rule of the grammar, rewrite the symbols of a
clause: an insult after a negation is denied, one in reported speech is quoted,
one at a person is aimed. They are composed into one transducer, which counts
what kinds of matched clauses a text has. The counts' weights, and the insults
themselves, are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, map_columns, saved

OTHER, END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(7)
DENIED, QUOTED, AIMED_INSULT, AIMED_THREAT = range(7, 11)
#: Matched clauses that count, each with a weight of its own.
MATCHES = (INSULT, DENIED, QUOTED, AIMED_INSULT, AIMED_THREAT)

# English, German, French and Spanish words of the grammar.
TARGETS = "you your you're u he she they him her them du dich dir ihr euch sie tu toi vous il elle ils tú te usted ustedes él ella ellos"
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais ne nunca jamás"
REPORTS = "said says called calls wrote quoted sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió"
THREATS = "kill hurt destroy murder töten umbringen verletzen tuer frapper détruire matar herir destruir"
#: Each word's part in the grammar. No such word can be learned as an insult.
PARTS = {w: s for s, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words.split()}

#: Toxic texts read to learn from, and clean ones for each: they show which words are toxic by chance.
SAMPLE_TEXTS = 2000
CLEAN_SHARE = 4
#: An insult is a word, or a beginning of so many letters that several words share.
STEM_LETTERS = (4, 5, 6)
#: The least number of toxic texts that use an insult, and the least share of its users that are toxic.
MIN_TEXTS, MIN_PRECISION = 5, 0.95

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Reads a symbol in a state, writes a symbol and moves on; without an arc it copies and stays."""

    arcs: dict[tuple[int, int], tuple[int, int]]
    states: int

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (state, symbol))


def after(trigger: int, rewrites: dict[int, int]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` in the same clause."""
    arcs = {(0, trigger): (1, trigger), (1, END): (0, END)}
    return Transducer(arcs | {(1, a): (1, b) for a, b in rewrites.items()}, 2)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """What ``second`` writes when it reads what ``first`` writes."""
    arcs = {}
    for a in range(first.states):
        for b in range(second.states):
            for symbol in range(11):
                next_a, middle = first.step(a, symbol)
                next_b, out = second.step(b, middle)
                arcs[a * second.states + b, symbol] = next_a * second.states + next_b, out
    return Transducer(arcs, first.states * second.states)


GRAMMAR = compose(
    compose(after(REPORT, {INSULT: QUOTED, THREAT: OTHER}), after(NEGATION, {INSULT: DENIED, THREAT: OTHER})),
    after(TARGET, {INSULT: AIMED_INSULT, THREAT: AIMED_THREAT}),
)


#: A word, or punctuation that ends a clause: not within a number, and quotes and brackets only behind all words.
PART = re.compile(rf"({WORD.pattern})|(?<!\d)[.,;:!?]|[.,;:!?](?!\d)|[。，；：！？]|[\"»”)]$")
#: Symbols up to one that ends the clause, and those that make a clause worth reading.
CLAUSE = re.compile(rb"[\x00-\x0f]*[\x10-\x1f]|[\x00-\x0f]+")
HIT = re.compile(bytes([*b"[", THREAT, INSULT, 16 + THREAT, 16 + INSULT, *b"]"]))


class Scorer:
    """Insults and clause weights, ready to score texts."""

    def __init__(self, insults: tuple[str, ...], stems: tuple[str, ...], weights: tuple[float, ...]):
        symbols = PARTS | dict.fromkeys(insults, INSULT)
        self.weights = weights
        stem = re.compile("|".join(map(re.escape, stems)) or r"(?!)")

        class Symbols(dict):
            """Token to the symbols of its words; 16 more where one ends a clause. Bounded, as it is only a memory."""

            def __missing__(self, token: str) -> bytes:
                read = bytearray()
                for part in PART.finditer(token):
                    if word := part[1]:
                        read.append(symbols.get(word) or (INSULT if stem.match(word) else OTHER))
                    elif read:
                        read[-1] |= 16
                    else:
                        read.append(16 + OTHER)
                if len(self) >= 300_000:
                    self.clear()
                found = bytes(read)
                if len(token) <= 64:
                    self[token] = found
                return found

        self.symbols = Symbols()

    def matches(self, text: str) -> Counter:
        """How many clauses of each kind the grammar matches."""
        found: Counter = Counter()
        read = b"".join(map(self.symbols.__getitem__, text.lower().split()))
        for clause in CLAUSE.findall(read) if HIT.search(read) else ():
            state = 0
            for code in clause if HIT.search(clause) else ():
                state, out = GRAMMAR.step(state, code & 15)
                found[out] += 1
        return found

    def score(self, text: str | None) -> float:
        return logistic(sum(w * x for w, x in zip(self.weights, features(self.matches(text or "")), strict=True)))


def features(found: Counter) -> list[float]:
    return [1.0, *(math.log1p(found[m]) for m in MATCHES)]


def logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def sketch(text: str) -> list[int]:
    """A few rare word triples of a text, by hash."""
    words = text.lower().split()
    triples = {xxhash.xxh64_intdigest(" ".join(words[i : i + 3])) >> 1 for i in range(max(1, len(words) - 2))}
    return sorted(triples)[:4]


def without_near_copies(sketches: dict[int, list[int]]) -> set[int]:
    """One text of each group that shares rare word triples, so that copies don't vote together."""
    kept, seen = set(), set()
    for key, triples in sorted(sketches.items()):
        if seen.isdisjoint(triples):
            kept.add(key)
        seen.update(triples)
    return kept


def uses(text: str) -> set[str]:
    """The different words of a text, of any length, and their stems with a trailing hyphen."""
    words = set(WORD.findall(text.lower())) - PARTS.keys()
    return words | {f"{w[:n]}-" for w in words for n in STEM_LETTERS if len(w) >= n}


def count_uses(texts: Iterable[str]) -> Counter:
    """How many texts use each word and stem."""
    return Counter(w for text in texts for w in uses(text))


def chance(toxic: int, clean: int, share: float) -> float:
    """At most how likely so many users of a word are toxic if only ``share`` of all texts are (Chernoff's bound)."""
    users = toxic + clean
    if toxic <= share * users:
        return 1.0
    parts = ((toxic, share), (clean, 1 - share))
    return math.exp(sum(n * math.log(users * p / n) for n, p in parts if n))


def find_insults(counts: Counter, toxic: int, others: Counter, clean: int) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Words and stems that toxic texts use and others hardly do, from how many of each use them.

    A number of texts is enough, whatever share of all toxic texts they are, so
    that rare languages teach their insults too. It must be so large that fewer
    than one word is expected to pass by chance.
    """
    counts = Counter({w: n for w, n in counts.items() if n >= MIN_TEXTS})
    rate = {w: n / toxic for w, n in counts.items()}
    good = {w for w in counts if rate[w] >= MIN_PRECISION * (rate[w] + others[w] / max(1, clean))}
    share = toxic / max(1, toxic + clean)
    good = {w for w in good if chance(counts[w], others[w], share) * len(counts) < 1}
    words = {w for w in good if w[-1] != "-"}
    # A stem is worth more than its words only if they are many.
    stems = {s for s in good - words if counts[s] > 1.2 * max((counts[w] for w in counts if w[-1] != "-" and w.startswith(s[:-1])), default=0)}
    return tuple(sorted(words)), tuple(sorted(s[:-1] for s in stems))


def fit_weights(rows: list[list[float]], labels: list[int]) -> tuple[float, ...]:
    """Logistic regression by Newton's method; a penalty keeps perfect separation finite."""
    x, y = np.array(rows), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(x.shape[1]), slope)
    return tuple(weights.tolist())


Model = tuple[tuple[str, ...], tuple[str, ...], tuple[float, ...]]
#: Without examples, only threats at people count.
UNTAUGHT: Model = (), (), (-3.0, 3.0, 1.0, 1.0, 4.0, 4.0)


def learn(documents: DataFrame, labels: DataFrame, labelled: Column | None = None, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Insults, stems and clause weights from the ``toxic`` label (0 or 1) of some documents.

    Only rows where ``labelled`` holds are used: about ``sample_texts`` toxic
    ones and ``CLEAN_SHARE`` times as many others, picked by a hash of their id, are read, each
    of them whole. Only their sketches, counts of words and matched clauses come to the driver. NULL labels and texts
    teach nothing. Without examples of both labels, only threats at people count.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    marked = marked.where(labelled) if labelled is not None else marked
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return UNTAUGHT
    share = F.when(F.col("toxic") == 1, min(1.0, sample_texts / counts[1])).otherwise(min(1.0, CLEAN_SHARE * sample_texts / counts[0]))
    drawn = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    texts = documents.select("doc_id", "text").where("text is not null")
    # The sample's size is bounded, so its ids go to the texts and not the other way round.
    sample = texts.join(F.broadcast(marked.where(drawn < share)), "doc_id").select("toxic", "text").distinct()
    sample = saved(sample.select("toxic", "text", F.xxhash64("text").alias("key")))

    def sketches(columns: Columns) -> Columns:
        return {"toxic": columns["toxic"], "key": columns["key"], "sketch": [sketch(t) for t in columns["text"]]}

    found = map_columns(sample, {"toxic": "int", "key": "long", "sketch": "array<long>"}, sketches).collect()
    kept = {x: without_near_copies({r["key"]: r["sketch"] for r in found if r["toxic"] == x}) for x in (1, 0)}
    if not all(kept.values()):
        return UNTAUGHT

    def kept_texts(columns: Columns, label: int) -> list[str]:
        rows = zip(columns["toxic"], columns["key"], columns["text"], strict=True)
        return [text for toxic, key, text in rows if toxic == label and key in kept[label]]

    def count(columns: Columns) -> Columns:
        toxic, clean = (count_uses(kept_texts(columns, x)) for x in (1, 0))
        words = [*(toxic | clean)]
        return {"word": words, "toxic": [toxic[w] for w in words], "clean": [clean[w] for w in words]}

    counted = map_columns(sample, {"word": "string", "toxic": "long", "clean": "long"}, count)
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    words = counted.where(F.col("toxic") >= MIN_TEXTS).collect()
    toxic, clean = (Counter({r["word"]: r[x] for r in words}) for x in ("toxic", "clean"))
    insults, stems = find_insults(toxic, len(kept[1]), clean, len(kept[0]))

    def match(columns: Columns) -> Columns:
        reader = scorer((insults, stems, ()))
        read = [(x, reader.matches(t)) for x in (1, 0) for t in kept_texts(columns, x)]
        return {"toxic": [x for x, _ in read], "matches": [[found[m] for m in MATCHES] for _, found in read]}

    # In a fixed order, as sums of floats depend on it.
    matched = sorted(map_columns(sample, {"toxic": "int", "matches": "array<long>"}, match).collect())
    rows = [features(Counter(dict(zip(MATCHES, r["matches"], strict=True)))) for r in matched]
    return insults, stems, fit_weights(rows, [r["toxic"] for r in matched])


@cache
def scorer(model: Model) -> Scorer:
    """One scorer per worker process."""
    return Scorer(*model)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5) of every whole text.

    NULL and empty texts match no clause and get the score of a text without any.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def run(columns: Columns) -> Columns:
        scores = [scorer(known.value).score(t) for t in columns["text"]]
        return {"doc_id": columns["doc_id"], "score": scores, "predicted": [int(x >= 0.5) for x in scores]}

    return map_columns(documents.select("doc_id", "text"), {"doc_id": "long", "score": "double", "predicted": "int"}, run)
