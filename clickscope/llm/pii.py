"""Personal data in texts: base patterns, and contexts learned from what they find.

Four base patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. What they find seeds a search for identifiers written in other ways.
The word before a seed is a lexical pattern for its kind ("phone:", "mail"). Spark
scores the graph of patterns and the values that fill them in turns: a pattern is as
good as the values it extracts, a value as good as the patterns that extract it.
Patterns that nearly always introduce one kind then mark the identifier-like
tokens that follow them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, map_columns, saved

KINDS = ("email", "ip", "card", "phone")

# An address is found from its "@": the domain first, then the longest name before it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier in another notation: a token with four digits or an at sign.
LIKELY = re.compile(r"(?<!\S)(?=[^\s0-9@]*(?:@|[0-9](?:[^\s0-9]*[0-9]){3}))[^\s,;]{5,}")
CONTEXT_CHARACTERS = 40

ROUNDS = 3
#: Different seeds that a pattern must have introduced, and the least score to use it.
MIN_SEEDS = 5
MIN_SCORE = 0.8

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """(start, kind number, end) of what the base patterns find, by start, then kind."""
    spans: list[Span] = []
    free = 0
    for found in DOMAIN.finditer(text) if "@" in text else ():
        at = found.start()
        begin = at
        while begin > free:
            piece = text[max(free, begin - 64) : begin][::-1]
            run = NAME_BACKWARDS.match(piece)
            begin -= run.end() if run else 0
            if not run or run.end() < len(piece):
                break
        if begin < at:
            spans.append((begin, 0, found.end()))
            free = found.end()
    for found in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split("."))):
            spans.append((found.start(), 1, found.end()))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def context(text: str, start: int) -> str:
    """The word before ``start``, in lower case; empty at the text's begin."""
    before = text[max(0, start - CONTEXT_CHARACTERS) : start].lower().split()
    return before[-1] if before else ""


def other_mentions(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Identifier-like tokens that touch no base span."""
    spans = sorted((start, end) for start, _, end in spans)
    starts, furthest, ends = [s for s, _ in spans], 0, []
    for _, end in spans:
        ends.append(furthest := max(furthest, end))
    found = []
    for token in LIKELY.finditer(text):
        at = bisect_right(starts, token.end() - 1)
        if not at or ends[at - 1] <= token.start():
            found.append(token.span())
    return found


def describe(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(documents: DataFrame) -> DataFrame:
    """Base spans of every whole text, and all mentions with their contexts.

    A mention's kind is a number from ``KINDS``, or -1 if no base pattern matched.
    """

    def run(columns: Columns) -> Columns:
        out: Columns = {name: [] for name in fields}
        for doc_id, key, text in zip(columns["doc_id"], columns["text_key"], columns["text"], strict=True):
            spans = base_spans(text := text or "")
            mentions = sorted([*spans, *((a, -1, b) for a, b in other_mentions(text, spans))])
            out["doc_id"].append(doc_id)
            out["text_key"].append(key)
            for number, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(k == number for _, k, _ in spans))
            out["starts"].append([a for a, _, _ in mentions])
            out["ends"].append([b for _, _, b in mentions])
            out["kinds"].append([k for _, k, _ in mentions])
            out["contexts"].append([context(text, a) for a, _, _ in mentions])
            out["found"].append([text[a:b] for a, _, b in mentions])
            out["base_sha256"].append(hashlib.sha256(describe(spans).encode()).hexdigest())
        return out

    fields = {"doc_id": "long", "text_key": "long"} | {f"n_{kind}": "long" for kind in KINDS} | {
        "starts": "array<long>", "ends": "array<long>", "kinds": "array<int>",
        "contexts": "array<string>", "found": "array<string>", "base_sha256": "string",
    }
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return map_columns(rows, fields, run).withColumn("row", F.monotonically_increasing_id())


def learn_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE) -> DataFrame:
    """``context`` and ``kind`` of the patterns that reliably introduce one kind of personal data.

    Seeds keep score 1 for their own kind. A pattern's score for a kind is the mean
    score of the different values that it extracts, over two more than their number;
    other values get the mean score of their patterns. Rows are aggregated to
    different (context, value) pairs first, so repeated documents count once.
    """
    pairs = saved(mentions.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("seed")))
    kinds = F.explode(F.array(*map(F.lit, range(len(KINDS))))).alias("kind")
    seeds = pairs.where("seed >= 0").groupBy("context", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    sizes = pairs.groupBy("context").agg(F.count("*").alias("size"))
    candidates = saved(seeds.where(F.col("seeds") >= min_seeds).join(sizes, "context"))
    open_pairs = saved(pairs.where("seed < 0").select("context", "value", kinds).join(candidates, ["context", "kind"], "left_semi"))
    patterns = candidates.withColumn("score", F.col("seeds") / (F.col("size") + 2))
    for _ in range(rounds):
        reached = open_pairs.join(patterns, ["context", "kind"]).groupBy("value", "kind").agg(F.avg("score").alias("worth"))
        earned = open_pairs.join(reached, ["value", "kind"]).groupBy("context", "kind").agg(F.sum("worth").alias("earned"))
        total = F.col("seeds") + F.coalesce("earned", F.lit(0.0))
        patterns = saved(
            candidates.join(earned, ["context", "kind"], "left").select(
                "context", "kind", "seeds", "size", (total / (F.col("size") + 2)).alias("score")
            )
        )
    return patterns.where(F.col("score") >= min_score).select("context", "kind")


def discover(scanned: DataFrame) -> DataFrame:
    """``row``, ``text_key`` and ``added`` (structs of start, kind, end): what learned patterns find beside the base spans."""
    each = F.explode(F.arrays_zip("starts", "ends", "kinds", "contexts", "found")).alias("m")
    mentions = scanned.select("row", "text_key", each).select(
        "row", "text_key", F.col("m.starts").alias("start"), F.col("m.ends").alias("end"),
        F.col("m.kinds").alias("kind"), F.col("m.contexts").alias("context"), F.col("m.found").alias("value"),
    )
    patterns = learn_patterns(mentions)
    hits = mentions.where("kind < 0").drop("kind").join(patterns, "context")
    return hits.groupBy("row", "text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document's personal data: counts and digest of the base spans, and all spans.

    ``spans`` lists kind:start:end (code points, end exclusive), by start, then kind.
    NULL and empty texts have none. Rows that repeat a ``doc_id`` are kept apart.
    """
    scanned = saved(scan(documents))
    kept = F.filter(F.arrays_zip("starts", "kinds", "ends"), lambda m: m["kinds"] >= 0)
    base = F.transform(kept, lambda m: F.struct(m["starts"].alias("start"), m["kinds"].alias("kind"), m["ends"].alias("end")))
    every = F.array_sort(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added")))
    names = F.array(*map(F.lit, KINDS))
    joined = F.transform(every, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return scanned.join(discover(scanned).drop("text_key"), "row", "left").select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", F.array_join(joined, ",").alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).alias("n_added"),
    )


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in angle brackets.

    ``n_chars`` follows the new text if the table has it. All other columns stay.
    Overlapping spans become one mark, named for the first. What patterns find in a
    text goes to all rows with this text, whatever their ids.
    """
    added = discover(saved(scan(documents))).groupBy("text_key").agg(F.first("added").alias("added")).select(
        F.col("text_key").alias("added_to"),
        *(F.expr(f"transform(added, span -> cast(span.{part} as long))").alias(f"added_{part}") for part in ("start", "kind", "end")),
    )

    @F.pandas_udf("string")
    def mask(texts, starts, kinds, ends):
        return pd.Series(list(map(masked, texts, starts, kinds, ends)), dtype=object)

    text = mask("text", "added_start", "added_kind", "added_end")
    joined = documents.join(added, F.xxhash64(documents["text"]) == added["added_to"], "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return joined.select(*documents.columns)


def masked(text: str | None, starts=None, kinds=None, ends=None) -> str | None:
    if text is None:
        return None
    spans = base_spans(text)
    if starts is not None:
        spans = sorted([*spans, *((int(a), int(k), int(b)) for a, k, b in zip(starts, kinds, ends, strict=True))])
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += text[at:start], f"<{KINDS[kind]}>"
        at = max(at, end)
    return "".join([*parts, text[at:]])
