"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language has a
raw-content zstandard dictionary, made of the words that sampled texts of the
language use more than others do. Words rather than whole texts, as passages that
texts of several languages quote would match at length. A text gets the language
whose dictionary makes it smallest, and is rejected if another comes close.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, map_columns

UNDETERMINED = "und"
#: Labelled texts read for each language's dictionary, and the dictionary's size.
SAMPLE_TEXTS = 1000
DICTIONARY_BYTES = 8 * 1024
#: Texts are compressed in pieces, so that the dictionary stays near in long ones.
PIECE_BYTES = 2 * 1024
#: A text is rejected if the second language needs under this share more bytes.
MIN_MARGIN = 0.002
#: The lowest level that finds matches as short as a syllable.
LEVEL = 6

WORD = re.compile(r"[^\W\d_]+")


def plain_words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def learn(documents: DataFrame, labelled: Column | None = None, sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """A dictionary for each value of ``lang`` among the rows where ``labelled`` holds.

    About ``sample_texts`` texts of each language, picked by a hash of their id, are
    read whole, a bound that does not grow with the table. Only counts of their words
    come to the driver. Rows with a NULL
    ``lang`` or text teach nothing. An empty table gives no language.
    """
    rows = documents.where("lang is not null and text is not null and text <> ''")
    rows = rows.where(labelled) if labelled is not None else rows
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    drawn = F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(drawn < shares[F.col("lang")]).select("lang", "text").distinct()

    def count(columns: Columns) -> Columns:
        # The empty word, which no text has, counts the texts.
        uses = Counter(
            (lang, word) for lang, text in zip(columns["lang"], columns["text"], strict=True) for word in {"", *plain_words(text)}
        )
        return {"lang": [x for x, _ in uses], "word": [w for _, w in uses], "texts": list(uses.values())}

    counted = map_columns(sample, {"lang": "string", "word": "string", "texts": "long"}, count)
    words: dict[str, Counter] = {lang: Counter() for lang in counts}
    for row in counted.groupBy("lang", "word").agg(F.sum("texts").alias("texts")).collect():
        words[row["lang"]][row["word"]] = row["texts"]
    texts = {lang: found.pop("", 0) for lang, found in words.items()}
    found = {}
    for lang in sorted(counts, key=lambda x: (-counts[x], x)):
        others = [x for x in counts if x != lang]
        own = [
            (n, w) for w, n in words[lang].items()
            if all(n / texts[lang] > 2 * words[x][w] / max(1, texts[x]) for x in others)
        ]
        # The nearest words cost the fewest bits, so the most frequent come last.
        content = " ".join(w for _, w in sorted(own)).encode()[-DICTIONARY_BYTES:]
        if len(content) >= 8:
            found[lang] = content
    return found


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        settings = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        for lang, content in dictionaries.items():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, **settings)

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score (0 to 1) and margin: the share of bytes that the second language needs more."""
        words = plain_words(text) if text and self.compressors else []
        # Words may hold numerals such as "²", which are no letters.
        if not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0, 0.0
        content = f" {' '.join(words)} ".encode()
        pieces = [content[i : i + PIECE_BYTES] for i in range(0, len(content), PIECE_BYTES)]
        order = enumerate(self.compressors.items())
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), at, lang) for at, (lang, c) in order)
        best, _, lang = sizes[0]
        score = 1 / sum(2.0 ** max(-60, best - size) for size, _, _ in sizes)
        return lang, score, (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0


@cache
def classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> Classifier:
    """One set of compressors per worker process."""
    return Classifier(dict(dictionaries))


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``margin`` and ``rejected`` of every whole text.

    Texts that are NULL or have no letter are undetermined ("und") and rejected.
    So are all texts if ``dictionaries`` is empty. Ties go to the language with more
    labelled texts.
    """
    models = documents.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    def run(columns: Columns) -> Columns:
        found = [classifier(models.value).classify(t) for t in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "lang_pred": [x[0] for x in found],
            "score": [x[1] for x in found],
            "margin": [x[2] for x in found],
            "rejected": [x[0] == UNDETERMINED or x[2] < min_margin for x in found],
        }

    fields = {"doc_id": "long", "lang_pred": "string", "score": "double", "margin": "double", "rejected": "boolean"}
    return map_columns(documents.select("doc_id", "text"), fields, run)


def accepted(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``documents`` without the rejected ones; all columns stay."""
    models = documents.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    @F.pandas_udf("boolean")
    def fits(texts: pd.Series) -> pd.Series:
        found = (classifier(models.value).classify(t) for t in texts)
        return pd.Series([lang != UNDETERMINED and margin >= min_margin for lang, _, margin in found], dtype=bool)

    return documents.where(fits("text"))
