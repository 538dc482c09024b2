"""Conversations as training strings with a loss mask, built by Spark expressions.

A turn is written ``<|turn|>role<|text|>text</s>``. Neighbouring turns of one role
become one, with ``<|more|>`` between their texts. Where a text holds one of these
marks, or one of other common templates, a backslash after its first characters
escapes it, so a text can never end its own turn and every string can be read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, MORE, CLOSE = "<|turn|>", "<|text|>", "<|more|>", "</s>"
#: Begin and rest of the marks above and of <s>, [INST], [/INST], <|im_start|> and <|im_end|>.
MARK_BEGIN = r"(<\|?|\[)"
MARK_REST = r"(turn\|>|text\|>|more\|>|/?s>|/?INST\]|im_start\|>|im_end\|>)"
LEARNED_ROLES = ("assistant",)
#: Characters of a block in which learned texts are looked up.
BLOCK_CHARS = 4096


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK_BEGIN + r"(\\*)" + MARK_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, MARK_BEGIN + r"\\(\\*)" + MARK_REST, "$1$2$3")


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of ``value``, which is worked out once and not again wherever ``function`` names it in a lambda."""
    return F.transform(F.array(value), function)[0]


def merged_turns(turns: DataFrame) -> DataFrame:
    """One row for each run of neighbouring turns of one role: ``conv_id``, ``run``, ``role``, ``texts`` and ``spans``.

    ``turns`` holds each conversation's sorted structs. ``spans`` are the start and end
    (code points, end exclusive) of each text in the conversation's string.
    """
    rows = turns.select("conv_id", F.posexplode("turns").alias("place", "turn")).select("conv_id", "place", "turn.role", "turn.text")
    in_order = Window.partitionBy("conv_id").orderBy("place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("begins", F.coalesce(F.lag("role").over(in_order) != F.col("role"), F.lit(True)))
    opening = F.length("role") + len(TURN + TEXT) + F.when(F.col("place") == 0, 0).otherwise(len(CLOSE))
    before = F.when(F.col("begins"), opening).otherwise(len(MORE))
    end = F.sum(before + F.length("text")).over(so_far).cast("int")
    rows = rows.select("*", F.sum(F.col("begins").cast("int")).over(so_far).alias("run"), end.alias("end"))
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    texts = F.array_sort(F.collect_list(F.struct("place", "text", span.alias("span"))))
    merged = rows.groupBy("conv_id", "run").agg(F.first("role").alias("role"), texts.alias("texts"))
    return merged.select("conv_id", "run", "role", F.col("texts.text").alias("texts"), F.col("texts.span").alias("spans"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts
    count as empty. Rows of one turn number stand by role, then text, and repeated
    rows stay. Rows without ``conv_id`` form one conversation. A conversation is one
    string, so its turns meet in one task; conversations never do. The work grows
    with the number of turns. ``loss_spans`` are the start and end (code points, end exclusive)
    of each learned text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    given = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("turn"))
    escaped = F.transform(
        F.array_sort(F.collect_list("turn")), lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    )
    merged = merged_turns(given.groupBy("conv_id").agg(escaped.alias("turns")))
    string = F.concat(F.lit(TURN), F.col("role"), F.lit(TEXT), F.array_join("texts", MORE), F.lit(CLOSE))
    learned = F.when(F.col("role").isin(*LEARNED_ROLES), F.col("spans")).otherwise(F.array())
    runs = merged.select("conv_id", F.struct("run", string.alias("string"), learned.alias("spans")).alias("run"))
    joined = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    return joined.select("conv_id", F.array_join("runs.string", "").alias("formatted"), F.flatten("runs.spans").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as they were given: structs of ``role`` and ``text``."""

    def rows(halves: Column) -> Column:
        return F.transform(
            F.split(halves[1], r"<\|more\|>"), lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text"))
        )

    def of_turn(turn: Column) -> Column:
        return bound(F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"), rows)

    return bound(F.split(formatted, CLOSE), lambda closed: F.flatten(F.transform(F.slice(closed, 1, F.size(closed) - 1), of_turn)))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped.

    The string is cut into blocks first, as reaching a character means reading all before it.
    """

    def read(blocks: Column, span: Column) -> Column:
        first = F.floor(span["start"] / BLOCK_CHARS).cast("int")
        count = F.floor(span["end"] / BLOCK_CHARS).cast("int") - first + 1
        near = F.array_join(F.slice(blocks, first + 1, count), "")
        return unescape(F.substring(near, span["start"] - first * BLOCK_CHARS + 1, span["end"] - span["start"]))

    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return bound(blocks, lambda b: F.transform(spans, lambda s: read(b, s)))
