"""Repairs the structure of conversations: who speaks when, and turns without use.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant. Turns can be kept, given to the user or
the assistant, or deleted, and empty turns can be inserted. Blank turns and repeats
must be deleted. Each edit has a cost, and the lightest sequence of edits wins; among
equals, the one whose letters (D, I, K, R) come first.

The repair is a deduction. An item says how a run of turns can be repaired if the
speaker before it and at its end are known. Rules derive items from smaller ones,
and each adds a cost and a letter, so that no conclusion is lighter than its premise.
An agenda pops items from the lightest on, and the first pop of an item is
final. Long conversations are cut into blocks of bounded size, whose items are derived
apart from each other; a rule with two premises then joins the items of neighbouring
blocks, up to the goal that covers the conversation.

Turns are ordered by ``turn`` (NULL first), then role, then text. NULL roles and texts
count as empty. Exactly repeated rows are counted before they are shuffled. Other
columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.batches import Columns, map_columns, saved

#: Turns of a block, as a power of two.
BLOCK_BITS = 11
WHITE = " \t\n\v\f\r"
#: Who may speak after nobody, the system, the user and the assistant, and whose turn it is for a new speaker.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
LEGAL = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
FAULTS = ["blank", "duplicate", "truncated"]


class Item(NamedTuple):
    cost: int
    audit: str


#: What completes a conversation whose last speaker is known.
ENDS = {START: Item(0, ""), SYSTEM: Item(2 * INSERT, "II"), USER: Item(INSERT, "I"), ASSISTANT: Item(0, "")}


def lightest(initials: list[str], faults: list[str | None], last: int) -> dict[int, Item]:
    """The lightest repair of a block that ends with speaker ``last``, for each speaker before it.

    Derived from the block's end. An inserted turn belongs to the row after it, so
    each repair is derived in one way. Items are popped by cost, then by rows
    covered, then by letters: keeping a row costs nothing but covers one more.
    """
    rows = len(initials)
    agenda = [(0, 0, "", last)]
    final: dict[tuple[int, int], Item] = {}
    while agenda:
        cost, covered, audit, state = heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = Item(cost, audit)
        if covered:
            for before, (_, after) in DUE.items():
                if after == state and (covered, before) not in final:
                    heappush(agenda, (cost + INSERT, covered, "I" + audit, before))
        if covered == rows:
            continue
        row = rows - covered - 1
        heappush(agenda, (cost + DELETE, covered + 1, "D" + audit, state))
        if faults[row] in ("blank", "duplicate"):
            continue
        extra = CUT_SHORT if faults[row] else 0
        for before, (_, after) in DUE.items():
            if after == state:
                heappush(agenda, (cost + REROLE + extra, covered + 1, "R" + audit, before))
            if NEXT[before].get(initials[row]) == state:
                heappush(agenda, (cost + KEEP + extra, covered + 1, "K" + audit, before))
    return {state: item for (covered, state), item in final.items() if covered == rows}


def join_blocks(blocks: list[dict[tuple[int, int], Item]]) -> tuple[int, list[tuple[int, str]], str]:
    """The goal over all blocks: its cost, each block's first speaker's predecessor and letters, and the letters at the end.

    Joined from the end. Repairs of a block hold as many letters of rows and end with one, so none
    is the start of another, and equal costs are decided by the block's letters, then by the rank of what follows.
    """
    costs = {state: item.cost for state, item in ENDS.items()}
    rank = {state: len(item.audit) for state, item in ENDS.items()}
    chosen = []
    for items in reversed(blocks):
        best = {}
        for (first, last), item in items.items():
            found = (item.cost + costs[last], item.audit, rank[last], last)
            best[first] = min(best.get(first, found), found)
        order = sorted({found[1:3] for found in best.values()})
        costs = {first: found[0] for first, found in best.items()}
        rank = {first: order.index(found[1:3]) for first, found in best.items()}
        chosen.append(best)
    state, path = START, []
    for best in reversed(chosen):
        _, audit, _, last = best[state]
        path.append((state, audit))
        state = last
    return costs[START], path, ENDS[state].audit


def apply_edits(state: int, audit: str, roles: list[str], texts: list[str]) -> list[str]:
    """The turns that the edits leave, as ``role:text``."""
    turns, row = [], 0
    for edit in audit:
        if edit != "D":
            role, following = (roles[row], NEXT[state][roles[row][:1]]) if edit == "K" else DUE[state]
            turns.append(f"{role}:{'' if edit == 'I' else texts[row]}")
            state = following
        row += edit != "I"
    return turns


def blocks_of_turns(turns: DataFrame) -> DataFrame:
    """The rows in order, in blocks of bounded size: ``conv_id``, ``block``, and the ``roles``, ``texts`` and ``faults`` of its rows."""
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    rows = turns.select("conv_id", "turn", role, text).groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    time = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = rows.withColumns({"time": time, "digest": F.sha2("text", 256)})
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("time").alias("first"))
    body = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("time") > F.col("first"), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = ["conv_id", "time", "role", "text"]
    sorted_ = rows.join(first, ["conv_id", "role", "digest"]).withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = sorted_.select("conv_id", "role", "text", "fault", "copies", F.monotonically_increasing_id().alias("place"))
    entry = F.struct("place", "role", "text", "fault", "copies")
    blocks = placed.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    return blocks.select("conv_id", "block", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"), F.col("rows.fault").alias("faults"), "rows.copies")


def with_copies(roles: list[str], faults: list[str | None], copies: list[int], texts: list[str] | None = None):
    """The rows of a block with exact repeats written out; those are blank like the first, or duplicates."""
    places = [i for i, n in enumerate(copies) for _ in range(n)]
    again = [i > 0 and places[i - 1] == place for i, place in enumerate(places)]
    marks = ["duplicate" if repeated and faults[i] != "blank" else faults[i] for i, repeated in zip(places, again, strict=True)]
    return [roles[i] for i in places], marks, [texts[i] for i in places] if texts else []


def summaries(blocks: DataFrame) -> DataFrame:
    """Every block's lightest repairs (one for each pair of speakers before it and at its end), faults and speakers."""

    def run(columns: Columns) -> Columns:
        out: Columns = {name: [] for name in SUMMARY}
        for conv_id, block, roles, faults, copies in zip(*[columns[c] for c in ("conv_id", "block", "roles", "faults", "copies")], strict=True):
            roles, marks, _ = with_copies(roles, faults, copies)
            initials = [r[:1] for r in roles]
            items = [(first, last, *item) for last in ENDS for first, item in lightest(initials, marks, last).items()]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
            found = [conv_id, block, *map(list, zip(*items, strict=True)), *[marks.count(f) for f in FAULTS], illegal, initials[0], initials[-1]]
            for name, value in zip(SUMMARY, found, strict=True):
                out[name].append(value)
        return out

    return map_columns(blocks.select("conv_id", "block", "roles", "faults", "copies"), SUMMARY, run)


SUMMARY = {
    "conv_id": "long", "block": "long", "firsts": "array<int>", "lasts": "array<int>", "costs": "array<long>", "audits": "array<string>",
    "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "initial": "string", "final": "string",
}
PLAN = {
    "conv_id": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
    "blocks": "array<long>", "states": "array<int>", "audits": "array<string>", "ending": "string",
}


def plans(summary: DataFrame) -> DataFrame:
    """Every conversation's faults and the edits that repair it, block by block."""
    parts = [c for c in SUMMARY if c != "conv_id"]
    together = summary.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("parts"))
    together = together.select("conv_id", *[F.col(f"parts.{c}").alias(c) for c in parts])

    def run(columns: Columns) -> Columns:
        out: Columns = {name: [] for name in PLAN}
        for row in zip(*[columns[c] for c in SUMMARY], strict=True):
            (conv_id, blocks, firsts, lasts, costs, audits, blank, duplicate, truncated, illegal, initials, finals) = row
            items = [
                {(f, t): Item(c, a) for f, t, c, a in zip(*block, strict=True)} for block in zip(firsts, lasts, costs, audits, strict=True)
            ]
            cost, path, ending = join_blocks(items)
            across = sum(a + b not in LEGAL for a, b in zip(finals, initials[1:], strict=False))
            states, edits = map(list, zip(*path, strict=True))
            found = [conv_id, sum(blank), sum(duplicate), sum(truncated), sum(illegal) + across, cost, blocks, states, edits, ending]
            for name, value in zip(PLAN, found, strict=True):
                out[name].append(value)
        return out

    return map_columns(together, PLAN, run)


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and letters (``audit``) of the repair, and the repaired turns.

    ``gaps`` counts turn numbers missing between the smallest and the largest.
    ``illegal`` counts neighbours who may not follow each other. ``repaired`` is an
    array of ``role:text``.
    """
    blocks = saved(blocks_of_turns(turns))
    planned = saved(plans(summaries(blocks)))
    steps = planned.select("conv_id", F.explode(F.arrays_zip("blocks", "states", "audits")).alias("step"))
    steps = steps.select("conv_id", F.col("step.blocks").alias("block"), F.col("step.states").alias("state"), F.col("step.audits").alias("audit"))

    def run(columns: Columns) -> Columns:
        repaired = []
        for state, audit, roles, texts, copies in zip(*[columns[c] for c in ("state", "audit", "roles", "texts", "copies")], strict=True):
            roles, _, texts = with_copies(roles, [None] * len(roles), copies, texts)
            repaired.append(apply_edits(state, audit, roles, texts))
        return {"conv_id": columns["conv_id"], "block": columns["block"], "lines": repaired}

    edited = map_columns(blocks.join(steps, ["conv_id", "block"]), {"conv_id": "long", "block": "long", "lines": "array<string>"}, run)
    lines = edited.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "lines"))).alias("parts"))
    lines = lines.select("conv_id", F.flatten("parts.lines").alias("lines"))
    # Turns inserted at the end: the assistant's answer, after a user's turn if there was only the system's.
    ending = F.when(F.col("ending") == "I", F.array(F.lit("assistant:"))).when(
        F.col("ending") == "II", F.array(F.lit("user:"), F.lit("assistant:"))
    )
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return planned.join(lines, "conv_id").join(numbers, "conv_id").select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).alias("gaps"),
        *FAULTS,
        "illegal",
        "cost",
        F.concat(F.array_join("audits", ""), "ending").alias("audit"),
        F.concat("lines", F.coalesce(ending, F.array().cast("array<string>"))).alias("repaired"),
    )
