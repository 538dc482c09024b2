"""Operators against brute force where work is split into blocks, and on long or repetitive input."""

import random
import time
import tracemalloc

from pyspark.sql import functions as F

from clickscope.llm import ann, chat, decontaminate, toxicity


def fewest_edits(item: bytes, text: bytes) -> int:
    """By the full table of edits; the item may begin and end anywhere in the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
    return min(row)


def damaged(rng: random.Random, item: bytes, edits: int) -> bytes:
    text = bytearray(item)
    for _ in range(edits):
        place = rng.randrange(len(text))
        text[place : place + rng.choice([0, 1])] = rng.choice([b"", b"x", b"a"])
    return bytes(text)


def test_passages_equal_a_full_alignment(monkeypatch):
    # So few places at once that every text is counted in many pieces.
    monkeypatch.setattr(decontaminate, "PLACES_AT_ONCE", 50)
    rng = random.Random(5)
    # Made-up items, the last one repetitive.
    items = [bytes(rng.choices(b"ab c", k=n)).decode() for n in (10, 40, 60, 90)] + ["    if x:\n" * 8]
    search = decontaminate.Finder(tuple(enumerate(items)), 0.08)
    texts = [bytes(rng.choices(b"ab c", k=60)) + damaged(rng, rng.choice(items).encode(), rng.randrange(9)) + b"ab" * 9 for _ in range(60)]
    found = search.find(texts)
    for text, matches in zip(texts, found, strict=True):
        for number, item in enumerate(items):
            edits = fewest_edits(item.encode(), text)
            expected = edits if edits <= decontaminate.budget(len(item), 0.08) else None
            assert min((m.edits for m in matches if m.item == number), default=None) == expected


def test_repetitive_text_takes_bounded_memory():
    # Made-up code: its indentation repeats everywhere, also in the items.
    rng = random.Random(6)
    lines = [" " * rng.choice([8, 12, 16, 20]) + f"value_{rng.randrange(10**6)} = {rng.randrange(10**6)}\n" for _ in range(800)]
    items = tuple((i, "".join(f"{' ' * 16}item_{i}_{j} = {j * i}\n" for j in range(12))) for i in range(15))
    search = decontaminate.Finder(items, 0.08)
    text = ("".join(lines[:300]) + items[7][1] + "".join(lines[300:])).encode()
    tracemalloc.start()
    found = search.find([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 7 in {m.item for m in found[0] if m.edits == 0} and peak < 500e6


def test_short_items_are_found_as_whole_words(spark):
    # Made-up items under ten bytes.
    items = spark.createDataFrame([(1, "Tarn 7"), (2, "été"), (3, " "), (4, "")], "item_id long, text string")
    rows = [(1, "the tarn 7, again TARN 7"), (2, "tarn 77 and starn 7"), (3, "un été"), (4, ""), (5, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_passages(texts, items)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 4, 10, 0), (1, 1, 18, 24, 0), (3, 2, 3, 6, 0)]
    assert decontaminate.without_benchmark(texts, items).count() == len(rows)


def test_nearest_vectors_over_clusters_and_blocks(spark, monkeypatch):
    for name, value in (("CLUSTER_VECTORS", 100), ("BLOCK_VECTORS", 40), ("BLOCK_QUERIES", 7)):
        monkeypatch.setattr(ann, name, value)
    rng = random.Random(3)
    # Made-up vectors, with ties.
    rows = [(i, [rng.gauss(i % 4, 1) for _ in range(12)]) for i in range(480)]
    rows += [(480 + i, rows[i][1]) for i in range(20)]
    found = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id % 20 = 0"), k=5).collect()
    right = 0
    for query in range(0, 500, 20):
        away = sorted((sum((a - b) ** 2 for a, b in zip(v, rows[query][1], strict=True)), i) for i, v in rows if i != query)
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        right += len({i for _, i in away[:5]} & {i for _, i in mine})
    assert right >= 0.98 * 25 * 5


def test_long_conversations_take_linear_time(spark):
    # Made-up turns: long runs of one role, and many changes of it.
    turns = spark.range(100_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when((F.col("id") < 40_000) | (F.col("id") % 2 == 0), "assistant").otherwise("user").alias("role"),
        F.concat(F.lit("é</s>😀"), F.col("id").cast("string")).alias("text"),
    )
    begun = time.monotonic()
    read = chat.format_conversations(turns).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    (row,) = read.collect()
    assert time.monotonic() - begun < 120
    given = [(r["role"], r["text"]) for r in turns.orderBy("turn").collect()]
    assert [tuple(t) for t in row["turns"]] == given
    assert row["learned"] == [text for role, text in given if role == "assistant"]


def test_turns_of_one_number_stand_by_role_and_text(spark):
    # Made-up texts whose order changes when their marks are escaped.
    texts = ["</s>", "<\\/s>", "</s>a", "<"]
    turns = spark.createDataFrame([(1, 1, "user", t) for t in texts], "conv_id long, turn long, role string, text string")
    (row,) = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted"))).collect()
    assert [t["text"] for t in row[0]] == sorted(texts)


def test_short_insults_are_learned(spark):
    # Made-up labels: "zix" and "qu" stand only in toxic texts, "you" has a part in the grammar.
    words = [f"{a}{b}{c}word" for a in "bdfg" for b in "aeiou" for c in "lmnprst"]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.sample(words, 12)) + (f" you {rng.choice(['zix', 'qu'])}" if i % 4 == 0 else " fine")) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    insults, _, _ = toxicity.learn(documents, labels)
    assert insults == ("qu", "zix")
