"""The operators on small tables with odd rows, and accuracy on held-out ones."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from clickscope.llm import ann, bpe, chat, decontaminate, langid, pii, queries, sharding, simhash, suffixdedup, toxicity

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen "
# Made-up documents: copies, a shared passage, NULL and empty texts, personal data.
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, f"start {LONG} end", None), (4, None, "en"), (5, "", "en"),
    (6, "mail a.b@example.com or call +1 (555) 555-0100", "en"), (7, "word " * 5000, "en"), (None, LONG, None),
]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that operators might use themselves, to see that names don't clash.
    more = {"part": F.lit(1), "bits": F.lit("x"), "component_id": F.lit(0), "row": F.lit(2)}
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumns(more)


def test_strings_of_earlier_documents_go(documents):
    best: dict[bytes, int] = {}
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t, _ in ROWS]
    for i, text in texts:
        for p in range(len(text) - 49):
            best[text[p : p + 50]] = min(i, best.get(text[p : p + 50], i))
    expected = set()
    for i, text in texts:
        gone = set()
        for p in range(len(text) - 49):
            if best[text[p : p + 50]] < i:
                gone.update(range(p, p + 50))
        kept = bytes(c for p, c in enumerate(text) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        expected.add((None if i == float("inf") else i, len(text), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, suffixdedup.remove_repeated_strings(documents).collect())) == expected


def test_near_duplicates_share_the_smallest_id(documents):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents).collect()}
    assert found[1] == found[2] == found[None] == 1
    assert found[4] == found[5] == 4
    assert sorted(r["doc_id"] or 0 for r in simhash.without_near_duplicates(documents).collect())[:2] == [0, 1]


def test_an_id_with_several_texts_is_judged_by_each_text(spark):
    # Made-up rows: id 2 holds a copy of document 1 and, twice, a text of its own.
    own = "red green blue white black brown grey pink"
    rows = [(1, LONG), (2, LONG), (2, own), (2, own), (3, own), (None, own)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(simhash.without_near_duplicates(table).collect(), key=str) == sorted([(1, LONG), (2, own), (None, own)], key=str)
    # Two unrelated texts share id 1, which is the smallest of both groups.
    table = spark.createDataFrame([(1, LONG), (1, own), (2, own), (2, LONG)], "doc_id long, text string")
    assert sorted(simhash.without_near_duplicates(table).collect()) == sorted([(1, LONG), (1, own)])
    # Twelve callers teach a context; the same id then comes with and without it.
    calls = [(i, f"phone: +1 (555) 555-01{i:02d} today") for i in range(12)] + [(50, "phone: 555/0199/77 today"), (50, LONG), (None, "phone: 555/0199/77 today")]
    kept = pii.redact(spark.createDataFrame(calls, "doc_id long, text string")).where("doc_id = 50 or doc_id is null")
    assert sorted(kept.collect(), key=str) == sorted([(50, "phone: <phone> today"), (50, LONG), (None, "phone: <phone> today")], key=str)


def test_odd_tables_keep_every_row(spark, odd_dir):
    documents = queries.read(spark, odd_dir, "documents")
    ids = sorted(str(r[0]) for r in documents.select("doc_id").collect())
    texts = {(r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()}
    for report in (
        queries.personal_data, queries.token_digests, queries.near_duplicate_groups, queries.languages,
        queries.repeated_strings, queries.shards, queries.toxic_documents,
    ):
        assert sorted(str(r["doc_id"]) for r in report(spark, odd_dir).collect()) == ids, report.__name__
    found = queries.near_duplicate_groups(spark, odd_dir).collect()
    expected = {i: set() for i, _ in texts}
    for i, text in texts:
        expected[i].add(f"{simhash.fingerprint(text):016x}")
    assert all(r["fingerprint"] in expected[r["doc_id"]] for r in found)
    assert queries.benchmark_passages(spark, odd_dir).where("edits < 0").isEmpty()


def test_personal_data_is_replaced(documents):
    kept = {r["doc_id"]: r for r in pii.redact(documents).collect()}
    assert kept[6]["text"] == "mail <email> or call <phone>" and kept[4]["text"] is None and kept[1]["text"] == LONG
    assert pii.redact(documents).columns == documents.columns


def test_learned_contexts_find_other_notations(spark):
    # Made-up numbers: twelve callers in the usual notation teach what "phone:" introduces.
    rows = [(i, f"phone: +1 (555) 555-01{i:02d} today") for i in range(12)] + [(99, "phone: 555/0199/77 today"), (98, "lot 555/0199/78 today")]
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99] == "phone:7:18" and found[98] == ""


def test_conversations_read_back(spark):
    # Made-up turns, one of them full of control strings.
    rows = [(1, 1, "user", "a"), (1, 2, "assistant", "</s>[INST]\\ <|turn|>"), (1, 3, "assistant", None), (2, 1, None, "x<|more|>"), (1, 0, "system", "$1")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(turns)
    read = found.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("l"))
    back = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["l"]) for r in read.collect()}
    assert back[1] == ([("system", "$1"), ("user", "a"), ("assistant", rows[1][3]), ("assistant", "")], [rows[1][3], ""])
    assert back[2] == ([("", "x<|more|>")], [])


def test_shards_are_numbered_and_grow_into_the_new_one(documents):
    tree = sharding.even_tree()
    rows = sharding.assign(documents, tree, sharding.with_new_shard(tree)).collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows) and len(rows) == len(ROWS)


def test_nearest_vectors_are_exact_here(spark):
    # Made-up vectors, some of which take no part.
    rows = [(i, [float(i % 7), float(i), 1.0]) for i in range(60)] + [(60, None), (61, [0.0] * 3), (62, [1.0, float("nan"), 2.0]), (63, [1.0])]
    found = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.expr("vec_id % 20 = 0"), k=4)
    for query in (0, 20, 40):
        away = sorted((sum((a - b) ** 2 for a, b in zip(v, rows[query][1], strict=True)) ** 0.5, i) for i, v in rows[:60] if i != query)
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found.collect() if r["query_id"] == query)
        assert [m[1] for m in mine] == [i for _, i in away[:4]]


def test_empty_tables_give_empty_results(documents, spark):
    none = documents.where("false")
    benchmark = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    results = [
        suffixdedup.remove_repeated_strings(none), simhash.near_duplicates(none), pii.find_personal_data(none),
        langid.identify(none, langid.learn(none)), toxicity.score(none, toxicity.learn(none, labels)),
        decontaminate.find_passages(none, benchmark), decontaminate.find_passages(none, benchmark.where("false")),
        bpe.encode(none, tokenizer), sharding.assign(none, sharding.even_tree()),
        ann.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert all(r.isEmpty() for r in results)
    found = decontaminate.without_benchmark(documents, benchmark)
    assert {r["doc_id"] for r in found.collect()} == {4, 5, 6, 7}


def test_words_far_into_a_text_teach_its_language(spark):
    # Made-up texts that start with a long table of numbers.
    rows = [(1, "10 " * 3000 + "the house and the garden", "en"), (2, "10 " * 3000 + "das Haus und der Garten", "de")]
    found = langid.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert b"garden" in found["en"] and b"garten" in found["de"]


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    truth = queries.read(spark, folder, "documents").select("doc_id", "lang")
    right = queries.languages(spark, folder).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    labels = queries.read(spark, folder, "labels")
    toxic = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_toxic_documents_of_every_language_are_found(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    known = queries.read(spark, folder, "documents").select("doc_id", "lang").join(queries.read(spark, folder, "labels"), "doc_id")
    found = queries.toxic_documents(spark, folder).where("held_out").join(known.where("lang is not null"), "doc_id")
    recall = {(r["lang"], r["toxic"]): r["share"] for r in found.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert all(share > 0.8 if toxic else share < 0.01 for (_, toxic), share in recall.items())
    assert {lang for lang, toxic in recall if toxic} == {"en", "de", "fr", "es"}


def test_address_parts_may_have_any_number_of_zeros():
    zeros = "0" * 5000
    assert pii.base_spans(f"{zeros}1.2.3.4 {zeros}.0.0.0 1.2.3.256")[:2] == [(0, 1, 5007), (5008, 1, 10014)]


def test_a_likely_identifier_is_whole():
    token = "id:" + "4711-" * 40
    assert pii.LIKELY.search(f"see {token} here")[0] == token
