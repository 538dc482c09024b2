"""Reports of the corpus operators over a folder of tables.

Each function takes a session and the folder, reads whole tables from it, and
derives the columns of its result from what the operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import alignment, ann, bpe, chat, decontaminate, langid, pii, repair, sharding, simhash, suffixdedup, toxicity

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A fifth of the documents, picked by id, teaches nothing, so that accuracy can be measured on it.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer() -> str:
    """The tokenizer file in the folder that the environment names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digests(read(spark, folder, "documents"), tokenizer())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    documents = read(spark, folder, "documents")
    found = langid.identify(documents, langid.learn(documents, ~F.expr(HELD_OUT)))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "margin", "rejected")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Every conversation's turns and learned texts, as read back from its training string."""
    found = chat.format_conversations(turns).select(
        "*",
        chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    every_turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every_turn, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of each hundredth vector."""
    return ann.nearest(read(spark, folder, "embeddings"), F.expr("vec_id % 100 = 0"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents repeat, with where and how exactly."""
    return decontaminate.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings that earlier ones hold."""
    return suffixdedup.remove_repeated_strings(read(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard once there is one more."""
    tree = sharding.even_tree(regions=2, racks=3, shards=4)
    placed = sharding.assign(read(spark, folder, "documents"), tree, sharding.with_new_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    found = toxicity.score(documents, toxicity.learn(documents, labels, ~F.expr(HELD_OUT)))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, PIECE_TOKENIZER), "rb") as file:
        pieces = file.read()
    found = alignment.link_support(read(spark, folder, "documents"), bpe.read_tokenizer(os.path.join(tokenizers, BYTE_TOKENIZER)), pieces)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repair_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The faults and the repair of each conversation in ``ids``; those without turns need none."""
    found = repair.repair(turns)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.sha2(F.coalesce(F.array_join("repaired", "\n"), F.lit("")), 256).alias("repaired_sha256")
    return ids.distinct().join(found, "conv_id", "left").select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
