"""Approximate nearest neighbours with randomly rotated one-bit codes.

Vectors are grouped around centroids. What is left after subtracting the
centroid is rotated at random and kept as one bit per dimension, with two
correction scalars. From a query and the packed bits follows an unbiased estimate of
the inner product, with an error bound that nearly always holds. Only vectors whose
distance could, by that bound, be among the nearest are compared exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.batches import arrow_schema, ddl, saved

#: Vectors read to place the centroids, and vectors for each centroid.
SAMPLE_VECTORS = 20_000
CLUSTER_VECTORS = 2000
MAX_CLUSTERS = 4096
#: The share of clusters, the nearest first, that a query searches. Codes make a scan of
#: all cheap; where vectors form no clear clusters, half of them hold only 87 % of the nearest.
PROBE_SHARE = 1.0
#: Vectors of one cluster that a task holds at once; larger clusters are split.
BLOCK_VECTORS = 8192
#: Queries that a task holds at once. Each block of vectors meets each block of queries.
BLOCK_QUERIES = 8192
#: Width of the error bound in standard deviations.
BOUND = 3.0
SEED = 7


class Index(NamedTuple):
    centroids: np.ndarray
    rotation: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def fit(vectors: DataFrame, count: int, size: int) -> Index:
    """Centroids of a bounded sample (k-means) and a random rotation."""
    drawn = F.pmod(F.xxhash64(F.lit("index"), "vec_id"), F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(drawn < SAMPLE_VECTORS / max(count, 1)).select("embedding").collect()
    points = np.unique(np.array([r[0] for r in sample] or np.zeros((1, size)), float), axis=0)
    random = np.random.default_rng(SEED)
    clusters = min(MAX_CLUSTERS, len(points), max(1, count // CLUSTER_VECTORS))
    centroids = points[random.choice(len(points), clusters, replace=False)]
    for _ in range(12):
        nearest = nearest_centroids(points, centroids, 1)[:, 0]
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=clusters)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    rotation, _ = np.linalg.qr(random.standard_normal((size, size)))
    return Index(centroids, rotation)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, probes: int) -> np.ndarray:
    away = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    return np.argsort(away, axis=1, kind="stable")[:, :probes]


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def encode(points: np.ndarray, clusters: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, distance from the centroid, and inner product of each rotated direction with its code."""
    rest = (points - index.centroids[clusters]) @ index.rotation
    lengths = np.linalg.norm(rest, axis=1)
    directions = rest / np.maximum(lengths, 1e-300)[:, None]
    return np.packbits(rest > 0, axis=1), lengths, np.abs(directions).sum(axis=1) / np.sqrt(points.shape[1])


def distance_bounds(codes, lengths, agreement, query: np.ndarray, centroid: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of coded vectors from ``query``, by the error bound."""
    size = len(query)
    rest = (query - centroid) @ rotation
    length = np.linalg.norm(rest)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = signs @ rest.astype(np.float32) / np.sqrt(size) / np.maximum(agreement, 1e-9)
    spread = np.sqrt(np.maximum(0, 1 - agreement**2)) / np.maximum(agreement, 1e-9) / np.sqrt(max(1, size - 1))
    middle = lengths**2 + length**2 - 2 * lengths * estimate
    error = 2 * lengths * length * BOUND * spread + 1e-5 * (lengths**2 + length**2)
    return middle - error, middle + error


def search_block(vectors: pa.Table, queries: pa.Table, index: Index, k: int) -> dict[str, np.ndarray]:
    """The ``k`` nearest vectors of one block for each query that probes it."""
    ids, points = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"], len(vectors))
    codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    lengths, agreement = vectors["length"].to_numpy(), vectors["agreement"].to_numpy()
    centroid = index.centroids[vectors["cluster"][0].as_py()]
    found: list[tuple] = []
    for query_id, query in zip(queries["query_id"].to_numpy(), matrix(queries["embedding"], len(queries)), strict=True):
        least, most = distance_bounds(codes, lengths, agreement, query, centroid, index.rotation)
        # One more than k, as the query itself may be among them.
        limit = np.partition(most, k)[k] if len(most) > k else np.inf
        near = np.flatnonzero((least <= limit) & (ids != query_id))
        exact = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
    return {name: np.concatenate(parts) for name, parts in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)}


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, probe_share: float = PROBE_SHARE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest other vectors.

    ``score`` is the Euclidean distance of the original vectors, ties go to the
    smaller id. Vectors that are NULL, all zero or hold a NULL or non-finite
    component take no part; nor do those with another number of dimensions than
    most. An empty table gives no rows.
    """
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    good = good.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = good.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("vectors"), F.count_if("asks").alias("queries"))
    most = sizes.orderBy(F.desc("vectors"), "size").first()
    size, count, queries = most or (1, 0, 0)
    query_blocks = max(1, math.ceil(queries / BLOCK_QUERIES))
    good = good.where(F.size("embedding") == size)
    index = vectors.sparkSession.sparkContext.broadcast(fit(good, count, size))

    probes = math.ceil(probe_share * len(index.value.centroids))
    coded_fields = {"cluster": "int", "vec_id": "long", "embedding": "array<double>", "code": "binary", "length": "double", "agreement": "double"}

    def code(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch["embedding"], batch.num_rows)
            clusters = nearest_centroids(points, index.value.centroids, 1)[:, 0]
            codes, lengths, agreement = encode(points, clusters, index.value)
            columns = [clusters.astype(np.int32), batch["vec_id"], batch["embedding"], [c.tobytes() for c in codes], lengths, agreement]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=list(coded_fields))

    def probe(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            chosen = nearest_centroids(matrix(batch["embedding"], batch.num_rows), index.value.centroids, probes)
            rows = np.repeat(np.arange(batch.num_rows), chosen.shape[1])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen.ravel().astype(np.int32)), taken["vec_id"], taken["embedding"]], names=["cluster", "query_id", "embedding"]
            )

    coded = saved(good.drop("asks").mapInArrow(code, ddl(coded_fields)))
    blocks = coded.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)").alias("block")
    every_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")
    dealt = coded.join(blocks, "cluster").select(*coded_fields, block, every_query_block)
    asked = good.where("asks").drop("asks").mapInArrow(probe, "cluster int, query_id long, embedding array<double>")
    query_block = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    asked = asked.join(blocks, "cluster").select("cluster", "query_id", "embedding", query_block, every_block)

    found_fields = {"query_id": "long", "vec_id": "long", "score": "double"}
    schema = arrow_schema(found_fields)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        return pa.Table.from_pydict(search_block(left, right, index.value, k), schema=schema)

    keys = ["cluster", "block", "query_block"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, ddl(found_fields))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
