"""Exact search for the largest inner products, in buckets of vectors of similar length.

Candidates are sorted by length and cut into buckets. A query has a threshold,
the score it already reaches among the very longest vectors. In a bucket this
becomes a cosine threshold: above 1, nothing in the bucket can matter; if high,
the query's largest coordinates bound what a matching vector's coordinates may
be; if low, only candidates that are too short are left out. The products of the
candidates that remain are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.llm.blocks import Block, clean_vectors, pack_blocks, pair_blocks, paired
from pumpwatch.sources.tables import table_path

HEAD_ROWS = 256
COORDINATES = 4
COORDINATE_COSINE = 0.5
SLACK = 1e-9


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products; double precision holds them while they are small enough."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * vectors.shape[1]
    if largest < 2.0 ** 53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Bucket:
    """Candidates of similar length, longest first."""

    def __init__(self, block: Block) -> None:
        lengths = np.sqrt((block.vectors ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = block.ids[order], block.vectors[order], lengths[order]
        self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    def candidates(self, query: np.ndarray, threshold: float) -> np.ndarray:
        """Places of all candidates that can reach ``threshold`` with the query."""
        length = np.sqrt((query ** 2).sum())
        if threshold <= 0 or not len(self.ids) or not length:
            return np.arange(len(self.ids))
        cosine = threshold / max(length * self.lengths[0], 1e-300) - SLACK
        if cosine > 1:
            return np.zeros(0, np.int64)
        long_enough = int(np.searchsorted(-self.lengths, -threshold / length * (1 - SLACK), "right"))
        kept = np.arange(long_enough)
        if cosine < COORDINATE_COSINE:
            return kept
        direction = query / length
        for axis in np.argsort(-np.abs(direction))[:COORDINATES]:
            # Both directions are unit vectors, so one coordinate bounds the whole cosine.
            own = direction[axis]
            theirs = self.directions[kept, axis]
            reach = own * theirs + np.sqrt(max(1 - own * own, 0)) * np.sqrt(np.maximum(1 - theirs ** 2, 0))
            kept = kept[reach >= cosine]
        return kept


def search(queries: Block, bucket: Bucket, head: Block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, the ids and scores of its ``k`` best candidates in the bucket."""
    for own, query in zip(queries.ids, queries.vectors, strict=True):
        reached = products(head.vectors, query)[head.ids != own] if len(head.ids) else np.zeros(0)
        threshold = float(np.partition(reached, -k)[-k]) if len(reached) >= k else -np.inf
        kept = bucket.candidates(query, threshold)
        kept = kept[bucket.ids[kept] != own]
        scores = products(bucket.vectors[kept], query)
        top = best(scores, bucket.ids[kept], k)
        yield own, bucket.ids[kept][top], scores[top]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Both tables hold (id, vector) with whole-numbered components. A query is not
    its own candidate. Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller id, and a query with fewer candidates gets them all. Vectors of
    different dimensions never meet.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sized = vectors.withColumn("length", length)
    longest = sized.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).select("id", "vector").collect()
    heads = {}
    for dims in {len(r.vector) for r in longest}:
        some = [r for r in longest if len(r.vector) == dims]
        heads[dims] = Block(np.array([r.id for r in some]), np.array([r.vector for r in some]))
    buckets = pack_blocks(sized.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
                          .select("id", "vector"))
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism,
                 int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, block in paired(batch):
                nothing = Block(np.zeros(0, np.int64), asked.vectors[:0])
                found = list(search(asked, Bucket(block), heads.get(asked.vectors.shape[1], nothing), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                     pa.array(np.concatenate([f[1] for f in found])),
                     pa.array(np.concatenate([f[2] for f in found]))], names=["query_id", "vec_id", "score"])

    near = pair_blocks(pack_blocks(queries), buckets, groups).mapInArrow(
        find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products of every 50th embedding with all others.

    Components are scaled by 256 and rounded down.
    """
    table = spark.read.parquet(table_path(root, "embeddings"))
    whole = clean_vectors(table, "vec_id", "embedding").select(
        "id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return largest_products(whole, whole.where(F.col("id") % 50 == 0), 5)
