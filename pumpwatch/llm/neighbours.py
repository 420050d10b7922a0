"""Approximate nearest neighbours by a few stable random projections.

Vectors are projected on ``PROJECTIONS`` random normal directions. The squared
projected distance of two vectors, divided by their true one, follows a
chi-square distribution whatever the vectors are. A kd-tree over the projected
candidates hands out leaves in the order of their projected distance, and their
vectors are verified in full, until the test holds: any candidate still to come,
if it were nearer than the k-th found, would have shown up with probability
``CERTAINTY`` already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.llm.blocks import Block, clean_vectors, pack_blocks, pair_blocks, paired
from pumpwatch.sources.tables import table_path

PROJECTIONS = 8
LEAF_ROWS = 32
CERTAINTY = 0.97


def chi_square_share(value: float, degrees: int = PROJECTIONS) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half, term, total = value / 2, 1.0, 1.0
    for k in range(1, degrees // 2):
        term *= half / k
        total += term
    return 1 - math.exp(-half) * total


def chi_square_bound(share: float) -> float:
    """The value below which ``share`` of the distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle) < share else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over projected vectors: leaves of rows and the box that holds each."""

    def __init__(self, block: Block) -> None:
        dims = block.vectors.shape[1]
        self.directions = np.random.default_rng(11).standard_normal((dims, PROJECTIONS))
        points = block.vectors @ self.directions
        self.block, self.leaves, waiting = block, [], [np.arange(len(points))]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            axis = int(np.ptp(points[rows], axis=0).argmax())
            half = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], half)]
            waiting += [rows[:half], rows[half:]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, own: int, query: np.ndarray, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found; ``stop`` is the chi-square bound of the test."""
        point = query @ self.directions
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = (gaps ** 2).sum(axis=1)
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(gaps, kind="stable"):
            if len(ids) == k and gaps[leaf] > stop * distances[-1] ** 2:
                break
            rows = self.leaves[leaf]
            rows = rows[self.block.ids[rows] != own]
            found = np.sqrt(((self.block.vectors[rows] - query) ** 2).sum(axis=1))
            ids, distances = np.append(ids, self.block.ids[rows]), np.append(distances, found)
            order = np.lexsort((ids, distances))[:k]
            ids, distances = ids[order], distances[order]
        return ids, distances


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, certainty: float = CERTAINTY
                       ) -> DataFrame:
    """About the ``k`` nearest candidates of each query by Euclidean distance.

    Both tables hold (id, vector). A query is not its own candidate. Returns
    query_id, rank (from 1), vec_id and score, the exact distance; ties go to the
    smaller id, and a query with fewer candidates gets them all. Each true
    neighbour is found with a probability of at least ``certainty``. Vectors of
    different dimensions never meet.
    """
    stop = chi_square_bound(certainty)
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism,
                 int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, block in paired(batch):
                tree = ProjectedTree(block)
                found = [tree.nearest(own, query, k, stop)
                         for own, query in zip(asked.ids, asked.vectors, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked.ids, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "vec_id", "score"])

    near = pair_blocks(pack_blocks(queries), pack_blocks(vectors), groups).mapInArrow(
        find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every 100th one; zero vectors take no part."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    vectors = clean_vectors(table, "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 100 == 0), 10)
