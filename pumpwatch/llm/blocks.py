"""Vectors packed into blocks, and blocks of queries paired with blocks of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


@dataclass
class Block:
    """Ids and vectors (one row each, double precision) of equal dimension."""

    ids: np.ndarray
    vectors: np.ndarray


def clean_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """The rows (id, vector) whose id is set and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(key).isNotNull() & finite & (F.size(vector) > 0))
            .select(F.col(key).cast("long").alias("id"),
                    F.col(vector).cast("array<double>").alias("vector")))


def pack_blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack each partition's vectors, in their order, into blocks (dims, ids, vectors) of up to ``rows``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dims: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(dims), strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([values.tobytes()], pa.binary())], names=["dims", "ids", "vectors"])

        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes).tolist():
                some = pa.array(np.flatnonzero(sizes == dims))
                ids = batch.column("id").take(some).to_numpy()
                values = lists.take(some).flatten().to_numpy().reshape(-1, dims)
                for at in range(0, len(ids), rows):
                    part = (ids[at:at + rows], values[at:at + rows])
                    if sum(len(x[0]) for x in held.get(dims, [])) + len(part[0]) > rows:
                        yield block(dims)
                    held.setdefault(dims, []).append(part)
        for dims in list(held):
            yield block(dims)

    return vectors.mapInArrow(pack, "dims int, ids binary, vectors binary")


def pair_blocks(queries: DataFrame, candidates: DataFrame, groups: int) -> DataFrame:
    """Meet every block of queries with every block of candidates of the same dimension.

    Candidate blocks are dealt into ``groups``, and each query block is sent
    once to each group.
    """
    sides = [[F.col(c).alias(f"{prefix}_{c}") for c in ("ids", "vectors")] for prefix in ("q", "c")]
    sent = queries.select("dims", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"),
                          *sides[0])
    dealt = candidates.select("dims", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("part"),
                              *sides[1])
    return sent.join(dealt, ["dims", "part"]).select("dims", *[f"{p}_{c}" for p in "qc"
                                                                for c in ("ids", "vectors")])


def paired(batch: pa.RecordBatch) -> Iterator[tuple[Block, Block]]:
    """The (queries, candidates) of each row that ``pair_blocks`` made."""
    for dims, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        yield tuple(Block(np.frombuffer(parts[k], np.int64),
                          np.frombuffer(parts[k + 1], np.float64).reshape(-1, dims)) for k in (0, 2))
