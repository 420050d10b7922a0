"""Sparse document-term matrix: one global word dictionary and rows in shards.

Documents are cut into shards of about ``SHARD_BYTES`` of text. Each shard first
numbers its own words; the words of all shards together make the dictionary, and
its ids then replace the shards' own numbers. So texts are read once, and what is
shuffled are the different words of each shard and the matrix itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.texts import IS_SPACE, text_chunks, word_spans
from pumpwatch.session import scratch_path

# Text of one shard; a longer document is a shard of its own.
SHARD_BYTES = 12 << 20


@dataclass
class TermMatrix:
    """``dictionary`` (word, id) and ``shards`` in compressed sparse row form.

    A shard has ``rows``, what was given for each of its documents; ``bounds``,
    where each row starts and the last one ends among its entries; and
    ``columns`` and ``counts``, the word id of every entry and how often the
    document holds that word. Ids are unique, but not without gaps.
    """

    dictionary: DataFrame
    shards: DataFrame


def count_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts, and row bounds, word numbers and counts of their matrix."""
    starts, ends = word_spans(data, bounds)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    del ends
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~IS_SPACE[data]])).dictionary_encode()
    width = max(len(words.dictionary), 1)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
    entries, counts = np.unique(owner * width + words.indices.to_numpy(), return_counts=True)
    rows = np.searchsorted(entries, np.arange(len(bounds)) * width)
    return words.dictionary, rows, entries % width, counts


def pack_entries(columns: np.ndarray, counts: np.ndarray) -> bytes:
    """A shard's entries as compressed bytes: steps between word numbers, then counts."""
    return pa.compress(np.concatenate([np.diff(columns, prepend=0), counts]).astype(np.int32).tobytes(),
                       codec="zstd", asbytes=True)


def unpack_entries(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers and counts of ``size`` packed entries."""
    both = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.int32)
    return np.cumsum(both[:size]), both[size:]


def _lists(values: pa.Array | np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """One list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def term_matrix(docs: DataFrame) -> TermMatrix:
    """Count the words of whole texts; ``docs`` has ``text`` and a struct ``row`` that is carried along.

    Words are runs of bytes other than ASCII white space, case-sensitive. Null
    and empty texts have rows without entries, and repeated rows each have one.

    The session's Arrow batches are set to ``SHARD_BYTES``, and stay so: larger ones
    would only fill the workers' memory.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SHARD_BYTES))
    carried = docs.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column("text"), SHARD_BYTES):
                words, rows, columns, counts = count_terms(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), _lists(batch.column("row").slice(first, end - first)),
                     _lists(words.cast(pa.string())), _lists(rows, pa.int32()), pa.array([pack_entries(columns, counts)])],
                    names=["shard", "rows", "words", "bounds", "entries"])
                number += 1

    path = scratch_path(spark, "terms")
    (docs.select("text", "row").mapInArrow(
        cut, f"shard long, rows array<{carried}>, words array<string>, bounds array<int>, entries binary"
        ).write.parquet(f"{path}/shards"))
    local = spark.read.parquet(f"{path}/shards")
    (local.select(F.explode("words").alias("word")).distinct()
     .select("word", F.monotonically_increasing_id().alias("id")).write.parquet(f"{path}/dictionary"))
    dictionary = spark.read.parquet(f"{path}/dictionary")
    ids = (local.select("shard", F.posexplode("words").alias("at", "word")).join(dictionary, "word")
           .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("at", "id"))).alias("found"))
           .select("shard", F.col("found.id").alias("ids")))

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                ids, bounds = one.column("ids").flatten().to_numpy(), one.column("bounds").flatten()
                columns, counts = unpack_entries(one.column("entries")[0].as_py(), bounds[-1].as_py())
                yield pa.RecordBatch.from_arrays(
                    [*one.select(["shard", "rows", "bounds"]).columns,
                     _lists(ids[columns] if len(ids) else ids, pa.int64()), _lists(counts, pa.int32())],
                    names=["shard", "rows", "bounds", "columns", "counts"])

    shards = local.drop("words").join(ids, "shard", "left").mapInArrow(
        translate, f"shard long, rows array<{carried}>, bounds array<int>, columns array<long>, counts array<int>")
    return TermMatrix(dictionary, shards)


def row_totals(matrix: TermMatrix) -> DataFrame:
    """For each document its carried ``row``, ``words`` (sum of its counts) and ``distinct_words`` (its entries)."""
    carried = matrix.shards.schema["rows"].dataType.elementType.simpleString()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                bounds = one.column("bounds").flatten().to_numpy()
                sums = np.concatenate([[0], np.cumsum(one.column("counts").flatten().to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [one.column("rows").flatten(), pa.array(np.diff(sums[bounds]), pa.int64()),
                     pa.array(np.diff(bounds), pa.int64())], names=["row", "words", "distinct_words"])

    return matrix.shards.select("rows", "bounds", "counts").mapInArrow(
        total, f"row {carried}, words long, distinct_words long")
