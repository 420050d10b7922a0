"""Removal of long byte strings that already stand earlier in the corpus.

Strings that may repeat are brought together by their anchors (see ``anchors``).
A run of strings with one anchor is a segment of text. Equal segments are
collapsed to the first of them, and each later copy is repeated as a whole. The
segments that share an anchor but differ are the edges of repeated passages;
shards of them are suffix-sorted (see ``suffixes``), and the strings whose
shared prefix reaches the full length are repeats of the earliest among them.
A passage that very many documents share has more such edges than one task can
sort; their strings are told apart by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.anchors import anchor_runs
from pumpwatch.llm.suffixes import sorted_suffixes
from pumpwatch.llm.texts import mix, prefix_sums, range_hashes, text_arrays, text_chunks
from pumpwatch.session import scratch_path
from pumpwatch.sources.tables import table_path

LENGTH = 100
SHARD_BYTES = 1 << 24
# Differing segments of one anchor that are sorted together; larger groups are compared string by string.
CROWD_BYTES = 1 << 22
# Segments for one task to sort, on average. Sorting takes far longer than moving them, so Spark's own sizes are too large.
TASK_BYTES = 1 << 22


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint folder as a compact table, and read them from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs of strings with one anchor: (anchor, segment, doc_id, version, start, count)."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, _, data, bounds in text_chunks(rows.column("text")):
                found = anchor_runs(data, bounds, length)
                at = bounds[found.owner] + found.start
                segment = range_hashes(prefix_sums(data), at, at + found.count + length - 1)
                owner = pa.array(found.owner + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor.view(np.int64)),
                     pa.array(mix(segment ^ found.count.astype(np.uint64)).view(np.int64)),
                     rows.column("doc_id").take(owner), rows.column("version").take(owner),
                     pa.array(found.start, pa.int32()), pa.array(found.count, pa.int32())],
                    names=["anchor", "segment", "doc_id", "version", "start", "count"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(runs, f"anchor long, segment long, doc_id {kind}, version int, "
                                 "start int, count int")


def repeats_in_shard(texts: list[bytes], counts: np.ndarray, order: np.ndarray, starts: np.ndarray,
                     length: int) -> Iterator[tuple[int, int, int]]:
    """Ranges (segment, first, end) of string starts that repeat an earlier string of the shard.

    Segment i holds ``counts[i]`` strings; the string at offset k is earlier than
    another if (order[i], starts[i] + k) is smaller.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    # 0 stands between segments, so no shared prefix of valid strings reaches across.
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    begins = np.cumsum(sizes) - sizes
    symbols[begins + sizes - 1] = 0
    positions, groups, group = [], [], 0
    before = np.zeros(0, np.int64)
    for position, shared in sorted_suffixes(symbols, cap=length):
        tied = shared >= length
        number = group + np.cumsum(~tied)
        if tied[0] and len(before):
            positions.append(before)
            groups.append(np.array([group]))
        use = tied | np.append(tied[1:], False)
        positions.append(position[use])
        groups.append(number[use])
        group, before = int(number[-1]), position[-1:]
    positions, groups = np.concatenate(positions), np.concatenate(groups)
    owner = np.searchsorted(begins, positions, "right") - 1
    offset = positions - begins[owner]
    valid = offset < counts[owner]
    owner, offset, groups = owner[valid], offset[valid], groups[valid]
    ranked = np.lexsort((starts[owner] + offset, order[owner], groups))
    owner, offset, groups = owner[ranked], offset[ranked], groups[ranked]
    later = np.concatenate([[False], groups[1:] == groups[:-1]]) if len(groups) else groups > 0
    # A block's last suffix may be listed twice; the second entry is the same string.
    same = np.concatenate([[False], (owner[1:] == owner[:-1]) & (offset[1:] == offset[:-1])]
                          ) if len(groups) else later
    first_of_group = np.maximum.accumulate(np.where(~later, np.arange(len(groups)), 0))
    later &= ~(same & (np.arange(len(groups)) - first_of_group == 1))
    flagged = np.unique(begins[owner[later]] + offset[later])
    if not len(flagged):
        return
    cut = np.flatnonzero(np.diff(flagged) > 1) + 1
    for a, b in zip(flagged[np.append(0, cut)], flagged[np.append(cut - 1, len(flagged) - 1)],
                    strict=True):
        i = int(np.searchsorted(begins, a, "right")) - 1
        yield i, int(a - begins[i]), int(b - begins[i]) + 1


def cut_segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs (anchor, doc_id, version, start, count)."""
    lists = wanted.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("anchor", "start", "count")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            data, bounds = text_arrays(rows.column("text"))
            runs = rows.column("runs")
            owner = runs.value_parent_indices()
            flat = runs.flatten()
            start, count = (flat.field(k).to_numpy() for k in ("start", "count"))
            begin = bounds[owner.to_numpy()] + start
            whole = data.tobytes()
            for a in range(0, len(begin), 20_000):
                b = a + 20_000
                ends = begin[a:b] + count[a:b] + length - 1
                yield pa.RecordBatch.from_arrays(
                    [flat.field("anchor")[a:b], rows.column("doc_id").take(owner[a:b]),
                     rows.column("version").take(owner[a:b]), flat.field("start")[a:b],
                     flat.field("count")[a:b],
                     pa.array([whole[x:y] for x, y in zip(begin[a:b], ends, strict=True)], pa.binary())],
                    names=["anchor", "doc_id", "version", "start", "count", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(lists, ["doc_id", "version"]).mapInArrow(
        cut, f"anchor long, doc_id {kind}, version int, start int, count int, bytes binary")


def sort_segments(segments: DataFrame, length: int) -> DataFrame:
    """Suffix-sort shards of segments; returns the spans (doc_id, version, start, end) they repeat.

    All segments of an anchor must lie in one partition. They also lie in one
    shard, so they must be few enough for one task. A shard is closed at the next
    anchor after ``SHARD_BYTES``.
    """
    def shard_spans(shard: pa.Table) -> pa.RecordBatch:
        ids = shard["doc_id"].combine_chunks()
        ranked = shard.select(["doc_id", "version"]).append_column(
            "at", pa.array(np.arange(len(shard)))).sort_by([("doc_id", "ascending"),
                                                            ("version", "ascending")])
        fresh = np.ones(len(shard), dtype=bool)
        for column in ("doc_id", "version"):
            held = ranked[column].dictionary_encode().combine_chunks().indices.to_numpy()
            fresh[1:] = held[1:] != held[:-1] if column == "doc_id" else fresh[1:] | (
                held[1:] != held[:-1])
        order = np.empty(len(shard), np.int64)
        order[ranked["at"].to_numpy()] = np.cumsum(fresh)
        starts = shard["start"].to_numpy().astype(np.int64)
        found = list(repeats_in_shard(shard["bytes"].to_pylist(), shard["count"].to_numpy(), order,
                                      starts, length))
        segment, first, end = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(segment)), shard["version"].combine_chunks().take(pa.array(segment)),
             pa.array(starts[segment] + first, pa.int32()),
             pa.array(starts[segment] + end + length - 1, pa.int32())],
            names=["doc_id", "version", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            if size >= SHARD_BYTES:
                last = held[-1].column("anchor")[-1].as_py()
                anchors = rows.column("anchor").to_numpy()
                cut = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
                held.append(rows.slice(0, cut))
                rows = rows.slice(cut)
                if not len(rows):
                    continue
                yield shard_spans(pa.Table.from_batches(held))
                held, size = [], 0
            held.append(rows)
            size += rows.nbytes
        if held:
            yield shard_spans(pa.Table.from_batches(held))

    kind = segments.schema["doc_id"].dataType.simpleString()
    return segments.sortWithinPartitions("anchor").mapInArrow(
        sort, f"doc_id {kind}, version int, start int, end int")


def list_strings(segments: DataFrame, length: int) -> DataFrame:
    """Every string of the segments as a run of its own, with the columns of ``list_runs``."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                rows = batch.slice(first, 2000)
                count = rows.column("count").to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(rows)), count)
                offset = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
                sizes = count + length - 1
                at = (np.cumsum(sizes) - sizes)[owner] + offset
                data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("anchor").take(pa.array(owner)),
                     pa.array(range_hashes(prefix_sums(data), at, at + length).view(np.int64)),
                     rows.column("doc_id").take(pa.array(owner)), rows.column("version").take(pa.array(owner)),
                     pa.array(rows.column("start").to_numpy()[owner] + offset, pa.int32()),
                     pa.array(np.ones(len(owner)), pa.int32())],
                    names=["anchor", "segment", "doc_id", "version", "start", "count"])

    kind = segments.schema["doc_id"].dataType.simpleString()
    return segments.mapInArrow(strings, f"anchor long, segment long, doc_id {kind}, version int, "
                                        "start int, count int")


def first_runs(runs: DataFrame) -> DataFrame:
    """The earliest run of each segment (anchor, segment, first), and how many runs equal it (n)."""
    return runs.groupBy("anchor", "segment").agg(
        F.min(F.struct("doc_id", "version", "start", "count")).alias("first"), F.count("*").alias("n"))


def later_copies(runs: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """The spans (doc_id, version, start, end) of all runs that equal an earlier one."""
    return (runs.join(firsts, ["anchor", "segment"])
            .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))
                   | (F.col("version") != F.col("first.version")))
            .select("doc_id", "version", "start",
                    (F.col("start") + F.col("count") + (length - 1)).alias("end")))


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans (doc_id, version, start, end) covered by strings that also start earlier."""
    runs = list_runs(docs, length)
    repeated = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(runs.join(repeated, "anchor"), "repeat-runs")
    firsts = stored(first_runs(found).drop("n"), "repeat-firsts")
    differing = stored(firsts.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum(F.col("first.count") + (length - 1)).alias("size"))
        .where("n > 1").select("anchor", "size"), "repeat-anchors")

    def segments(anchors: DataFrame) -> DataFrame:
        return cut_segments(docs, firsts.join(anchors, "anchor").select("anchor", "first.*"), length)

    few = differing.where(F.col("size") <= CROWD_BYTES)
    # Spark doesn't merge partitions whose number is given.
    tasks = 1 + (few.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    spans = later_copies(found, firsts, length).unionByName(
        sort_segments(segments(few).repartition(tasks, "anchor"), length))
    crowded = differing.where(F.col("size") > CROWD_BYTES)
    if crowded.isEmpty():
        return spans
    strings = stored(list_strings(segments(crowded), length), "repeat-strings")
    return spans.unionByName(later_copies(strings, first_runs(strings).where("n > 1"), length))


def merged_spans(cuts: pa.StructArray) -> list[tuple[int, int]]:
    """The maximal ranges that a text's spans cover, in order."""
    start, end = (cuts.field(k).to_numpy() for k in ("start", "end"))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    opens = np.append(0, np.flatnonzero(start[1:] > end[:-1]) + 1)
    return list(zip(start[opens].tolist(), end[np.append(opens[1:] - 1, len(end) - 1)].tolist(), strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut out each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one. Every row of ``docs`` (doc_id, text and any other columns) is
    returned with kept, the remaining bytes, n_bytes, the size of the whole text,
    and spans, the maximal removed ranges as (start, end). A null text is empty.
    Rows that repeat both doc_id and text count as one document; rows with the
    same doc_id and other text as two. Rows without a doc_id are left whole.
    Columns of the input that have one of the added names are replaced.
    """
    added = ("kept", "n_bytes", "spans")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in (*added, "version", "cuts")])
    schema = T.StructType([*docs.schema.fields]).add("kept", "binary").add("n_bytes", "long").add(
        "spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
    docs = docs.withColumn("version", F.hash(F.coalesce("text", F.lit(""))))
    spans = find_repeats(docs.where("doc_id is not null").select("doc_id", "text", "version"), length).groupBy(
        "doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            data, bounds = text_arrays(rows.column("text"))
            kept, removed = [], []
            for i, cuts in enumerate(rows.column("cuts")):
                text = data[bounds[i]:bounds[i + 1]].tobytes()
                merged = merged_spans(cuts.values) if cuts.is_valid else []
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            rows = rows.select(schema.names[:-3])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(kept, pa.binary()), pa.array(np.diff(bounds)),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[*rows.schema.names, *added])

    return docs.join(spans, ["doc_id", "version"], "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated strings of 100 bytes, as a digest."""
    removed = remove_repeats(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return removed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
