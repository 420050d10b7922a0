"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document is the set of its word shingles. Its signature holds ``VALUES``
minima of 16 bits each; two sets of similarity s differ in a share 1 - s of
them. All pairs of signatures that differ in at most ``DISTANCE`` values are
found with several indexes: the signature is cut into ``CHUNKS`` parts, so one
part of such a pair differs in at most ``DISTANCE // CHUNKS`` values
(pigeonhole), and each part is indexed once for every choice of values left out.
Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.components import connected_components
from pumpwatch.llm.texts import mix, shingle_hashes, text_chunks, word_hashes
from pumpwatch.session import cut_lineage, keep
from pumpwatch.sources.tables import table_path

VALUES = 24
CHUNKS = 6
DISTANCE = 11
COUNTER_BITS = 20
# Sets from which on a cluster gets a centre; fewer are as quickly compared without.
LARGE = 10
SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, bounds in text_chunks(column):
        hashes, cuts = shingle_hashes(*word_hashes(data, bounds), width)
        for i in range(len(cuts) - 1):
            yield np.unique(hashes[cuts[i]:cuts[i + 1]])


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit identity of a whole set."""
    return int((mix(shingles + np.uint64(1)).sum(dtype=np.uint64)).astype(np.int64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each non-empty set, one row of ``VALUES`` 16-bit minima each."""
    flat = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), VALUES), np.int16)
    for k, seed in enumerate(SEEDS):
        draw = (flat ^ seed) * np.uint32(0x85EBCA6B)
        draw ^= draw >> np.uint32(13)
        draw *= np.uint32(0xC2B2AE35)
        draw ^= draw >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(draw, starts).astype(np.uint16).view(np.int16)
    return out


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (doc_id, text): doc_id, version, n_shingles, set_id and signature.

    ``version`` is the text's hash; an empty set has a null set_id and signature.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, digests, signed = [], [], []
            held: list[np.ndarray] = []
            for one in shingle_sets(rows.column("text"), width):
                sizes.append(len(one))
                digests.append(set_digest(one) if len(one) else None)
                if len(one):
                    held.append(one)
                if sum(map(len, held[-1:])) > 50_000 or len(held) >= 200:
                    signed.append(signatures(held))
                    held = []
            if held:
                signed.append(signatures(held))
            flat = np.concatenate(signed) if signed else np.zeros((0, VALUES), np.int16)
            has = np.array(sizes, dtype=bool)
            offsets = np.concatenate([[0], np.cumsum(has * VALUES)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()),
                                             mask=pa.array(~has)) if len(has) else pa.array(
                                                 [], pa.list_(pa.int16()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("version"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.int64()), lists],
                names=["doc_id", "version", "n_shingles", "set_id", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version")).mapInArrow(
        sign, f"doc_id {kind}, version long, n_shingles long, set_id long, signature array<short>")


def index_keys(signature: Column) -> Column:
    """All index keys of a signature: one for each part and each choice of values left out of it."""
    size, errors = VALUES // CHUNKS, DISTANCE // CHUNKS
    return F.array(*[
        F.xxhash64(F.lit(chunk), F.lit(number), *[signature[chunk * size + at] for at in kept])
        for chunk in range(CHUNKS)
        for number, kept in enumerate(combinations(range(size), size - errors))])


def confirm_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is at least ``percent``, from their whole texts."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            good = []
            for a, b, x, y in zip(rows.column("a").to_pylist(), rows.column("b").to_pylist(),
                                  shingle_sets(rows.column("text_a"), width),
                                  shingle_sets(rows.column("text_b"), width), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common)
                            and set_digest(x) == a and set_digest(y) == b)
            yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long"))


def majority_shingles(texts: DataFrame, width: int) -> DataFrame:
    """The centre of each large cluster: the shingles that stand in more than half of its sets (cluster, centre)."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, data, bounds in text_chunks(rows.column("text")):
                hashes, cuts = shingle_hashes(*word_hashes(data, bounds), width)
                clusters = np.repeat(rows.column("cluster").to_numpy()[first:end], np.diff(cuts))
                owners = np.repeat(np.arange(first, end), np.diff(cuts))
                order = np.lexsort((hashes, owners))
                hashes, owners, clusters = hashes[order], owners[order], clusters[order]
                once = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[:len(hashes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(clusters[once]), pa.array(hashes[once].view(np.int64))], names=["cluster", "shingle"])

    sizes = keep(texts.groupBy("cluster").agg(F.count("*").alias("size")).where(F.col("size") >= LARGE), "near-sizes")
    counts = texts.join(sizes, "cluster").select("cluster", "text").mapInArrow(explode, "cluster long, shingle long").groupBy(
        "cluster", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    return (counts.join(sizes, "cluster").where("2 * n > size")
            .groupBy("cluster").agg(F.collect_list("shingle").alias("centre")))


def rare_differences(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """What tells each set from the centre of its cluster, rarest first, as far as similar sets can't all lack it.

    Takes rows of set_id, cluster, centre, text and any other columns, and returns
    all but centre and text with shingle, left and excess. ``shingle`` is one that
    only the set or only the centre has, and ``left`` the number of the set's
    differences from this one on. If two sets with d and e differences share c of
    them, d + e - 2c shingles stand in only one of both. So their similarity
    reaches ``percent`` just if 2c (100 + percent) is at least the sum of their
    ``excess``: d (100 + percent) less the set's size times (100 - percent). One row
    of each set, without a shingle, stands for the set as a whole.

    The order goes by counts in ``2**COUNTER_BITS`` hashed counters, then by hash;
    shingles that share a counter only make it less selective.
    """
    others = [c for c in texts.columns if c not in ("centre", "text")]

    def differences(rows: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        """Row, size and differences of each set; other texts under its first doc_id are passed over."""
        centres = rows.column("centre")
        bounds, flat = centres.offsets.to_numpy(), centres.values.to_numpy().view(np.uint64)
        for i, (owner, one) in enumerate(zip(rows.column("set_id").to_pylist(),
                                             shingle_sets(rows.column("text"), width), strict=True)):
            if len(one) and set_digest(one) == owner:
                yield i, len(one), np.setxor1d(one, flat[bounds[i]:bounds[i + 1]], assume_unique=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        for rows in batches:
            for _, _, one in differences(rows):
                np.add.at(counters, one >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counters[used])], names=["slot", "n"])

    summed = (texts.select("set_id", "centre", "text").mapInArrow(count, "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    counters[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counters)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            owners, shingles, left, excess = [], [], [], []
            for i, size, one in differences(rows):
                over = len(one) * (100 + percent) - size * (100 - percent)
                # A similar set has at most size * 100 / percent shingles, and as many differences as both share.
                common = max(1, -(-(over * percent - size * (100 - percent) * 100) // (percent * (100 + percent))))
                order = np.lexsort((one, shared.value[one >> np.uint64(64 - COUNTER_BITS)]))
                shingles += [None, *one[order[:max(0, len(one) - common + 1)]].view(np.int64).tolist()]
                taken = len(shingles) - len(left)
                left += range(len(one) + 1, len(one) + 1 - taken, -1)
                owners += [i] * taken
                excess += [over] * taken
            kept = rows.select(others).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(shingles, pa.int64()), pa.array(left, pa.int64()),
                 pa.array(excess, pa.int64())], names=[*others, "shingle", "left", "excess"])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.mapInArrow(first, f"{kinds}, shingle long, left long, excess long")


def unlinked_pairs(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets of different components that may be similar, enough of them to join all that are.

    ``texts`` holds set_id, component, cluster, signature and text; similar sets
    lie in one cluster. Sets near the centre of their cluster are similar whatever
    their differences are, and then also similar to the set nearest to it: one pair each
    joins them. All others must share differences, which few sets of a large group do.
    """
    centred = cut_lineage(texts.join(keep(majority_shingles(texts, width), "near-centres"), "cluster", "left")
                          .withColumn("centre", F.coalesce("centre", F.array().cast("array<bigint>"))))
    rare = rare_differences(centred, width, percent)
    whole = rare.where("shingle is null").select("cluster", "set_id", "component", "excess")
    nearest = whole.groupBy("cluster").agg(F.min(F.struct("excess", "set_id", "component")).alias("nearest"))
    central = (whole.join(nearest, "cluster")
               .where("excess + nearest.excess <= 0 and component != nearest.component")
               .select(F.col("nearest.set_id").alias("a"), F.col("set_id").alias("b")))
    x, y = rare.alias("x"), rare.alias("y")
    differ = F.size(F.filter(F.zip_with("x.signature", "y.signature", lambda p, q: p != q), lambda d: d))
    # From their first common difference on, a similar pair has enough left in both sets.
    enough = F.least("x.left", "y.left") * (2 * (100 + percent)) >= F.col("x.excess") + F.col("y.excess")
    return (x.join(y, (F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.component") != F.col("y.component"))
                   & enough & (differ <= DISTANCE))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).unionByName(central).distinct())


def linked_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The group of each text of (doc_id, text): doc_id, version, n_shingles and component.

    ``version`` is the text's xxhash64, which tells rows with one doc_id apart.
    ``component`` is null for texts without words.

    Equal sets are one node. Each index bucket first links its sets to the
    smallest one, which joins most groups of copies with as many pairs as they
    have members. Buckets that still hold several components form clusters. Their
    sets are then compared with each other, but only where they differ from what
    most of the cluster has in common in the same rare way, as linked sets do unless
    both are close to it. So few texts of a large group that resemble each other, but
    not enough, are compared in pairs, and no link that the index finds is left out.
    """
    signed = cut_lineage(sign_documents(docs, width))
    nodes = (signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
             .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    keys = nodes.select("set_id", F.explode(index_keys(F.col("signature"))).alias("key"))
    buckets = (keys.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
               .where("leader < last").drop("last"))
    shared = cut_lineage(keys.join(buckets, "key"))
    texts = cut_lineage(shared.select("set_id").distinct().join(nodes, "set_id")
                        .join(docs.select("doc_id", "text"), "doc_id")
                        .select("set_id", "signature", "text"))

    pairs = (shared.where("set_id > leader")
             .select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct())
    links = cut_lineage(confirm_links(pairs, texts, width, percent))
    joined = connected_components(links)

    placed = (shared.join(joined, shared["set_id"] == joined["node"], "left")
              .select("key", "set_id", F.coalesce("component", "set_id").alias("component")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").drop("high"))
    unsettled = cut_lineage(placed.join(mixed, "key").select("set_id", "component", "low").distinct())
    clusters = connected_components(unsettled.select(F.col("low").alias("a"), F.col("component").alias("b")))
    unsettled = (unsettled.select("set_id", "component").distinct()
                 .join(clusters.select(F.col("node").alias("component"), F.col("component").alias("cluster")),
                       "component", "left")
                 .withColumn("cluster", F.coalesce("cluster", "component")))
    rest = unlinked_pairs(unsettled.join(texts, "set_id"), width, percent)
    more = cut_lineage(confirm_links(rest, texts, width, percent))
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))

    return (signed.join(joined, signed["set_id"] == joined["node"], "left")
            .select("doc_id", "version", "n_shingles", F.coalesce("component", "set_id").alias("component")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by a similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Words are runs of non-space bytes with
    A-Z lower-cased; shingles are runs of ``width`` of them, or all words of a
    shorter text. Texts that are null or without words are linked with nothing,
    and so are rows without a doc_id. Rows that repeat a doc_id are kept, each
    grouped by its own text.
    """
    grouped = linked_texts(docs, width, percent)
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("component").isNull() | F.col("doc_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def later_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The texts (doc_id, version) of each group but the first; ``version`` is the text's xxhash64."""
    grouped = linked_texts(docs, width, percent).where("component is not null and doc_id is not null")
    own = F.struct("doc_id", "version")
    firsts = grouped.groupBy("component").agg(F.min(own).alias("first"))
    return grouped.join(firsts, "component").where(own != F.col("first")).select("doc_id", "version").distinct()


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, a similarity of 0.85 or more."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return (near_duplicates(docs, width=3, percent=85)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
