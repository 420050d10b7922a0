"""Prefix trie of conversations: which ones begin with the same turns.

A conversation is the sequence of its turns' digests. All of them are sorted, so
that those with a common beginning stand together. In each sorted partition,
neighbours are joined by union-find in descending length of their common
prefix, and every merge makes the node where they part. Only the beginnings of a
partition's first and last conversation can go on in another one: these nodes
are passed on with sums over what hangs below them, and are merged across the
partitions at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.session import cut_lineage, scratch_path

# Turns that one sorted partition holds on average.
PARTITION_TURNS = 250_000

# Conversation ids hashed at once.
IDS_AT_ONCE = 50_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, " \
       "saved_tokens long, ends_sha256 string"
FOREST = f"{NODE}, id string, up string, tokens long, ids string"
OPEN = "id string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, " \
       "saved_tokens long"
WORD = r"[^\x20\x09-\x0D]+"
EMPTY = hashlib.sha256(b"").hexdigest()


def common_prefixes(bounds: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each sequence has in common with the next, from the start."""
    lengths, found = np.diff(bounds), np.zeros(max(len(bounds) - 2, 0), np.int64)
    alive = np.arange(len(found))
    for depth in range(int(lengths.max(initial=0))):
        alive = alive[np.minimum(lengths[alive], lengths[alive + 1]) > depth]
        alive = alive[(turns[bounds[alive] + depth] == turns[bounds[alive + 1] + depth]).all(axis=1)]
        if not len(alive):
            break
        found[alive] = depth + 1
    return found


class Forest:
    """The trie of a sorted run of conversations, with the totals of every node.

    ``turns`` are the digests of all turns end to end, ``bounds`` the conversations'
    bounds among them, and ``words`` the words of each turn's text. The first nodes
    are the ends of the conversations, by position.
    """

    def __init__(self, convs: np.ndarray, bounds: np.ndarray, turns: np.ndarray, words: np.ndarray):
        self.bounds, self.words = bounds.tolist(), words
        count = len(convs)
        self.depth, self.least = np.diff(bounds).tolist(), convs.tolist()
        self.parent: list[int | None] = [None] * count
        self.stand_in: dict[int, int] = {}  # nodes that turned out to be the same as another
        self.members, self.sample = [1] * count, list(range(count))
        self.children, self.leaf_sum, self.saved_sum = [0] * count, [0] * count, [0] * count
        self.ends = [(i, i + 1) for i in range(count)]
        self._merge_neighbours(common_prefixes(bounds, turns))

    def last_words(self, node: int) -> int:
        """Words in the node's last text."""
        depth = self.depth[node]
        return int(self.words[self.bounds[self.sample[node]] + depth - 1]) if depth else 0

    def leaves(self, node: int) -> int:
        return self.leaf_sum[node] if self.children[node] else 1

    def saved(self, node: int) -> int:
        return self.saved_sum[node] + (self.members[node] - 1) * self.last_words(node)

    def _raise_to(self, node: int, depth: int) -> int:
        """The node's ancestor at ``depth``; makes the ones in between, each with one child."""
        while self.depth[node] > depth:
            self.parent[node] = len(self.depth)
            for values, value in ((self.depth, self.depth[node] - 1), (self.parent, None),
                                  (self.least, self.least[node]), (self.members, self.members[node]),
                                  (self.sample, self.sample[node]), (self.leaf_sum, self.leaves(node)),
                                  (self.saved_sum, self.saved(node)), (self.children, 1), (self.ends, (0, 0))):
                values.append(value)
            node = self.parent[node]
        return node

    def _absorb(self, node: int, same: int) -> None:
        """Add ``same``, which stands for the same beginning, to ``node``."""
        self.least[node] = min(self.least[node], self.least[same])
        for values in (self.members, self.children, self.leaf_sum, self.saved_sum):
            values[node] += values[same]
        (a, b), (c, d) = self.ends[node], self.ends[same]
        self.ends[node] = (a, b) if c == d else (c, d) if a == b else (min(a, c), max(b, d))
        self.stand_in[same] = node

    def _merge_neighbours(self, common: np.ndarray) -> None:
        """Union-find over neighbours, longest common beginning first; ends with one root."""
        count = len(self.depth)
        lead, top = list(range(count)), list(range(count))

        def component(i: int) -> int:
            while lead[i] != i:
                lead[i] = lead[lead[i]]
                i = lead[i]
            return i

        for edge in np.argsort(-common, kind="stable").tolist():
            left, right, depth = component(edge), component(edge + 1), int(common[edge])
            top[left] = self._raise_to(top[left], depth)
            self._absorb(top[left], self._raise_to(top[right], depth))
            lead[right] = left
        self._raise_to(top[component(0)], 0)

    def real(self, node: int) -> int:
        """The node itself, or the one that it was added to."""
        while node in self.stand_in:
            node = self.stand_in[node]
        return node

    def path(self, position: int) -> list[int]:
        """The nodes of a conversation, from the root to its end."""
        found = [self.real(position)]
        while self.depth[found[-1]]:
            found.append(self.real(self.parent[found[-1]]))
        return found[::-1]


def beginnings(turns: np.ndarray) -> list[str]:
    """A digest of every beginning of a sequence of turns, the empty one first."""
    found = [hashlib.md5(b"").hexdigest()]
    for turn in turns:
        found.append(hashlib.md5(found[-1].encode() + turn.tobytes()).hexdigest())
    return found


def id_list(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def forest_rows(convs: np.ndarray, bounds: np.ndarray, turns: np.ndarray, words: np.ndarray) -> Iterator[tuple]:
    """The rows (as ``FOREST``) of a sorted run of conversations.

    Finished nodes are whole, but for the parent's conversation if the parent may go
    on elsewhere; ``up`` then names it. Nodes that may go on have an ``id``, their
    totals leave out children of that kind, and the conversations that end at them
    follow as rows with ``ids``, pieces in ascending order of ``conv_id``.
    """
    forest = Forest(convs, bounds, turns, words)
    open_ids: dict[int, str] = {}
    for position in (0, len(convs) - 1):
        open_ids |= zip(forest.path(position), beginnings(turns[bounds[position]:bounds[position + 1]]), strict=True)
    below = {node: [0, 0, 0] for node in open_ids}
    for node in open_ids:
        if forest.depth[node]:
            for k, value in enumerate((1, forest.leaves(node), forest.saved(node))):
                below[forest.real(forest.parent[node])][k] += value
    for node in range(len(forest.depth)):
        if node in forest.stand_in:
            continue
        up = forest.real(forest.parent[node]) if forest.depth[node] else None
        first, end = forest.ends[node]
        head = forest.least[node], forest.depth[node]
        if node in open_ids:
            inner = below[node]
            yield (*head, None, forest.members[node], forest.children[node] - inner[0],
                   forest.leaf_sum[node] - inner[1], forest.saved_sum[node] - inner[2], None, open_ids[node],
                   open_ids.get(up), forest.last_words(node), None)
            for at in range(first, end, IDS_AT_ONCE):
                some = convs[at:min(at + IDS_AT_ONCE, end)]
                yield (int(some[0]), *[None] * 7, open_ids[node], None, None, id_list(some))
        else:
            yield (*head, None if up in open_ids else forest.least[up], forest.members[node], forest.children[node],
                   forest.leaves(node), forest.saved(node),
                   hashlib.sha256(id_list(convs[first:end]).encode()).hexdigest() if end > first else EMPTY,
                   None, open_ids.get(up), None, None)


def join_open_nodes(rows: list[dict]) -> list[tuple]:
    """Add the totals of open nodes up to their parents: (id, conv_id, ... saved_tokens) of each."""
    by_id = {row["id"]: row for row in rows}
    for row in sorted(rows, key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["tokens"]
        up = by_id.get(row["up"])
        if up:
            for name, value in (("n_children", 1), ("n_leaves", row["n_leaves"]),
                                ("saved_tokens", row["saved_tokens"])):
                up[name] += value
    return [(row["id"], row["conv_id"], row["depth"], by_id[row["up"]]["conv_id"] if row["up"] else None,
             *[row[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]) for row in rows]


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*some), schema, strict=True)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    """The Arrow schema of a list of long and string columns."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every common or single beginning of the conversations, one row (as ``NODE``) each.

    ``turns`` has conv_id, turn, role and text, one row per turn; a conversation's
    turns are ordered by turn, null first, then by their content. Null roles and texts
    count as empty, and repeated rows as turns of their own. ``members`` may name
    further conversations (conv_id), which have no turns unless ``turns`` has them.
    Rows without a conv_id are left out. Without conversations there are no nodes.

    A conversation's digests, 24 bytes a turn, must fit in memory, its texts needn't.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
                    .alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    path = scratch_path(spark, "trie")
    (rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
     .select(F.col("conv_id").cast("long"), F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words"))
     .write.parquet(f"{path}/sequences"))
    sequences = spark.read.parquet(f"{path}/sequences")
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema(
            [("conv_id", pa.int64()), ("turns", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))]))
        if not len(table):
            return
        turns, words = table["turns"].combine_chunks(), table["words"].combine_chunks()
        digests = turns.flatten().cast(pa.binary(16))
        flat = np.frombuffer(digests.buffers()[1], np.uint64).reshape(-1, 2)[digests.offset:][:len(digests)]
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        yield from _batches(forest_rows(table["conv_id"].to_numpy(), bounds, flat, words.flatten().to_numpy()),
                            _arrow(FOREST))

    ordered = sequences.repartitionByRange(total // PARTITION_TURNS + 1, "turns", "conv_id")
    ordered.sortWithinPartitions("turns", "conv_id").mapInArrow(grow, FOREST).write.parquet(f"{path}/forest")
    forest = spark.read.schema(FOREST).parquet(f"{path}/forest")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield from _batches(join_open_nodes(rows), _arrow(OPEN))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = None
        for batch in batches:
            for one, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if one != last and last is not None:
                    yield pa.RecordBatch.from_pydict({"id": [last], "ends_sha256": [state.hexdigest()]})
                if one != last:
                    last, state = one, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if last is not None:
            yield pa.RecordBatch.from_pydict({"id": [last], "ends_sha256": [state.hexdigest()]})

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # At most the nodes along two conversations of each partition, so one task joins them.
    joined = (forest.where("id is not null and ids is null").groupBy("id", "up", "depth", "tokens")
              .agg(F.min("conv_id").alias("conv_id"), *sums).repartition(1).mapInArrow(join, OPEN))
    ends = (forest.where("ids is not null").select("id", "conv_id", "ids").repartition("id")
            .sortWithinPartitions("id", "conv_id").select("id", "ids").mapInArrow(digest, "id string, ends_sha256 string"))
    joined = cut_lineage(joined.join(ends, "id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))))
    names = [name.split()[0] for name in NODE.split(", ")]
    parents = joined.select(F.col("id").alias("up"), F.col("conv_id").alias("parent"))
    whole = (forest.where("id is null").join(parents, "up", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")))
    return whole.select(names).unionByName(joined.select(names))
