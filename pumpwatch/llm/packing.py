"""Packing documents into training sequences, each next to documents that resemble it.

Documents are tokenized once, ordered by topic and cut into shards. A document's
topic is its rarest token id that enough others hold to fill a sequence, so
documents that resemble each other meet in a shard wherever they stood in the
input. Every shard has a BM25 inverted index over its documents' token ids, with
document frequencies and the mean length taken over all documents. A seed document opens a sequence; its nearest
unused neighbours fill the rest, and what does not fit goes on in the next
sequence. Sequences are filled to the last place, and the few ids left at the
end of a shard go into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.session import scratch_path
from pumpwatch.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's makers cut texts into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
IDS = 1 << 16
WINDOW = 1024
QUERY_TERMS = 8
SHARD_IDS = 1 << 23
SATURATION, LENGTH_SHARE = 1.2, 0.75


@cache
def encoding_of(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary, loaded once per Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """The ids of each text (doc_id, ids), 16 bits each and ended by id 0; null is the empty text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(path)
        for rows in batches:
            for at in range(0, len(rows), 1000):
                some = rows.slice(at, 1000)
                ids = [encoding.encode_to_numpy(t or "", allowed_special="all").astype("<u2").tobytes()
                       + b"\0\0" for t in some.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``SHARD_IDS`` ids: (doc_ids, all ids, bounds)."""
    held, size = [], 0

    def shard() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held)
        ids = table["ids"].to_pylist()
        return (table["doc_id"].combine_chunks(), np.frombuffer(b"".join(ids), "<u2"),
                np.cumsum([0, *(len(i) // 2 for i in ids)]))

    for rows in batches:
        for at in range(0, len(rows), 500):
            held.append(rows.slice(at, 500))
            size += held[-1].column("ids").nbytes // 2
            if size >= SHARD_IDS:
                yield shard()
                held, size = [], 0
    if held:
        yield shard()


def distinct_terms(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct ids: (document, id, count), in that order."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort(owner << np.uint64(16) | ids)
    opens = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys.astype(int)
    counts = np.diff(np.append(opens, len(keys)))
    keys = keys[opens]
    return (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(IDS - 1)).astype(np.int64), counts


def term_statistics(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """Over all documents: how many hold each id, how many there are, and all ids together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = np.zeros(IDS, np.int64), 0, 0
        for _, ids, bounds in shards_of(batches):
            held += np.bincount(distinct_terms(ids, bounds)[1], minlength=IDS)
            docs, total = docs + len(bounds) - 1, total + len(ids)
        term = np.append(np.flatnonzero(held), [-1, -2])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(np.append(
            held[held > 0], [docs, total]))], names=["term", "held"])

    sums = tokens.mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    found = dict(sums.collect())  # at most one row for each id of the vocabulary
    held = np.array([found.get(i, 0) for i in range(IDS)])
    return held, found.get(-1, 0), found.get(-2, 0)


def order_by_topic(tokens: DataFrame, held: np.ndarray, enough: int) -> DataFrame:
    """The documents (doc_id, ids) in the order of their topics, over all partitions.

    A topic is the rarest id of a document that at least ``enough`` documents hold.
    Partitions are ranges of topics and of hashed doc_ids within a topic, so a very
    common topic is spread over several.
    """
    # Each id's place from rarest to most common; ids that too few documents hold come last.
    place = np.empty(IDS, np.int32)
    place[np.lexsort((held, held < enough))] = np.arange(IDS)

    def add_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                some = rows.slice(at, 500)
                ids = some.column("ids").to_pylist()
                starts = np.cumsum([0, *(len(i) // 2 for i in ids)])[:-1]
                topic = np.minimum.reduceat(place[np.frombuffer(b"".join(ids), "<u2")], starts)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(topic)],
                                                 names=["doc_id", "ids", "topic"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    order = ["topic", F.xxhash64("doc_id")]
    return (tokens.mapInArrow(add_topic, f"doc_id {kind}, ids binary, topic int")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids"))


class ShardIndex:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean: float) -> None:
        doc, term, count = distinct_terms(ids, bounds)
        size = np.diff(bounds)[doc] / mean
        weight = rarity[term] * count * (SATURATION + 1) / (
            count + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size))
        by_term = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.begins = np.searchsorted(term[by_term], np.arange(IDS + 1))
        # A document asks for its rarest ids that other documents of the shard hold too.
        known = np.flatnonzero(np.diff(self.begins)[term] > 1)
        known = known[np.lexsort((-rarity[term[known]], doc[known]))]
        self.terms, self.asks = term[known], np.searchsorted(doc[known], np.arange(len(bounds)))

    def neighbours(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """All unused documents that share an id with ``doc``.

        Those that share one of its ``QUERY_TERMS`` rarest ids come first, by
        score, then those that share one of the next ids, and so on. The caller
        marks each as used before it takes the next.
        """
        for at in range(self.asks[doc], self.asks[doc + 1], QUERY_TERMS):
            terms = self.terms[at:min(at + QUERY_TERMS, self.asks[doc + 1])]
            spans = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
            docs = np.concatenate([self.docs[s] for s in spans])
            free = unused[docs]
            found, place = np.unique(docs[free], return_inverse=True)
            scores = np.bincount(place, np.concatenate([self.weights[s] for s in spans])[free])
            yield from found[np.lexsort((found, -scores))].tolist()


def packing_order(index: ShardIndex, sizes: np.ndarray, window: int) -> list[int]:
    """All documents of a shard: each seed is followed by the neighbours that fill its sequence."""
    unused, order, place, next_seed = np.ones(len(sizes), dtype=bool), [], 0, 0
    seed = None
    while True:
        if seed is None:
            while next_seed < len(sizes) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(sizes):
                return order
            seed = next_seed
            unused[seed] = False
            order.append(seed)
            place = (place + int(sizes[seed])) % window
        room, last = window - place, None
        for doc in index.neighbours(seed, unused) if place else []:
            unused[doc] = False
            order.append(doc)
            last, room = doc, room - int(sizes[doc])
            if room <= 0:
                break
        place = (window - room) % window
        # A neighbour that runs on into the next sequence is that sequence's seed.
        seed = last if room < 0 else None


def cut_pieces(sizes: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay documents end to end and cut: (document, start, length, sequence, offset).

    Whole windows come first; the rest is cut into sequences of falling powers of two.
    """
    total = int(sizes.sum())
    ends = list(range(window, total + 1, window))
    rest = total % window
    for bit in reversed(range(window.bit_length())):
        if rest >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    sequence, at, opened = 0, 0, 0
    for doc, size in enumerate(sizes.tolist()):
        start = 0
        while start < size:
            length = min(size - start, ends[sequence] - at)
            yield doc, start, length, sequence, at - opened
            start, at = start + length, at + length
            if at == ends[sequence]:
                sequence, opened = sequence + 1, at


def pack_documents(docs: DataFrame, path: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``window`` ids.

    Returns one row per piece of a document: doc_id, start (its ids before the
    piece), length, doc_tokens (all its ids, with the closing id 0), sequence_id,
    offset (the place in the sequence) and ids (32 bits each, little-endian).
    A null or empty text is its closing id alone. Repeated rows are each packed.
    ``path`` names the vocabulary file, readable by every executor. The ids are
    kept in the shared checkpoint folder between counting and packing.
    """
    stored = scratch_path(docs.sparkSession, "packing-ids")
    tokenize(docs, path).write.parquet(stored)
    tokens = docs.sparkSession.read.parquet(stored)
    held, count, total = term_statistics(tokens)
    rarity = np.log1p((count - held + 0.5) / (held + 0.5))
    mean = total / max(count, 1)
    ordered = order_by_topic(tokens, held, 1 + math.ceil(window / max(mean, 1)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for doc_ids, ids, bounds in shards_of(batches):
            sizes = np.diff(bounds)
            order = np.array(packing_order(ShardIndex(ids, bounds, rarity, mean), sizes, window))
            pieces = np.array(list(cut_pieces(sizes[order], window)), np.int64)
            for at in range(0, len(pieces), 5000):
                doc, start, length, sequence, offset = pieces[at:at + 5000].T
                doc = order[doc]
                begin = bounds[doc] + start
                cut = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begin, begin + length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]),
                     pa.array(sequence + first), pa.array(offset), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(pieces[-1, 3]) + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(pack, f"doc_id {kind}, start long, length long, doc_tokens long, "
                                    "sequence_id long, offset long, ids binary")


def document_packing(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of at most 1,024 ids, each with its ids' CRC-32.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")
