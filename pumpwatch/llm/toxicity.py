"""Toxicity scores from a linear classifier on character n-grams.

A text is the set of hashed byte n-grams it holds, lower-cased. Each n-gram's
feature value is its naive Bayes log-count ratio, the log of how much more
often toxic texts hold it than clean ones; a logistic regression on these
scaled features gives the score. It is trained on a bounded sample of labelled
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.llm.sampling import labelled_sample
from pumpwatch.llm.texts import LOWER, text_chunks
from pumpwatch.sources.tables import table_path

LENGTHS = (4, 5, 6)
HASH_BITS = 20

# Bytes of text whose n-grams are in memory at once during training.
BLOCK_BYTES = 1 << 19


@dataclass
class ToxicityModel:
    """Weight per hashed n-gram (log-count ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float


def distinct_ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, end to end, and each text's bounds among them."""
    letters = LOWER[data].astype(np.uint32) + np.uint32(1)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(HASH_BITS),
                      np.diff(bounds))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    keys = []
    for length in LENGTHS:
        size = max(len(data) - length + 1, 0)
        rolled = np.full(size, length, np.uint32)
        for k in range(length):
            rolled *= np.uint32(0x01000193)
            rolled ^= letters[k:k + size]
            rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(0x9E3779B1)
        rolled >>= np.uint32(32 - HASH_BITS)
        keys.append((owner[:size] | rolled)[left[:size] >= length])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    cuts = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(HASH_BITS))
    return (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.int32), cuts


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    totals = np.zeros(len(values) + 1)
    np.cumsum(values, out=totals[1:])
    return totals[cuts[1:]] - totals[cuts[:-1]]


def train_toxicity(texts: pa.Array, toxic: np.ndarray, prior: float, steps: int = 80,
                   penalty: float = 2e-3) -> ToxicityModel:
    """Fit the log-count ratios and the regression; ``prior`` is the share of toxic texts overall."""
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32),
                             20.0 if len(toxic) and toxic.all() else -20.0)
    held = np.zeros((2, 1 << HASH_BITS), np.int32)
    for first, end, data, bounds in text_chunks(texts, BLOCK_BYTES):
        grams, cuts = distinct_ngrams(data, bounds)
        side = np.repeat(toxic[first:end], np.diff(cuts))
        for k in (0, 1):
            held[k] += np.bincount(grams[side == k], minlength=1 << HASH_BITS).astype(np.int32)
    ratios = (np.log((held[1] + 1) / (toxic.sum() + 2)) - np.log((held[0] + 1) / ((~toxic).sum() + 2)))
    used = held[0] + held[1] > 2  # an n-gram of one or two texts says little about others
    number = (np.cumsum(used) - 1).astype(np.int32)
    blocks = []
    for first, end, data, bounds in text_chunks(texts, BLOCK_BYTES):
        grams, cuts = distinct_ngrams(data, bounds)
        keep = used[grams]
        blocks.append((first, end, number[grams[keep]], np.concatenate([[0], np.cumsum(keep)])[cuts]))
    scale = ratios[used]
    # Half the weight on each class; the intercept is moved to the true prior at the end.
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weight, moment, square = (np.zeros(len(scale)) for _ in range(3))
    bias = bias_moment = bias_square = 0.0
    for step in range(1, steps + 1):
        scaled, slope, shift = weight * scale, np.zeros(len(scale)), 0.0
        for first, end, grams, cuts in blocks:
            margin = sums_between(scaled[grams], cuts) + bias
            error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic[first:end]) * importance[first:end]
            slope += np.bincount(grams, weights=np.repeat(error, np.diff(cuts)), minlength=len(scale))
            shift += error.sum()
        slope = slope * scale + penalty * weight
        moment += 0.1 * (slope - moment)
        square += 0.01 * (slope * slope - square)
        bias_moment += 0.1 * (shift - bias_moment)
        bias_square += 0.01 * (shift ** 2 - bias_square)
        rate = 0.05 * (1 - 0.9 * step / steps) / (1 - 0.9 ** step)
        debias = 1 - 0.99 ** step
        weight -= rate * moment / (np.sqrt(square / debias) + 1e-7)
        bias -= rate * bias_moment / (np.sqrt(bias_square / debias) + 1e-7)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[used] = weight * scale
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    return ToxicityModel(weights, float(bias + np.log(prior / (1 - prior))))


def toxicity_scores(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each text."""
    grams, cuts = distinct_ngrams(data, bounds)
    margin = sums_between(model.weights[grams], cuts) + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row.

    Null and empty texts get the score of a text without n-grams. Repeated rows
    are each kept; columns of the input that have the two names are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("score", "predicted")])
    schema = T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**HASH_BITS floats, of any input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = [toxicity_scores(shared.value, data, bounds)
                      for _, _, data, bounds in text_chunks(rows.column(text))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*rows.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, schema)


def learn_toxicity(labelled: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Train on about ``per_class`` toxic and as many clean texts; rows are (id, text, toxic)."""
    sample, counts = labelled_sample(labelled, "toxic", per_class)
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    return train_toxicity(sample["text"].combine_chunks(),
                          np.array(sample["toxic"].to_pylist(), dtype=bool), prior)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones.

    Documents whose id has a CRC-32 divisible by 5 are held out of training.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs.where(~held_out).join(labels, "doc_id")
                           .select(F.col("doc_id").alias("id"), "text", "toxic"))
    return (score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "score", "predicted"))
