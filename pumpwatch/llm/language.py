"""Language identification with a bidirectional gated recurrent network over bytes.

Every text is read whole, in windows of bytes. A recurrent layer runs over each
window forwards, another backwards, and together they give every byte position
a probability per language; a text's probabilities are the means over its
positions. The network is trained in NumPy by backpropagation through time, on
a bounded sample of labelled texts.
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
from pumpwatch.llm.texts import text_arrays, text_chunks
from pumpwatch.sources.tables import table_path

WINDOW = 64
UNITS = 8
PAD = 255  # a byte that UTF-8 never uses fills the last window of a text
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights per direction: input table (256, 3u), recurrent (u, 3u), output (u, languages).

    The columns of the first two are the reset gate, the update gate and the
    candidate state, ``u`` columns each. ``clarity`` is how sure the trained network
    is at each position of its own texts, on average.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    outputs: list[np.ndarray]
    bias: np.ndarray
    clarity: float = 1.0

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, *self.outputs, self.bias]


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows (count, WINDOW) padded with PAD, and the text number of each."""
    counts = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    start = bounds[owner] + (np.arange(len(owner)) - first[owner]) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    cut = np.where(at < bounds[owner + 1][:, None], data[np.minimum(at, len(data) - 1)], PAD)
    return cut.astype(np.uint8), owner


def run_direction(cuts: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray,
                  keep: list | None = None) -> np.ndarray:
    """States (positions, windows, u) of one layer; ``keep`` collects what training needs."""
    units = recurrent.shape[0]
    # Separate tables for the gates and the candidate keep every array contiguous.
    gate_inputs, gate_recurrent = (np.ascontiguousarray(x[:, :2 * units]) * np.float32(0.5)
                                   for x in (inputs, recurrent))
    own_inputs, own_recurrent = (np.ascontiguousarray(x[:, 2 * units:])
                                 for x in (inputs, recurrent))
    columns = np.ascontiguousarray(cuts.T).astype(np.intp)
    state = np.zeros((cuts.shape[0], units), np.float32)
    states = np.empty((cuts.shape[1], cuts.shape[0], units), np.float32)
    for t, column in enumerate(columns):
        # A logistic gate is a rescaled tanh, which NumPy evaluates in vector registers.
        gates = gate_inputs.take(column, axis=0, mode="clip")
        gates += state @ gate_recurrent
        np.tanh(gates, out=gates)
        gates += 1
        gates *= np.float32(0.5)
        reset, update = gates[:, :units], gates[:, units:]
        inner = state @ own_recurrent
        candidate = own_inputs.take(column, axis=0, mode="clip")
        candidate += reset * inner
        np.tanh(candidate, out=candidate)
        if keep is not None:
            keep.append((state, reset, update, candidate, inner))
        state = state - candidate
        state *= update
        state += candidate
        states[t] = state
    return states


def position_probabilities(net: Network, cuts: np.ndarray, keep: tuple | None = None
                           ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Probabilities (positions, windows, languages), and the states of both directions."""
    kept = keep or (None, None)
    states = [run_direction(cuts, net.inputs[0], net.recurrent[0], kept[0]),
              run_direction(cuts[:, ::-1], net.inputs[1], net.recurrent[1], kept[1])[::-1]]
    scores = states[0] @ net.outputs[0] + states[1] @ net.outputs[1] + net.bias
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[2],) * 2, np.float32)  # a sum along the short axis
    return scores, states


def back_direction(cuts: np.ndarray, recurrent: np.ndarray, kept: list, slope: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, from the slopes of the states."""
    units = recurrent.shape[0]
    by_input = np.zeros((256, 3 * units), np.float32)
    by_recurrent = np.zeros_like(recurrent)
    carried = np.zeros_like(slope[0])
    for t in range(cuts.shape[1] - 1, -1, -1):
        state, reset, update, candidate, inner = kept[t]
        total = slope[t] + carried
        d_candidate = total * (1 - update) * (1 - candidate * candidate)
        d_update = total * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * inner * reset * (1 - reset)
        d_input = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_state = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        np.add.at(by_input, cuts[:, t], d_input)
        by_recurrent += state.T @ d_state
        carried = total * update + d_state @ recurrent.T
    return by_input, by_recurrent


def gradients(net: Network, cuts: np.ndarray, target: np.ndarray
              ) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all text positions, and its gradient by each parameter."""
    kept: tuple[list, list] = ([], [])
    probabilities, states = position_probabilities(net, cuts, kept)
    real = (cuts != PAD).T.astype(np.float32)
    picked = probabilities[:, np.arange(len(target)), target]
    loss = float(-(np.log(picked + 1e-9) * real).sum() / real.sum())
    slope = probabilities
    slope[:, np.arange(len(target)), target] -= 1
    slope *= (real / real.sum())[:, :, None]
    outputs = [np.einsum("tbu,tbl->ul", s, slope, optimize=True) for s in states]
    forward = back_direction(cuts, net.recurrent[0], kept[0], slope @ net.outputs[0].T)
    backward = back_direction(cuts[:, ::-1], net.recurrent[1], kept[1],
                              (slope @ net.outputs[1].T)[::-1])
    return loss, [forward[0], backward[0], forward[1], backward[1], *outputs,
                  slope.sum(axis=(0, 1))]


def start_network(languages: list[str], rng: np.random.Generator, units: int = UNITS) -> Network:
    """Small random weights."""
    def draw(*shape):
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    return Network(languages, [draw(256, 3 * units) for _ in range(2)],
                   [draw(units, 3 * units) for _ in range(2)],
                   [draw(units, len(languages)) for _ in range(2)],
                   np.zeros(len(languages), np.float32))


def train_network(texts: pa.Array, labels: list[str], per_class: int = 1500, epochs: int = 5,
                  batch: int = 256, rate: float = 0.02) -> Network:
    """Train on up to ``per_class`` windows of each language, drawn from the given texts.

    Without any text the network knows no language, and finds every text undetermined.
    """
    rng = np.random.default_rng(5)
    languages = sorted(set(labels))
    if not languages:
        return start_network([], rng)
    cuts, owner = windows_of(*text_arrays(texts))
    target = np.searchsorted(languages, np.array(labels, dtype=str))[owner]
    order = rng.permutation(len(cuts))
    chosen = np.concatenate([order[target[order] == k][:per_class] for k in range(len(languages))])
    cuts, target = cuts[chosen], target[chosen]
    net = start_network(languages, rng)
    means = [np.zeros_like(p) for p in net.parameters()]
    squares = [np.zeros_like(p) for p in net.parameters()]
    step, steps = 0, epochs * -(-len(cuts) // batch)
    for _ in range(epochs):
        shuffled = rng.permutation(len(cuts))
        for at in range(0, len(cuts), batch):
            step += 1
            some = shuffled[at:at + batch]
            _, slopes = gradients(net, cuts[some], target[some])
            pace = rate * (1 - 0.9 * step / steps)
            for p, g, m, s in zip(net.parameters(), slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    some = cuts[::len(cuts) // 1000 + 1]
    net.clarity = float(position_probabilities(net, some)[0].max(axis=2)[(some != PAD).T].mean())
    return net


def text_probabilities(net: Network, data: np.ndarray, bounds: np.ndarray,
                       batch: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Mean probability of each language over all byte positions of each text, and of the likeliest one at each."""
    cuts, owner = windows_of(data, bounds)
    pooled, clear = np.zeros((len(bounds) - 1, len(net.languages))), np.zeros(len(bounds) - 1)
    for at in range(0, len(cuts), batch):
        some = cuts[at:at + batch]
        probabilities, _ = position_probabilities(net, some)
        probabilities *= (some != PAD).T[:, :, None]
        np.add.at(pooled, owner[at:at + batch], probabilities.sum(axis=0))
        np.add.at(clear, owner[at:at + batch], probabilities.max(axis=2).sum(axis=0))
    sizes = np.maximum(np.diff(bounds), 1)
    return pooled / sizes[:, None], clear / sizes


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    folded = data | 32
    ascii_letters = np.concatenate([[0], np.cumsum((folded >= 97) & (folded <= 122))])
    found = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
    for i in np.flatnonzero(~found):
        text = data[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def predict_languages(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability, 0 to 1) and ``clarity`` to every row.

    ``clarity`` is how sure the network is at each position, on average. A text that
    mixes languages has a low score but a high clarity; one in no known language has
    both low. A null text, and one without any letter, gets ``und`` with 0 in both.
    Repeated rows are each kept; columns of the input that have these names are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score", "clarity")])
    schema = (T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
              .add("clarity", "double"))
    names = np.array([*net.languages, UNDETERMINED], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            best, score, clarity = np.full(len(rows), len(names) - 1), np.zeros(len(rows)), np.zeros(len(rows))
            for first, end, data, bounds in text_chunks(rows.column(text)):
                if not len(net.languages) or not len(data):
                    continue
                (pooled, clear), known = text_probabilities(net, data, bounds), has_letter(data, bounds)
                best[first:end] = np.where(known, pooled.argmax(axis=1), len(names) - 1)
                score[first:end] = np.where(known, pooled.max(axis=1), 0).clip(0, 1)
                clarity[first:end] = np.where(known, clear, 0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(clarity)],
                names=[*rows.schema.names, "lang_pred", "score", "clarity"])

    return docs.mapInArrow(label, schema)


def learn_languages(labelled: DataFrame, texts_per_language: int = 400) -> Network:
    """Train on about ``texts_per_language`` texts of each value of ``lang``; rows are (id, text, lang)."""
    sample, _ = labelled_sample(labelled, "lang", texts_per_language)
    return train_network(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of training.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return (predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), net)
            .select("doc_id", "held_out", "lang_pred", "score"))
