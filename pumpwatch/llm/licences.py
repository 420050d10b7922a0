"""Licence notices in texts, found by a trained paragraph classifier.

A notice may stand on one line or be wrapped, so every line is a paragraph, and
so is every run of neighbouring lines that could hold one notice.
A paragraph is the set of its words and word pairs, hashed. A logistic
regression gives it a probability for each licence family and for being none of
them ("unknown"). It is trained on variations of known notices and on paragraphs
of the corpus. The probability from which a family is believed is calibrated on
held-out paragraphs, and a believed paragraph must also share enough of the
wording of one of the family's notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.sampling import LONGEST_TEXT
from pumpwatch.llm.texts import mix, text_chunks, word_hashes
from pumpwatch.sources.tables import table_path

UNKNOWN = "unknown"
# The usual notices of each family: short references, and the sentences that open the full texts.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS.",
        "SPDX-License-Identifier: Apache-2.0"],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "creative-commons": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
}
HASH_BITS = 16
CONFIRMED = 0.6
SAMPLE_DOCUMENTS = 400
# ASCII punctuation separates words; letters of all scripts and digits belong to them.
WORD_BYTES = np.array([b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)], np.uint8)


@dataclass
class LicenceModel:
    """Weights (hashed feature, class) with "unknown" last, and the probability to believe a family."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    believed: float


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts at line feeds: the bounds of all lines, and the text number of each."""
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    return cuts, np.searchsorted(bounds, cuts[:-1], "right") - 1


def paragraph_features(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each paragraph, and each paragraph's bounds among them."""
    words, bounds = word_hashes(WORD_BYTES[data], cuts)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    features = np.empty(2 * len(words), np.int64)
    shift = np.uint64(64 - HASH_BITS)
    features[0::2] = words >> shift
    # A paragraph's last word is paired with itself.
    features[1::2] = np.append(pairs, words[-1:]) >> shift
    last = bounds[1:][np.diff(bounds) > 0] - 1
    features[2 * last + 1] = features[2 * last]
    return features, 2 * bounds


def class_sums(features: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The summed weights of each paragraph's features, for each class."""
    sums = np.zeros((len(cuts) - 1, weights.shape[1]))
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        sums[full] = np.add.reduceat(weights[features], cuts[:-1][full], axis=0)
    return sums


def class_probabilities(sums: np.ndarray, counts: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probability of each class for each paragraph, from its ``class_sums`` and number of features."""
    scores = sums / np.sqrt(np.maximum(counts, 1))[:, None] + bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def line_runs(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All runs of lines that could hold one notice, as (first lines, ends): single lines, then pairs and so on.

    ``words`` counts the words of each line, and ``owner`` is its text. A run stays
    within a text and ends at lines without words. Between its first and last line
    it has at most twice the words of the longest notice, as some texts add words.
    """
    most = 2 * max(len(plain_words(notice)) for notices in NOTICES.values() for notice in notices)
    before = np.cumsum(np.append(0, words))
    first, size = np.arange(len(words)), 1
    yield first, first + size
    first = first[words > 0]
    while len(first):
        first = first[first + size < len(words)]
        last = first + size
        first = first[(owner[last] == owner[first]) & (words[last] > 0)
                      & (before[last] - before[first + 1] <= most)]
        size += 1
        yield first, first + size


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def wording(text: str) -> set:
    """The words and word pairs of a text."""
    words = plain_words(text)
    return {*words, *zip(words[:-1], words[1:], strict=True)}


def likeness(text: str, notice: str) -> float:
    """The share of a notice's words and word pairs that the text has too."""
    wanted = wording(notice)
    return len(wanted & wording(text)) / len(wanted)


def best_likeness(text: str, family: str) -> float:
    return max(likeness(text, notice) for notice in NOTICES[family])


def closeness(text: str, family: str) -> float:
    """How nearly the text is one of the family's notices: 1 with nothing missing and nothing added.

    Added words count a quarter, as the line on which a notice ends often goes on.
    """
    own = wording(text)
    return max(len(own & wanted) / (len(wanted) + len(own - wanted) / 4)
               for wanted in map(wording, NOTICES[family]))


def separate_notices(found: list[tuple]) -> list[tuple]:
    """Of the notices (first line, end, closeness, ...) that share lines, the closest; in order."""
    taken, chosen = set(), []
    for notice in sorted(found, key=lambda n: (-n[2], n[1] - n[0], n[0])):
        lines = range(notice[0], notice[1])
        if taken.isdisjoint(lines):
            taken.update(lines)
            chosen.append(notice)
    return sorted(chosen)


def train_licences(paragraphs: list[str], copies: int = 60, steps: int = 150) -> LicenceModel:
    """Fit and calibrate the classifier; ``paragraphs`` are ordinary ones of the corpus.

    Each notice is varied by losing words, and by gaining some of the
    paragraphs' words around it. Ordinary paragraphs that hold a notice are left
    out.
    """
    rng = np.random.default_rng(23)
    families = sorted(NOTICES)
    plain = [p for p in paragraphs if plain_words(p)
             and max(best_likeness(p, f) for f in families) < CONFIRMED]
    filler = np.array([w for p in plain[:500] for w in p.split()[:40]] or ["text"], dtype=object)
    texts, target = list(plain), [len(families)] * len(plain)
    for number, family in enumerate(families):
        for notice in NOTICES[family]:
            for _ in range(copies):
                words = [w for w in notice.split() if rng.random() > 0.08]
                around = [" ".join(rng.choice(filler, rng.integers(0, 8))) for _ in range(2)]
                texts.append(f"{around[0]} {' '.join(words)} {around[1]}")
                target.append(number)
                # Its single words, out of order among others, are no notice.
                loose = rng.permutation([*words[:3], *rng.choice(filler, 12)])
                if rng.random() < 0.3:
                    texts.append(" ".join(loose))
                    target.append(len(families))
    target = np.array(target)
    raw = [t.replace("\n", " ").encode() for t in texts]
    features, cuts = paragraph_features(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    learned = rng.random(len(texts)) < 0.7
    sizes = np.diff(cuts)
    wanted = np.eye(len(families) + 1)[target]
    share = (learned / np.bincount(target[learned], minlength=len(families) + 1).clip(1)[target])[:, None]
    used, compact = np.unique(features, return_inverse=True)
    weights, bias = np.zeros((len(used), len(families) + 1)), np.zeros(len(families) + 1)
    moments = [np.zeros_like(weights), np.zeros_like(bias)]
    squares = [np.zeros_like(weights), np.zeros_like(bias)]
    for step in range(1, steps + 1):
        error = (class_probabilities(class_sums(compact, cuts, weights), sizes, bias) - wanted) * share
        spread = np.repeat(error / np.sqrt(np.maximum(sizes, 1))[:, None], sizes, axis=0)
        slopes = [np.stack([np.bincount(compact, spread[:, k], len(used)) for k in range(len(bias))], axis=1)
                  + 1e-4 * weights, error.sum(axis=0)]
        for value, slope, m, s in zip((weights, bias), slopes, moments, squares, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            value -= 0.1 * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    table = np.zeros((1 << HASH_BITS, len(families) + 1), np.float32)
    table[used] = weights
    chances = class_probabilities(class_sums(compact, cuts, weights), sizes, bias)
    ordinary = chances[~learned & (target == len(families)), :-1]
    # One in a thousand held-out ordinary paragraphs may be believed, before their wording is compared.
    believed = float(np.quantile(ordinary.max(axis=1), 0.999)) if len(ordinary) else 0.5
    return LicenceModel(families, table, bias, min(max(believed, 0.5), 0.95))


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row for each licence notice in the texts of (doc_id, text).

    Returns doc_id, start and end (its bytes in the UTF-8 text), family,
    probability, likeness (the share of the closest notice's wording) and
    paragraph, the whole lines that the notice stands on. Null and empty texts
    have none, and repeated rows are each scanned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**HASH_BITS rows, of any input

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for rows in batches:
            for first, _, data, bounds in text_chunks(rows.column("text")):
                cuts, owner = line_bounds(data, bounds)
                features, places = paragraph_features(data, cuts)
                sums = np.cumsum(np.vstack([np.zeros(len(held.bias)), class_sums(features, places, held.weights)]),
                                 axis=0)
                found = []
                for begin, end in line_runs(np.diff(places) // 2, owner):
                    chances = class_probabilities(sums[end] - sums[begin], places[end] - places[begin], held.bias)
                    family = chances[:, :-1].argmax(axis=1)
                    chance = chances[np.arange(len(family)), family]
                    for i in np.flatnonzero(chance >= held.believed).tolist():
                        a, b, name = int(begin[i]), int(end[i]), held.families[family[i]]
                        text = data[cuts[a]:cuts[b]].tobytes().decode().rstrip("\n")
                        like = best_likeness(text, name)
                        if like >= CONFIRMED:
                            found.append((a, b, closeness(text, name), name, float(chance[i]), like, text))
                found = separate_notices(found)
                at, end = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
                begin = bounds[owner[at]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner[at] + first)), pa.array(cuts[at] - begin),
                     pa.array(cuts[end] - begin), pa.array([f[3] for f in found], pa.string()),
                     *(pa.array([f[k] for f in found], pa.float64()) for k in (4, 5)),
                     pa.array([f[6] for f in found], pa.string())],
                    names=["doc_id", "start", "end", "family", "probability", "likeness", "paragraph"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, start long, end long, family string, probability double, likeness double, "
              "paragraph string")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in all documents.

    The classifier learns what is no notice from the paragraphs of
    ``SAMPLE_DOCUMENTS`` documents, without those of more than ``LONGEST_TEXT`` characters.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    sample = docs.where(F.col("doc_id").isin([r.doc_id for r in chosen]) & (F.length("text") <= LONGEST_TEXT))
    paragraphs = sorted(p for r in sample.select("text").collect() for p in r.text.split("\n"))
    return scan_licences(docs, train_licences(paragraphs[::max(1, len(paragraphs) // 4000)]))
