"""Operators on texts against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from pumpwatch.llm import bpe, language, licences, neardup, packing, repeats, suffixes, texts, toxicity

WORDS = "rain sun cloud river stone field night horse bread salt wind lamp".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    rnd = random.Random(5)
    base = [" ".join(rnd.choices(WORDS, k=60)) for _ in range(8)]
    rows = [(i, text) for i, text in enumerate(base)]
    for i in range(40):
        words = rnd.choice(base).split()
        for _ in range(rnd.randrange(6)):
            words[rnd.randrange(len(words))] = rnd.choice(["é", "X1", "zinc", "Oak"])
        rows.append((100 + i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one two"), (204, "ONE\vtwo"), (205, "日本語 " * 80),
             (206, base[0] + "\n" + base[1] + base[0]), (207, "a" * 5000), (3, base[3]), (3, "another text"),
             (208, "\x00 \x01 " + base[2])]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, N_bytes int")


def word_set(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(odd_docs, width, percent):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    sets = [word_set(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    want = sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))
    got = neardup.near_duplicates(odd_docs.select("doc_id", "text"), width, percent)
    assert sorted(map(tuple, got.collect())) == want


def test_a_large_group_of_resembling_texts_is_not_compared_in_pairs(spark, monkeypatch):
    rnd = random.Random(4)
    base = [f"{rnd.choice(WORDS)}{i}" for i in range(400)]
    rows = []
    for i in range(150):
        words = list(base)
        for k in rnd.sample(range(400), rnd.choice([7, 8, 8, 9])):
            words[k] = f"own{i}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, rows[i][1] + " end") for i in range(0, 150, 10)]
    sets = [word_set(t, 5) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    compared, confirm_links = [], neardup.confirm_links

    def watched(pairs, *args):
        compared.append(pairs.count())
        return confirm_links(pairs, *args)

    monkeypatch.setattr(neardup, "confirm_links", watched)
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert {r.doc_id: r.component_id for r in got.collect()} == {rows[k][0]: least[group[k]] for k in range(len(rows))}
    assert compared[1] < len(rows) ** 2 / 10


def test_repeats_match_a_scan_of_all_strings(odd_docs):
    rows = sorted({(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect() if r.doc_id != 3})
    seen, want = set(), {}
    for doc_id, data in rows:
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                cut[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[doc_id] = bytes(b for b, c in zip(data, cut, strict=True) if not c)
    got = repeats.remove_repeats(odd_docs.where("doc_id != 3"))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == want
    assert set(got.columns) == {"doc_id", "text", "kept", "n_bytes", "spans"}


def test_a_passage_in_very_many_documents_is_not_sorted_at_once(spark, monkeypatch):
    rnd = random.Random(6)
    passage = " ".join(rnd.choices(WORDS, k=60))
    rows = [(i, f"{rnd.getrandbits(800):x} {passage}{rnd.choice('ab')}{rnd.getrandbits(800):x}") for i in range(60)]
    seen, want, sorted_bytes = set(), {}, []
    for doc_id, text in rows:
        strings = [text[at:at + 100] for at in range(len(text) - 99)]
        cut = {at + k for at, string in enumerate(strings) if string in seen for k in range(100)}
        seen.update(strings)
        want[doc_id] = "".join(c for at, c in enumerate(text) if at not in cut)
    sort_segments = repeats.sort_segments

    def watched(segments, length):
        sizes = segments.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size"))
        sorted_bytes.append(sizes.agg(F.max("size")).first()[0] or 0)
        return sort_segments(segments, length)

    monkeypatch.setattr(repeats, "CROWD_BYTES", 2000, raising=False)
    monkeypatch.setattr(repeats, "sort_segments", watched)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept.decode() for r in got.collect()} == want
    assert max(sorted_bytes) <= 2000


def test_repeats_are_sorted_in_tasks_of_a_bounded_size(spark, monkeypatch):
    # Made-up texts: one passage between words that differ, so that its edges must be sorted.
    passages = [" ".join(f"{k}part{i * k}" for i in range(30)) for k in range(1, 41)]
    rows = [(i, f"begin{i} {passages[i % 40]} end{i}") for i in range(400)]
    monkeypatch.setattr(repeats, "TASK_BYTES", 5000, raising=False)
    seen = []
    sort_segments = repeats.sort_segments

    def watched(segments, length):
        out = sort_segments(segments, length)
        seen.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(repeats, "sort_segments", watched)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(bool(r.spans) == (r.doc_id >= 40) for r in got)
    assert seen[0] >= 10


@pytest.mark.parametrize("small,memory", [(1, 4), (1 << 20, 1 << 20)])
def test_suffixes_match_plain_sorting(small, memory):
    rng = np.random.default_rng(1)
    for trial in range(150):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60))
        if trial % 3 == 0:
            text = np.tile(text[:9], 5)
        plain = text.tolist()
        found = [(int(p), int(s)) for block in suffixes.sorted_suffixes(text, 6, small, memory)
                 for p, s in zip(*block, strict=True)]
        assert [p for p, _ in found] == sorted(range(len(plain)), key=lambda i: plain[i:], reverse=True)
        for (p, _), (q, shared) in zip(found, found[1:], strict=False):
            assert shared == min(6, len(os.path.commonprefix([plain[p:], plain[q:]])))


def test_bpe_equals_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, rnd = Tokenizer.from_file(path), random.Random(3)
    pool = [*"   ''''stremdlvaa09\n\t", *(chr(c) for c in range(1, 0x250)), *"日本ΣςİǅÅ½²　"]
    texts_ = ["", "aaaaa aaaa", "It's <|endoftext|>1234", *("".join(rnd.choices(pool, k=50)) for _ in range(300))]
    encoder = bpe.WordEncoder(path)
    for text, (ids, decoded, count) in zip(texts_, encoder.encode_texts(texts_), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, want)) and count == len(want)
        assert decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(odd_docs, path).where("n_tokens = 0 and ids = ''").count() == 3


def test_packing_keeps_every_id_once(odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = odd_docs.where("doc_id != 3")
    pieces = packing.pack_documents(docs, os.path.join(folder, packing.VOCABULARY), 64).collect()
    for row in docs.collect():
        own = sorted((p.start, p.length, bytes(p.ids)) for p in pieces if p.doc_id == row.doc_id)
        ids = np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist()
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert [p[0] for p in own] == np.cumsum([0, *(p[1] for p in own)])[:-1].tolist()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + p.length
    assert all(size <= 64 and size & (size - 1) == 0 for size in filled.values())


def test_packing_brings_related_documents_together_from_the_whole_input(spark):
    rnd = random.Random(7)
    topics = "granite violin lobster falcon tractor cathedral volcano pepper helmet orchid glacier pirate".split()
    # Each of the four partitions holds two documents of every topic.
    rows = [(i, " ".join([*rnd.choices(WORDS, k=25), *[topics[i // 2 % 12]] * 3])) for i in range(96)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    sequences = {}
    for p in packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), 128).collect():
        sequences.setdefault(p.sequence_id, set()).add(p.doc_id)
    met = {a for held in sequences.values() for a in held for b in held
           if a // 2 % 12 == b // 2 % 12 and a // 24 != b // 24}
    assert len(met) > len(rows) / 2


def test_packing_goes_on_to_documents_that_share_only_common_ids():
    docs = [[*range(1, 10)], [*range(1, 9)], [20, 21], [9, 30]]
    sizes = np.array([len(d) for d in docs])
    rarity = np.ones(packing.IDS)
    rarity[1:9] = 5
    index = packing.ShardIndex(np.concatenate(docs).astype("<u2"), np.cumsum([0, *sizes]), rarity, sizes.mean())
    assert packing.packing_order(index, sizes, 64) == [0, 1, 3, 2]


def test_network_gradients_match_differences():
    rng = np.random.default_rng(2)
    net = language.start_network(["a", "b", "c"], rng, units=3)
    cuts = rng.integers(97, 101, (5, 7)).astype(np.uint8)
    cuts[0, 5:] = language.PAD
    target = np.array([0, 1, 2, 1, 0])
    _, slopes = language.gradients(net, cuts, target)
    for value, slope in zip(net.parameters(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, losses = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = old + step
            losses.append(language.gradients(net, cuts, target)[0])
        value[at] = old
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_languages_of_held_out_documents(spark, sf001):
    got = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right, count = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.95


def test_language_of_odd_texts(odd_docs):
    net = language.train_network(pa.array(["the rain " * 9, "der Regen " * 9] * 5), ["en", "de"] * 5)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(odd_docs, net).collect()}
    assert [got[i] for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert got[205][0] != "und" and all(0 <= score <= 1 for _, score in got.values())


def test_toxicity_of_held_out_texts(odd_docs):
    rnd = random.Random(8)
    labels = [i % 2 for i in range(400)]
    made = [" ".join([*rnd.choices(WORDS, k=30), *["vilesome"] * label, *rnd.choices(WORDS, k=9)]) for label in labels]
    model = toxicity.train_toxicity(pa.array(made[:300]), np.array(labels[:300]), 0.5)
    data, bounds = texts.text_arrays(pa.array(made[300:]))
    assert ((toxicity.toxicity_scores(model, data, bounds) >= 0.5) == np.array(labels[300:], bool)).mean() > 0.97
    scored = toxicity.score_toxicity(odd_docs, model)
    assert scored.where("score between 0 and 1").count() == odd_docs.count()


def test_licence_notices_are_found_and_ordinary_text_is_not(spark):
    rnd = random.Random(4)
    plain = [" ".join(rnd.choices(WORDS, k=20)) for _ in range(600)]
    rows = [(1, f"{plain[0]}\nReleased under the MIT License.\n{plain[1]}"), (2, plain[2]), (3, None), (4, ""),
            (5, "Licensed under the Apache License, Version 2.0"), (6, "The driver has a license to mit the salt.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                   licences.train_licences(plain[3:]))
    got = {r.doc_id: (r.family, rows[r.doc_id - 1][1].encode()[r.start:r.end].decode().strip()) for r in found.collect()}
    assert got == {1: ("mit", "Released under the MIT License."),
                   5: ("apache", "Licensed under the Apache License, Version 2.0")}


def test_wrapped_licence_notices_are_found_whole(spark):
    rnd = random.Random(4)
    plain = [" ".join(rnd.choices(WORDS, k=20)) for _ in range(600)]
    wrapped = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
        "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or""",
        "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "bsd ": """// Use of this source code is governed by a BSD-style license that can be
// found in the LICENSE file.""",
        "mpl": "\n".join("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.".split())}
    rows = [(name, f"{plain[0]}\n{notice}\n{plain[1]}\n\n{plain[2]}") for name, notice in wrapped.items()]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"),
                                   licences.train_licences(plain[3:])).collect()
    assert {r.doc_id: r.paragraph for r in found} == wrapped and len(found) == len(wrapped)
    assert all(r.family == r.doc_id.strip() for r in found)
    assert all(dict(rows)[r.doc_id][r.start:r.end].strip() == r.paragraph for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    assert neardup.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, path).count() == 0
    assert language.predict_languages(docs, language.learn_languages(docs.withColumn("id", F.col("doc_id"))
                                                                     .withColumn("lang", F.lit("x")))).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(
        docs.select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("toxic")))).count() == 0
