"""Filter audit, conversation trie, fingerprints and the whole pipeline on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pumpwatch.llm import audit, fingerprints, terms, tries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "one two two", "ONE TWO", "rain $5", "rain $5", "sun " * 120, "é日 x y", "A" * 40 + " b" * 60,
         " ".join(f"w{i}" for i in range(130)), " ".join(f"w{i}" for i in range(130)), "a\x0bb\x0cc d", "one two two"]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Nulls, empty and repeated texts, repeated and missing ids, and a column named like an output."""
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(TEXTS)] + [(None, "one two two", "en"), (3, TEXTS[3], "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("words", F.lit("kept"))


def test_term_matrix_counts_every_word(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(terms, "SHARD_BYTES", 300)  # several shards
    matrix = terms.term_matrix(odd_texts.select("text", F.struct("doc_id").alias("row")))
    words = {r["id"]: r["word"] for r in matrix.dictionary.collect()}
    assert len(words) == matrix.dictionary.select("word").distinct().count()
    found = []
    for shard in matrix.shards.collect():
        for k, row in enumerate(shard["rows"]):
            span = range(shard["bounds"][k], shard["bounds"][k + 1])
            found.append((row["doc_id"], {words[shard["columns"][i]]: shard["counts"][i] for i in span}))
    want = [(r["doc_id"], dict(Counter(WORD.findall(r["text"] or "")))) for r in odd_texts.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_filter_orders_match_a_plain_replay(spark, odd_texts):
    labels = spark.createDataFrame([(3, 1, 0), (5, 1, 1), (6, None, 1), (6, 1, None), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {3, 5, 6}, {5, 6}
    rows = odd_texts.collect()
    fails = []
    for r in rows:
        text, words = r["text"] or "", WORD.findall(r["text"] or "")
        earlier = any((o["text"] or "") == text and None not in (o["doc_id"], r["doc_id"]) and o["doc_id"] < r["doc_id"]
                      for o in rows)
        fails.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                      "E": earlier})
    want, shares = {}, Counter()
    for part in {r["lang"] or "" for r in rows}:
        for order in permutations("ABCDE"):
            for k, name in enumerate(order):
                n = Counter()
                for r, f in zip(rows, fails):
                    if (r["lang"] or "") == part:
                        gone, own = any(f[x] for x in order[:k]), f[name]
                        n.update(kept=not gone and not own, removed=own and not gone, redundant=own and gone,
                                 unique=own and sum(f.values()) == 1, good=own and not gone and r["doc_id"] in good,
                                 toxic=own and not gone and r["doc_id"] in toxic)
                want[part, "".join(order), k + 1] = [int(n[x]) for x in ("kept", "removed", "redundant", "unique", "good", "toxic")]
                shares[part, name] += n["removed"]
    got = {tuple(r[:3]): list(r[3:]) for r in audit.order_effects(audit.judge_documents(odd_texts, labels)).collect()}
    assert got == {key: [*n, shares[key[0], key[1][key[2] - 1]]] for key, n in want.items()}
    assert audit.order_effects(audit.judge_documents(odd_texts.limit(0), labels)).count() == 0


@pytest.mark.parametrize("partition_turns", [5, 1000])
def test_trie_matches_all_prefixes(spark, monkeypatch, partition_turns):
    monkeypatch.setattr(tries, "PARTITION_TURNS", partition_turns)
    rnd = random.Random(3)
    talks = {i: [(rnd.choice(["user", "assistant", None]), rnd.choice(["hello there", "no", None]))
                 for _ in range(rnd.randrange(1, 6))] for i in range(40)}
    talks |= {100 + i: [("user", "same start"), ("assistant", "same end")] for i in range(30)}
    talks[7] = [("user", "x y z")] * 50
    rows = [(c, None if k == 0 else k, *turn, "extra") for c, turns in talks.items() for k, turn in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "extra"))
    talks |= {900: [], 901: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, words string")
    members = spark.createDataFrame([(900,), (901,), (5,)], "conv_id long")
    nodes = defaultdict(list)
    for c, said in talks.items():
        said = tuple((role or "", text or "") for role, text in said)
        for depth in range(len(said) + 1):
            nodes[said[:depth]].append((c, len(said) == depth))
    below = defaultdict(list)
    for node in nodes:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, want = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        last = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = (len(nodes[node]) - 1) * last + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c, end in sorted(nodes[node]) if end)
        want.append((min(nodes[node])[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(nodes[node]),
                     len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    assert sorted(map(tuple, tries.prefix_trie(turns, members).collect()), key=str) == sorted(want, key=str)
    assert tries.prefix_trie(turns.limit(0)).count() == 0


def test_fingerprints_add_up_over_paragraphs(spark):
    long = "\n".join(" ".join(f"w{i * j % 97}" for j in range(40)) for i in range(1, 9))
    rows = [("a b c\nd e", "d e\na b c"), ("", None), ("\n \n", ""), ("x", "x\n"), ("a a\na a", "a a"), (long, long + "\nmore words")]
    docs = spark.createDataFrame(rows, "text string, other string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in docs.columns)
    found = docs.select((a == b).alias("same"), fingerprints.likeness(a, b).alias("near"),
                        fingerprints.fingerprint_text(a).alias("shown")).collect()
    assert [r["same"] for r in found] == [True, True, True, True, False, False]
    assert [r["near"] for r in found[:4]] == [1.0] * 4 and 0.95 < found[5]["near"] < 1
    assert {len(r["shown"]) for r in found} == {448} and len({r["shown"] for r in found}) == 5
    both = fingerprints.fingerprint(F.concat_ws("\n", "text", "other"))
    moved = docs.select((fingerprints.add_paragraphs(a, b) == both).alias("added"),
                        (fingerprints.remove_paragraphs(both, b) == a).alias("removed")).collect()
    assert all(r["added"] and r["removed"] for r in moved)


def test_fingerprints_tell_half_equal_texts_from_unrelated_ones(spark):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(60):
        text, other = ([" ".join(rnd.choices(words, k=20)) for _ in range(8)] for _ in range(2))
        rows.append(("\n".join(text), "\n".join(text[:4] + other[:4]), "\n".join(other)))
    docs = spark.createDataFrame(rows, "text string, half string, other string")
    prints = docs.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in docs.columns])
    near = prints.select(fingerprints.likeness(F.col("text"), F.col("half")).alias("half"),
                         fingerprints.likeness(F.col("text"), F.col("other")).alias("other")).collect()
    assert sum(r["half"] > r["other"] for r in near) >= 58
    assert 0.4 < sum(r["half"] for r in near) / 60 < 0.6
