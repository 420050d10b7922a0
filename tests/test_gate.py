"""The stale gate equals a sequential loop, for any block size."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from pumpwatch.operators import gate

T0 = dt.datetime(2024, 1, 1)


def loop_gate(rows, seed):
    mark, kept = seed, []
    for seq, ts in sorted(rows):
        if ts >= mark:
            kept.append(seq)
        mark = max(mark, ts)
    return kept


def run_gate(spark, rows, seed, block):
    df = spark.createDataFrame(rows, "seq long, lastupdated timestamp_ntz")
    return sorted(r["seq"] for r in gate.gate(df, seed, block=block).collect())


def test_fixed_example(spark):
    seed = T0.replace(hour=10)
    times = [9, 10, 12, 11, 12]
    rows = [(i, T0.replace(hour=h)) for i, h in enumerate(times)]
    for block in (1, 2, 1 << 18):
        assert run_gate(spark, rows, seed, block) == [1, 2, 4]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=40),
       st.integers(min_value=0, max_value=40), st.sampled_from([1, 3, 7, 64]))
def test_matches_loop(spark, minutes, seed_minute, block):
    rows = [(i * 2 + 5, T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    seed = T0 + dt.timedelta(minutes=seed_minute)
    assert run_gate(spark, rows, seed, block) == loop_gate(rows, seed)


def test_mark_default_when_empty(spark):
    df = spark.createDataFrame([], "lastupdated timestamp_ntz")
    assert gate.latest_mark(df).first()["mark"] == gate.DEFAULT_MARK


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40)), max_size=40),
       st.sampled_from([1, 3, 64]))
def test_per_key_marks_match_loop(spark, events, block):
    rows = [(i * 2 + 5, key, T0 + dt.timedelta(minutes=m)) for i, (key, m) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, stationcode string, lastupdated timestamp_ntz")
    got = sorted(r["seq"] for r in gate.gate(df, T0, block=block, keys=["stationcode"]).collect())
    expect = []
    for key in {k for _, k, _ in rows}:
        expect += loop_gate([(s, t) for s, k, t in rows if k == key], T0)
    assert got == sorted(expect)
