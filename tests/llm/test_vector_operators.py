"""Vector searches, components and revisits on small rows that the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pumpwatch.llm import blocks, components, neighbours, revisits, topk


def vector_rows(spark):
    """Clustered vectors of very different lengths, with ties, and rows that can't take part."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * 0.3) * rng.lognormal(0, 1, (700, 1))
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    rows += [(700, rows[0][1], ""), (701, rows[20][1], ""), (702, None, ""), (703, [1.0, None] * 6, ""),
             (704, [float("nan")] * 12, ""), (705, [float("inf")] * 12, ""), (706, [], ""), (None, rows[1][1], "")]
    return spark.createDataFrame(rows, "vec_id long, v array<double>, id string")


def test_largest_products_are_exact(spark):
    table = blocks.clean_vectors(vector_rows(spark), "vec_id", "v")
    whole = table.select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    rows = whole.collect()
    ids, vectors = np.array([r.id for r in rows]), np.array([r.vector for r in rows]).astype(np.int64)
    assert len(ids) == 702
    want = set()
    for own, query in zip(ids, vectors, strict=True):
        if own % 20 == 0:
            scores = vectors @ query
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != own][:5]
            want |= {(int(own), r + 1, int(ids[k]), int(scores[k])) for r, k in enumerate(order)}
    got = topk.largest_products(whole, whole.where("id % 20 = 0"), 5)
    assert {tuple(r) for r in got.collect()} == want


def test_nearest_neighbours_reach_their_recall(spark):
    table = blocks.clean_vectors(vector_rows(spark), "vec_id", "v")
    rows = table.collect()
    ids, vectors = np.array([r.id for r in rows]), np.array([r.vector for r in rows])
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for own, near in found.items():
        distance = np.sqrt(((vectors - vectors[ids == own][0]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, distance)) if ids[k] != own][:10]
        hits += [int(ids[k]) in near for k in order]
        assert all(abs(distance[ids == i][0] - d) < 1e-9 for i, d in near.items()) and len(near) == 10
    assert len(found) == 35 + 1 and np.mean(hits) >= 0.9


def test_searches_of_small_and_empty_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0])], "id long, vector array<double>")
    assert sorted(map(tuple, neighbours.nearest_neighbours(few, few, 10).select("query_id", "vec_id").collect())) == [
        (0, 20), (20, 0)]
    assert topk.largest_products(few.limit(0), few.limit(0), 5).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 1), (200, 150)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 200: 150}
    assert dict(map(tuple, got.collect())) == want


def test_components_take_few_tasks(spark):
    links = [(i // 2, i) for i in range(1, 64)] * 2
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    context = spark.sparkContext
    context.setJobGroup("components", "components")
    try:
        got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(1, 64)]
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    # A tree of 6 levels takes up to 5 passes. Each sorts the links twice, in 20 parts, and reads some files.
    assert 40 <= tasks <= 5 * 4 * 20


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    # Made-up captures of made-up pages.
    rows = [(1, "http://www.a.example/x?b=2&a=1#top", at(0), "response", {"ETag": "e1", "Age": "1", "X": "old"}, "first"),
            (2, "https://A.example:443/x/?a=1&b=2", at(5), "response", {"etag": 'W/e2', "content-length": "6"}, "second"),
            (3, "https://a.example/x?a=1&b=2", at(3), "revisit", {"Etag": "e1", "X": "new", "Content-Length": "0"}, None),
            (4, "https://a.example/x?a=1&b=2", at(9), "revisit", {"ETag": "e2"}, None),
            (5, "https://a.example/x?a=1&b=2", at(9), "revisit", {"ETag": "other"}, None),
            (6, "https://a.example/x?a=1&b=2", at(0), "revisit", {}, None),
            (7, "https://a.example/other", at(9), "revisit", None, None),
            (8, None, at(9), "revisit", {}, None), (9, "https://a.example/x?b=2&a=1", None, "revisit", {}, None)]
    schema = ("record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, "
              "body string, page string")
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, rows[0], rows[3]]], schema)
    found = revisits.resolve_revisits(table).collect()
    got = {r.record_id: r for r in found}
    assert len(found) == len(got)  # also where a response is listed twice
    assert {i: (r.outcome, r.body) for i, r in got.items()} == {
        3: ("resolved", "first"), 4: ("resolved", "second"), 5: ("changed", None), 6: ("missing", None),
        7: ("missing", None), 8: ("missing", None), 9: ("missing", None)}
    assert got[3].headers == {"etag": "e1", "age": "1", "x": "new"}
    assert got[4].headers == {"etag": "e2", "content-length": "6"}


def test_passes_over_few_links_write_few_files(spark, monkeypatch):
    files, keep = [], components.keep

    def watched(df, name):
        kept = keep(df, name)
        files.append(len(kept.inputFiles()))
        return kept

    monkeypatch.setattr(components, "keep", watched)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    links = spark.createDataFrame([(i // 2, i) for i in range(1, 64)], "a long, b long")
    want = [(i, 0) for i in range(1, 64)]
    try:
        assert sorted(map(tuple, components.connected_components(links).collect())) == want
        assert set(files) == {1}
        monkeypatch.setattr(components, "FILE_LINKS", 30)
        assert sorted(map(tuple, components.connected_components(links).collect())) == want
        assert files[-1] == 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
