"""Operators against brute-force versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from pumpwatch.operators import asof, brands, nearby, numbering, profile, quantiles, rolling, store

T0 = dt.datetime(2024, 1, 1)


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, id long").repartition(5)
    from pyspark.sql import functions as F
    out = numbering.number_rows(df, [F.asc_nulls_first("k"), F.desc("v"), F.asc("id")])
    got = sorted((r["row_no"], r["id"]) for r in out.collect())
    expect = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), -r[1], r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(expect)]


@pytest.mark.parametrize("block", [1, 4, 1 << 18])
def test_latest_before_matches_brute_force(spark, block):
    rnd = random.Random(block)
    # One key holds most rows, as a busy station does.
    keys = ["hot"] * 30 + ["a", "b", "c"] * 5
    seqs = rnd.sample(range(200), 90)
    events = [(seqs[i], rnd.choice(keys)) for i in range(45)]
    updates = [(seqs[45 + i], rnd.choice(keys), f"v{i}") for i in range(45)]
    ev = spark.createDataFrame(events, "seq long, code string")
    up = spark.createDataFrame(updates, "seq long, code string, val string")
    out = asof.latest_before(ev, up, "code", "code", ["seq", "val"], block=block)
    got = {r["seq"]: (r["_match"]["val"] if r["_match"] else None) for r in out.collect()}
    for seq, key in events:
        earlier = [u for u in updates if u[1] == key and u[0] < seq]
        assert got[seq] == (max(earlier)[2] if earlier else None)


@pytest.mark.parametrize("most", [10, 50_000])
def test_exact_quantiles_match_numpy(spark, most):
    rnd = random.Random(most)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(400)]
    rows += [("cold", float(rnd.random())) for _ in range(7)] + [("one", 3.5)]
    rows += [("wide", rnd.lognormvariate(0, 9)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    out = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "v", probs, most).collect()}
    for g in ("hot", "cold", "one", "wide"):
        vals = np.array([v for k, v in rows if k == g])
        for name, p in probs.items():
            assert out[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_approx_quantiles_rank_error(spark):
    vals = [float(i) for i in range(1000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    row = quantiles.approx_quantiles(df, ["g"], "v", {"p10": 0.1, "p90": 0.9}).first()
    assert row["n"] == 1000
    assert abs(row["p10"] - 99) <= 10 and abs(row["p90"] - 899) <= 10


def test_histogram_edges_and_sum(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    out = [r["count"] for r in profile.histogram(df, "v", 2).orderBy("bin").collect()]
    assert out == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 2.5 and rows[-1]["bin_end"] == 3.5
    assert sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.histogram(empty, "v", 3).count() == 0


def test_kernel_density_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = profile.kernel_density(df, "v", bins=5, points=9).orderBy("i").collect()
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 9)
    dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(1) / (
        len(x) * h * np.sqrt(2 * np.pi))
    assert [r["density"] for r in out] == pytest.approx(list(dens), rel=1e-9)
    assert out[-1]["x"] == 7.0
    const = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert profile.kernel_density(const, "v").count() == 0


def test_box_stats_match_numpy(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 100.0, -50.0]
    df = spark.createDataFrame([("A", v) for v in vals] + [("A", None)], "g string, v double")
    row = profile.box_stats(df, "g", "v").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    inside = [v for v in vals if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    assert (row["n"], row["low"], row["high"], row["outliers"]) == (
        8, min(inside), max(inside), len(vals) - len(inside))


def test_correlation_constant_and_diagonal(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"]
         for x in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert r[("a", "b")] == r[("b", "a")] == pytest.approx(np.corrcoef(
        [x[0] for x in rows], [x[1] for x in rows])[0, 1])


STATION_SCHEMA = ("code string, stationid string, brandid string, brand string, name string, "
                  "address string, latitude double, longitude double")


def test_station_upsert_last_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame([("1", "s", "b", "Old", "n", "a", 1.0, 2.0),
                                    ("2", "s2", "b2", "Keep", "n2", "a2", 3.0, 4.0)],
                                   STATION_SCHEMA)
    msgs = spark.createDataFrame([(10, "1", "s", "b", "Mid", "n", "a", 1.0, 2.0),
                                  (11, "1", "s", None, "New", "n", "a", 1.0, 2.0),
                                  (12, "3", "s3", "", "Add", "n3", "a3", 5.0, 6.0)],
                                 "seq long, " + STATION_SCHEMA)
    once = store.upsert_stations(stored, msgs)
    twice = store.upsert_stations(once, msgs)
    rows = {r["code"]: r for r in once.collect()}
    assert rows["1"]["brand"] == "New" and rows["1"]["brandid"] is None
    assert rows["2"]["brand"] == "Keep" and rows["3"]["brand"] == "Add"
    assert sorted(once.collect()) == sorted(twice.collect())


def test_price_upsert_updates_and_adds(spark):
    from pyspark.sql import functions as F
    t = T0
    stored = spark.createDataFrame([(5, "1", "U91", 180.0, t), (9, "2", "DL", 190.0, t)],
                                   "price_id long, stationcode string, fueltype string, "
                                   "price double, lastupdated timestamp_ntz")
    msgs = spark.createDataFrame([(20, "1", "U91", 180.5, t), (21, "1", "U91", 181.0, t),
                                  (22, "3", "E10", 170.0, t), (23, "3", "E10", 171.0, t)],
                                 "seq long, stationcode string, fueltype string, price double, "
                                 "lastupdated timestamp_ntz")
    base = F.lit(9).cast("long")
    once = store.upsert_prices(stored, msgs, base)
    rows = {(r["stationcode"], r["fueltype"]): r for r in once.collect()}
    assert rows[("1", "U91")]["price"] == 181.0 and rows[("1", "U91")]["price_id"] == 5
    assert rows[("2", "DL")]["price"] == 190.0
    assert rows[("3", "E10")]["price"] == 171.0 and rows[("3", "E10")]["price_id"] == 9 + 1 + 22
    assert sorted(store.upsert_prices(once, msgs, base).collect()) == sorted(once.collect())


@pytest.mark.parametrize("block", [1, 3, 1 << 18])
def test_number_within_matches_row_number(spark, block):
    rnd = random.Random(block)
    rows = [(rnd.choice(["hot"] * 5 + ["a", None]), s) for s in rnd.sample(range(500), 80)]
    df = spark.createDataFrame(rows, "k string, seq long")
    got = {r["seq"]: r["pos"] for r in numbering.number_within(df, ["k"], "seq", block=block)
           .collect()}
    for key in {k for k, _ in rows}:
        for i, seq in enumerate(sorted(s for k, s in rows if k == key)):
            assert got[seq] == i


def test_csv_export_with_byte_order_mark(spark, tmp_path):
    from pumpwatch.sources.tables import read_csv_table
    path = tmp_path / "companies.csv"
    # Made-up rows for the test, written as the exports are: UTF-8 with a BOM.
    path.write_bytes("﻿Company,Founded,HQCountry,Source\nAcme,1950,,x\nBolt,,Chile,NA\n"
                     .encode("utf-8"))
    rows = read_csv_table(spark, str(path), "companies").orderBy("Company").collect()
    assert [tuple(r) for r in rows] == [("Acme", 1950, None, "x"), ("Bolt", None, "Chile", None)]


def test_indicator_correlation_of_many_awkward_names(spark):
    names = ["Gas", "gas", "a.b", *(f"part {i}" for i in range(2000))]
    rows = [(name, float(i % 7 + (name == "Gas") * 5)) for i, name in enumerate(names * 2)] + [(None, 3.0)]
    df = spark.createDataFrame(rows, "c string, v double")
    groups = spark.createDataFrame([(n,) for n in names], "component string")
    got = {r["component"]: r["r"] for r in profile.indicator_correlation(df, "c", groups, ["v"]).collect()}
    assert len(got) == len(names)
    values = np.array([v for _, v in rows])
    for name in ("Gas", "gas", "a.b"):
        want = np.corrcoef(values, [n == name for n, _ in rows])[0, 1]
        assert got[name] == pytest.approx(want)


def test_order_by_measure(spark):
    from pumpwatch.operators.reports import order_by_measure
    df = spark.createDataFrame([("b", 2.0), ("a", None), ("c", 1.0), ("a2", 2.0)],
                               "k string, m double")
    assert [r["k"] for r in order_by_measure(df, "m", "k").collect()] == ["c", "a2", "b", "a"]
    assert [r["k"] for r in order_by_measure(df, "m", "k", True).collect()] == [
        "a2", "b", "c", "a"]


def test_histogram_matches_numpy(spark):
    rnd = random.Random(3)
    vals = [round(rnd.uniform(90, 250), 1) for _ in range(500)] + [0.0, 999.9]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r["count"] for r in profile.histogram(df, "v", 30).orderBy("bin").collect()]
    counts, _ = np.histogram(vals, bins=30)
    assert got == list(counts)


def test_weekly_means_match_pandas(spark, tmp_path):
    import pandas as pd
    from pumpwatch.plans import historical
    rnd = random.Random(5)
    days = pd.date_range("2023-01-01", "2023-03-31", freq="D")
    obs = [(i, 7, days[rnd.randrange(len(days))].strftime("%Y-%m-%d"), "08:00")
           for i in range(300)]
    prices = [(o[0], rnd.choice(["U91", "DL"]), round(rnd.uniform(150, 200), 1)) for o in obs]
    root = str(tmp_path)
    spark.createDataFrame(obs, "ObservationNo long, ServiceStationNo long, PriceDate string, "
                               "PriceTime string").write.parquet(f"{root}/observations.parquet")
    spark.createDataFrame(prices, "Observation long, FuelCode string, Price double").write.parquet(
        f"{root}/prices.parquet")
    got = {(r["FuelCode"], r["PriceDate"]): r["AvgPrice"]
           for r in historical.weekly_avg_price(spark, root).collect()}
    frame = pd.DataFrame(prices, columns=["ObservationNo", "FuelCode", "Price"]).merge(
        pd.DataFrame(obs, columns=["ObservationNo", "s", "PriceDate", "t"]), on="ObservationNo")
    frame["PriceDate"] = pd.to_datetime(frame["PriceDate"])
    # Weeks running Tuesday to Monday, labelled by the closing Monday.
    expect = (frame.set_index("PriceDate").groupby("FuelCode")["Price"]
              .resample("W-MON").mean().dropna())
    assert len(got) == len(expect)
    for (code, week), mean in expect.items():
        assert got[(code, week.date())] == pytest.approx(mean)


def test_number_within_without_keys_numbers_globally(spark):
    rnd = random.Random(11)
    seqs = rnd.sample(range(10_000), 200)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(4)
    got = {r["seq"]: r["idx"] for r in numbering.number_within(df, [], "seq", "idx", block=16)
           .collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs))}


def test_hourly_report_skips_other_days_in_the_scan(spark, sf0001, capsys):
    from pumpwatch.plans import historical
    historical.hourly_price_pivot(spark, sf0001).explain("formatted")
    assert "EqualTo(PriceDate,2023-02-23)" in capsys.readouterr().out


def test_rolling_quartiles_stay_near_their_rank(spark):
    rnd = random.Random(4)
    first = dt.date(2023, 1, 1)
    rows = [(fuel, first + dt.timedelta(days=day), rnd.choice([rnd.gauss(180, 9), 199.9]))
            for fuel, most in (("U91", 700), ("LPG", 3)) for day in range(12) if day % 5 != 3
            for _ in range(rnd.randrange(1, most))]
    rows += [("U91", None, 1.0), (None, first, 1.0), ("U91", first, None)]
    prices = spark.createDataFrame(rows, "fuel string, day date, price double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    found = rolling.span_quantiles(rolling.day_summaries(prices, "fuel", "day", "price"), "fuel", "day", 4, probs).collect()
    assert {(r["fuel"], r["day"]) for r in found} == {(f, d) for f, d, p in rows if None not in (f, d, p)}
    for r in found:
        span = sorted(p for f, d, p in rows if f == r["fuel"] and p is not None and d is not None
                      and 0 <= (r["day"] - d).days < 4)
        assert r["n"] == len(span) and r["q1"] <= r["median"] <= r["q3"]
        for name, p in probs.items():
            ranks = [k for k, v in enumerate(span, 1) if v == r[name]]
            assert min(abs(k - math.ceil(p * len(span))) for k in ranks) <= 0.01 * len(span)


def test_closest_names_match_a_comparison_with_all(spark):
    rnd = random.Random(6)
    known = ["Shell", "Ampol", "BP", "7-Eleven", "Metro Fuel", "Metro  Fuels", "United Petroleum", "Coles Express", "", None]
    names = {"shel", " Metro\u00a0Fuel ", "Nowhere", " ", "BP", "Bp", "B"}
    for name in known[:8]:
        for _ in range(25):
            text = list(name)
            for _ in range(rnd.randrange(1, 5)):
                at = rnd.randrange(len(text) + 1)
                text[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "e", " "])
            names.add("".join(text))

    def plain(text):
        return " ".join(text.lower().split())

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    found = brands.closest_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                 spark.createDataFrame([(k,) for k in known], "known string"), "name", "known").collect()
    assert len(found) == len(names)
    for r in found:
        a = plain(r["name"])
        close = [(edits(a, plain(k)) / max(len(a), len(plain(k))), k) for k in known if k and a]
        best = min([c for c in close if 5 * c[0] <= 1 + 1e-12], default=(None, None))
        assert r["known"] == best[1] and (r["score"] is None if best[1] is None else r["score"] == pytest.approx(1 - best[0]))


def most_rows(plan) -> int:
    """The largest number of rows that a step of an executed plan returned."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return most_rows(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return most_rows(plan.plan())
    rows = plan.metrics().get("numOutputRows")
    below = plan.children()
    return max([rows.get().value() if rows.isDefined() else 0, *(most_rows(below.apply(i)) for i in range(below.size()))])


def test_cheapest_nearby_among_crowded_places(spark):
    """Made-up stations: a dense town, some across the date line and at a pole, two at one place."""
    rnd = random.Random(12)
    spots = [(rnd.gauss(-33, 0.03), rnd.gauss(151, 0.03)) for _ in range(500)]
    spots += [(rnd.gauss(10, 0.02), rnd.choice([179.99, -179.99])) for _ in range(20)]
    spots += [(89.99, rnd.uniform(-180, 180)) for _ in range(10)] + spots[:2]
    rows = [(f"s{i}", rnd.choice(["E10", "P98"]), float(rnd.randint(150, 170)), *spot) for i, spot in enumerate(spots)]
    out = nearby.cheapest_nearby(spark.createDataFrame(
        rows, "code string, fueltype string, price double, latitude double, longitude double"), 5.0)
    got = {r.code: tuple(r)[1:] for r in out.collect()}

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in r[3:]] for r in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    assert len(got) == len(rows)
    for r in rows:
        near = [(o[2], o[0] != r[0], o[0], km(r, o)) for o in rows if o[1] == r[1] and km(r, o) <= 5]
        price, _, code, far = min(near)
        assert got[r[0]][:5] == (r[1], r[2], len(near), price, code)
        assert got[r[0]][5] == pytest.approx(far, abs=1e-6)
    assert most_rows(out._jdf.queryExecution().executedPlan()) <= 27 * len(rows)
