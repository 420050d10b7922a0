"""Dashboard edge cases: cutoffs, empty days, ties and fuel choices."""

from __future__ import annotations

import datetime as dt

from pumpwatch.operators import dashboard as D

AS_OF = dt.datetime(2024, 5, 15, 18, 0, 0)
CUTOFF = dt.datetime(2024, 4, 15)

PRICES = ("price_id long, stationcode string, fueltype string, price double, "
          "lastupdated timestamp_ntz")
STATIONS = ("code string, stationid string, brandid string, brand string, name string, "
            "address string, latitude double, longitude double")


def frames(spark, prices):
    stations = spark.createDataFrame([("1", "s", "b", "A", "n", "a", -33.0, 151.0),
                                      ("2", "s", "b", "B", "n", "a", -34.0, 150.0)], STATIONS)
    return spark.createDataFrame(prices, PRICES), stations


def test_cutoff_is_strict_and_unknown_stations_drop(spark):
    prices, stations = frames(spark, [(1, "1", "U91", 180.0, CUTOFF),
                                      (2, "1", "U91", 181.0, CUTOFF + dt.timedelta(seconds=1)),
                                      (3, "9", "U91", 182.0, AS_OF)])
    rows = D.dashboard_rows(prices, stations, AS_OF).collect()
    assert [r["price_id"] for r in rows] == [2]


def test_headline_with_no_rows_today(spark):
    prices, stations = frames(spark, [(1, "1", "U91", 180.0, AS_OF - dt.timedelta(days=2))])
    rows = D.on_day(D.dashboard_rows(prices, stations, AS_OF), AS_OF.date())
    row = D.headline(rows).first()
    assert row["stations"] == 0 and row["avg_price"] is None and row["cheapest_fuel"] is None


def test_cheapest_tie_goes_to_first_in_dashboard_order(spark):
    t = AS_OF - dt.timedelta(hours=1)
    prices, stations = frames(spark, [(1, "2", "DL", 150.0, t), (2, "1", "U91", 150.0, t),
                                      (3, "1", "E10", 150.0, t - dt.timedelta(hours=1)),
                                      (4, "1", "E10", None, t)])
    row = D.headline(D.dashboard_rows(prices, stations, AS_OF)).first()
    assert (row["cheapest_price"], row["cheapest_fuel"]) == (150.0, "E10")


def test_first_per_report_and_latest_per_fuel(spark):
    t = AS_OF - dt.timedelta(hours=1)
    prices, stations = frames(spark, [(1, "1", "U91", 180.0, t), (2, "1", "U91", 181.0, t),
                                      (3, "1", "U91", 179.0, t - dt.timedelta(hours=2))])
    rows = D.dashboard_rows(prices, stations, AS_OF)
    numbered = D.number_dashboard(rows)
    first = D.first_per_report(numbered).collect()
    assert sorted(r["price"] for r in first) == [179.0, 180.0]
    latest = D.latest_per_fuel(rows).collect()
    assert [(r["price"], r["lastupdated"]) for r in latest] == [(180.0, t)]


def test_fuel_trend_fills_gaps_and_empty_choice(spark):
    prices, stations = frames(spark, [(1, "1", "U91", 180.0, AS_OF - dt.timedelta(days=1)),
                                      (2, "1", "DL", 190.0, AS_OF),
                                      (3, "2", "DL", None, AS_OF - dt.timedelta(days=1))])
    rows = D.dashboard_rows(prices, stations, AS_OF)
    got = {(r["day"].day, r["fueltype"]): r["price"] for r in D.daily_trend(rows).collect()}
    assert got == {(14, "U91"): 180.0, (14, "DL"): None, (15, "U91"): None, (15, "DL"): 190.0}
    only = D.daily_trend(rows, ["DL"]).collect()
    assert sorted((r["day"].day, r["price"]) for r in only) == [(14, None), (15, 190.0)]
    assert D.daily_trend(rows, []).count() == 0


def test_markers_text_and_colour(spark):
    t = dt.datetime(2024, 5, 1, 7, 5, 9)
    reports = spark.createDataFrame(
        [(1, "P98", 2.675, t, -33.0, 151.0), (2, "XX", None, t, -33.0, 151.0)],
        "row_no long, fueltype string, price double, lastupdated timestamp_ntz, "
        "latitude double, longitude double")
    rows = {r["row_no"]: r for r in D.markers(reports).collect()}
    assert rows[1]["popup"] == ("Fuel type: P98<br>Price: 2.68<br>Lastupdated At:"
                                "2024-05-01 07:05:09")
    assert rows[1]["color"] == "purple" and rows[2]["color"] == "white"
    assert "Price: nan" in rows[2]["popup"]
