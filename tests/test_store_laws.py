"""Upsert laws: applying messages in two batches equals applying them at once."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pumpwatch.operators import store

T0 = dt.datetime(2024, 1, 1)
PRICE = ("seq long, stationcode string, fueltype string, price double, "
         "lastupdated timestamp_ntz")
STORED = ("price_id long, stationcode string, fueltype string, price double, "
          "lastupdated timestamp_ntz")
STATION = ("seq long, code string, stationid string, brandid string, brand string, "
           "name string, address string, latitude double, longitude double")

messages = st.lists(st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["U91", "DL"]),
                              st.integers(0, 3), st.integers(100, 200)), max_size=12)


@settings(max_examples=8, deadline=None)
@given(messages, st.integers(0, 12))
def test_price_upsert_split_invariance(spark, msgs, cut):
    stored = spark.createDataFrame([(1, "1", "U91", 150.0, T0), (2, "2", "DL", 160.0, T0)],
                                   STORED)
    rows = [(10 + i, c, f, float(p), T0 + dt.timedelta(hours=h))
            for i, (c, f, h, p) in enumerate(msgs)]
    base = F.lit(2).cast("long")
    whole = store.upsert_prices(stored, spark.createDataFrame(rows, PRICE), base)
    first = store.upsert_prices(stored, spark.createDataFrame(rows[:cut], PRICE), base)
    split = store.upsert_prices(first, spark.createDataFrame(rows[cut:], PRICE), base)
    assert sorted(whole.collect()) == sorted(split.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "9"]), st.sampled_from(["A", "B", None])),
                max_size=10), st.integers(0, 10))
def test_station_upsert_split_invariance(spark, msgs, cut):
    stored = spark.createDataFrame([("1", "s", "b", "Old", "n", "a", 1.0, 2.0)],
                                   STATION.split(", ", 1)[1])
    rows = [(i, c, "s", None, b, "n", "a", 1.0, 2.0) for i, (c, b) in enumerate(msgs)]
    whole = store.upsert_stations(stored, spark.createDataFrame(rows, STATION))
    first = store.upsert_stations(stored, spark.createDataFrame(rows[:cut], STATION))
    split = store.upsert_stations(first, spark.createDataFrame(rows[cut:], STATION))
    assert sorted(whole.collect()) == sorted(split.collect())
