"""Validation equals a plain-Python classifier on random payloads."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import given, settings, strategies as st

from pumpwatch.operators import cleaning

DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\Z")
FEED_TIME = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\Z")


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v.strip())
    return None


def feed_time(v):
    if not isinstance(v, str):
        return None
    m = FEED_TIME.match(v)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def price_reason(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(obj, dict):
        return "bad_json", None, None
    price = number(obj.get("price"))
    if price is None or math.isnan(price) or not 0 <= price <= 1000:
        return "bad_price", None, None
    ts = feed_time(obj.get("lastupdated"))
    if ts is None:
        return "bad_time", None, None
    if "stationcode" not in obj or "fueltype" not in obj or any(
            v is None or v == "" for v in obj.values()):
        return "incomplete", None, None
    return None, price, ts


values = st.one_of(
    st.none(), st.just(""), st.just(" "), st.sampled_from(["abc", "12d", "NaN", " 17.5 ", "+3",
                                                            ".5", "1e2", "-0.1", "1000.5"]),
    st.integers(-5, 1500), st.floats(-10, 1100, allow_nan=False), st.booleans(),
    st.sampled_from(["5/1/2023 8:1:7", "31/02/2023 08:00:00", "2023-01-05T08:01:07",
                     "05/01/2023 08:01:60", "29/02/2024 23:59:59", "005/1/2023 8:1:7"]),
    st.just({}), st.just([1, 2]))
payloads = st.one_of(
    st.dictionaries(st.sampled_from(["stationcode", "fueltype", "price", "lastupdated", "note"]),
                    values, max_size=5).map(json.dumps),
    st.sampled_from(['{"price": 1', "[1, 2]", "null", '"text"', "", "{}"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=40))
def test_price_classification_matches_python(spark, batch):
    df = spark.createDataFrame([(i, cleaning.PRICE_TOPIC, p) for i, p in enumerate(batch)],
                               "seq long, topic string, payload string")
    got = {r["seq"]: (r["reason"], r["price"], r["lastupdated"])
           for r in cleaning.classify_prices(df).collect()}
    for i, payload in enumerate(batch):
        reason, price, ts = price_reason(payload)
        assert got[i][0] == reason, payload
        if reason is None:
            assert got[i][1:] == (price, ts), payload


def station_reason(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    loc = obj.get("location")
    if not isinstance(loc, dict):
        return "bad_location", None
    lat, lon = number(loc.get("latitude")), number(loc.get("longitude"))
    if lat is None or lon is None:
        return "bad_location", None
    required = all(k in obj for k in ("code", "brand", "name", "address"))
    filled = all(k in cleaning.STATION_OPTIONAL or (v is not None and v != "")
                 for k, v in obj.items())
    if not (required and filled):
        return "incomplete", None
    return None, (lat, lon)


coordinates = st.one_of(st.none(), st.just(""), st.sampled_from(["north", "-33.8", " 151.2 ",
                                                                   "999", "1e1"]),
                        st.floats(-200, 200, allow_nan=False), st.integers(-90, 90))
locations = st.one_of(st.none(), st.just({}), st.just("-33.8,151.2"),
                      st.fixed_dictionaries({}, optional={"latitude": coordinates,
                                                          "longitude": coordinates}))
text = st.one_of(st.none(), st.just(""), st.just(" "), st.just("Acme"), st.just("101"))
stations = st.fixed_dictionaries({}, optional={
    "stationid": text, "brandid": text, "brand": text, "code": text, "name": text,
    "address": text, "location": locations}).map(json.dumps)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(stations, st.just('{"code": "1"')), min_size=1, max_size=40))
def test_station_classification_matches_python(spark, batch):
    df = spark.createDataFrame([(i, cleaning.STATION_TOPIC, p) for i, p in enumerate(batch)],
                               "seq long, topic string, payload string")
    got = {r["seq"]: (r["reason"], (r["latitude"], r["longitude"]))
           for r in cleaning.classify_stations(df).collect()}
    for i, payload in enumerate(batch):
        reason, coords = station_reason(payload)
        assert got[i][0] == reason, payload
        if reason is None:
            assert got[i][1] == coords, payload
