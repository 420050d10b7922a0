"""Validation rules on hand-built messages, one per edge case."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pumpwatch.operators import cleaning

PRICE, STATION = cleaning.PRICE_TOPIC, cleaning.STATION_TOPIC
GOOD_TIME = "15/01/2024 08:30:00"


def price_msg(**fields):
    body = {"stationcode": "101", "fueltype": "U91", "price": 179.9, "lastupdated": GOOD_TIME}
    body.update(fields)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def station_msg(**fields):
    body = {"stationid": "s1", "brandid": "b1", "brand": "Acme", "code": "101", "name": "Acme A",
            "address": "1 Main St", "location": {"latitude": -33.8, "longitude": 151.2}}
    body.update(fields)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def classify(spark, rows):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(rows)],
                               "seq long, topic string, payload string")
    out = {r["seq"]: r for r in cleaning.classify_prices(df).collect()}
    out.update({r["seq"]: r for r in cleaning.classify_stations(df).collect()})
    return [out.get(i) for i in range(len(rows))]


PRICE_CASES = [
    (price_msg() + "\n", None),
    ("\t" + price_msg() + "\t", None),
    (price_msg().replace('"', "'"), "bad_json"),
    (price_msg() + " and more }", "bad_json"),
    (price_msg() + price_msg(), "bad_json"),
    (price_msg() + ", {}", "bad_json"),
    (price_msg(price="@").replace('"@"', "NaN"), "bad_json"),
    (price_msg()[:-1] + ', "price": 12d}', "bad_json"),
    (price_msg(price=5000)[:-1] + ', "price": 12}', None),
    (price_msg()[:-1] + ', "fueltype": ""}', "incomplete"),
    (price_msg(price=0), None),
    (price_msg(price=1000), None),
    (price_msg(price="179.9"), None),
    (price_msg(price=" 1e2 "), None),
    (price_msg(price=-0.1), "bad_price"),
    (price_msg(price=1000.1), "bad_price"),
    (price_msg(price="NaN"), "bad_price"),
    (price_msg(price="abc"), "bad_price"),
    (price_msg(price="12d"), "bad_price"),
    (price_msg(price=None), "bad_price"),
    (price_msg(price=...), "bad_price"),
    (price_msg(price=True), "bad_price"),
    (price_msg(lastupdated="5/1/2023 8:1:7"), None),
    (price_msg(lastupdated="31/02/2023 08:00:00"), "bad_time"),
    (price_msg(lastupdated="2023-01-05T08:01:07"), "bad_time"),
    (price_msg(lastupdated=""), "bad_time"),
    (price_msg(lastupdated=None), "bad_time"),
    (price_msg(lastupdated="005/1/2023 8:1:7"), "bad_time"),
    (price_msg(lastupdated="05/01/2023 08:01:60"), "bad_time"),
    (price_msg(fueltype=""), "incomplete"),
    (price_msg(fueltype=" "), None),
    (price_msg(note=None), "incomplete"),
    (price_msg(stationcode=...), "incomplete"),
    ('{"stationcode": "101", "fueltype": "U91", "pri', "bad_json"),
    ("[1, 2]", "bad_json"),
    ("not json", "bad_json"),
]


@pytest.mark.parametrize("payload,reason", PRICE_CASES)
def test_price_rules(spark, payload, reason):
    (row,) = classify(spark, [(PRICE, payload)])
    assert row["reason"] == reason


def test_clean_price_values(spark):
    rows = classify(spark, [(PRICE, price_msg(price="179.9", lastupdated="5/1/2023 8:1:7"))])
    assert rows[0]["price"] == 179.9
    assert rows[0]["lastupdated"] == dt.datetime(2023, 1, 5, 8, 1, 7)


STATION_CASES = [
    (station_msg() + "\n", None),
    (station_msg(location=json.dumps({"latitude": -33.8, "longitude": 151.2})), "bad_location"),
    (station_msg(), None),
    (station_msg(brandid=""), None),
    (station_msg(stationid=None), None),
    (station_msg(brandid=...), None),
    (station_msg(location={"latitude": "-33.8", "longitude": "151.2"}), None),
    (station_msg(location={"latitude": 999, "longitude": 151.2}), None),
    (station_msg(location={"latitude": "north", "longitude": 151.2}), "bad_location"),
    (station_msg(location={"latitude": None, "longitude": 151.2}), "bad_location"),
    (station_msg(location=None), "bad_location"),
    (station_msg(location={}), "bad_location"),
    (station_msg(location="-33.8,151.2"), "bad_location"),
    (station_msg(name=""), "incomplete"),
    (station_msg(brand=None), "incomplete"),
    (station_msg(address=...), "incomplete"),
    ('{"code": "1"', "bad_json"),
]


@pytest.mark.parametrize("payload,reason", STATION_CASES)
def test_station_rules(spark, payload, reason):
    (row,) = classify(spark, [(STATION, payload)])
    assert row["reason"] == reason


def test_clean_and_rejected_partition_the_input(spark):
    rows = [(PRICE, p) for p, _ in PRICE_CASES] + [(STATION, p) for p, _ in STATION_CASES]
    rows.append(("feeds/raw/heartbeat", "{}"))
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(rows)],
                               "seq long, topic string, payload string")
    clean = {r["seq"] for r in cleaning.clean_prices(df).collect()}
    clean |= {r["seq"] for r in cleaning.clean_stations(df).collect()}
    bad = {r["seq"] for r in cleaning.rejected(df).collect()}
    assert not clean & bad
    assert clean | bad == set(range(len(rows) - 1))


def test_repeated_key_reads_last_value(spark):
    (row,) = classify(spark, [(PRICE, '{"stationcode": "1", "fueltype": "U91", "price": 2000, '
                                      '"price": 5, "lastupdated": "1/1/2024 0:0:0"}')])
    assert row["reason"] is None and row["price"] == 5.0


def test_report_day_is_only_looked_for_in_text(spark, tmp_path):
    from pumpwatch.plans.feed import price_value_sequence, today_price_messages
    day = "01/06/2024 08:00:00"
    # Made-up payloads: the day as text, within an object, within a list, and in broken JSON.
    payloads = [price_msg(lastupdated=day), price_msg(lastupdated={"at": day}),
                price_msg(lastupdated=[day]), price_msg(lastupdated=day) + "}", price_msg(lastupdated=day) + "\n"]
    rows = [(i, PRICE, p, dt.datetime(2024, 6, 1)) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "seq long, topic string, payload string, received_at timestamp").write.parquet(
        str(tmp_path / "feed_messages.parquet"))
    assert {r["seq"] for r in today_price_messages(spark, str(tmp_path)).collect()} == {0, 4}
    assert {r["seq"]: r["value"] for r in price_value_sequence(spark, str(tmp_path)).collect()} == {
        0: 179.9, 1: 179.9, 2: 179.9, 3: 0.0, 4: 179.9}
