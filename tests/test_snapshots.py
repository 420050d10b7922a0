"""Snapshot elements and outgoing messages on hand-built snapshots."""

from __future__ import annotations

import datetime as dt
import json

from pumpwatch.operators import snapshots
from pumpwatch.sources import schemas


def test_publish_order_and_window(spark):
    fetched = dt.datetime(2024, 6, 1, 12, 0, 0)
    station = ("s1", None, "Acme", "101", " Acme ", "1 Main", ("-33.8", None))
    prices = [("101", "U91", "180.1", "1/6/2024 9:0:0"),
              ("101", "DL", "abc", "01/06/2024 08:00:00"),
              ("101", "E10", "170", "02/05/2024 12:00:00"),
              ("101", "P95", "190", "31/04/2024 12:00:00"),
              ("101", "LPG", "90", "01/05/2024 11:59:59"),
              ("102", "U91", "181", "01/06/2024 08:00:00")]
    df = spark.createDataFrame([(2, fetched, [station], prices), (1, fetched, None, None)],
                               schemas.SNAPSHOTS)
    rows = snapshots.publish_messages(df).orderBy("ord").collect()
    # Prices by parsed time, ties (08:00) in array order; stale and unreadable ones dropped.
    assert [(r["ord"], r["topic"], r["code"], r["fueltype"]) for r in rows] == [
        (1, "station", "101", None), (2, "price", "101", "E10"), (3, "price", "101", "DL"),
        (4, "price", "102", "U91"), (5, "price", "101", "U91")]
    assert json.loads(rows[0]["payload"]) == {
        "stationid": "s1", "brandid": None, "brand": "Acme", "code": "101", "name": " Acme ",
        "address": "1 Main", "location": {"latitude": "-33.8", "longitude": None}}
    raw = snapshots.raw_prices(df).collect()
    assert [r["pos"] for r in raw] == list(range(6))
