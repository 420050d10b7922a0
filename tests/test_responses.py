"""Landed API responses are read once, also broken ones."""

from __future__ import annotations

import json

import pytest

from pumpwatch.functions import is_json_object, json_object
from pumpwatch.streaming.responses import import_responses

STATION = {"stationid": "1", "brandid": None, "brand": "B", "code": "7", "name": "N", "address": "A",
           "location": {"latitude": "-33.5", "longitude": None}}


def price(text):
    return {"stationcode": "7", "fueltype": "U91", "price": text, "lastupdated": "01/05/2024 10:00:00"}


def test_files_are_accounted_for_and_read_once(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    full = json.dumps({"stations": [STATION], "prices": [price("180.5"), price("abc"), price(None), price("NaN"), price("1e999")]})
    first = {"1.json": full, "2.json": full[:len(full) // 2], "3.json": " [ ]\n", "4.json": "", "5.json": full + "]",
             "6.json": json.dumps({"stations": None, "prices": [price("x")]}), "7.json": "{}", "8.json": "[1]"}
    want = {"1.json": ("loaded", 1, 5, 180.5), "2.json": ("broken", 0, 0, None), "3.json": ("empty", 0, 0, None),
            "5.json": ("broken", 0, 0, None), "6.json": ("loaded", 0, 1, None),
            "7.json": ("loaded", 0, 0, None), "8.json": ("broken", 0, 0, None)}
    for name, text in first.items():
        (landing / name).write_text(text, encoding="utf-8")

    def found():
        return {r["file"]: tuple(r[1:]) for r in import_responses(spark, str(landing), out, max_files=3).collect()}

    assert found() == want
    (landing / "9.json").write_text(full, encoding="utf-8")
    assert found() == want | {"9.json": want["1.json"]} == found()
    prices = spark.read.parquet(f"{out}/prices").where("file = '9.json'").orderBy("pos").collect()
    assert [(r["price"], r["stationcode"]) for r in prices] == [(t, "7") for t in ("180.5", "abc", None, "NaN", "1e999")]
    assert {r["latitude"] for r in spark.read.parquet(f"{out}/stations").collect()} == {"-33.5"}
    assert {r["file"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {f"{i}.json" for i in (2, 5, 8)}


@pytest.mark.parametrize("text,whole", [('{"a": 1}', True), (' {"a": [1, {"b": 2}]}\n', True), ('{"a": 1}]', False),
                                        ('{"a": 1}] and more', False), ('{"a": 1}],[1', False), ('{"a": 1} x', False),
                                        ('{"a": 1},{"b": 2}', False), ('{"a": "x],[y"}', True), ("", False), (None, False)])
def test_text_after_a_json_object_is_rejected(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(json_object("t").alias("o"), is_json_object("t").alias("is")).first()
    assert (row["o"] is not None, row["is"]) == (whole, whole)
