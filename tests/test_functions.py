"""Column functions: exact round trips and the approximate-quantile rank promise."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pumpwatch.functions import day_first_time, feed_time_text, iso_date, money2, time_hour
from pumpwatch.plans import historical, historical_sql
from tests.compare import duck
from tests.conftest import data_root


def test_feed_time_round_trip(spark):
    times = [dt.datetime(2024, 1, 5, 8, 1, 7), dt.datetime(1999, 12, 31, 23, 59, 59),
             dt.datetime(2024, 2, 29, 0, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    back = df.select(day_first_time(feed_time_text("t")).alias("b")).collect()
    assert [r["b"] for r in back] == times


def test_date_and_hour_readers(spark):
    df = spark.createDataFrame([("2023-02-23", "7:05"), ("23/02/2023", "25:70"), ("", None),
                                (None, "07:5"), ("2023-02-30", "23:59")], "d string, t string")
    rows = df.select(iso_date("d").alias("d"), time_hour("t").alias("h")).collect()
    assert [(r["d"], r["h"]) for r in rows] == [
        (dt.date(2023, 2, 23), 7), (None, None), (None, None), (None, 7), (None, 23)]


def test_money_text_rounds_the_decimal_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (179.9,), (None,)], "v double")
    assert [r[0] for r in df.select(money2("v")).collect()] == ["2.68", "0.13", "179.90", "nan"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    root = os.path.join(data_root(), folder)
    got = historical.approx_price_quantiles(spark, root).collect()
    con = duck(root)
    con.execute("CREATE TABLE fact AS " + historical_sql.PRICE_FACT_SQL)
    for row in got:
        code = row["FuelCode"].replace("'", "''")
        n = con.execute(f"SELECT count(*) FROM fact WHERE FuelCode = '{code}' "
                        f"AND Price IS NOT NULL").fetchone()[0]
        assert row["n"] == n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            below, upto = con.execute(
                f"SELECT count(*) FILTER (WHERE Price < {row[name]!r}), "
                f"count(*) FILTER (WHERE Price <= {row[name]!r}) FROM fact "
                f"WHERE FuelCode = '{code}' AND Price IS NOT NULL").fetchone()
            target = math.ceil(p * n)
            nearest = min(max(target, below + 1), upto)
            assert abs(nearest - target) <= 0.01 * n, (code, name)


def test_fact_columns_and_types(spark):
    fact = historical.price_fact(spark, os.path.join(data_root(), "sf0.001"))
    assert [f.dataType.simpleString() for f in fact.schema.fields] == [
        "bigint", "bigint", "date", "int", "string", "double", "string", "string", "string",
        "string", "string", "double", "double", "string"]
    assert fact.where(F.col("Price").isNotNull() & F.isnan("Price")).count() == 0
