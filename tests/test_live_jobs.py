"""Jobs that run the feed equal their reference SQL, write their steps and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pumpwatch.plans import feed_sql, live, live_sql
from pumpwatch.plans.exports import import_csv_exports
from pumpwatch.sources import schemas, sinks
from pumpwatch.streaming.layout import FeedLayout
from tests.compare import assert_same, duck
from tests.conftest import data_root

# Job, its SQL, and the folders that it must write.
CASES = {
    "clean_price_messages": (feed_sql.CLEAN_PRICE_MESSAGES_SQL, ["topics/clean_price"]),
    "clean_station_messages": (feed_sql.CLEAN_STATION_MESSAGES_SQL, ["topics/clean_station"]),
    "rejected_messages": (feed_sql.REJECTED_MESSAGES_SQL, ["quarantine"]),
    "gate_stale_prices": (feed_sql.GATE_STALE_PRICES_SQL, ["topics/clean_price", "state/mark"]),
    "enrich_price_messages": (feed_sql.ENRICH_PRICE_MESSAGES_SQL, ["topics/combined", "archive/combined"]),
    "upsert_station_store": (feed_sql.UPSERT_STATION_STORE_SQL, ["store/station", "quarantine"]),
    "upsert_price_store": (feed_sql.UPSERT_PRICE_STORE_SQL, ["store/price", "store/station", "quarantine"]),
    "run_live_feed": (live_sql.RUN_LIVE_FEED_SQL, ["outcomes", "store/price", "archive/combined", "quarantine"]),
    "live_price_series": (live_sql.LIVE_PRICE_SERIES_SQL, ["series/points", "series/series"]),
    "join_waiting_prices": (live_sql.JOIN_WAITING_PRICES_SQL, ["waiting/matched", "waiting/orphans"]),
    "stream_daily_fuel_avg": (feed_sql.STREAM_DAILY_FUEL_AVG_SQL, ["days", "state/mark", "topics/clean_price"]),
    "refresh_changed_days": (live_sql.REFRESH_CHANGED_DAYS_SQL, ["store/figures", "store/price"]),
    "load_snapshots": (live_sql.LOAD_SNAPSHOTS_SQL, ["store/price", "store/station", "quarantine", "state/mark"]),
    "publish_snapshot_messages": (feed_sql.PUBLISH_SNAPSHOT_MESSAGES_SQL, ["batch=000000000000/topic=price"]),
    "raw_snapshot_stations": (feed_sql.RAW_SNAPSHOT_STATIONS_SQL, ["batch=000000000000"]),
    "raw_snapshot_prices": (feed_sql.RAW_SNAPSHOT_PRICES_SQL, ["batch=000000000000"]),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", CASES)
def test_job_writes_its_steps_and_restarts(spark, tables, name):
    root, con = tables
    sql, written = CASES[name]
    out = os.path.join(tempfile.mkdtemp(prefix="pumpwatch-live-"), "out")
    assert_same(getattr(live, name)(spark, root, out), con, sql)
    for folder in written:
        assert sinks.list_children(spark, f"{out}/{folder}"), folder
    assert_same(getattr(live, name)(spark, root, out), con, sql)


def test_recovery_adds_lost_prices_once(spark, tables):
    root, con = tables
    out = os.path.join(tempfile.mkdtemp(prefix="pumpwatch-recover-"), "out")
    prices = FeedLayout(out).prices(spark)
    assert_same(live.recover_lost_prices(spark, root, out), con, live_sql.RECOVER_LOST_PRICES_SQL)
    found = len(con.execute(live_sql.RECOVER_LOST_PRICES_SQL).fetchall())
    stored = len(con.execute(feed_sql.UPSERT_PRICE_STORE_SQL).fetchall())
    assert prices.read().count() == stored + found
    assert live.recover_lost_prices(spark, root, out).count() == 0
    assert prices.read().count() == stored + found


def test_import_keeps_texts_and_reads_missing_marks(spark, tmp_path):
    names = [' two  words ', 'a "quoted", name', "back\\slash\\", "line\nbreak", "na"]
    exports = {"fuels": "Fuel,Name,MainComponent\n" + "".join(
                   f'F{i},"{n.replace(chr(34), chr(34) * 2)}",<NA>\n' for i, n in enumerate(names)),
               "companies": "Company,Founded,HQCountry,Source\nA,1.#IND,NULL,x\n",
               "stations": "ServiceStationNo,Brand,Suburb,Postcode,latitude,longitude\n1,A,B,0200,-33.123456789012345,NA\n",
               "observations": "ObservationNo,ServiceStationNo,PriceDate,PriceTime\n", "prices": "Observation,FuelCode,Price\n"}
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    out = str(tmp_path / "out")
    profile = {(r["source"], r["column"]): r[2:] for r in import_csv_exports(spark, str(tmp_path), out).collect()}
    assert len(profile) == 20
    assert profile["fuels", "MainComponent"] == (5, 5, 0) and profile["prices", "Price"] == (0, 0, 0)
    assert {r["Name"] for r in spark.read.parquet(f"{out}/fuels.parquet").collect()} == set(names)
    station = spark.read.parquet(f"{out}/stations.parquet").first()
    assert (station["Postcode"], station["latitude"], station["longitude"]) == ("0200", -33.123456789012345, None)


@pytest.mark.parametrize("name", ["live_price_series", "join_waiting_prices", "stream_daily_fuel_avg"])
def test_what_stays_open_between_messages_doesnt_depend_on_batches(spark, tables, tmp_path, name):
    root, con = tables
    messages = spark.read.schema(schemas.FEED_MESSAGES).parquet(os.path.join(root, "feed_messages.parquet"))
    cuts = messages.approxQuantile("seq", [0.1, 0.3, 0.35, 0.8, 1.0], 0.0)
    out, low = str(tmp_path / "out"), -1
    os.symlink(os.path.join(root, "live_prices.parquet"), tmp_path / "live_prices.parquet")
    for cut in cuts:  # a restart before each batch
        messages.where(f"seq > {low} and seq <= {cut}").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed_messages.parquet"))
        low, found = cut, getattr(live, name)(spark, str(tmp_path), out)
    assert_same(found, con, CASES[name][0])


def test_later_snapshot_loads_number_on(spark, tables, tmp_path):
    root, _ = tables
    snapshots = spark.read.schema(schemas.SNAPSHOTS).parquet(os.path.join(root, "snapshots.parquet"))
    ids = sorted(r[0] for r in snapshots.select("snapshot_id").distinct().collect())
    for load, some in enumerate((ids[:1], ids[1:])):
        live.load_snapshots(spark, root, str(tmp_path / "out"), load, snapshots.where(F.col("snapshot_id").isin(some)))
    prices = FeedLayout(str(tmp_path / "out")).prices(spark).read()
    assert prices.select("price_id").distinct().count() == prices.count()
    before = spark.read.parquet(os.path.join(root, "live_prices.parquet"))
    assert prices.count() > before.count() or len(ids) < 2


def test_only_touched_days_are_read_and_renewed(spark, tables, tmp_path):
    root, con = tables
    out = str(tmp_path / "out")
    assert_same(live.refresh_changed_days(spark, root, out), con, live_sql.REFRESH_CHANGED_DAYS_SQL)
    layout = FeedLayout(out)
    figures, prices = layout.figures(spark), layout.prices(spark)
    newest = figures.latest()
    assert newest > 0 and set(prices.index().values()) == {0, newest}  # some days stay as they were
    assert figures.written(newest) <= prices.written(newest)
    read = prices.read(before=newest + 1, parts=prices.written(newest)).inputFiles()
    assert read and all(prices.path(newest) in path for path in read)
    assert live.refresh_changed_days(spark, root, out).count() == figures.read().count() and figures.latest() == newest
