"""The streaming pipeline equals the batch jobs, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pumpwatch.operators import dashboard
from pumpwatch.plans import feed
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming.daily import start_daily_fuel_avg
from pumpwatch.streaming.dashboard import start_dashboard_refresh
from pumpwatch.streaming.feed import start_feed_pipeline
from pumpwatch.streaming.layout import FeedLayout
from tests.compare import _key, rows_of_spark, same_value


def same_rows(a, b):
    _, ra = rows_of_spark(a)
    _, rb = rows_of_spark(b)
    ra.sort(key=_key)
    rb.sort(key=_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(same_value(p, q) for p, q in zip(x, y)), (x, y)


@pytest.fixture(scope="module")
def streamed(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pumpwatch-stream-")
    inbox = os.path.join(work, "inbox")
    msgs = read_table(spark, sf0001, "feed_messages")
    cuts = msgs.selectExpr("percentile_approx(seq, array(0.3, 0.6))").first()[0]
    edges = [-1, *cuts, 1 << 62]
    parts = [msgs.where((F.col("seq") > lo) & (F.col("seq") <= hi))
             for lo, hi in zip(edges, edges[1:])]
    layout = FeedLayout(os.path.join(work, "feed"))

    def run(upto):
        for i in range(upto):
            path = os.path.join(inbox, f"part{i}")
            if not os.path.exists(path):
                parts[i].coalesce(1).write.parquet(path)
        query = start_feed_pipeline(
            spark, os.path.join(inbox, "*"), layout, os.path.join(work, "ckpt"),
            read_table(spark, sf0001, "live_stations"), read_table(spark, sf0001, "live_prices"),
            trigger={"availableNow": True}, max_files_per_trigger=1)
        query.awaitTermination()

    run(2)
    run(3)
    run(3)
    return work, layout


def test_stores_match_batch(spark, sf0001, streamed):
    _, layout = streamed
    assert layout.prices(spark).versions() == [0, 1, 2, 3]
    same_rows(layout.stations(spark).read(), feed.upsert_station_store(spark, sf0001))
    same_rows(layout.prices(spark).read(), feed.upsert_price_store(spark, sf0001))


def test_topics_match_batch(spark, sf0001, streamed):
    _, layout = streamed
    read = spark.read.schema
    same_rows(read(schemas.CLEAN_PRICE).parquet(sinks.topic_glob(layout.clean_price_topic)),
              feed.gate_stale_prices(spark, sf0001))
    same_rows(read(schemas.COMBINED).parquet(sinks.topic_glob(layout.combined_topic)),
              feed.enrich_price_messages(spark, sf0001))
    same_rows(spark.read.parquet(sinks.topic_glob(layout.quarantine)),
              feed.rejected_messages(spark, sf0001))
    lines = spark.read.text(sinks.topic_glob(layout.archive)).count()
    assert lines == feed.enrich_price_messages(spark, sf0001).count()


def test_daily_stream_emits_closed_days(spark, sf0001, streamed):
    work, layout = streamed
    query = start_daily_fuel_avg(spark, layout.clean_price_topic, os.path.join(work, "daily"),
                                 os.path.join(work, "ckpt_daily"), trigger={"availableNow": True})
    query.awaitTermination()
    batch = feed.stream_daily_fuel_avg(spark, sf0001)
    last = batch.agg(F.max("day")).first()[0]
    same_rows(spark.read.parquet(os.path.join(work, "daily")), batch.where(F.col("day") < last))


def test_dashboard_moves_with_the_stored_reports(spark, streamed):
    """Two refreshes on different days each hold the figures of their own day and window."""
    work, layout = streamed
    root = os.path.join(work, "moving")
    feed_copy, out = FeedLayout(os.path.join(root, "feed")), os.path.join(root, "dashboard")
    stations, prices = layout.stations(spark).read(), layout.prices(spark).read()
    newest = prices.agg(F.max("lastupdated")).first()[0]
    earlier = newest - dt.timedelta(days=3)
    combined = spark.read.schema(schemas.COMBINED).parquet(sinks.topic_glob(layout.combined_topic)).limit(1)
    for batch_id, stored in enumerate([prices.where(F.col("lastupdated") <= earlier), prices]):
        feed_copy.create_tables(stations, stored)
        feed_copy.prices(spark).commit(stored, batch_id)
        sinks.write_topic_batch(combined, feed_copy.combined_topic, batch_id)
        start_dashboard_refresh(spark, feed_copy, out, os.path.join(root, "ckpt"),
                                trigger={"availableNow": True}).awaitTermination()
        day = stored.agg(F.max("lastupdated")).first()[0].date()
        rows = dashboard.dashboard_rows(stored, stations, dt.datetime.combine(day, dt.time()))
        today = dashboard.on_day(rows, day)
        for name, expected in {"kpi_month": dashboard.headline(rows), "month_avg_by_fuel": dashboard.fuel_means(rows),
                               "kpi_today": dashboard.headline(today),
                               "today_avg_by_fuel": dashboard.fuel_means(today)}.items():
            found = spark.read.parquet(sinks.batch_path(os.path.join(out, name), batch_id))
            same_rows(found.select(expected.columns), expected)
            assert "day" not in found.columns or {r["day"] for r in found.collect()} == {day}
