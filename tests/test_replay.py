"""Replays and restarts: a repeated batch changes nothing, a restarted stream agrees."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pumpwatch.plans import feed
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming.daily import start_daily_fuel_avg
from pumpwatch.streaming.feed import process_feed_batch
from pumpwatch.streaming.layout import FeedLayout
from tests.test_streaming import same_rows


def test_replayed_batch_changes_nothing(spark, sf0001):
    layout = FeedLayout(tempfile.mkdtemp(prefix="pumpwatch-replay-"))
    layout.create_tables(read_table(spark, sf0001, "live_stations"),
                         read_table(spark, sf0001, "live_prices"))
    batch = read_table(spark, sf0001, "feed_messages")
    process_feed_batch(batch, 0, layout)
    lines = spark.read.text(sinks.topic_glob(layout.archive)).count()
    prices = sorted(layout.prices(spark).read().collect())
    stations = sorted(layout.stations(spark).read().collect())
    process_feed_batch(batch, 0, layout)
    assert spark.read.text(sinks.topic_glob(layout.archive)).count() == lines
    assert sorted(layout.prices(spark).read().collect()) == prices
    assert sorted(layout.stations(spark).read().collect()) == stations
    assert lines == feed.enrich_price_messages(spark, sf0001).count()


def test_daily_stream_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pumpwatch-daily-")
    topic = os.path.join(work, "clean_price")
    kept = feed.gate_stale_prices(spark, sf0001)
    middle = kept.agg(F.percentile_approx("seq", 0.5)).first()[0]
    out, ckpt = os.path.join(work, "daily"), os.path.join(work, "ckpt")
    for batch_id, part in enumerate([kept.where(F.col("seq") <= middle),
                                     kept.where(F.col("seq") > middle)]):
        sinks.write_topic_batch(part, topic, batch_id)
        start_daily_fuel_avg(spark, topic, out, ckpt,
                             trigger={"availableNow": True}).awaitTermination()
    batch = feed.stream_daily_fuel_avg(spark, sf0001)
    last = batch.agg(F.max("day")).first()[0]
    same_rows(spark.read.parquet(out), batch.where(F.col("day") < last))


def test_snapshot_writers_publish_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="pumpwatch-snap-")
    topics, raw = os.path.join(work, "topics"), os.path.join(work, "raw")
    assert feed.write_snapshot_messages(spark, sf0001, topics, 7)
    assert not feed.write_snapshot_messages(spark, sf0001, topics, 7)
    feed.append_raw_snapshot_tables(spark, sf0001, raw, 7)
    feed.append_raw_snapshot_tables(spark, sf0001, raw, 7)
    published = spark.read.parquet(sinks.batch_path(topics, 7))
    assert sorted(r[0] for r in published.select("topic").distinct().collect()) == [
        "price", "station"]
    assert published.count() == feed.publish_snapshot_messages(spark, sf0001).count()
    raw_prices = spark.read.schema(schemas.RAW_PRICE).parquet(sinks.topic_glob(f"{raw}/prices"))
    assert raw_prices.count() == feed.raw_snapshot_prices(spark, sf0001).count()


def test_daily_stream_days_in_another_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        work = tempfile.mkdtemp(prefix="pumpwatch-daily-zone-")
        topic, out = os.path.join(work, "clean_price"), os.path.join(work, "daily")
        kept = feed.gate_stale_prices(spark, sf0001)
        sinks.write_topic_batch(kept, topic, 0)
        start_daily_fuel_avg(spark, topic, out, os.path.join(work, "ckpt"),
                             trigger={"availableNow": True}).awaitTermination()
        batch = feed.stream_daily_fuel_avg(spark, sf0001)
        last = batch.agg(F.max("day")).first()[0]
        same_rows(spark.read.parquet(out), batch.where(F.col("day") < last))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
