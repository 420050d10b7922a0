"""Jobs that run the live feed, or the steps of it that their result needs.

Each reads the message table as a stream, writes its topics and tables to a new
folder under the shared checkpoint folder, and returns what it wrote. The same
rows can be had without writing from ``pumpwatch.plans.feed``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators import cleaning
from pumpwatch.operators.figures import day_figures
from pumpwatch.operators.snapshots import publish_messages, raw_prices, raw_stations
from pumpwatch.operators.store import PRICE_KEY
from pumpwatch.session import scratch_path
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.tables import read_table, table_path
from pumpwatch.streaming import arrivals, feed as steps
from pumpwatch.streaming.dashboard import renew_days, start_dashboard_refresh
from pumpwatch.streaming.layout import FeedLayout

ONCE = {"availableNow": True}


def _station_layout(spark: SparkSession, root: str, out: str | None) -> FeedLayout:
    """A feed folder for work that leaves the price table alone: only the station store is made."""
    layout = FeedLayout(out or scratch_path(spark, "feed"))
    layout.stations(spark).create_if_absent(read_table(spark, root, "live_stations"))
    layout.create_mark(read_table(spark, root, "live_prices"))
    return layout


def _layout(spark: SparkSession, root: str, out: str | None) -> FeedLayout:
    """A feed folder whose stores start as the stored stations and prices."""
    layout = FeedLayout(out or scratch_path(spark, "feed"))
    layout.create_tables(read_table(spark, root, "live_stations"), read_table(spark, root, "live_prices"))
    return layout


def _run(spark: SparkSession, root: str, layout: FeedLayout,
         work: Callable[[DataFrame, int, FeedLayout], object]) -> FeedLayout:
    """Stream the messages that have not been read yet through ``work``."""
    # As a pattern, as a stream takes a single file by pattern only.
    steps.start_steps(spark, table_path(root, "{feed_messages}"), layout, f"{layout.root}/progress", work,
                      ONCE).awaitTermination()
    return layout


def run_live_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole feed, from raw messages to stores, archive and topics; returns each message's outcome."""
    layout = _run(spark, root, _layout(spark, root, out), steps.process_feed_batch)
    return sinks.read_topic(spark, layout.outcomes, schemas.OUTCOMES)


def clean_price_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid price messages, written to the clean price topic."""
    def work(batch, batch_id, layout):
        sinks.write_topic_batch(cleaning.clean_prices(batch), layout.clean_price_topic, batch_id)

    layout = _run(spark, root, FeedLayout(out or scratch_path(spark, "feed")), work)
    return sinks.read_topic(spark, layout.clean_price_topic, schemas.CLEAN_PRICE)


def clean_station_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid station messages, written to the clean station topic."""
    layout = _run(spark, root, FeedLayout(out or scratch_path(spark, "feed")), steps.publish_stations)
    return sinks.read_topic(spark, layout.clean_station_topic, schemas.CLEAN_STATION)


def rejected_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failing messages with the first rule they broke, written to the quarantine table."""
    layout = _run(spark, root, FeedLayout(out or scratch_path(spark, "feed")), steps.quarantine_batch)
    return sinks.read_topic(spark, layout.quarantine, schemas.REJECTED)


def gate_stale_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prices that pass the stale gate, written to the clean price topic; the mark is kept after each batch."""
    layout = FeedLayout(out or scratch_path(spark, "feed"))
    layout.create_mark(read_table(spark, root, "live_prices"))
    _run(spark, root, layout, steps.gate_prices)
    return sinks.read_topic(spark, layout.clean_price_topic, schemas.CLEAN_PRICE)


def enrich_price_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gated prices with their station's details, written to the combined topic and the archive."""
    def work(batch, batch_id, layout):
        stations = steps.publish_stations(batch, batch_id, layout)
        before = steps.store_stations(stations, batch_id, layout)
        steps.combine_prices(steps.gate_prices(batch, batch_id, layout), stations, before, batch_id, layout)

    layout = _run(spark, root, _station_layout(spark, root, out), work)
    return sinks.read_topic(spark, layout.combined_topic, schemas.COMBINED)


def upsert_station_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The station table after the feed's clean station messages, as new versions of its partitions."""
    def work(batch, batch_id, layout):
        steps.quarantine_batch(batch, batch_id, layout)
        steps.store_stations(steps.publish_stations(batch, batch_id, layout), batch_id, layout)

    return _run(spark, root, _station_layout(spark, root, out), work).stations(spark).read()


def _store_batch(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Everything that the stores need: quarantine, stations, then prices."""
    steps.quarantine_batch(batch, batch_id, layout)
    stations = steps.publish_stations(batch, batch_id, layout)
    before = steps.store_stations(stations, batch_id, layout)
    steps.store_prices(steps.gate_prices(batch, batch_id, layout), stations, before, batch_id, layout)


def upsert_price_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The price table after the feed's gated prices of known stations, as new versions of its partitions."""
    return _run(spark, root, _layout(spark, root, out), _store_batch).prices(spark).read()


def stream_daily_fuel_avg(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reports and mean price per day and fuel of the gated prices; each day is written once it can't change."""
    layout = FeedLayout(out or scratch_path(spark, "feed"))
    layout.create_mark(read_table(spark, root, "live_prices"))
    return arrivals.read_days(spark, _run(spark, root, layout, arrivals.sum_days))


def live_price_series(spark: SparkSession, root: str, out: str | None = None,
                      silence: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Price series per station and fuel, grown by each message and closed after a longer ``silence``."""
    layout = _run(spark, root, FeedLayout(out or scratch_path(spark, "feed")),
                  lambda batch, batch_id, layout: arrivals.grow_series(batch, batch_id, layout, silence))
    return arrivals.read_series(spark, layout).drop("first_seq", "last_seq")


def join_waiting_prices(spark: SparkSession, root: str, out: str | None = None,
                        wait: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Clean prices with their station's details, from an empty station list; a price waits for its station."""
    layout = _run(spark, root, FeedLayout(out or scratch_path(spark, "feed")),
                  lambda batch, batch_id, layout: arrivals.match_arrivals(batch, batch_id, layout, wait))
    return arrivals.read_matches(spark, layout)


def refresh_changed_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily figures of the price store, of which the feed renews only the days that its prices touch."""
    layout = _layout(spark, root, out)
    figures = layout.figures(spark)
    if figures.latest() is None:
        figures.create_if_absent(day_figures(layout.prices(spark).read()))

    def work(batch, batch_id, layout):
        _store_batch(batch, batch_id, layout)
        renew_days(spark, layout, layout.version_of(spark, batch_id))

    _run(spark, root, layout, work)
    renewed = [part.split("=")[1] for part, version in figures.index().items() if version > 0]
    return figures.read().withColumn("renewed", F.col("day").cast("string").isin(renewed))


def recover_lost_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the feed's stores, then add the late and orphan prices that they lost; returns the added ones."""
    layout = _run(spark, root, _layout(spark, root, out), _store_batch)
    return steps.recover_lost_prices(spark, layout).select(
        "seq", "stationcode", "fueltype", "price", "lastupdated", "cause")


def load_snapshots(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0,
                   snapshots: DataFrame | None = None) -> DataFrame:
    """Load landed snapshots into the stores by the feed's rules; returns each price written.

    For a later load into the same ``out``, give the next ``batch_id``: the
    gate's mark, the tables and the numbering of messages carry over.
    ``snapshots`` may give the rows to load, by default the whole table.
    """
    layout = _layout(spark, root, out)
    rows = read_table(spark, root, "snapshots") if snapshots is None else snapshots
    before = layout.arrived_before(spark, batch_id)
    sent = publish_messages(rows).withColumn("seq", F.col("ord") + before)
    layout.store_arrived(sent, batch_id)
    topic = F.when(F.col("topic") == "price", cleaning.PRICE_TOPIC).otherwise(cleaning.STATION_TOPIC)
    _store_batch(sent.select("seq", topic.alias("topic"), "payload"), batch_id, layout)
    kept = sinks.read_batch(spark, layout.clean_price_topic, batch_id, schemas.CLEAN_PRICE)
    orphans = sinks.read_batch(spark, layout.orphan_topic, batch_id, schemas.CLEAN_PRICE)
    written = (kept.join(orphans, "seq", "left_anti").groupBy(*PRICE_KEY)
               .agg(F.max(F.struct("seq", "price")).alias("_last")))
    return (written.join(sent.select("seq", "snapshot_id"), F.col("_last.seq") == F.col("seq"))
            .select(*PRICE_KEY, "_last.price", "snapshot_id"))


def dashboard_stream_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the feed, then the refresh that its combined records call for; returns the month's headline."""
    layout = _run(spark, root, _layout(spark, root, out), steps.process_feed_batch)
    tables = f"{layout.root}/dashboard"
    start_dashboard_refresh(spark, layout, tables, f"{layout.root}/refreshed", trigger=ONCE).awaitTermination()
    return sinks.read_topic(spark, f"{tables}/kpi_month", schemas.HEADLINE)


def publish_snapshot_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The snapshots' outgoing messages, written to a station and a price topic."""
    topics = out or scratch_path(spark, "outgoing")
    messages = publish_messages(read_table(spark, root, "snapshots"))
    sinks.write_messages(messages, topics, 0)
    return sinks.read_batch(spark, topics, 0, messages.schema).select(messages.columns)


def raw_snapshot_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every station element of the snapshots, appended to a raw table."""
    return _append(spark, raw_stations(read_table(spark, root, "snapshots")), out)


def raw_snapshot_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every price element of the snapshots, appended to a raw table."""
    return _append(spark, raw_prices(read_table(spark, root, "snapshots")), out)


def _append(spark: SparkSession, rows: DataFrame, out: str | None) -> DataFrame:
    table = out or scratch_path(spark, "raw")
    sinks.append_table(rows, table, 0)
    return sinks.read_topic(spark, table, rows.schema)
