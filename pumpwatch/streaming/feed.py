"""The live feed pipeline as one checkpointed Structured Streaming query.

Each micro-batch of raw messages goes through the steps below: failures are
quarantined, stations stored, prices gated by the mark that the batch before
left, prices of known stations stored and combined with their station's details,
and every message is given its outcome. Every write is keyed by batch id and
every read of a keyed table takes the version before the batch, so a replayed
batch produces exactly what the first attempt did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpwatch.operators import cleaning, gate, store
from pumpwatch.operators.enrich import enrich_prices
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.tables import read_messages_stream
from pumpwatch.streaming.layout import FeedLayout


def quarantine_batch(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Write the batch's failing messages to quarantine."""
    sinks.append_table(cleaning.rejected(batch), layout.quarantine, batch_id)


def publish_stations(batch: DataFrame, batch_id: int, layout: FeedLayout) -> DataFrame:
    """Write the batch's clean stations to their topic; returns them as written."""
    sinks.write_topic_batch(cleaning.clean_stations(batch), layout.clean_station_topic, batch_id)
    return sinks.read_batch(batch.sparkSession, layout.clean_station_topic, batch_id, schemas.CLEAN_STATION)


def store_stations(stations: DataFrame, batch_id: int, layout: FeedLayout) -> DataFrame:
    """Upsert clean stations, rewriting only the buckets they touch; returns the table before them."""
    spark = stations.sparkSession
    version, table = layout.version_of(spark, batch_id), layout.stations(spark)
    touched = table.read(before=version, parts=table.touched(stations))
    table.commit(store.upsert_stations(touched, stations), version)
    return table.read(before=version)


def gate_prices(batch: DataFrame, batch_id: int, layout: FeedLayout) -> DataFrame:
    """Gate the batch's clean prices and keep the mark for the next one; returns the kept prices.

    Kept and stale prices each go to their topic.
    """
    spark = batch.sparkSession
    clean = cleaning.clean_prices(batch).persist()
    seed = layout.mark_before(spark, batch_id)
    sinks.write_topic_batch(gate.gate(clean, seed), layout.clean_price_topic, batch_id)
    kept = sinks.read_batch(spark, layout.clean_price_topic, batch_id, schemas.CLEAN_PRICE)
    sinks.write_topic_batch(clean.join(kept.select("seq"), "seq", "left_anti"), layout.stale_topic, batch_id)
    layout.store_mark(spark, batch_id, clean, seed)
    clean.unpersist()
    return kept


def store_prices(kept: DataFrame, stations: DataFrame, stations_before: DataFrame, batch_id: int,
                 layout: FeedLayout) -> None:
    """Upsert the prices of known stations, rewriting only their days; the others go to the orphan topic."""
    spark = kept.sparkSession
    version, table = layout.version_of(spark, batch_id), layout.prices(spark)
    orphans = store.known_prices(kept, stations_before, stations, known=False)
    sinks.write_topic_batch(orphans, layout.orphan_topic, batch_id)
    known = store.known_prices(kept, stations_before, stations).persist()
    touched = table.read(before=version, parts=table.touched(known))
    table.commit(store.upsert_prices(touched, known, F.lit(layout.read_id_base(spark)).cast("long")), version)
    known.unpersist()


def combine_prices(kept: DataFrame, stations: DataFrame, stations_before: DataFrame, batch_id: int,
                   layout: FeedLayout) -> None:
    """Write the kept prices with their station's details to the combined topic and the archive."""
    sinks.write_topic_batch(enrich_prices(kept, stations, stations_before), layout.combined_topic, batch_id)
    combined = sinks.read_batch(kept.sparkSession, layout.combined_topic, batch_id, schemas.COMBINED)
    sinks.append_json_lines(combined, layout.archive, batch_id)


def record_outcomes(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Give each message one outcome: ignored, rejected, stale, orphan or stored."""
    spark = batch.sparkSession
    bad = sinks.read_batch(spark, layout.quarantine, batch_id, schemas.REJECTED)
    found = bad.select("seq", F.lit("rejected").alias("_found"), "reason")
    for outcome, topic in (("stale", layout.stale_topic), ("orphan", layout.orphan_topic)):
        lost = sinks.read_batch(spark, topic, batch_id, schemas.CLEAN_PRICE)
        found = found.unionByName(lost.select("seq", F.lit(outcome).alias("_found"),
                                              F.lit(None).cast("string").alias("reason")))
    read = F.col("topic").isin(cleaning.PRICE_TOPIC, cleaning.STATION_TOPIC)
    outcome = F.coalesce("_found", F.when(read, "stored").otherwise("ignored"))
    sinks.append_table(batch.join(found, "seq", "left").select(
        "seq", "topic", outcome.alias("outcome"), "reason"), layout.outcomes, batch_id)


def process_feed_batch(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Run one micro-batch of raw messages through every step."""
    batch = batch.persist()
    try:
        quarantine_batch(batch, batch_id, layout)
        stations = publish_stations(batch, batch_id, layout)
        before = store_stations(stations, batch_id, layout)
        kept = gate_prices(batch, batch_id, layout)
        store_prices(kept, stations, before, batch_id, layout)
        combine_prices(kept, stations, before, batch_id, layout)
        record_outcomes(batch, batch_id, layout)
    finally:
        batch.unpersist()


def start_steps(spark: SparkSession, messages_path: str, layout: FeedLayout, checkpoint: str,
                steps: Callable[[DataFrame, int, FeedLayout], None], trigger: dict | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``steps`` on each micro-batch of a message folder, over tables that exist already."""
    stream = read_messages_stream(spark, messages_path, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: steps(df, batch_id, layout)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_feed_pipeline(spark: SparkSession, messages_path: str, layout: FeedLayout,
                        checkpoint: str, initial_stations: DataFrame, initial_prices: DataFrame,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Create the keyed tables if absent and start the pipeline over a message folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``).
    """
    layout.create_tables(initial_stations, initial_prices)
    return start_steps(spark, messages_path, layout, checkpoint, process_feed_batch, trigger,
                       max_files_per_trigger)


def recover_lost_prices(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Add stale and orphan prices to the price table where it has no report of that time.

    Run it while the feed is stopped. Only prices of stations known by now are
    recovered, the last message for each report; a second run finds nothing.
    """
    lost = None
    for cause, topic in (("stale", layout.stale_topic), ("orphan", layout.orphan_topic)):
        rows = sinks.read_topic(spark, topic, schemas.CLEAN_PRICE).withColumn("cause", F.lit(cause))
        lost = rows if lost is None else lost.unionByName(rows)
    table = layout.prices(spark)
    version = table.latest() + 1
    found = (lost.join(layout.stations(spark).read().select(F.col("code").alias("stationcode")), "stationcode",
                       "left_semi")
             .join(table.read(before=version).select(*store.PRICE_KEY), store.PRICE_KEY, "left_anti")
             .groupBy(*store.PRICE_KEY).agg(F.max(F.struct("seq", "price", "cause")).alias("_l"))
             .select("_l.seq", "stationcode", "fueltype", "_l.price", "lastupdated", "_l.cause"))
    sinks.append_table(found, layout.recovered, version)
    found = sinks.read_batch(spark, layout.recovered, version, found.schema)
    touched = table.read(before=version, parts=table.touched(found))
    id_base = F.lit(layout.read_id_base(spark)).cast("long")
    table.commit(store.upsert_prices(touched, found, id_base), version)
    return found
