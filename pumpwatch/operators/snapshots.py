"""Landed API snapshots: raw element tables and outgoing feed messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import day_first_time, encode_record
from pumpwatch.operators.numbering import number_rows

# Prices older than this, relative to the fetch time, are not published.
PUBLISH_WINDOW = dt.timedelta(days=30)


def snapshot_stations(snapshots: DataFrame) -> DataFrame:
    """One row per station element with its 0-based position; null arrays give none."""
    return snapshots.select("snapshot_id", "fetched_at",
                            F.posexplode("stations").alias("pos", "s"))


def snapshot_prices(snapshots: DataFrame) -> DataFrame:
    """One row per price element with its 0-based position; null arrays give none."""
    return snapshots.select("snapshot_id", "fetched_at",
                            F.posexplode("prices").alias("pos", "p"))


def raw_stations(snapshots: DataFrame) -> DataFrame:
    """Station elements as received: no trimming, parsing or deduplication."""
    return snapshot_stations(snapshots).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), "s.code", "s.brand", "s.name",
        "s.address", F.col("s.location.latitude").alias("latitude"),
        F.col("s.location.longitude").alias("longitude"))


def raw_prices(snapshots: DataFrame) -> DataFrame:
    """Price elements as received, stale and malformed ones included."""
    return snapshot_prices(snapshots).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), "p.stationcode", "p.fueltype",
        "p.price", "p.lastupdated")


def publish_messages(snapshots: DataFrame, window: dt.timedelta = PUBLISH_WINDOW) -> DataFrame:
    """Outgoing messages: per snapshot every station, then recent prices by time.

    A price is sent when its day-first time parses and is at or after the
    fetch time minus ``window``. ``ord`` numbers the whole output from 1 by
    snapshot, stations before prices, stations in array order and prices by
    time then array order.
    """
    stations = snapshot_stations(snapshots).select(
        "snapshot_id", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_t"),
        "pos", F.lit("station").alias("topic"), F.col("s.code").alias("code"),
        F.lit(None).cast("string").alias("fueltype"), F.lit(None).cast("string").alias("price"),
        F.lit(None).cast("string").alias("lastupdated"), encode_record(F.col("s")).alias("payload"))
    parsed = snapshot_prices(snapshots).withColumn("_t", day_first_time("p.lastupdated"))
    prices = parsed.where(F.col("_t") >= F.col("fetched_at") - F.lit(window)).select(
        "snapshot_id", F.lit(1).alias("_kind"), "_t", "pos", F.lit("price").alias("topic"),
        F.col("p.stationcode").alias("code"), "p.fueltype", "p.price", "p.lastupdated",
        encode_record(F.col("p")).alias("payload"))
    messages = stations.unionByName(prices)
    order = [F.col("snapshot_id"), F.col("_kind"), F.asc_nulls_first("_t"), F.col("pos")]
    numbered = number_rows(messages, order, "ord")
    return numbered.select("snapshot_id", "ord", "topic", "code", "fueltype", "price",
                           "lastupdated", "payload")
