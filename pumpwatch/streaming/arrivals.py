"""Streams that keep something open between messages: price series, prices that wait for their station, and days.

Each micro-batch reads the state that the batch before left and writes its own, once
per batch id, so a restart or a replayed batch changes nothing. The state holds what
is still open only: it doesn't grow with the messages read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions import ntz
from pumpwatch.operators import cleaning
from pumpwatch.operators.series import extend_series
from pumpwatch.operators.waiting import match_stations
from pumpwatch.sources import schemas, sinks
from pumpwatch.streaming.feed import gate_prices
from pumpwatch.streaming.layout import FeedLayout

# How late a message may arrive after newer ones and still be matched as if in order.
LATENESS = dt.timedelta(hours=1)

# The newest arrival before any message.
NEVER = dt.datetime(1970, 1, 1)


def newest_arrival(batch: DataFrame, batch_id: int, root: str) -> dt.datetime:
    """The newest received_at of any message so far, kept for the next batch."""
    spark, table = batch.sparkSession, f"{root}/newest"
    before = sinks.read_last_batch(spark, table, "newest timestamp_ntz", batch_id)
    sinks.append_table(batch.select(F.col("received_at").alias("newest")).unionByName(before)
                       .agg(F.max("newest").alias("newest")), table, batch_id)
    return sinks.read_batch(spark, table, batch_id, "newest timestamp_ntz").first()["newest"] or NEVER


def grow_series(batch: DataFrame, batch_id: int, layout: FeedLayout, silence: dt.timedelta) -> None:
    """Append the batch's clean prices to their series, and close those that have been silent for too long."""
    spark, root = batch.sparkSession, layout.series
    sinks.append_table(cleaning.clean_prices(batch, ("received_at",)), f"{root}/points", batch_id)
    points = sinks.read_batch(spark, f"{root}/points", batch_id, schemas.TIMED_PRICE)
    open_series = sinks.read_last_batch(spark, f"{root}/series", schemas.SERIES, batch_id).where("not closed")
    grown = extend_series(open_series, points, silence)
    closed = F.col("last_arrival") + F.lit(silence) < ntz(newest_arrival(batch, batch_id, root))
    sinks.append_table(grown.withColumn("closed", closed), f"{root}/series", batch_id)


def read_series(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """All closed series, and the open ones as the newest batch left them."""
    table = f"{layout.series}/series"
    return (sinks.read_topic(spark, table, schemas.SERIES).where("closed")
            .unionByName(sinks.read_last_batch(spark, table, schemas.SERIES).where("not closed")))


def match_arrivals(batch: DataFrame, batch_id: int, layout: FeedLayout, wait: dt.timedelta) -> None:
    """Match the batch's prices, and those still waiting, to the stations that have arrived.

    Prices without a station wait for it; when ``wait`` is over, they go to the orphan table.
    """
    spark, root = batch.sparkSession, layout.waiting
    newest = newest_arrival(batch, batch_id, root)
    stations = cleaning.clean_stations(batch, ("received_at",)).unionByName(
        sinks.read_last_batch(spark, f"{root}/stations", schemas.TIMED_STATION, batch_id))
    # The last message of each code, and newer ones that a late price may still come before.
    recent = F.col("received_at") >= ntz(newest - LATENESS)
    last = stations.where(~recent).groupBy("code").agg(F.max(F.struct("received_at", *[
        c for c in schemas.CLEAN_STATION.fieldNames() if c != "code"])).alias("s")).select("code", "s.*")
    sinks.append_table(stations.where(recent).unionByName(last), f"{root}/stations", batch_id)
    prices = cleaning.clean_prices(batch, ("received_at",)).unionByName(
        sinks.read_last_batch(spark, f"{root}/prices", schemas.TIMED_PRICE, batch_id))
    matched = match_stations(prices, stations, wait).persist()
    over = F.col("received_at") + F.lit(wait) < ntz(newest)
    columns = schemas.MATCHED.fieldNames()
    sinks.append_table(matched.where("outcome != 'orphan'").select(columns), f"{root}/matched", batch_id)
    sinks.append_table(matched.where((F.col("outcome") == "orphan") & over).select(columns), f"{root}/orphans", batch_id)
    sinks.append_table(matched.where((F.col("outcome") == "orphan") & ~over).select(*schemas.TIMED_PRICE.fieldNames()),
                       f"{root}/prices", batch_id)
    matched.unpersist()


def read_matches(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Every price so far with its outcome; those still waiting count as orphans."""
    found = [sinks.read_topic(spark, f"{layout.waiting}/{name}", schemas.MATCHED) for name in ("matched", "orphans")]
    waiting = sinks.read_last_batch(spark, f"{layout.waiting}/prices", schemas.TIMED_PRICE).drop("received_at")
    return found[0].unionByName(found[1]).unionByName(
        waiting.withColumn("outcome", F.lit("orphan")), allowMissingColumns=True)


def sum_days(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Add the batch's gated prices to their days; a day is closed once a later one has begun, as times never decrease."""
    spark, table = batch.sparkSession, layout.days
    kept = gate_prices(batch, batch_id, layout)
    new = kept.groupBy(F.to_date("lastupdated").alias("day"), "fueltype").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("price").alias("total"))
    before = sinks.read_last_batch(spark, table, schemas.DAY_SUMS, batch_id).where("not closed").drop("closed")
    sums = new.unionByName(before).groupBy("day", "fueltype").agg(
        F.sum("reports").alias("reports"), F.sum("total").alias("total"))
    today = layout.mark_before(spark, batch_id + 1).date()
    sinks.append_table(sums.withColumn("closed", F.col("day") < F.lit(today)), table, batch_id)


def read_days(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Reports and mean price of each closed day and fuel type, and of the open day so far."""
    sums = (sinks.read_topic(spark, layout.days, schemas.DAY_SUMS).where("closed")
            .unionByName(sinks.read_last_batch(spark, layout.days, schemas.DAY_SUMS).where("not closed")))
    return sums.select("day", "fueltype", "reports", (F.col("total") / F.col("reports")).alias("avg_price"))
