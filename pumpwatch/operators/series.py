"""Price series: runs of reports of one fuel at one station without a long silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["stationcode", "fueltype"]


def _run_starts(first: Column, last: Column, silence: dt.timedelta, order: list[Column], *parts: str) -> Column:
    """For each interval, where its run begins; a run ends at a silence longer than ``silence``."""
    within = Window.partitionBy(*parts).orderBy(*order)
    latest = F.max(last).over(within.rowsBetween(Window.unboundedPreceding, -1))
    begins = latest.isNull() | (first > latest + F.lit(silence))
    return F.last(F.when(begins, F.struct(*order)), ignorenulls=True).over(within)


def extend_series(series: DataFrame, points: DataFrame, silence: dt.timedelta) -> DataFrame:
    """The series (as ``schemas.SERIES``, without ``closed``) after more points have arrived.

    ``points`` are prices with their ``received_at``. A series is known by its first
    and last point alone, so it grows without reading the others, and a point that
    arrives a little late still finds its place. A busy station's points are first
    joined within each hour; what is ordered per station and fuel are those parts.
    """
    arrived = [F.col("received_at"), F.col("seq")]
    point = F.struct("received_at", "seq", "price")
    parts = (points.withColumn("_hour", F.date_trunc("hour", "received_at"))
             .withColumn("_run", _run_starts(F.col("received_at"), F.col("received_at"), silence, arrived, *KEYS, "_hour"))
             .groupBy(*KEYS, "_hour", "_run").agg(F.min(point).alias("first"), F.max(point).alias("last"),
                                                  F.count(F.lit(1)).alias("points")))
    stored = series.select(*KEYS, *[F.struct(F.col(time).alias("received_at"), F.col(f"{end}_seq").alias("seq"),
                                             F.col(f"{end}_price").alias("price")).alias(end)
                                    for end, time in (("first", "opened"), ("last", "last_arrival"))], "points")
    both = stored.unionByName(parts.select(*KEYS, "first", "last", "points"))
    run = _run_starts(F.col("first.received_at"), F.col("last.received_at"), silence,
                      [F.col("first.received_at"), F.col("first.seq")], *KEYS)
    return (both.withColumn("_run", run).groupBy(*KEYS, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("points").alias("points"))
        .select(*KEYS, F.col("first.received_at").alias("opened"), F.col("last.received_at").alias("last_arrival"),
                "points", F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"),
                F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq")))
