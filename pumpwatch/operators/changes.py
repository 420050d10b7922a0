"""Price reports as a history of price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["stationcode", "fueltype"]


def price_changes(prices: DataFrame) -> DataFrame:
    """The periods in which each station asked one price for a fuel.

    Reports without a station, fuel, time or price are left out; of reports that
    share all three keys the one with the greatest price_id counts.

    Each pair's reports are read day by day, and one summary row per day carries
    the last price, the number of reports and the next change across days, so a
    busy station is spread over its days instead of being sorted in one task.
    """
    complete = prices.where(F.col("price").isNotNull() & ~F.isnan("price")).dropna(subset=[*PAIR, "lastupdated"])
    reports = (complete.groupBy(*PAIR, "lastupdated").agg(F.max(F.struct("price_id", "price")).alias("_r"))
               .select(*PAIR, "lastupdated", "_r.price", F.to_date("lastupdated").alias("_day")))
    by_day = Window.partitionBy(*PAIR).orderBy("_day")
    within = Window.partitionBy(*PAIR, "_day").orderBy("lastupdated")

    days = reports.groupBy(*PAIR, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("price", "lastupdated").alias("_last"))
    days = days.select(
        *PAIR, "_day", F.lag("_last").over(by_day).alias("_before"),
        F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"), "_n",
        F.sum("_n").over(Window.partitionBy(*PAIR)).alias("_total"))
    placed = reports.join(days, [*PAIR, "_day"]).select(
        *PAIR, "_day", "lastupdated", "price", "_total",
        F.coalesce(F.lag("price").over(within), "_before").alias("_previous"),
        (F.col("_upto") - F.col("_n") + F.row_number().over(within)).alias("_pos"))

    starts = placed.where(F.col("_previous").isNull() | (F.col("price") != F.col("_previous")))
    start = F.struct("lastupdated", "_pos")
    later = starts.groupBy(*PAIR, "_day").agg(F.min(start).alias("_first")).select(
        *PAIR, "_day", F.lead("_first").over(by_day).alias("_later"))
    runs = starts.join(later, [*PAIR, "_day"]).withColumn(
        "_next", F.coalesce(F.lead(start).over(within), "_later"))
    return runs.select(
        *PAIR, F.col("lastupdated").alias("since"), F.col("_next.lastupdated").alias("until"), "price",
        (F.coalesce("_next._pos", F.col("_total") + 1) - F.col("_pos")).alias("reports"),
        (F.col("price") - F.col("_previous")).alias("change"))
