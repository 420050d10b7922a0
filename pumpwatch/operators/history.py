"""The dashboard's figures for every day, with its window moving along."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.operators.dashboard import WINDOW_DAYS


def daily_figures(reports: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Same-day and monthly figures per day and fuel, and over all fuels (null fueltype).

    Reports are first combined per day, fuel and station. These sums, not the
    reports, are then added to each later day whose window holds them. Stations
    aren't counted anew for each window: one enters the count on the day of a
    report and leaves when that report does, unless a newer one takes over.
    """
    # The first day whose window, open at its midnight start, no longer holds the report.
    gone = F.to_date(F.col("lastupdated") + F.expr(f"INTERVAL '{window_days + 1}' DAY")
                     - F.expr("INTERVAL '0.000001' SECOND"))
    price = F.when(~F.isnan("price"), F.col("price"))
    offer = F.struct(price.alias("price"), F.col("stationcode").alias("code"),
                     F.col("fueltype").isNull().alias("unnamed"), "fueltype")
    daily = (reports.where("lastupdated is not null")
             .groupBy(F.to_date("lastupdated").alias("day"), gone.alias("_gone"), "fueltype", "stationcode")
             .agg(F.count(F.lit(1)).alias("reports"), F.count(price).alias("_priced"), F.sum(price).alias("_total"),
                  F.min(F.when(price.isNotNull(), offer)).alias("_least")))

    fuels = F.when(F.col("fueltype").isNull(), F.array("fueltype")).otherwise(
        F.array("fueltype", F.lit(None).cast("string")))
    spans = F.array(F.struct(F.lit("today").alias("span"), F.date_add("day", 1).alias("end")),
                    F.struct(F.lit("month").alias("span"), F.col("_gone").alias("end")))
    parts = (daily.withColumn("fueltype", F.explode(fuels)).withColumn("_s", F.explode(spans))
             .select("*", "_s.span", "_s.end"))

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("reports", "_priced", "_total")],
                                       F.min("_least").alias("_least"))

    figures = totals(parts, "day", "end", "span", "fueltype").withColumn(
        "day", F.explode(F.sequence("day", F.date_sub("end", 1))))

    seen = parts.groupBy("span", "fueltype", "stationcode", "day").agg(F.max("end").alias("end"))
    again = F.lead("day").over(Window.partitionBy("span", "fueltype", "stationcode").orderBy("day"))
    moves = F.array(F.struct("day", F.lit(1).alias("step")),
                    F.struct(F.least("end", "_again").alias("day"), F.lit(-1).alias("step")))
    steps = (seen.withColumn("_again", again).select("span", "fueltype", F.inline(moves))
             .groupBy("span", "fueltype", "day").agg(F.sum("step").alias("_step")))

    upto = Window.partitionBy("span", "fueltype").orderBy("day")
    every = (totals(figures, "day", "span", "fueltype").unionByName(steps, allowMissingColumns=True)
             .groupBy("day", "span", "fueltype")
             .agg(*[F.max(c).alias(c) for c in ("reports", "_priced", "_total", "_least", "_step")])
             .withColumn("stations", F.sum("_step").over(upto)))
    return (every.where("reports is not null").join(daily.select("day").distinct(), "day", "left_semi")
            .select("day", "span", "fueltype", "reports", "stations",
                    F.when(F.col("_priced") > 0, F.col("_total") / F.col("_priced")).alias("avg_price"),
                    F.col("_least.price").alias("cheapest_price"), F.col("_least.fueltype").alias("cheapest_fuel")))
