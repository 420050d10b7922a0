"""Daily figures of the stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import nan_to_null


def day_figures(prices: DataFrame) -> DataFrame:
    """Per day and fuel type: reports, mean and least price. Null and NaN prices count as reports only."""
    price = nan_to_null("price")
    return (prices.where(F.col("lastupdated").isNotNull() & F.col("fueltype").isNotNull())
            .groupBy(F.to_date("lastupdated").alias("day"), "fueltype")
            .agg(F.count(F.lit(1)).alias("reports"), F.avg(price).alias("avg_price"), F.min(price).alias("cheapest_price")))
