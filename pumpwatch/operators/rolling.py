"""Quantiles over any span of days, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a day's summary. A quantile's rank is then off by under 0.5% of the span's values.
SUMMARY_SIZE = 800


def day_summaries(prices: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """One row per key and day: ``n``, the number of values, and a mergeable ``summary`` of them.

    Rows with a null in any of the three columns are left out.
    """
    present = prices.where(F.col(key).isNotNull() & F.col(day).isNotNull() & F.col(value).isNotNull())
    return present.groupBy(key, day).agg(F.count(F.lit(1)).alias("n"),
                                         F.kll_sketch_agg_double(value, F.lit(SUMMARY_SIZE)).alias("summary"))


def span_quantiles(summaries: DataFrame, key: str, day: str, days: int, probs: dict[str, float]) -> DataFrame:
    """For each key and day with values: quantiles of the ``days`` days up to it, from the summaries alone.

    Each quantile is one of the span's values. Every summary is sent to the days whose
    span it is part of, and merged there.
    """
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    sent = summaries.select(key, F.col(day).alias("_day"), "n", "summary", reach.alias("_after")).select(
        key, F.date_add("_day", F.col("_after")).alias(day), "n", "summary")
    merged = (sent.join(summaries.select(key, day), [key, day], "left_semi").groupBy(key, day)
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary").alias("summary")))
    return merged.select(key, day, "n", *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(name)
                                          for name, p in probs.items()])
