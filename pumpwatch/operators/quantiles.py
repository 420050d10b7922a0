"""Exact and approximate quantiles per group, without one task holding a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.session import keep

# Most values that are sorted at once for one quantile.
SORTED_VALUES = 50_000

# Cuts of a range in each narrowing step.
CUTS = 500


def _narrow(values: DataFrame, keys: list[str]) -> DataFrame:
    """Values that cut each key's rows into parts of about equal size."""
    cuts = [i / CUTS for i in range(1, CUTS)]
    return values.groupBy(*keys).agg(F.percentile_approx("_v", cuts, 20 * CUTS).alias("_cuts"))


def _between(values: DataFrame, ranges: DataFrame, groups: list[str]) -> DataFrame:
    """For every range of a value's group: the value if it lies within, null if it lies below."""
    paired = values.join(ranges.select(*groups, "_q", "_from", "_to"), groups)
    return paired.where(F.col("_v") <= F.col("_to")).select(
        *groups, "_q", F.when(F.col("_v") >= F.col("_from"), F.col("_v")).alias("_v"))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                    most: int = SORTED_VALUES) -> DataFrame:
    """Per group: the quantile at position p·(n−1) of the sorted non-null values.

    Linear interpolation between neighbours, as pandas and NumPy do. Output
    columns: the group columns, then one column per name in ``probs``. Null
    groups are left out.

    The values are not sorted. Each quantile starts with the range of all values and
    narrows it: approximate cuts of the range give a much smaller one around the
    position, and an exact count of the values below tells where in it the position
    lies. Once a range holds at most ``most`` different values, these are ranked. A range
    shrinks some hundredfold with each pass over ``df``.
    """
    values = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    names = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p")) for name, p in probs.items()])
    position = F.col("_p") * (F.col("_n") - 1)
    start = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(
        "_v", [i / CUTS for i in range(1, CUTS)], 20 * CUTS).alias("_cuts"))
    ranges = start.select(*groups, "_n", "_cuts", F.inline(names)).select(
        *groups, "_q", position.alias("_at"), F.col("_n").alias("_inside"), F.lit(0).cast("long").alias("_below"),
        "_cuts", F.lit(float("-inf")).alias("_from"), F.lit(float("nan")).alias("_to"))  # NaN is above all numbers
    most = max(most, CUTS)  # so that a cut is worth a value or more
    while True:
        # Two cuts on either side leave room for the error of the cuts and the value after the position.
        cut = F.floor((F.col("_at") - F.col("_below")) / F.col("_inside") * CUTS).cast("int")
        large = F.col("_inside") > most
        ranges = keep(ranges.select(
            *groups, "_q", "_at",
            F.when(large & (cut > 2), F.get("_cuts", cut - 3)).otherwise(F.col("_from")).alias("_from"),
            F.when(large & (cut < CUTS - 3), F.get("_cuts", cut + 2)).otherwise(F.col("_to")).alias("_to")), "ranges")
        counts = keep(_between(values, ranges, groups).groupBy(*groups, "_q", "_v").agg(F.count(F.lit(1)).alias("_c")),
                      "counts")
        sizes = counts.groupBy(*groups, "_q").agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0)).alias("_inside"),
            F.count("_v").alias("_different"))
        found = ranges.join(sizes, [*groups, "_q"])
        if (found.agg(F.max("_different")).first()[0] or 0) <= most:
            break
        cuts = _narrow(_between(values, ranges, groups).where(F.col("_v").isNotNull()), [*groups, "_q"])
        ranges = found.join(cuts, [*groups, "_q"])
    upto = Window.partitionBy(*groups, "_q").orderBy(F.asc_nulls_first("_v"))
    ranked = (counts.withColumn("_end", F.sum("_c").over(upto)).where(F.col("_v").isNotNull())
              .join(ranges.select(*groups, "_q", "_at"), [*groups, "_q"]))
    first = F.col("_end") - F.col("_c")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < F.col("_end")), F.col("_v")))

    picked = ranked.groupBy(*groups, "_q", "_at").agg(value_at(F.floor("_at")).alias("_low"),
                                                      value_at(F.ceil("_at")).alias("_high"))
    value_of = F.col("_low") + (F.col("_at") - F.floor("_at")) * (F.col("_high") - F.col("_low"))
    return picked.groupBy(*groups).agg(*[F.max(F.when(F.col("_q") == name, value_of)).alias(name) for name in probs])


def approx_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count ``n`` and approximate quantiles of ``value``.

    Each returned quantile is a value of the group whose rank is within
    n / ``accuracy`` of the exact rank; memory per group stays bounded.
    """
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [probs[k] for k in names], accuracy).alias("_qs"))
    return agg.select(*groups, "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])
