"""Data profiles: missing values, summary statistics, distributions, correlation."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.quantiles import exact_quantiles
from pumpwatch.session import keep

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: the number of rows where it is null (one scan)."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls"))
        for c in columns])).alias("r")).select("r.*")


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) pairs of the non-null values of ``columns``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles, max.

    Moments come from one wide aggregate; quartiles are exact (see
    ``exact_quantiles``). A column with no values keeps its row with count 0.
    """
    moments = df.agg(*itertools.chain.from_iterable(
        (F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
         F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
         F.min(F.col(c).cast("double")).alias(f"{c}__min"),
         F.max(F.col(c).cast("double")).alias(f"{c}__max")) for c in columns))
    rows = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns])).alias("r")).select("r.*")
    quarts = exact_quantiles(_long_values(df, columns), ["column"], "value", QUARTILES)
    return (rows.join(quarts, "column", "left")
            .select("column", F.col("count").cast("long").alias("count"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))


def describe_one(values: DataFrame, value: str) -> DataFrame:
    """The statistics of ``describe`` for one column, as a single row."""
    return describe(values, [value]).drop("column")


def histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from the least to the greatest value; empty bins kept.

    Bin i covers [lo + i·w, lo + (i+1)·w) and the last bin also holds the
    maximum; a constant column is widened to lo − 0.5 .. hi + 0.5. The bounds
    are one-row scalar subqueries, counts are a partial aggregation over bin
    numbers, and the bin list comes from ``range``.
    """
    v = F.col(value)
    present = values.where(v.isNotNull()).select(v.cast("double").alias("v"))
    bounds = present.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo0, hi0 = bounds["lo"], bounds["hi"]
    same = lo0 == hi0
    lo = F.when(same, lo0 - 0.5).otherwise(lo0)
    hi = F.when(same, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(bins)
    guess = F.floor((F.col("v") - lo) / width).cast("int")
    fixed = (F.when(F.col("v") < lo + guess * width, guess - 1)
             .when(F.col("v") >= lo + (guess + 1) * width, guess + 1)
             .otherwise(guess))
    counted = (present.select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spark = values.sparkSession
    grid = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .where(lo0.isNotNull()))
    return (grid.join(counted, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("bin_start"),
                    (lo + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def kernel_density(values: DataFrame, value: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, h = s·n^(−1/5). Values are first counted per
    distinct value; each distinct value then adds its weighted kernel to every
    grid point, and the sums are partially aggregated before the shuffle, so the
    shuffle carries one row per grid point per task. ``scaled`` multiplies the
    density by n·(max − min)/bins to overlay a histogram of ``bins`` bins.
    """
    v = F.col(value)
    present = values.where(v.isNotNull()).select(v.cast("double").alias("v"))
    stats = present.agg(F.struct(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                 F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(points - 1)
    weights = present.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))

    def grid_x(i, low, high, stride):
        return F.when(i == points - 1, high).otherwise(low + i * stride)

    # Subqueries may not appear inside the lambda, so the bounds ride along as columns.
    placed = weights.where((n >= 2) & (s > 0)).select(
        "v", "w", lo.alias("_lo"), hi.alias("_hi"), step.alias("_step"), h.alias("_h"))
    contrib = placed.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("w") * F.exp(
            -F.pow(grid_x(i, F.col("_lo"), F.col("_hi"), F.col("_step")) - F.col("v"), 2)
            / (2 * F.col("_h") * F.col("_h"))))).alias("i", "k"))
    summed = contrib.groupBy("i").agg(F.sum("k").alias("ksum"))
    x = grid_x(F.col("i"), lo, hi, step)
    density = F.col("ksum") * norm / (n * h)
    return summed.select(F.col("i").cast("int").alias("i"), x.alias("x"),
                         density.alias("density"),
                         (density * n * (hi - lo) / F.lit(bins)).alias("scaled"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot numbers per group: quartiles, 1.5·IQR whiskers, outlier count.

    Whiskers and outliers are read from the per-value counts, joined to the
    small per-group quartile table.
    """
    present = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        group, F.col(value).cast("double").alias("_v"))
    quarts = exact_quantiles(present, [group], "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    counts = present.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    iqr = F.col("q3") - F.col("q1")
    inside = ((F.col("_v") >= F.col("q1") - 1.5 * iqr)
              & (F.col("_v") <= F.col("q3") + 1.5 * iqr))
    fenced = counts.join(keep(quarts, "quartiles"), group).withColumn("_inside", inside)
    whiskers = fenced.groupBy(group, "q1", "median", "q3").agg(
        F.sum("_c").alias("n"),
        F.min(F.when(F.col("_inside"), F.col("_v"))).alias("low"),
        F.max(F.when(F.col("_inside"), F.col("_v"))).alias("high"),
        F.sum(F.when(~F.col("_inside"), F.col("_c")).otherwise(0)).alias("outliers"))
    return whiskers.select(group, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                           "low", "high", F.col("outliers").cast("long").alias("outliers"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, diagonal included.

    One aggregate computes the co-moments of each unordered pair over rows
    where both values are present; r is null with fewer than two such rows or
    zero variance, and exactly 1 on a diagonal that is not null.
    """
    aggs = []
    for a, b in itertools.combinations_with_replacement(columns, 2):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs.append(F.when(F.regr_count(y, x) >= 2, r).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"{a}__{b}" if i <= j else f"{b}__{a}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(name).alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def indicator_correlation(df: DataFrame, group: str, groups: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of each numeric column with the 0/1 indicator of each of the ``groups``.

    ``groups`` has one column, ``component``. Returns column, component and r,
    which is null without variance. One aggregate per group and column gives the
    count, mean and squared deviations that r follows from, so the work does not
    grow with the number of groups.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                 for c in columns])).alias("v")
    parts = (df.select(F.col(group).alias("component"), values).where("v.value is not null")
             .groupBy("v.column", "component")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("v.value").alias("mean"),
                  (F.var_pop("v.value") * F.count(F.lit(1))).alias("spread")))
    totals = parts.groupBy("column").agg(
        F.sum("n").alias("all"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    spread = (parts.join(totals, "column").groupBy("column", "all", "centre").agg(
        F.sum(F.col("spread") + F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)).alias("whole")))
    pairs = groups.withColumn("column", F.explode(F.array(*[F.lit(c) for c in columns])))
    indicator = F.col("n") * (1 - F.col("n") / F.col("all"))
    return (pairs.join(parts.drop("spread"), ["column", "component"], "left").join(spread, "column", "left")
            .select("column", "component", F.try_divide(
                F.col("n") * (F.col("mean") - F.col("centre")),
                F.sqrt(F.col("whole") * indicator)).alias("r")))
