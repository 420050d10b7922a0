"""Grouped report tables: means, extremes, ranked counts and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_by(df: DataFrame, keys: list[str], value: str, name: str = "avg_price") -> DataFrame:
    """Mean of the non-null ``value`` per key; rows with a null key are left out."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.avg(value).alias(name))


def extremes_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Greatest and least non-null ``value`` per non-null key, in one aggregate."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(value).alias("max_price"), F.min(value).alias("min_price"))


def ranked_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key, ranked from 1 by count descending then key.

    The ranking window runs over the grouped result, one row per key.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    order = Window.orderBy(F.desc(name), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def half_up(x: Column, decimals: int) -> Column:
    """Round half up to ``decimals`` places with an explicit floor form."""
    scale = 10 ** decimals
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(float(scale))


def share_of_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key and their percentage of all such rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return counts.withColumn("pct", F.col(name) * F.lit(100.0) / total)


def order_by_measure(df: DataFrame, measure: str, key: str, descending: bool = False) -> DataFrame:
    """Sort a report: means ascending with nulls last, or counts descending; ties by key."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return df.orderBy(first, F.asc(key))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1 (a top-k sort)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pivot_mean(df: DataFrame, row_key: str, column_key: str, value: str,
               values: list[str]) -> DataFrame:
    """Mean of ``value`` per ``row_key``, one column per listed ``column_key`` value.

    The value list is fixed, so Spark plans one aggregation and the schema does
    not depend on the data.
    """
    return df.groupBy(row_key).pivot(column_key, values).agg(F.avg(value))
