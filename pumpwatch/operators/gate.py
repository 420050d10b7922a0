"""The stale-price gate: a running maximum of report times in arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions import ntz

# Time that seeds the gate when no price has been stored yet.
DEFAULT_MARK = dt.datetime(2023, 1, 1, 12, 0, 0)

# Arrival numbers per block of the two-level running maximum.
SEQ_BLOCK = 1 << 18


def latest_mark(prices: DataFrame, default: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """One row: the newest stored report time, or ``default`` when there is none."""
    return prices.agg(F.coalesce(F.max("lastupdated"), ntz(default)).alias("mark"))


def mark_value(prices: DataFrame, default: dt.datetime = DEFAULT_MARK) -> Column:
    """``latest_mark`` as a scalar subquery column."""
    return latest_mark(prices, default).scalar()


def with_prior_max(rows: DataFrame, order: str = "seq", value: str = "lastupdated",
                   block: int = SEQ_BLOCK, keys: list[str] | None = None) -> DataFrame:
    """Add ``_prior``: the greatest ``value`` among rows with a smaller ``order``.

    With ``keys``, only rows of the same key count. Two levels keep it
    distributed: rows are cut into blocks of ``block`` consecutive arrival
    numbers; the maxima of earlier blocks come from a running maximum over the
    small table of block maxima, and earlier rows of the same block from a
    window partitioned by block.
    """
    keys = list(keys or [])
    blk = F.floor(F.col(order) / F.lit(block))
    keyed = rows.withColumn("_blk", blk)
    block_max = keyed.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    block_prior = block_max.select(*keys, "_blk",
                                   F.max("_bmax").over(earlier_blocks).alias("_bprior"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (key, block): AQE broadcasts it while it is small, else shuffles.
    cond = [keyed[k].eqNullSafe(block_prior[k]) for k in keys] + [
        keyed["_blk"] == block_prior["_blk"]]
    joined = keyed.join(block_prior, cond, "left").select(
        keyed["*"], block_prior["_bprior"])
    return (joined.withColumn("_prior", F.greatest(F.col("_bprior"),
                                                   F.max(value).over(earlier_rows)))
            .drop("_blk", "_bprior"))


def gate(clean: DataFrame, seed, order: str = "seq", value: str = "lastupdated",
         block: int = SEQ_BLOCK, keys: list[str] | None = None) -> DataFrame:
    """Rows whose time is at or after the seed and every earlier row's time.

    ``seed`` is a timestamp or a column (for example ``mark_value``). The mark
    is global across stations, as the feed requires; ``keys`` (for example
    ``["stationcode"]``) keeps one mark per key instead, so one station's
    future-dated report cannot block the others. Ties pass. A rejected row
    never raises the maximum, so comparing with all earlier rows equals
    comparing with the earlier kept rows.
    """
    seed_col = seed if isinstance(seed, Column) else ntz(seed)
    marked = with_prior_max(clean, order, value, block, keys)
    bar = F.greatest(seed_col, F.col("_prior"))
    return marked.where(F.col(value) >= bar).drop("_prior")
