"""Latest-before join: attach to each event the last update of its key before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.operators.gate import SEQ_BLOCK


def latest_before(events: DataFrame, updates: DataFrame, event_key: str, update_key: str,
                  fields: list[str], order: str = "seq", block: int = SEQ_BLOCK,
                  name: str = "_match", time: str | None = None) -> DataFrame:
    """Add struct ``name`` to each event: the update with equal key and greatest smaller order.

    ``fields`` are the update columns carried in the struct; null when the key
    has no earlier update. Order values are unique across events and updates.
    With ``time``, a timestamp column of both, rows are ordered by it, then by
    ``order``, and each hour is a block.

    A hot key cannot pile into one task: rows are cut into blocks of ``block``
    consecutive order values. Within a (key, block), a window finds the last
    update before each event. For events with none, the last update of earlier
    blocks comes from a window over per-(key, block) summaries, which hold at
    most two rows per block of a key.
    """
    place = F.struct(F.col(time).alias("t"), F.col(order).alias("n")) if time else F.col(order)
    blk = F.date_trunc("hour", "_o.t") if time else F.floor(F.col("_o") / F.lit(block))
    ev = events.withColumn("_k", F.col(event_key)).withColumn("_o", place)
    up = updates.select(F.col(update_key).alias("_k"), place.alias("_o"),
                        F.struct(*[F.col(f) for f in fields]).alias("_u"))
    ev_rows = ev.select("_k", "_o", F.lit(None).cast(up.schema["_u"].dataType).alias("_u"),
                        F.lit(1).alias("_kind"))
    mixed = ev_rows.unionByName(up.withColumn("_kind", F.lit(0))).withColumn("_blk", blk)
    upto = Window.partitionBy("_k", "_blk").orderBy("_o", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_block = (mixed.withColumn("_near", F.last("_u", ignorenulls=True).over(upto))
                .where(F.col("_kind") == 1).select("_k", "_o", "_blk", "_near"))
    summaries = up.withColumn("_blk", blk).groupBy("_k", "_blk").agg(
        F.max(F.struct("_o", "_u")).alias("_s")).select("_k", "_blk", F.col("_s._u").alias("_u"),
                                                         F.lit(1).alias("_kind"))
    wanting = in_block.where(F.col("_near").isNull()).select("_k", "_blk").distinct().select(
        "_k", "_blk", F.lit(None).cast(up.schema["_u"].dataType).alias("_u"),
        F.lit(0).alias("_kind"))
    before = Window.partitionBy("_k").orderBy("_blk", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = (wanting.unionByName(summaries)
               .withColumn("_far", F.last("_u", ignorenulls=True).over(before))
               .where(F.col("_kind") == 0).select("_k", "_blk", "_far"))
    matched = (in_block.join(earlier, ["_k", "_blk"], "left")
               .select("_k", "_o", F.coalesce("_near", "_far").alias(name)))
    return ev.join(matched, ["_k", "_o"], "left").drop("_k", "_o")
