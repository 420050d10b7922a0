"""Global row numbers in a total order, computed across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                start: int = 1) -> DataFrame:
    """Add ``name``: the position of each row in ``order``, counting from ``start``.

    ``order`` must be a total order, so the numbers are fixed. The rows are
    range-partitioned and sorted, then checkpointed to the shared checkpoint
    folder so that every later pass sees the same partitions. Each partition's
    row count gives its offset (one small row per partition), and a row's
    number is its partition offset plus its index within the partition. No
    step gathers the rows into one task.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = (ordered
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (indexed.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, (F.col("_offset") + local_index + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_offset"))


def number_within(df: DataFrame, keys: list[str], order: str, name: str = "pos",
                  block: int = 1 << 18, start: int = 0) -> DataFrame:
    """Add ``name``: each row's position within its key, in ``order``, from ``start``.

    ``order`` is an integer column unique within a key (an arrival number).
    Rows are cut into blocks of ``block`` consecutive order values; per-key
    block counts give each block's offset (a window over at most one row per
    block of a key), and a row number within the (key, block) gives the rest,
    so a hot key is spread over its blocks instead of one task.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    keyed = df.withColumn("_blk", blk)
    sizes = keyed.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order)
    # Null keys form their own group, so the join back compares keys null-safely.
    renamed = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                             "_blk", "_offset").withColumnRenamed("_blk", "_kblk")
    cond = [keyed[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(keys)]
    cond.append(keyed["_blk"] == renamed["_kblk"])
    joined = keyed.join(renamed, cond).drop(*[f"_k{i}" for i in range(len(keys))], "_kblk")
    return (joined
            .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1
                               + F.lit(start)).cast("long"))
            .drop("_blk", "_offset"))
