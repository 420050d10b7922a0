"""Import of the historical tables from CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.session import scratch_path
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.tables import HISTORICAL, read_csv_table


def column_profile(table: DataFrame, source: str) -> DataFrame:
    """One row per column: the table's rows, the column's nulls and its different values."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.struct(F.count(c).alias("n"), F.count_distinct(c).alias("d")).alias(c)
                         for c in table.columns])
    return counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}.n").alias("n"), F.col(f"{c}.d").alias("d"))
        for c in table.columns]))).select(
            F.lit(source).alias("source"), "column", F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col("n")).alias("missing"), F.col("d").alias("distinct_values"))


def import_csv_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Import ``<table>.csv`` of each historical table into typed Parquet under ``out``; profiles each column."""
    out = out or scratch_path(spark, "imported")
    profiles = []
    for name in HISTORICAL:
        path = f"{out}/{name}.parquet"
        sinks.write_once(read_csv_table(spark, f"{folder}/{name}.csv", name), path)
        profiles.append(column_profile(spark.read.schema(schemas.TABLES[name]).parquet(path), name))
    return reduce(DataFrame.unionByName, profiles)
