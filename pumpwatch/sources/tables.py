"""Readers for the archive and feed tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.sources import schemas

# What spreadsheets, databases and data-frame tools write for a missing value.
MISSING = ["", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
           "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

HISTORICAL = ("observations", "prices", "fuels", "stations", "companies")


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root`` (a ``.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema.

    Only the declared columns are read; the jobs turn NaN prices into null
    where they read them, so that means skip them.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_historical(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five archive tables, keyed by name."""
    return {name: read_table(spark, root, name) for name in HISTORICAL}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export with its declared schema.

    Quoted fields may hold commas, line breaks and doubled quotes, and keep
    their outer spaces. A field that is empty or a missing-value mark reads as
    null, and so does a number that can't be read. Spark drops a UTF-8
    byte-order mark at the start of the file.
    """
    fields = schemas.TABLES[name].fields
    rows = (spark.read.schema(", ".join(f"`{f.name}` string" for f in fields))
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path))
    return rows.select(*[F.when(~F.col(f.name).isin(MISSING), F.col(f.name)).try_cast(f.dataType).alias(f.name)
                         for f in fields])


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw message table as a batch."""
    return read_table(spark, root, "feed_messages")


def read_messages_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw message table as a stream of Parquet files with a fixed schema."""
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of an integer column.

    Credentials belong in ``properties`` (or the driver's own configuration),
    never in code.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
