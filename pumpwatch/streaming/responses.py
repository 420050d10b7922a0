"""Import of landed API responses: a stream over a folder that gets one JSON file per fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.functions import is_json_object, read_decimal
from pumpwatch.functions.columns import STRICT_JSON
from pumpwatch.operators.snapshots import raw_prices, raw_stations
from pumpwatch.sources import schemas, sinks

BODY = T.StructType([f for f in schemas.SNAPSHOTS.fields if f.name in ("stations", "prices")])
LANDED = T.StructType([T.StructField("file", T.StringType()), T.StructField("status", T.StringType()),
                       T.StructField("text", T.StringType()), *BODY.fields])
FILES = "file string, status string, stations long, prices long, price_total double"


def read_responses(files: DataFrame) -> DataFrame:
    """Whole files (file, text) with their status and elements (as ``LANDED``).

    A file is 'loaded' if it holds one JSON object, 'empty' if it holds an empty array, as
    a failed fetch does, and else 'broken'. Only broken files keep their text.
    """
    status = (F.when(is_json_object("text"), "loaded").when(F.col("text").rlike(r"^\s*\[\s*\]\s*\z"), "empty")
              .otherwise("broken"))
    read = files.select("file", status.alias("status"), "text").withColumn(
        "body", F.when(F.col("status") == "loaded", F.from_json("text", BODY, STRICT_JSON)))
    return read.select("file", "status", F.when(F.col("status") == "broken", F.col("text")).alias("text"),
                       "body.stations", "body.prices")


def import_files(files: DataFrame, batch_id: int, out: str) -> None:
    """Append a batch of files to the raw station and price tables, and account for each file."""
    spark = files.sparkSession
    sinks.append_table(read_responses(files), f"{out}/landed", batch_id)
    landed = sinks.read_batch(spark, f"{out}/landed", batch_id, LANDED)
    snapshots = landed.select(F.col("file").alias("snapshot_id"), F.lit(None).alias("fetched_at"), "stations", "prices")
    for name, rows in (("stations", raw_stations(snapshots)), ("prices", raw_prices(snapshots))):
        sinks.append_table(rows.withColumnRenamed("snapshot_id", "file"), f"{out}/{name}", batch_id)
    sinks.append_table(landed.where("status = 'broken'").select("file", "text"), f"{out}/quarantine", batch_id)
    numbers = F.filter(F.transform("prices", lambda p: read_decimal(p["price"])), lambda v: F.abs(v) < float("inf"))
    total = F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in ("stations", "prices")]
    sinks.append_table(landed.select(
        "file", "status", *[F.greatest(n, F.lit(0)).cast("long").alias(c) for n, c in zip(sizes, ("stations", "prices"))],
        F.when(F.size(numbers) > 0, total).alias("price_total")), f"{out}/files", batch_id)


def import_responses(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Import the files that ``folder`` has got since the last run into tables under ``out``.

    Returns one row for every file imported so far. A file is read once, by its path.
    Files without a single byte are passed over, as Spark's readers don't show them.
    """
    reader = spark.readStream.format("text").schema("value string").option("wholetext", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("text"))
    (files.writeStream.option("checkpointLocation", f"{out}/progress").trigger(availableNow=True)
     .foreachBatch(lambda batch, batch_id: import_files(batch, batch_id, out)).start().awaitTermination())
    return sinks.read_topic(spark, f"{out}/files", FILES)
