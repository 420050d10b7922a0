"""Per-day report counts and mean prices from the gated price topic, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpwatch.sources import schemas
from pumpwatch.sources.sinks import topic_glob


def utc_instant(col: str):
    """A naive wall-clock time as the instant it names in UTC (zone-independent)."""
    c = F.col(col)
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit("UTC"))


def daily_fuel_avg(kept: DataFrame) -> DataFrame:
    """Streaming aggregate of gated prices per calendar day and fuel type.

    Gated times never decrease, so a zero-delay watermark drops nothing and a
    day is final once a later report arrives; append mode then emits each day
    exactly once. Report times are read as UTC instants, so day windows are
    the calendar days of the naive times in any session time zone.
    """
    timed = kept.withColumn("_t", utc_instant("lastupdated")).withWatermark("_t", "0 seconds")
    per_day = timed.groupBy(F.window("_t", "1 day").alias("w"), "fueltype").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("price").alias("avg_price"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / F.lit(86400)).cast("int"))
    return per_day.select(day.alias("day"), "fueltype",
                          F.col("reports").cast("long").alias("reports"), "avg_price")


def start_daily_fuel_avg(spark: SparkSession, clean_price_topic: str, out: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the gated price topic into a Parquet table of final daily figures."""
    kept = spark.readStream.schema(schemas.CLEAN_PRICE).parquet(topic_glob(clean_price_topic))
    writer = (daily_fuel_avg(kept).writeStream.queryName("daily_fuel_avg").outputMode("append")
              .format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
