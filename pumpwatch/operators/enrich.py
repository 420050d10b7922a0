"""Attach station details to gated price reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.asof import latest_before
from pumpwatch.sources.schemas import STATION_COLUMNS

COMBINED_COLUMNS = ["seq", "fueltype", "price", "lastupdated", *STATION_COLUMNS]


def enrich_prices(kept: DataFrame, clean_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Each price with the station as it stood when the price arrived.

    The station is the latest clean station message for the code that arrived
    before the price; failing that, the stored station row; a price with
    neither is dropped (it is an orphan). The price's own code is not repeated.
    """
    matched = latest_before(kept, clean_stations, "stationcode", "code", STATION_COLUMNS,
                            name="_msg")
    stored = stations.select(F.col("code").alias("_scode"),
                             F.struct(*STATION_COLUMNS).alias("_stored"))
    joined = matched.join(stored, F.col("stationcode") == F.col("_scode"),
                          "left")
    station = F.coalesce(F.col("_msg"), F.col("_stored"))
    return (joined.withColumn("_st", station).where(F.col("_st").isNotNull())
            .select("seq", "fueltype", "price", "lastupdated",
                    *[F.col(f"_st.{c}").alias(c) for c in STATION_COLUMNS]))
