"""The wide price fact table of the historical archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import iso_date, nan_to_null, time_hour

FACT_COLUMNS = ["ObservationNo", "ServiceStationNo", "PriceDate", "hour", "FuelCode", "Price",
                "Name", "MainComponent", "Company", "Suburb", "Postcode", "latitude",
                "longitude", "HQCountry"]

# Numeric fact columns profiled by describe and correlation.
NUMERIC_FACT_COLUMNS = ["ObservationNo", "ServiceStationNo", "Price", "latitude", "longitude"]

# Country given to a company whose headquarters country is unknown.
INDEPENDENT = "Independent"


def fill_hq_country(companies: DataFrame) -> DataFrame:
    """Companies with a null HQCountry marked 'Independent'."""
    return companies.fillna({"HQCountry": INDEPENDENT})


def build_price_fact(observations: DataFrame, prices: DataFrame, fuels: DataFrame,
                     stations: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per observation and price, with fuel, station and company details.

    An observation without prices keeps one row with null price columns;
    prices without an observation drop out. All later joins are left joins on
    exact values, so a station listed twice doubles its rows and a brand absent
    from the companies keeps a null country. Spark broadcasts the sides that are
    small enough and otherwise shuffles, splitting skewed partitions (one
    station may hold a large share of observations).
    """
    obs = observations.select(
        "ObservationNo", "ServiceStationNo",
        iso_date("PriceDate").alias("PriceDate"),
        time_hour("PriceTime").alias("hour"))
    priced = prices.select(F.col("Observation").alias("ObservationNo"), "FuelCode",
                           nan_to_null("Price").alias("Price"))
    fuel = fuels.select(F.col("Fuel").alias("FuelCode"), "Name", "MainComponent")
    station = stations.select("ServiceStationNo", F.col("Brand").alias("Company"), "Suburb",
                              "Postcode", "latitude", "longitude")
    company = fill_hq_country(companies).select("Company", "HQCountry")
    fact = (obs.join(priced, "ObservationNo", "left")
            .join(fuel, "FuelCode", "left")
            .join(station, "ServiceStationNo", "left")
            .join(company, "Company", "left"))
    return fact.select(*FACT_COLUMNS)
