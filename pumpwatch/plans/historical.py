"""Jobs over the historical price archive: the fact table and its reports.

Every job takes a session and the folder holding the archive tables, declares
its plan with DataFrame operations and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.functions import decimal_money2, iso_date, lookup_color, nan_to_null
from pumpwatch.operators import facts, profile, quantiles, reports
from pumpwatch.operators.audit import audit_fact_joins
from pumpwatch.operators.rolling import day_summaries, span_quantiles
from pumpwatch.session import scratch_path
from pumpwatch.sources.tables import read_historical, read_table

# The nine fuel codes of the archive, in report column order.
FUEL_CODES = ["E10", "U91", "P95", "P98", "E85", "DL", "PDL", "B20", "LPG"]

# Map colour per main fuel component; any other component is red.
COMPONENT_COLORS = {"Unleaded": "blue", "Diesel": "green", "Gas": "orange"}
COMPONENT_DEFAULT_COLOR = "red"

# Day shown by the hourly report unless another is asked for.
DEFAULT_DAY = dt.date(2023, 2, 23)


def price_fact(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The wide fact table, one row per observation and price (lazy), of one ``day`` if given.

    The day is compared as the text that the archive holds, so the scan skips other days.
    """
    t = read_historical(spark, root)
    if day is not None:
        t["observations"] = t["observations"].where(F.col("PriceDate") == day.isoformat())
    return facts.build_price_fact(t["observations"], t["prices"], t["fuels"], t["stations"],
                                  t["companies"])


def _fact(spark: SparkSession, root: str, fact: DataFrame | None) -> DataFrame:
    """The given fact table (say, the one ``build_price_fact`` stored), else a fresh build."""
    return fact if fact is not None else price_fact(spark, root)


def write_price_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact table as Parquet, partitioned by nothing so scans split evenly."""
    fact.write.mode(mode).parquet(path)


def build_price_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Join the five archive tables, write the fact table and return it as stored.

    ``out`` defaults to a new folder under the shared checkpoint folder. Reading
    the stored table back cuts the lineage, so later reports scan Parquet.
    """
    path = out or scratch_path(spark, "price-fact")
    fact = price_fact(spark, root)
    write_price_fact(fact, path)
    return spark.read.schema(fact.schema).parquet(path)


def avg_price_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded price per fuel code over the price table alone."""
    prices = read_table(spark, root, "prices").select(
        "FuelCode", nan_to_null("Price").alias("Price"))
    return reports.mean_by(prices, ["FuelCode"], "Price")


def avg_price_by_company(spark: SparkSession, root: str,
                         fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per station brand."""
    return reports.mean_by(_fact(spark, root, fact), ["Company"], "Price")


def avg_price_by_country(spark: SparkSession, root: str,
                         fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per headquarters country of the brand."""
    return reports.mean_by(_fact(spark, root, fact), ["HQCountry"], "Price")


def avg_price_by_component(spark: SparkSession, root: str,
                           fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per main fuel component."""
    return reports.mean_by(_fact(spark, root, fact), ["MainComponent"], "Price")


def avg_price_by_hour(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per hour of the day, all days and fuels together."""
    return reports.mean_by(_fact(spark, root, fact), ["hour"], "Price")


def avg_price_by_suburb(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per suburb; every fact row counts."""
    return reports.mean_by(_fact(spark, root, fact), ["Suburb"], "Price")


def avg_price_by_suburb_component(spark: SparkSession, root: str,
                                  fact: DataFrame | None = None) -> DataFrame:
    """Mean historical price per suburb and main component."""
    return reports.mean_by(_fact(spark, root, fact), ["Suburb", "MainComponent"], "Price")


def price_extremes_by_company(spark: SparkSession, root: str,
                              fact: DataFrame | None = None) -> DataFrame:
    """Highest and lowest recorded price per brand, outliers included."""
    return reports.extremes_by(_fact(spark, root, fact), "Company", "Price")


def cheapest_suburbs(spark: SparkSession, root: str, k: int = 15,
                     fact: DataFrame | None = None) -> DataFrame:
    """The ``k`` suburbs with the lowest mean price, ranked from 1."""
    means = avg_price_by_suburb(spark, root, fact)
    ranked = reports.top_k(means, [F.asc_nulls_last("avg_price"), F.asc("Suburb")], k)
    return ranked.select("rank", "Suburb", "avg_price")


def suburb_centroids(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Mean coordinates per suburb over fact rows, so busy stations weigh more."""
    fact = _fact(spark, root, fact)
    return fact.where(F.col("Suburb").isNotNull()).groupBy("Suburb").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def suburb_price_locations(spark: SparkSession, root: str,
                           fact: DataFrame | None = None) -> DataFrame:
    """Each suburb and component mean placed at its suburb centre.

    Both inputs are aggregates keyed by suburb, so the join sees one row per
    suburb on the centroid side.
    """
    means = avg_price_by_suburb_component(spark, root, fact)
    centres = suburb_centroids(spark, root, fact)
    return means.join(centres, "Suburb", "inner").select(
        "Suburb", "MainComponent", "avg_price", "latitude", "longitude")


def suburb_markers(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Map markers for suburb means with a popup text and a component colour.

    One aggregate over the fact gives means and coordinate sums per suburb and
    component; the suburbs' centres come from those few rows. The mean is summed as a
    decimal, so the two-decimal text does not depend on the order of partial sums.
    """
    places = [(f"{c}_{name}", how(c)) for c in ("latitude", "longitude") for name, how in (("sum", F.sum), ("n", F.count))]
    parts = _fact(spark, root, fact).where(F.col("Suburb").isNotNull()).groupBy("Suburb", "MainComponent").agg(
        F.avg(F.col("Price").cast("decimal(38,9)")).alias("_mean"), *[how.alias(name) for name, how in places])
    suburb = Window.partitionBy("Suburb")
    centred = parts.select("Suburb", "MainComponent", "_mean", *[
        F.try_divide(F.sum(f"{c}_sum").over(suburb), F.sum(f"{c}_n").over(suburb)).alias(c)
        for c in ("latitude", "longitude")]).where(F.col("MainComponent").isNotNull())
    popup = F.concat(F.lit("Suburb: "), F.col("Suburb"), F.lit("<br>Main Component: "),
                     F.col("MainComponent"), F.lit("<br>Avg Price: "), decimal_money2("_mean"))
    return centred.select("Suburb", "MainComponent", "latitude", "longitude", popup.alias("popup"),
                          lookup_color("MainComponent", COMPONENT_COLORS, COMPONENT_DEFAULT_COLOR).alias("color"))


def stations_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Station records per brand, most common first; repeated rows count."""
    stations = read_table(spark, root, "stations")
    return reports.ranked_counts(stations, "Brand", "stations")


def companies_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Companies per headquarters country, most common first (no fill)."""
    companies = read_table(spark, root, "companies")
    return reports.ranked_counts(companies, "HQCountry", "companies")


def component_share(spark: SparkSession, root: str) -> DataFrame:
    """Fuel types per main component, their share to one decimal, and the component count."""
    fuels = read_table(spark, root, "fuels")
    shares = reports.share_of_rows(fuels, "MainComponent", "fuels")
    everything = Window.partitionBy()
    return shares.select("MainComponent", F.col("fuels").cast("long").alias("fuels"),
                         reports.half_up(F.col("pct"), 1).alias("pct"),
                         F.count(F.lit(1)).over(everything).cast("long").alias("components"))


def lookup_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries (after the 'Independent' fill) and distinct components."""
    companies = facts.fill_hq_country(read_table(spark, root, "companies"))
    fuels = read_table(spark, root, "fuels")
    countries = companies.select(F.lit("HQCountry").alias("what"),
                                 F.col("HQCountry").alias("value")).distinct()
    components = fuels.select(F.lit("MainComponent").alias("what"),
                              F.col("MainComponent").alias("value")).distinct()
    return countries.unionByName(components)


def observation_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last readable observation date."""
    obs = read_table(spark, root, "observations").select(iso_date("PriceDate").alias("d"))
    return obs.agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"))


def null_counts(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Missing values per fact column."""
    return profile.null_counts(_fact(spark, root, fact), facts.FACT_COLUMNS)


def describe_fact(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric fact columns."""
    return profile.describe(_fact(spark, root, fact), facts.NUMERIC_FACT_COLUMNS)


def _recorded_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price values of the price table that are neither null nor NaN."""
    prices = read_table(spark, root, "prices").select(nan_to_null("Price").alias("Price"))
    return prices.where(F.col("Price").isNotNull())


def describe_prices(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the recorded prices of the price table."""
    return profile.describe_one(_recorded_prices(spark, root), "Price")


def price_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of all recorded prices with empty bins kept."""
    return profile.histogram(_recorded_prices(spark, root), "Price", bins)


def price_density(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of all recorded prices on a 200-point grid."""
    return profile.kernel_density(_recorded_prices(spark, root), "Price", bins)


def price_box_stats(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics of price per fuel name."""
    return profile.box_stats(_fact(spark, root, fact), "Name", "Price")


def correlation_matrix(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of every pair of numeric fact columns."""
    return profile.correlation_matrix(_fact(spark, root, fact), facts.NUMERIC_FACT_COLUMNS)


def component_indicator_correlation(spark: SparkSession, root: str,
                                    fact: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of each numeric fact column with each main component's 0/1 indicator.

    The components are the distinct non-null MainComponent texts of the fuel
    lookup (exact text); a fact row of another or no component counts as 0.
    """
    components = (read_table(spark, root, "fuels").where(F.col("MainComponent").isNotNull())
                  .select(F.col("MainComponent").alias("component")).distinct())
    return profile.indicator_correlation(_fact(spark, root, fact), "MainComponent", components,
                                         facts.NUMERIC_FACT_COLUMNS)


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000,
                           fact: DataFrame | None = None) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per fuel code, exact counts."""
    fact = _fact(spark, root, fact).where(F.col("FuelCode").isNotNull())
    return quantiles.approx_quantiles(fact, ["FuelCode"], "Price",
                                      {"p10": 0.1, "p50": 0.5, "p90": 0.9}, accuracy)


def weekly_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per fuel code and week; weeks end on Monday and carry its date."""
    obs = read_table(spark, root, "observations").select(
        "ObservationNo", iso_date("PriceDate").alias("d"))
    prices = read_table(spark, root, "prices").select(F.col("Observation").alias("ObservationNo"), "FuelCode",
                                nan_to_null("Price").alias("Price"))
    rows = obs.join(prices, "ObservationNo", "left").where(
        F.col("FuelCode").isNotNull() & F.col("d").isNotNull() & F.col("Price").isNotNull())
    week_end = F.next_day(F.date_sub("d", 1), "Mon")
    return rows.groupBy("FuelCode", week_end.alias("PriceDate")).agg(
        F.avg("Price").alias("AvgPrice"))


def weekly_price_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means in wide form, one column per fuel code."""
    weekly = weekly_avg_price(spark, root).where(F.col("FuelCode").isin(FUEL_CODES))
    return weekly.groupBy("PriceDate").pivot("FuelCode", FUEL_CODES).agg(F.first("AvgPrice"))


def _coded_fact(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    fact = _fact(spark, root, fact)
    return fact.where(F.col("Price").isNotNull() & F.col("FuelCode").isin(FUEL_CODES))


def daily_price_pivot(spark: SparkSession, root: str,
                      fact: DataFrame | None = None) -> DataFrame:
    """Daily mean price per fuel code, one column per code."""
    rows = _coded_fact(spark, root, fact).where(F.col("PriceDate").isNotNull())
    return reports.pivot_mean(rows, "PriceDate", "FuelCode", "Price", FUEL_CODES)


def hourly_price_pivot(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY,
                       fact: DataFrame | None = None) -> DataFrame:
    """Mean price per hour and fuel code on one day, one column per code."""
    day_fact = fact if fact is not None else price_fact(spark, root, day)
    rows = _coded_fact(spark, root, day_fact).where(
        (F.col("PriceDate") == F.lit(day)) & F.col("hour").isNotNull())
    return reports.pivot_mean(rows, "hour", "FuelCode", "Price", FUEL_CODES)


def pivot_gap_counts(spark: SparkSession, root: str,
                     fact: DataFrame | None = None) -> DataFrame:
    """Per fuel code, the number of daily-pivot dates with no price for it."""
    pivot = daily_price_pivot(spark, root, fact)
    wide = pivot.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FUEL_CODES])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("FuelCode"), F.col(c).cast("long").alias("missing"))
        for c in FUEL_CODES])).alias("r")).select("r.*")


def fact_preview(spark: SparkSession, root: str, n: int = 5,
                 fact: DataFrame | None = None) -> DataFrame:
    """The first ``n`` fact rows in key order, ranked from 1."""
    fact = _fact(spark, root, fact).select("ObservationNo", "FuelCode", "Price", "Company",
                                          "Suburb")
    order = [F.asc_nulls_last(c) for c in fact.columns]
    return reports.top_k(fact, order, n).select("rank", *fact.columns)


def rolling_price_quartiles(spark: SparkSession, root: str, days: int = 30, out: str | None = None,
                            fact: DataFrame | None = None) -> DataFrame:
    """Approximate quartiles of each fuel's prices over the ``days`` days up to each date.

    The prices are read once, for the summaries of their days, which are kept under ``out``.
    """
    path = out or scratch_path(spark, "price-summaries")
    summaries = day_summaries(_fact(spark, root, fact), "FuelCode", "PriceDate", "Price")
    summaries.write.mode("errorifexists").parquet(path)
    return span_quantiles(spark.read.schema(summaries.schema).parquet(path), "FuelCode", "PriceDate", days,
                          {"q1": 0.25, "median": 0.5, "q3": 0.75})


def audit_archive_joins(spark: SparkSession, root: str) -> DataFrame:
    """What each join of the price fact loses, leaves unmatched or doubles."""
    return audit_fact_joins(**read_historical(spark, root))
