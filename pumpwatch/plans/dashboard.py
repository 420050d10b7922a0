"""Dashboard jobs over the keyed price and station tables.

``as_of`` fixes the dashboard's clock: the window holds prices reported after
midnight of as_of's date minus 30 days, later times included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions import ntz
from pumpwatch.operators import dashboard as D
from pumpwatch.operators.changes import price_changes as changes_of
from pumpwatch.operators.nearby import cheapest_nearby as nearby_offers
from pumpwatch.operators.reports import share_of_rows
from pumpwatch.plans.historical import FUEL_CODES
from pumpwatch.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 5, 15, 18, 0, 0)

# Grid cell size, in degrees, of the marker clusters.
DEFAULT_CELL = 0.05

# Distance, in kilometres, that a driver goes for a cheaper price.
DEFAULT_RADIUS_KM = 5.0


def window_rows(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Prices of the dashboard window joined to their stations (not numbered)."""
    return D.dashboard_rows(read_table(spark, root, "live_prices"),
                            read_table(spark, root, "live_stations"), as_of)


def dashboard_base(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The window's rows numbered by station, fuel and newest report first."""
    return D.number_dashboard(window_rows(spark, root, as_of))


def kpi_month(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean price, stations reporting and the cheapest price with its fuel, over the window."""
    return D.headline(window_rows(spark, root, as_of))


def kpi_today(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The headline metrics for reports dated on as_of's day."""
    day = as_of.date()
    rows = D.on_day(window_rows(spark, root, as_of), day)
    return D.headline(rows).select(F.lit(day).alias("day"), "*")


def today_avg_by_fuel(spark: SparkSession, root: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean price per fuel type for reports dated on as_of's day."""
    day = as_of.date()
    rows = D.on_day(window_rows(spark, root, as_of), day)
    return D.fuel_means(rows).select(F.lit(day).alias("day"), "fueltype", "avg_price")


def month_avg_by_fuel(spark: SparkSession, root: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Mean price per fuel type over the window."""
    return D.fuel_means(window_rows(spark, root, as_of))


def fuel_type_share(spark: SparkSession, root: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reports per fuel type and their percentage of the window's reports."""
    shares = share_of_rows(window_rows(spark, root, as_of), "fueltype", "reports")
    return shares.select("fueltype", F.col("reports").cast("long").alias("reports"), "pct")


def dashboard_daily_pivot(spark: SparkSession, root: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily mean price per fuel code over the window, one column per code."""
    rows = window_rows(spark, root, as_of).where(
        F.col("fueltype").isin(FUEL_CODES) & F.col("price").isNotNull())
    return (rows.groupBy(F.to_date("lastupdated").alias("day"))
            .pivot("fueltype", FUEL_CODES).agg(F.avg("price")))


def fuel_trend(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
               fuels: list[str] | None = None) -> DataFrame:
    """Daily mean price per chosen fuel in long form; a day without a report is null."""
    return D.daily_trend(window_rows(spark, root, as_of), fuels)


def dashboard_fuel_types(spark: SparkSession, root: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct non-null fuel types of the window: the fuel selector's choices."""
    return (window_rows(spark, root, as_of).where(F.col("fueltype").isNotNull())
            .select("fueltype").distinct())


def latest_prices(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest price of each fuel at each station within the window."""
    return D.latest_per_fuel(window_rows(spark, root, as_of))


def cheapest_fuel(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The single cheapest report in the window with its station and row number."""
    return D.cheapest_report(window_rows(spark, root, as_of))


def dedup_price_reports(spark: SparkSession, root: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The first row of each station, fuel and report time, in dashboard numbering."""
    return D.first_per_report(dashboard_base(spark, root, as_of))


def price_markers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One map marker per deduplicated report, with popup text and fuel colour."""
    return D.markers(dedup_price_reports(spark, root, as_of))


def _report_places(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """The place of each marker, without numbering the window.

    Markers are one per (code, fueltype, lastupdated), and a station's coordinates
    are the same on each of its rows.
    """
    return window_rows(spark, root, as_of).select("code", "fueltype", "lastupdated", "latitude", "longitude").distinct()


def marker_clusters(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    cell: float = DEFAULT_CELL) -> DataFrame:
    """Located markers grouped into fixed grid cells with a count and centre."""
    return D.grid_clusters(_report_places(spark, root, as_of), cell)


def zoom_clusters(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Located markers grouped by map tile for every zoom level of the map."""
    return D.zoom_clusters(_report_places(spark, root, as_of))


def cheapest_nearby(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """For every located current price, the cheapest of that fuel within ``radius_km``."""
    offers = latest_prices(spark, root, as_of).where(
        F.col("fueltype").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return nearby_offers(offers, radius_km)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which price each station asked for each fuel, from when until when."""
    return changes_of(read_table(spark, root, "live_prices"))


def station_price_staleness(spark: SparkSession, root: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The age of each station's newest report: from today, quiet since, or gone from the window."""
    newest = (read_table(spark, root, "live_prices").where(F.col("lastupdated") <= ntz(as_of))
              .groupBy(F.col("stationcode").alias("code")).agg(F.max("lastupdated").alias("newest")))
    age = ntz(as_of) - F.col("newest")
    hours = sum(F.extract(F.lit(part), age) * F.lit(scale) for part, scale in
                (("DAY", 24.0), ("HOUR", 1.0), ("MINUTE", 1 / 60), ("SECOND", 1 / 3600)))
    status = (F.when(F.to_date("newest") == F.lit(as_of.date()), "today")
              .when(F.col("newest") > ntz(D.window_start(as_of)), "quiet").otherwise("gone"))
    return (read_table(spark, root, "live_stations").join(newest, "code", "left")
            .select("code", "name", "newest", hours.alias("age_hours"), status.alias("status")))
