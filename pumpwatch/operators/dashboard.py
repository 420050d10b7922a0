"""Dashboard tables over the stored prices of the last 30 days."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import decimal_money2, lookup_color, ntz
from pumpwatch.operators.numbering import number_rows
from pumpwatch.session import keep
from pumpwatch.sources.schemas import STATION_COLUMNS

# Days of history the dashboard shows, counted back from midnight of as_of.
WINDOW_DAYS = 30

# Closest zoom level of the web map.
DEEPEST_ZOOM = 18

BASE_COLUMNS = ["row_no", "fueltype", "price", "lastupdated", *STATION_COLUMNS]

# Map colour per fuel type; any other fuel type is white.
FUEL_COLORS = {"DL": "blue", "E10": "green", "LPG": "orange", "P95": "beige", "P98": "purple",
               "PDL": "gray", "U91": "lightgreen"}
FUEL_DEFAULT_COLOR = "white"


def window_start(as_of: dt.datetime, days: int = WINDOW_DAYS) -> dt.datetime:
    """Midnight at the start of as_of's date, minus ``days`` days."""
    return dt.datetime.combine(as_of.date(), dt.time()) - dt.timedelta(days=days)


def dashboard_order() -> list[Column]:
    """Station code, fuel type, newest report first, then price id: a total order."""
    return [F.asc_nulls_first("code"), F.asc_nulls_first("fueltype"),
            F.desc_nulls_last("lastupdated"), F.asc_nulls_first("price_id")]


def order_key(lead: list[Column], payload: list[Column]) -> Column:
    """A struct that sorts by ``lead``, then like ``dashboard_order``, carrying ``payload``.

    Used for min/max picks that follow the dashboard order without a sort.
    """
    ts = F.col("lastupdated")
    return F.struct(*lead, F.col("code"), F.col("fueltype"), ts.isNull().alias("_ts_null"),
                    (ntz(dt.datetime(9999, 12, 31)) - ts).alias("_ts_desc"),
                    F.col("price_id"), *payload)


def dashboard_rows(prices: DataFrame, stations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Prices reported after the window start, joined to their stations.

    The time predicate reaches the Parquet scan; prices of unknown stations
    drop in the inner join. Keeps ``price_id`` for ordering.
    """
    recent = prices.where(F.col("lastupdated") > ntz(window_start(as_of)))
    station = stations.select(*STATION_COLUMNS)
    joined = recent.join(station,
                         recent["stationcode"] == station["code"], "inner")
    return joined.select("price_id", "fueltype", "price", "lastupdated", *STATION_COLUMNS)


def number_dashboard(rows: DataFrame) -> DataFrame:
    """``dashboard_rows`` numbered in dashboard order (column ``row_no``)."""
    return number_rows(rows, dashboard_order()).select(*BASE_COLUMNS)


def cheapest_report(rows: DataFrame) -> DataFrame:
    """The cheapest of ``dashboard_rows`` with its dashboard number; ties go to the first in dashboard order.

    Only this row is numbered: it comes after the rows that sort before it.
    """
    key, columns = order_key([], []), [c for c in BASE_COLUMNS if c != "row_no"]
    best = keep(rows.where(F.col("price").isNotNull()).agg(
        F.min(F.struct("price", key.alias("key"), F.struct(*columns).alias("row"))).alias("best")), "cheapest")
    before = rows.where(key < best.select("best.key").scalar()).agg(F.count(F.lit(1)).alias("n"))
    return best.where(F.col("best").isNotNull()).select((before.scalar() + 1).alias("row_no"), "best.row.*")


def on_day(rows: DataFrame, day: dt.date) -> DataFrame:
    """Rows reported on ``day``, as a half-open time range the scan can use."""
    start = dt.datetime.combine(day, dt.time())
    return rows.where((F.col("lastupdated") >= ntz(start))
                      & (F.col("lastupdated") < ntz(start + dt.timedelta(days=1))))


def headline(rows: DataFrame) -> DataFrame:
    """Mean price, stations reporting, cheapest price and its fuel, as one row.

    Mean, distinct stations and least price come from one hash aggregate. The
    fuel of the cheapest report is then picked among the rows at that price
    only, by the least dashboard-order struct, so ties go to the first row in
    dashboard order and no step sorts the whole window.
    """
    stats = rows.agg(F.avg("price").alias("avg_price"),
                     F.count_distinct("code").alias("stations"),
                     F.min("price").alias("cheapest_price"))
    least = stats.select("cheapest_price").scalar()
    pick = rows.where(F.col("price") == least).agg(
        F.min(order_key([], [F.col("fueltype").alias("_fuel")])).alias("_c"))
    return stats.select("avg_price", F.col("stations").cast("long").alias("stations"),
                        "cheapest_price", pick.select("_c._fuel").scalar().alias("cheapest_fuel"))


def fuel_means(rows: DataFrame) -> DataFrame:
    """Mean price per non-null fuel type."""
    return rows.where(F.col("fueltype").isNotNull()).groupBy("fueltype").agg(
        F.avg("price").alias("avg_price"))


def daily_trend(rows: DataFrame, fuels: list[str] | None = None) -> DataFrame:
    """Daily mean price per fuel in long form, every (day, fuel) pair present.

    ``fuels`` selects fuel types (default: all non-null ones; an empty list
    gives no rows). The fuel list is one small array, a scalar subquery over
    the distinct fuel types, exploded per day, so no join pairs the two sets.
    """
    sel = rows.select(F.to_date("lastupdated").alias("day"), "fueltype", "price")
    if fuels is not None:
        sel = sel.where(F.col("fueltype").isin(list(fuels)))
    sel = sel.where(F.col("fueltype").isNotNull())
    fuel_set = sel.agg(F.array_sort(F.collect_set("fueltype"))).scalar()
    grid = sel.select("day").distinct().select("day", F.explode(fuel_set).alias("fueltype"))
    means = sel.groupBy("day", "fueltype").agg(F.avg("price").alias("price"))
    return grid.join(means, ["day", "fueltype"], "left").select("day", "fueltype", "price")


def latest_per_fuel(rows: DataFrame) -> DataFrame:
    """Newest report per (code, fueltype); ties go to the smallest price id.

    A max over a struct in a hash aggregate, so a busy station is combined
    map-side rather than sorted in one task.
    """
    newest = F.max(F.struct(F.col("lastupdated"), (-F.col("price_id")).alias("_id"),
                            "price", "latitude", "longitude"))
    return rows.groupBy("code", "fueltype").agg(newest.alias("_n")).select(
        "code", "fueltype", "_n.price", "_n.lastupdated", "_n.latitude", "_n.longitude")


def first_per_report(numbered: DataFrame) -> DataFrame:
    """The first numbered row of each (code, fueltype, lastupdated)."""
    first = F.min(F.struct("row_no", *[c for c in BASE_COLUMNS if c != "row_no"]))
    return (numbered.groupBy("code", "fueltype", "lastupdated").agg(first.alias("_f"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in BASE_COLUMNS]))


def markers(reports: DataFrame) -> DataFrame:
    """Map points with popup text and a fuel colour for each report row."""
    price_text = decimal_money2(F.col("price").try_cast("decimal(38,12)"))
    popup = F.concat(F.lit("Fuel type: "), F.coalesce("fueltype", F.lit("")), F.lit("<br>Price: "), price_text,
                     F.lit("<br>Lastupdated At:"),
                     F.date_format("lastupdated", "yyyy-MM-dd HH:mm:ss"))
    return reports.select("row_no", "latitude", "longitude", popup.alias("popup"),
                          lookup_color("fueltype", FUEL_COLORS, FUEL_DEFAULT_COLOR).alias("color"))


def grid_clusters(points: DataFrame, cell: float) -> DataFrame:
    """Located points grouped into square cells of ``cell`` degrees."""
    located = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("cell_lat"),
                           F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("cell_lon")
                           ).agg(F.count(F.lit(1)).alias("points"),
                                 F.avg("latitude").alias("latitude"),
                                 F.avg("longitude").alias("longitude"))


def zoom_clusters(points: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Points grouped by map tile on every zoom level from 0 to ``deepest``, with their centres.

    A level has 2**zoom by 2**zoom tiles of the Web Mercator map, which web maps draw;
    points beyond its edge fall into the outermost tiles. A tile is a quarter of the one
    above it, so the points are grouped once, on the deepest level, and the tiles then
    add up. Points without a place on the globe are left out.
    """
    side = float(1 << deepest)
    located = points.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2

    def tile(share: Column) -> Column:
        return F.least(F.greatest(F.floor(share * side), F.lit(0)), F.lit((1 << deepest) - 1)).cast("long")

    tiles = located.groupBy(tile(across).alias("_x"), tile(down).alias("_y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    above = (F.lit(2.0) ** (deepest - F.col("zoom"))).cast("long")
    return (levels.groupBy("zoom", F.floor(F.col("_x") / above).alias("x"), F.floor(F.col("_y") / above).alias("y"))
            .agg(F.sum("n").alias("points"), (F.sum("lat") / F.sum("n")).alias("latitude"),
                 (F.sum("lon") / F.sum("n")).alias("longitude")))
