"""The cheapest offer of a fuel within driving reach of each station."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0

# Pairs of places whose distance is taken at once.
BLOCK_PAIRS = 1 << 20


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance on a sphere between two points given in degrees (haversine formula)."""
    dlat, dlon = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lon2) - F.col(lon1))
    h = (F.pow(F.sin(dlat / 2), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
         * F.pow(F.sin(dlon / 2), F.lit(2)))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _with_reach(places: DataFrame, reach: float) -> DataFrame:
    """One row for each cube of side 2 ``reach`` km, in earth-centred coordinates, with points at most ``reach`` away.

    ``_own`` marks the cube that holds the place. Cubes have no seam at the date
    line and don't narrow towards the poles.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    found = places.withColumn("_own", F.lit(True))
    for name, axis in axes.items():
        at = axis * F.lit(EARTH_KM / (2 * reach))
        found = (found.withColumn(name, F.explode(F.sequence(F.floor(at - 0.5), F.floor(at + 0.5))))
                 .withColumn("_own", F.col("_own") & (F.col(name) == F.floor(at))))
    return found


def cheapest_nearby(offers: DataFrame, radius_km: float) -> DataFrame:
    """For each offer, the neighbours within ``radius_km`` and the cheapest of them.

    Offers at one place are combined first, so a crowded place counts as one.
    The places of one fuel in a cube twice as wide as the radius, and those
    within reach of the cube, then meet in one group, which returns one row for
    each of its places. So what is moved grows with the places, however close
    together they lie. Ties in price go to the offer's own station, then to the smallest code.
    """
    reach = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-12)
    place = ["fueltype", "latitude", "longitude"]

    def best_in_reach(rows: pa.Table) -> pa.Table:
        """Each own place of a cube with the number of offers in reach and the cheapest one's place."""
        own = rows.filter(rows["_own"])
        rows = rows.take(pc.sort_indices(rows, [("price", "ascending"), ("code", "ascending")],
                                         null_placement="at_start"))

        def points(table: pa.Table) -> np.ndarray:
            lat, lon = (np.radians(table[c].to_numpy()) for c in ("latitude", "longitude"))
            return EARTH_KM * np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

        here, there, n = points(own), points(rows), rows["_n"].to_numpy()
        nearby, best = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        step = max(1, BLOCK_PAIRS // max(1, len(rows)))
        for a in range(0, len(own), step):
            inside = sum((p[a:a + step, None] - q) ** 2 for p, q in zip(here, there, strict=True)) <= reach ** 2
            nearby[a:a + step], best[a:a + step] = inside @ n, inside.argmax(axis=1)
        cheapest = rows.take(pa.array(best))
        return pa.table({**{c: own[c] for c in place}, "nearby": nearby, "best_price": cheapest["price"],
                         "_code": cheapest["code"], "_lat": cheapest["latitude"], "_lon": cheapest["longitude"]}
                        ).filter(pa.array(nearby > 0))

    kind = {c: offers.schema[c].dataType.simpleString() for c in (*place, "price", "code")}
    places = offers.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("price", "code")).alias("_least"))
    best = (_with_reach(places.select(*place, "_n", "_least.*"), reach + 1e-6).groupBy("fueltype", "_x", "_y", "_z")
            .applyInArrow(best_in_reach, ", ".join(f"{c} {kind[c]}" for c in place)
                          + f", nearby long, best_price {kind['price']}, _code {kind['code']}, _lat double, _lon double"))
    own = F.col("price") == F.col("best_price")
    return offers.join(best, place).select(
        "code", "fueltype", "price", "nearby", "best_price", F.when(own, F.col("code")).otherwise(F.col("_code"))
        .alias("best_code"), F.when(own, F.lit(0.0)).otherwise(great_circle_km("latitude", "longitude", "_lat", "_lon"))
        .alias("distance_km"))
