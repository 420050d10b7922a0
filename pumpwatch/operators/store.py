"""Upserts of the keyed station and price tables, as DataFrame merges.

Both are pure functions of (stored table, new messages), so replaying a batch
gives the same table, and the last message per key wins whatever the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.sources.schemas import STATION_COLUMNS

# Arrival number given to stored rows so that any message outranks them.
STORED_SEQ = -(1 << 62)

PRICE_KEY = ["stationcode", "fueltype", "lastupdated"]
PRICE_COLUMNS = ["price_id", "stationcode", "fueltype", "price", "lastupdated"]


def upsert_stations(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """The station table after applying clean station messages in arrival order.

    The last message for a code replaces all seven other columns, nulls
    included; unmentioned stations keep their row. One hash aggregate by code
    takes the greatest (seq, row) struct, combined map-side.
    """
    others = [c for c in STATION_COLUMNS if c != "code"]
    old = stored.select(F.lit(STORED_SEQ).cast("long").alias("seq"), *STATION_COLUMNS)
    new = clean.select("seq", *STATION_COLUMNS)
    last = F.max(F.struct("seq", *others)).alias("_last")
    return (old.unionByName(new).groupBy("code").agg(last)
            .select("code", *[F.col(f"_last.{c}").alias(c) for c in others]))


def known_prices(kept: DataFrame, stations: DataFrame, clean_stations: DataFrame,
                 known: bool = True) -> DataFrame:
    """Kept prices whose station is known (or unknown, with ``known=False``) on arrival.

    A code is known when the stored station table has it (codes are unique
    there), or when a clean station message with that code arrived earlier.
    One pass of two left joins flags both, so the kept prices are read once.
    """
    first_seen = clean_stations.groupBy("code").agg(F.min("seq").alias("_first"))
    stored_codes = stations.select(F.col("code").alias("_code"))
    flagged = (kept.join(first_seen, kept["stationcode"] == first_seen["code"], "left")
               .drop("code")
               .join(stored_codes, F.col("stationcode") == F.col("_code"), "left"))
    is_known = (F.col("_first") < F.col("seq")) | F.col("_code").isNotNull()
    chosen = flagged.where(F.coalesce(is_known, F.lit(False)) == F.lit(known))
    return chosen.drop("_first", "_code")


def upsert_prices(stored: DataFrame, prices: DataFrame, id_base: Column) -> DataFrame:
    """The price table after applying gated prices of known stations.

    Per (stationcode, fueltype, lastupdated) the message with the greatest seq
    sets the price; a stored row keeps its price_id, and a new key gets
    ``id_base + 1 + seq`` of its first message, unique because seq is unique
    and ``id_base`` is the greatest stored id before any message.
    """
    latest = prices.groupBy(*PRICE_KEY).agg(
        F.max(F.struct("seq", "price")).alias("_last"), F.min("seq").alias("_first"))
    cond = [stored[k] == latest[k] for k in PRICE_KEY]
    updated = stored.join(latest, cond, "left").select(
        stored["price_id"], *[stored[k] for k in PRICE_KEY[:2]],
        F.coalesce(latest["_last.price"], stored["price"]).alias("price"), stored["lastupdated"])
    added = latest.join(stored.select(*PRICE_KEY), PRICE_KEY, "left_anti").select(
        (id_base + F.lit(1) + F.col("_first")).cast("long").alias("price_id"),
        "stationcode", "fueltype", F.col("_last.price").alias("price"), "lastupdated")
    return updated.select(*PRICE_COLUMNS).unionByName(added.select(*PRICE_COLUMNS))
