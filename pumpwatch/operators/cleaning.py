"""Validation of raw feed messages: clean rows out, rejected rows with a reason.

A message is decoded once into a map of its top-level values (as text), and
one ``when`` chain names the first rule it breaks. Clean and rejected rows are
two filters of the same classified frame, so together they are the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import day_first_time, json_member, json_object, read_decimal

PRICE_TOPIC = "feeds/raw/price"
STATION_TOPIC = "feeds/raw/station"

# Lowest and highest price a report may carry.
PRICE_MIN, PRICE_MAX = 0.0, 1000.0

# Station fields that may be null, empty or missing.
STATION_OPTIONAL = ("brandid", "stationid")

BAD_JSON, BAD_PRICE, BAD_TIME, BAD_LOCATION, INCOMPLETE = (
    "bad_json", "bad_price", "bad_time", "bad_location", "incomplete")


def _field(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _has(m: Column, key: str) -> Column:
    return F.array_contains(F.map_keys(m), F.lit(key))


def _filled(v: Column) -> Column:
    return v.isNotNull() & (v != F.lit(""))


def _settled(df: DataFrame) -> DataFrame:
    """The same rows behind a one-element generator.

    A filter on the classified rows (``reason IS NULL``) would otherwise be
    pushed below the projection, inlining the decoded payload into every
    reference to it and parsing each message many times. Predicates on a
    generator's output stay above it, so each message is decoded once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _decoded(messages: DataFrame, topic: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Messages of one topic with the payload decoded once into column ``_m``.

    The decoded map is its own projection; Spark keeps a projection whose
    expensive result is used several times instead of repeating it per use.
    """
    return messages.where(F.col("topic") == topic).select(
        "seq", "topic", "payload", *carry, json_object("payload").alias("_m"))


def classify_prices(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Price-topic messages with parsed fields, ``reason`` (null when clean) and the ``carry`` columns.

    Rules, in order: the payload is a JSON object; price is a JSON number or a
    decimal text, not NaN, within 0 to 1000; lastupdated is a real d/M/yyyy
    H:m:s time; stationcode and fueltype are present and no top-level value is
    null or empty.
    """
    m = F.col("_m")
    fields = _decoded(messages, PRICE_TOPIC, carry).select(
        "seq", "topic", "payload", *carry, m.isNull().alias("_bad_json"),
        _field(m, "stationcode").alias("stationcode"), _field(m, "fueltype").alias("fueltype"),
        read_decimal(_field(m, "price")).alias("price"),
        day_first_time(_field(m, "lastupdated")).alias("lastupdated"),
        (_has(m, "stationcode") & _has(m, "fueltype")
         & F.forall(F.map_values(m), _filled)).alias("_complete"))
    price, ts = F.col("price"), F.col("lastupdated")
    reason = (F.when(F.col("_bad_json"), F.lit(BAD_JSON))
              .when(price.isNull() | F.isnan(price) | ~price.between(PRICE_MIN, PRICE_MAX),
                    F.lit(BAD_PRICE))
              .when(ts.isNull(), F.lit(BAD_TIME))
              .when(~F.col("_complete"), F.lit(INCOMPLETE)))
    return _settled(fields.select("seq", "topic", "payload", *carry, "stationcode", "fueltype", "price",
                                  "lastupdated", reason.alias("reason")))


def classify_stations(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Station-topic messages with parsed fields, ``reason`` (null when clean) and the ``carry`` columns.

    Rules, in order: the payload is a JSON object; location is an object whose
    latitude and longitude read as numbers (no range check); code, brand, name
    and address are present and every value but brandid and stationid is
    neither null nor empty.
    """
    m = F.col("_m")
    required = F.lit(True)
    for key in ("code", "brand", "name", "address"):
        required = required & _has(m, key)
    optional = F.array(*[F.lit(k) for k in STATION_OPTIONAL])
    complete = required & F.forall(
        F.map_entries(m),
        lambda e: F.array_contains(optional, e["key"]) | _filled(e["value"]))
    fields = _decoded(messages, STATION_TOPIC, carry).select(
        "seq", "topic", "payload", *carry, m.isNull().alias("_bad_json"),
        *[_field(m, k).alias(k) for k in ("code", "stationid", "brandid", "brand", "name",
                                          "address")],
        json_member("payload", "location").alias("_loc"), complete.alias("_complete"))
    loc = F.col("_loc")
    located = fields.select("*", read_decimal(_field(loc, "latitude")).alias("latitude"),
                            read_decimal(_field(loc, "longitude")).alias("longitude"))
    reason = (F.when(F.col("_bad_json"), F.lit(BAD_JSON))
              .when(loc.isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(),
                    F.lit(BAD_LOCATION))
              .when(~F.col("_complete"), F.lit(INCOMPLETE)))
    return _settled(located.select("seq", "topic", "payload", *carry, "code", "stationid", "brandid",
                                   "brand", "name", "address", "latitude", "longitude",
                                   reason.alias("reason")))


def clean_prices(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Price messages that pass validation: seq, stationcode, fueltype, price, lastupdated, then ``carry``."""
    return (classify_prices(messages, carry).where(F.col("reason").isNull())
            .select("seq", "stationcode", "fueltype", "price", "lastupdated", *carry))


def clean_stations(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Station messages that pass validation, with flattened numeric coordinates, then ``carry``."""
    return (classify_stations(messages, carry).where(F.col("reason").isNull())
            .select("seq", "code", "stationid", "brandid", "brand", "name", "address",
                    "latitude", "longitude", *carry))


def rejected(messages: DataFrame) -> DataFrame:
    """Every failing price or station message with the first rule it broke."""
    cols = ["seq", "topic", "reason", "payload"]
    bad_prices = classify_prices(messages).where(F.col("reason").isNotNull()).select(*cols)
    bad_stations = classify_stations(messages).where(F.col("reason").isNotNull()).select(*cols)
    return bad_prices.unionByName(bad_stations)
