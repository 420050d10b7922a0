"""Explicit schemas of every table and message the jobs read."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Historical price archive.
FUELS = _struct(("Fuel", S), ("Name", S), ("MainComponent", S))
COMPANIES = _struct(("Company", S), ("Founded", I), ("HQCountry", S), ("Source", S))
STATIONS = _struct(("ServiceStationNo", L), ("Brand", S), ("Suburb", S), ("Postcode", S),
                   ("latitude", D), ("longitude", D))
OBSERVATIONS = _struct(("ObservationNo", L), ("ServiceStationNo", L), ("PriceDate", S),
                       ("PriceTime", S))
PRICES = _struct(("Observation", L), ("FuelCode", S), ("Price", D))

# Live feed: keyed tables the feed maintains.
LIVE_STATIONS = _struct(("code", S), ("stationid", S), ("brandid", S), ("brand", S), ("name", S),
                        ("address", S), ("latitude", D), ("longitude", D))
LIVE_PRICES = _struct(("price_id", L), ("stationcode", S), ("fueltype", S), ("price", D),
                      ("lastupdated", TS))

# Raw broker messages in arrival order.
FEED_MESSAGES = _struct(("seq", L), ("topic", S), ("payload", S), ("received_at", TS))

# Landed API snapshots: every field arrives as text.
RAW_LOCATION = _struct(("latitude", S), ("longitude", S))
RAW_STATION = _struct(("stationid", S), ("brandid", S), ("brand", S), ("code", S), ("name", S),
                      ("address", S), ("location", RAW_LOCATION))
RAW_PRICE = _struct(("stationcode", S), ("fueltype", S), ("price", S), ("lastupdated", S))
SNAPSHOTS = _struct(("snapshot_id", L), ("fetched_at", TS),
                    ("stations", T.ArrayType(RAW_STATION, True)),
                    ("prices", T.ArrayType(RAW_PRICE, True)))

TABLES = {
    "fuels": FUELS, "companies": COMPANIES, "stations": STATIONS,
    "observations": OBSERVATIONS, "prices": PRICES,
    "live_stations": LIVE_STATIONS, "live_prices": LIVE_PRICES,
    "feed_messages": FEED_MESSAGES, "snapshots": SNAPSHOTS,
}

# Clean records produced by validation.
CLEAN_PRICE = _struct(("seq", L), ("stationcode", S), ("fueltype", S), ("price", D),
                      ("lastupdated", TS))
CLEAN_STATION = _struct(("seq", L), ("code", S), ("stationid", S), ("brandid", S), ("brand", S),
                        ("name", S), ("address", S), ("latitude", D), ("longitude", D))
REJECTED = _struct(("seq", L), ("topic", S), ("reason", S), ("payload", S))
OUTCOMES = _struct(("seq", L), ("topic", S), ("outcome", S), ("reason", S))
HEADLINE = _struct(("avg_price", D), ("stations", L), ("cheapest_price", D), ("cheapest_fuel", S))
STATION_COLUMNS = ["code", "stationid", "brandid", "brand", "name", "address", "latitude",
                   "longitude"]

# A gated price joined to its station, as published on the combined topic.
COMBINED = _struct(("seq", L), ("fueltype", S), ("price", D), ("lastupdated", TS),
                   *[(f.name, f.dataType) for f in LIVE_STATIONS.fields])

# A station's or pump's run of reports without a long silence, and one report of it.
SERIES = _struct(("stationcode", S), ("fueltype", S), ("opened", TS), ("last_arrival", TS), ("points", L),
                 ("first_price", D), ("last_price", D), ("first_seq", L), ("last_seq", L), ("closed", T.BooleanType()))
TIMED_PRICE = T.StructType([*CLEAN_PRICE.fields, T.StructField("received_at", TS, True)])
TIMED_STATION = T.StructType([*CLEAN_STATION.fields, T.StructField("received_at", TS, True)])

# A price with the station that it was matched to.
MATCHED = _struct(("seq", L), ("stationcode", S), ("fueltype", S), ("price", D), ("lastupdated", TS), ("outcome", S),
                  ("station_seq", L), ("brand", S), ("name", S), ("address", S))

DAY_FIGURES = _struct(("day", T.DateType()), ("fueltype", S), ("reports", L), ("avg_price", D), ("cheapest_price", D))
DAY_SUMS = _struct(("day", T.DateType()), ("fueltype", S), ("reports", L), ("total", D), ("closed", T.BooleanType()))
