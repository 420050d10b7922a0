"""Match prices to their station's messages, also to one that comes a little later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.asof import latest_before

DETAILS = ["brand", "name", "address"]


def match_stations(prices: DataFrame, stations: DataFrame, wait: dt.timedelta) -> DataFrame:
    """Each price with the station message that it takes: ``outcome``, ``station_seq`` and the details.

    That is the last one before the price ('known'), else the first one after it if it
    arrives within ``wait`` ('waited'), else none ('orphan'). Messages are ordered by
    received_at, then seq.
    """
    found = latest_before(prices, stations, "stationcode", "code", ["seq", *DETAILS], name="_before", time="received_at")
    # Without an earlier message, the station's first one is the first after the price.
    first = stations.groupBy("code").agg(F.min(F.struct("received_at", "seq", *DETAILS)).alias("_first"))
    joined = found.join(first, F.col("stationcode") == F.col("code"), "left")
    later = F.when(F.col("_first.received_at") <= F.col("received_at") + F.lit(wait),
                   F.struct(*[F.col(f"_first.{c}").alias(c) for c in ("seq", *DETAILS)]))
    outcome = (F.when(F.col("_before").isNotNull(), "known").when(later.isNotNull(), "waited").otherwise("orphan"))
    return (joined.withColumn("outcome", outcome).withColumn("_taken", F.coalesce("_before", later))
            .select(*prices.columns, "outcome", F.col("_taken.seq").alias("station_seq"),
                    *[F.col(f"_taken.{c}").alias(c) for c in DETAILS]))
