"""Folder layout of the feed pipeline's stores, topics and state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.functions import ntz
from pumpwatch.operators.gate import latest_mark
from pumpwatch.sources import schemas, sinks
from pumpwatch.sources.versioned import PartitionedVersionedTable

# Default hash buckets of the station table; a batch rewrites only the buckets
# it touches, so larger station tables want more buckets.
STATION_BUCKETS = 32

MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType(), True)])
ID_BASE_SCHEMA = T.StructType([T.StructField("id_base", T.LongType(), True)])


@dataclass(frozen=True)
class FeedLayout:
    """Every folder the pipeline writes, under one shared root."""

    root: str
    station_buckets: int = STATION_BUCKETS

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def clean_price_topic(self) -> str:
        return self._p("topics", "clean_price")

    @property
    def clean_station_topic(self) -> str:
        return self._p("topics", "clean_station")

    @property
    def combined_topic(self) -> str:
        return self._p("topics", "combined")

    @property
    def orphan_topic(self) -> str:
        return self._p("topics", "orphan_price")

    @property
    def stale_topic(self) -> str:
        return self._p("topics", "stale_price")

    @property
    def recovered(self) -> str:
        return self._p("topics", "recovered_price")

    @property
    def outcomes(self) -> str:
        return self._p("outcomes")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def archive(self) -> str:
        return self._p("archive", "combined")

    @property
    def marks(self) -> str:
        return self._p("state", "mark")

    @property
    def series(self) -> str:
        return self._p("series")

    @property
    def days(self) -> str:
        return self._p("days")

    @property
    def waiting(self) -> str:
        return self._p("waiting")

    @property
    def id_base(self) -> str:
        return self._p("state", "id_base")

    def stations(self, spark: SparkSession) -> PartitionedVersionedTable:
        """The station table, in hash buckets of the station code."""
        bucket = F.pmod(F.xxhash64("code"), F.lit(self.station_buckets)).cast("string")
        return PartitionedVersionedTable(spark, self._p("store", "station"),
                                         schemas.LIVE_STATIONS, bucket, "bucket")

    def prices(self, spark: SparkSession) -> PartitionedVersionedTable:
        """The price table, one partition per report day."""
        return PartitionedVersionedTable(spark, self._p("store", "price"), schemas.LIVE_PRICES,
                                         F.to_date("lastupdated").cast("string"), "day")

    def figures(self, spark: SparkSession) -> PartitionedVersionedTable:
        """The daily figures of the price table, one partition per day."""
        return PartitionedVersionedTable(spark, self._p("store", "figures"), schemas.DAY_FIGURES,
                                         F.col("day").cast("string"), "of")

    def create_tables(self, stations: DataFrame, prices: DataFrame) -> None:
        """Create both keyed tables from their initial rows if absent, and what starts from them.

        New price rows get ids above the greatest stored id, recorded once here
        so that every later batch numbers from the same base.
        """
        spark = stations.sparkSession
        self.stations(spark).create_if_absent(stations)
        self.prices(spark).create_if_absent(prices)
        if not sinks.is_complete(spark, self.id_base):
            base = prices.agg(F.coalesce(F.max("price_id"), F.lit(0)).cast("long").alias("id_base"))
            sinks.write_once(base, self.id_base)
        self.create_mark(prices)

    def create_mark(self, prices: DataFrame) -> None:
        """Keep the mark that the first batch starts from: the newest stored price time."""
        sinks.write_once(latest_mark(prices), sinks.batch_path(self.marks, -1))

    def read_id_base(self, spark: SparkSession) -> int:
        return spark.read.schema(ID_BASE_SCHEMA).parquet(self.id_base).first()["id_base"]

    def arrived_before(self, spark: SparkSession, load: int) -> int:
        """The greatest arrival number that the loads before ``load`` gave."""
        path = sinks.batch_path(self._p("state", "arrived"), load - 1)
        return spark.read.schema("seq long").parquet(path).first()["seq"] if sinks.is_complete(spark, path) else 0

    def store_arrived(self, messages: DataFrame, load: int) -> None:
        """Keep the greatest arrival number up to ``load``, so that later ones number on from it."""
        last = self.arrived_before(messages.sparkSession, load)
        sinks.write_once(messages.agg(F.coalesce(F.max("seq"), F.lit(last)).cast("long").alias("seq")),
                         sinks.batch_path(self._p("state", "arrived"), load))

    def mark_before(self, spark: SparkSession, batch_id: int):
        """The gate's mark that the batch before ``batch_id`` left."""
        return sinks.read_batch(spark, self.marks, batch_id - 1, MARK_SCHEMA).first()["mark"]

    def version_of(self, spark: SparkSession, batch_id: int) -> int:
        """The table version that a batch writes: chosen at its first attempt, kept for replays."""
        path = sinks.batch_path(self._p("state", "version"), batch_id)
        if not sinks.is_complete(spark, path):
            tables = self.stations(spark), self.prices(spark)
            newest = max(v for v in (t.latest() for t in tables) if v is not None)
            sinks.write_once(spark.range(newest + 1, newest + 2).toDF("version"), path)
        return spark.read.schema("version long").parquet(path).first()["version"]

    def store_mark(self, spark: SparkSession, batch_id: int, clean_prices: DataFrame,
                   seed) -> None:
        mark = clean_prices.agg(F.greatest(ntz(seed), F.max("lastupdated")).alias("mark"))
        sinks.write_once(mark, sinks.batch_path(self.marks, batch_id))
