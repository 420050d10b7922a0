"""Keyed tables kept as numbered versions of their partitions.

A writer builds version n from the versions before it and never overwrites
what is being read; a reader takes, per partition, the newest complete
version. Replaying version n rebuilds it from the same inputs, and a complete
version is not rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpwatch.sources.sinks import is_complete, list_children

PREFIX = "v="
LIST_SCHEMA = "part string, version long"

# How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedVersionedTable:
    """A table split into partitions, each partition kept as numbered versions.

    Version n holds only the partitions a batch touched, written as
    ``v=<n>/<part>=<value>/``. A small list of every partition's newest version,
    ``parts/v=<n>/``, then commits it, so that readers open the newest list
    instead of looking through all versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: Column,
                 part_name: str = "part"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part = part
        self.part_name = part_name

    def path(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version:012d}"

    def list_path(self, version: int) -> str:
        return f"{self.root}/parts/{PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return sorted(v for v in self._listed() if is_complete(self.spark, self.list_path(v)))

    def _listed(self) -> list[int]:
        return [int(name[len(PREFIX):]) for name in list_children(self.spark, f"{self.root}/parts")]

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, if any."""
        earlier = (v for v in sorted(self._listed(), reverse=True) if before is None or v < before)
        return next((v for v in earlier if is_complete(self.spark, self.list_path(v))), None)

    def index(self, before: int | None = None) -> dict[str, int]:
        """Partition folder -> newest committed version below ``before`` holding it."""
        version = self.latest(before)
        if version is None:
            return {}
        rows = self.spark.read.schema(LIST_SCHEMA).parquet(self.list_path(version)).collect()
        return {r["part"]: r["version"] for r in rows}

    def read(self, before: int | None = None, parts: set[str] | None = None) -> DataFrame:
        """The current rows (as of versions below ``before``), optionally of some partitions."""
        wanted = None if parts is None else {f"{self.part_name}={p}" for p in parts}
        paths = [f"{self.path(v)}/{p}" for p, v in sorted(self.index(before).items())
                 if wanted is None or p in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, df: DataFrame) -> set[str]:
        """The partition values of ``df``'s rows (one small distinct list)."""
        return {NO_VALUE if r[0] is None else str(r[0])
                for r in df.select(self.part.alias("_p")).distinct().collect()}

    def written(self, version: int) -> set[str]:
        """The partition values that ``version`` holds anew."""
        return {name.split("=", 1)[1] for name in list_children(self.spark, self.path(version)) if "=" in name}

    def create_if_absent(self, initial: DataFrame) -> int:
        if self.latest() is None:
            self.commit(initial, 0)
        return self.latest()

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write the given partitions' full rows as ``version``, once."""
        if is_complete(self.spark, self.list_path(version)):
            return False
        newest = self.index(version)
        (df.select(*self.schema.fieldNames()).withColumn(self.part_name, self.part)
         .hint("rebalance", F.col(self.part_name))
         .write.mode("overwrite").partitionBy(self.part_name).parquet(self.path(version)))
        newest |= {name: version for name in list_children(self.spark, self.path(version)) if "=" in name}
        rows = self.spark.createDataFrame(sorted(newest.items()), LIST_SCHEMA)
        rows.coalesce(1).write.mode("overwrite").parquet(self.list_path(version))
        return True
