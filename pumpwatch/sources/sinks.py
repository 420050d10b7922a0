"""Sinks: topic folders, archives and tables written once per batch.

A batch's output goes to its own folder named by batch id and is skipped when
that folder is already complete, so a replayed batch neither duplicates nor
rewrites what downstream readers have consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpwatch.functions import encode_record


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a complete copy is there; True when written."""
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    df.write.mode("overwrite").format(fmt).save(path)
    return True


def write_topic_batch(df: DataFrame, topic_root: str, batch_id: int) -> bool:
    """Publish a batch of records to a topic folder as Parquet, once per batch id."""
    return write_once(df, batch_path(topic_root, batch_id))


def write_messages(df: DataFrame, topic_root: str, batch_id: int) -> bool:
    """Publish rows with a ``topic`` column, one sub-folder per topic value."""
    path = batch_path(topic_root, batch_id)
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").partitionBy("topic").parquet(path)
    return True


def append_json_lines(df: DataFrame, archive_root: str, batch_id: int) -> bool:
    """Append records to a JSON Lines archive (null fields kept), once per batch id."""
    lines = df.select(encode_record(F.struct(*df.columns)).alias("value"))
    return write_once(lines, batch_path(archive_root, batch_id), fmt="text")


def append_table(df: DataFrame, table_root: str, batch_id: int) -> bool:
    """Append a batch of rows to a raw Parquet table, once per batch id."""
    return write_once(df, batch_path(table_root, batch_id))


def topic_glob(topic_root: str) -> str:
    """A path pattern matching every batch folder of a topic, for readers."""
    return f"{topic_root.rstrip('/')}/batch=*"


def last_batch(spark: SparkSession, topic_root: str, before: int | None = None) -> int | None:
    """The newest complete batch of a topic or table, if any; ``before`` excludes later ones."""
    found = sorted((int(name.split("=")[1]) for name in list_children(spark, topic_root)), reverse=True)
    return next((b for b in found if (before is None or b < before) and is_complete(spark, batch_path(topic_root, b))),
                None)


def read_last_batch(spark: SparkSession, topic_root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest batch of a table that each batch writes anew; no rows before the first."""
    batch_id = last_batch(spark, topic_root, before)
    return spark.createDataFrame([], schema) if batch_id is None else read_batch(spark, topic_root, batch_id, schema)


def read_batch(spark: SparkSession, topic_root: str, batch_id: int, schema: StructType) -> DataFrame:
    """One batch of a topic or table, as written."""
    return spark.read.schema(schema).parquet(batch_path(topic_root, batch_id))


def read_topic(spark: SparkSession, topic_root: str, schema: StructType) -> DataFrame:
    """Every batch of a topic or table; no rows before the first batch."""
    if not list_children(spark, topic_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(topic_glob(topic_root))
