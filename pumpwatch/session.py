"""Session settings the jobs rely on, and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: AQE re-plans joins, coalesces small shuffle
# partitions and splits skewed ones at run time. The session zone is pinned to
# UTC for readable output; the jobs themselves do not depend on it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pumpwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own,
    created once per Spark context.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or context.getConf().get("spark.checkpoint.dir", None))
    current = context.getCheckpointDir()
    if not root:
        if current:
            return current
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="pumpwatch-ckpt-")
    if current is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialize ``df`` once in the shared checkpoint folder and read it back.

    Used where a plan reads the same derived rows several times, so that they
    are computed once and a lost executor recomputes from the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df, name: str):
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Like ``cut_lineage``, but Spark then knows the size, and so broadcasts a small
    table in later joins and no large one.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
