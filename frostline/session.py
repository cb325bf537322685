"""Spark session helpers and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every frostline job relies on: UTC event times, adaptive query
# execution (runtime coalescing and skew splitting), Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "frostline", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder already set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set, because lineage cuts and job state must live
    on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/frostline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint a DataFrame into the shared checkpoint folder and cut its lineage.

    Used where a plan is read more than once (statistics, then the work),
    so expensive upstream steps such as JSON decoding run once, and a lost
    executor recomputes from the checkpoint instead of the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
