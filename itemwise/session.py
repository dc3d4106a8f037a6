"""Spark session defaults for item-response work.

The settings that matter at scale are adaptive execution (runtime re-planning,
partition coalescing and skew-join splitting) and a UTC session time zone, so
epoch conversions and timestamps print the same everywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "itemwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with this library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or store intermediate tables write there, so the
    data survives the loss of any executor. A local session without one gets a
    new folder of its own; on a cluster a missing setting is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.split("[")[0] == "local":
        # One machine: its own disk is shared by every executor thread.
        value = tempfile.mkdtemp(prefix="itemwise-")
        spark.sparkContext.setCheckpointDir(value)
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor can reach")
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/itemwise-runs/{name}-{uuid.uuid4().hex}"
