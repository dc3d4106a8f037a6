"""Numbered versions of a stored table: ``<root>/version=<n>/``.

A version counts once its writer's success marker exists. Publishing writes the
next number and never touches earlier versions, so readers of an older version
are not disturbed and an interrupted write is simply skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending; by default only committed ones."""
    fs, base, jvm = _fs(spark, root)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the next version; numbers of unfinished versions are never reused."""
    done = versions(spark, root, committed=False)
    return f"{root}/{VERSION}={(max(done) + 1) if done else 1}"


def publish(df: DataFrame, root: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``root``; returns the stored rows.

    With ``by``, rows of each value of that column get a folder, to be read alone.
    """
    path = next_version_path(df.sparkSession, root)
    if by is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        df.hint("rebalance", F.col(by)).write.partitionBy(by).mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of ``root`` (None when nothing is stored)."""
    done = versions(spark, root)
    return spark.read.parquet(f"{root}/{VERSION}={done[-1]}") if done else None
