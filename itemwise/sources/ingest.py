"""Ingest raw stacked responses into a dataset partitioned by study table.

Only the partitions of tables present in the input are replaced. All new rows are
first written to a sibling folder ``<target>.incoming-<id>``; only when that has
succeeded are the partitions swapped, one rename each, so a failed write leaves the
dataset as it was and a rerun leaves every input row in it exactly once. Replaced
partitions are not deleted but moved to ``<target>.replaced-<id>``. Rows are rebalanced by table before writing: small tables
share few files while the adaptive planner splits a very large table over
several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from itemwise.operators.joins import join_measured
from itemwise.operators.reshape import REQUIRED, check_columns
from itemwise.sources.loading import TABLE, coerce


def _swap_partitions(spark: SparkSession, staged: str, target: str) -> None:
    """Move every partition folder of ``staged`` into ``target``, and what it replaces aside."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base, source = path(target), path(staged)
    aside = path(f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(base)

    def move(old, new) -> None:
        if not fs.rename(old, new):
            raise OSError(f"could not move {old.toString()} to {new.toString()}")

    for status in fs.listStatus(source):
        name = status.getPath().getName()
        if not name.startswith(f"{TABLE}="):
            continue
        if fs.exists(path(base, name)):
            fs.mkdirs(aside)
            move(path(base, name), path(aside, name))
        move(status.getPath(), path(base, name))


def ingest_responses(responses: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Check, coerce and write ``responses`` under ``target``; returns the written rows.

    Raises naming every missing required column before anything is written.
    """
    check_columns(responses, REQUIRED + (TABLE,))
    coerced = coerce(responses)
    spark = responses.sparkSession
    tables = responses.select(TABLE).distinct()
    staged = f"{target.rstrip('/')}.incoming-{uuid.uuid4().hex}"
    coerced.hint("rebalance", TABLE).write.partitionBy(TABLE).format(fmt).save(staged)
    _swap_partitions(spark, staged, target)
    written = spark.read.schema(coerced.schema).format(fmt).load(target)
    return join_measured(written, tables, TABLE, "left_semi").select(*coerced.columns)
