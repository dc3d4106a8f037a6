"""A stored catalog kept current by appending changes.

The store is a folder of versions, ``<path>/version=<n>/``. Version 1 holds the
first build; every refresh appends, as the next version, only the rows of
tables whose catalog row changed or appeared, plus a tombstone for each table
no longer listed. The current catalog is, per lower-cased name, the row of the
highest version unless that row is a tombstone. A refresh without changes
writes nothing, and no file is ever rewritten or removed, so readers of an
older version are never disturbed and a failed refresh leaves at most an
unused version folder that the next refresh replaces by a higher number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from itemwise.operators.catalog import name_key
from itemwise.sources.versions import VERSION, next_version_path, versions

DELETED = "_deleted"
_KEY = "_key"


def _log(spark: SparkSession, path: str, schema) -> DataFrame | None:
    done = versions(spark, path)
    if not done:
        return None
    numbered = StructType([*schema.fields, StructField(VERSION, IntegerType())])
    return (spark.read.schema(numbered).option("basePath", path)
            .parquet(*[f"{path}/{VERSION}={v}" for v in done]))


def read_catalog(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current catalog in ``path`` (empty with ``schema`` when nothing is stored)."""
    stored_schema = StructType([f for f in schema.fields if f.name != DELETED]
                               + [StructField(DELETED, BooleanType())])
    log = _log(spark, path, stored_schema)
    columns = [f.name for f in schema.fields if f.name != DELETED]
    if log is None:
        return spark.createDataFrame([], schema).select(*columns)
    latest = log.groupBy(name_key("name").alias(_KEY)).agg(
        F.max_by(F.struct(*columns, DELETED), F.col(VERSION)).alias("_row"))
    return latest.where(~F.col(f"_row.{DELETED}")).select(
        *[F.col(f"_row.{c}").alias(c) for c in columns])


def changes(fresh: DataFrame, current: DataFrame) -> DataFrame:
    """Rows to append: new or changed tables, and tombstones for vanished tables."""
    columns = fresh.columns
    f = fresh.withColumn(_KEY, name_key("name")).alias("f")
    c = current.withColumn(_KEY, name_key("name")).alias("c")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"f.{x}").eqNullSafe(F.col(f"c.{x}")) for x in columns])
    joined = f.join(c, _KEY, "full_outer")
    upserts = joined.where(F.col("f.name").isNotNull() & (F.col("c.name").isNull() | ~same)) \
        .select(*[F.col(f"f.{x}").alias(x) for x in columns], F.lit(False).alias(DELETED))
    tombstones = joined.where(F.col("f.name").isNull()).select(
        *[F.col(f"c.{x}").alias(x) if x == "name" else F.lit(None).cast(fresh.schema[x].dataType)
          .alias(x) for x in columns], F.lit(True).alias(DELETED))
    return upserts.unionByName(tombstones)


def refresh_catalog(fresh: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Bring the catalog stored in ``path`` up to ``fresh``; returns (current, rows appended)."""
    spark = fresh.sparkSession
    current = read_catalog(spark, path, fresh.schema)
    delta = changes(fresh, current).persist()
    appended = delta.count()
    if appended:
        delta.hint("rebalance").write.mode("errorifexists") \
            .parquet(next_version_path(spark, path))
    delta.unpersist()
    return read_catalog(spark, path, fresh.schema), appended
