"""Reproducible removal of repeated answers.

Within a table, rows with equal ``(id, item, wave)`` form a group (null values
form their own groups; item text is compared exactly and the rater is not part
of the key). One whole row of each group survives: the one with the smallest
seeded hash of its load position, then the smallest position and content. The
choice depends only on the rows, never on partitioning or arrival order.

Most groups have a single row, so rows are dealt to tasks by group before any
are compared: a task then holds its share of the groups, however much input one
file split has. Rows without an id or an item can form very large groups. They are
aggregated partially before the shuffle and reach the final task as one row per
map task. Tables with timestamped answers keep all rows, because their repeats
are distinct events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import join_measured, materialize

TABLE = "table_name"
KEYS = ("id", "item", "wave")


def _dated_tables(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("date").isNotNull()).select(TABLE).distinct()


def _per_group(responses: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``value`` aggregated over the rows with equal ``keys``."""
    named = F.lit(True)
    for key in ("id", "item"):
        if key in keys:
            named = named & F.col(key).isNotNull()
    # A fixed number of parts: those merged by size would hold too many groups, as keys compress well.
    parts = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = responses.where(named).repartition(parts, *keys)
    return dealt.groupBy(*keys).agg(value).unionByName(
        responses.where(~named).groupBy(*keys).agg(value))


def dedup_responses(responses: DataFrame, order_col: str = "row_no") -> DataFrame:
    """One row per (table, id, item, wave) of tables without timestamps; others unchanged."""
    keys = [TABLE] + [k for k in KEYS if k in responses.columns]
    if "id" not in responses.columns or "item" not in responses.columns:
        return responses
    cols = responses.columns
    # Only rows of tables without any date are compared, so dates need not be carried along.
    rest = sorted((c for c in cols if c not in keys and c != "date"), key=lambda c: c != order_col)
    seed = [order_col] if order_col in cols else cols
    pick = F.min(F.struct(F.xxhash64(*seed).alias("_h"), *rest)).alias("_s")
    found = {c: F.col(f"_s.{c}") for c in rest} | {k: F.col(k) for k in keys}
    if "date" in cols:
        found["date"] = F.lit(None).cast(responses.schema["date"].dataType)

    def survivors(df: DataFrame) -> DataFrame:
        return _per_group(df, keys, pick).select(*[found[c].alias(c) for c in cols])

    if "date" not in cols:
        return survivors(responses)
    dated, tables = materialize(_dated_tables(responses))
    if not tables:
        return survivors(responses)
    undated = join_measured(responses, dated, TABLE, "left_anti", rows=tables)
    return (join_measured(responses, dated, TABLE, "left_semi", rows=tables).select(*cols)
            .unionByName(survivors(undated)))


def dedup_report(responses: DataFrame) -> DataFrame:
    """Per table: rows, rows kept by ``dedup_responses`` and whether any went."""
    keys = [TABLE] + [k for k in KEYS if k in responses.columns]
    groups = _per_group(responses, keys, F.count(F.lit(1)).alias("n"))
    per_table = groups.groupBy(TABLE).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"))
    if "date" in responses.columns:
        dated = _dated_tables(responses).withColumn("_dated", F.lit(True))
        per_table = per_table.join(dated, TABLE, "left")
    else:
        per_table = per_table.withColumn("_dated", F.lit(None).cast("boolean"))
    kept = F.when(F.col("_dated"), F.col("rows")).otherwise(F.col("groups"))
    return per_table.select(TABLE, F.col("rows").cast("long").alias("rows"),
                            kept.cast("long").alias("kept"),
                            (F.col("rows") > kept).alias("removed"))
