"""Listings of tables per source and dataset, item-text companions and dataset sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.functions import drop_suffix, item_label
from itemwise.operators.catalog import ITEMS_SUFFIX, MAIN, text_companions
from itemwise.operators.ranking import global_rank

TABLE = "table_name"
#: Not variables of a study: its name, the load order and the answer before coercion.
_SKIP = {TABLE, "row_no", "resp_raw"}


def union_listings(listing: DataFrame, source: str = MAIN) -> DataFrame:
    """Every listing row of ``source``, repeats kept: ``dataset_pos, dataset, name``."""
    return listing.where(F.col("source") == source).select("dataset_pos", "dataset", "name")


def table_sizes(responses: DataFrame) -> DataFrame:
    """Per table: rows and the number of columns non-null somewhere in it."""
    cols = [c for c in responses.columns if c not in _SKIP]
    flags = [F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in cols]
    per = responses.groupBy(TABLE).agg(F.count(F.lit(1)).alias("num_rows"), *flags)
    width = sum((F.col(c) for c in cols), F.lit(0))
    return per.select(TABLE, "num_rows", width.cast("long").alias("variable_count"))


def list_tables(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Every listing row with row count and variable count (0 when it has no rows), ranked."""
    sizes = table_sizes(responses)
    joined = listing.join(sizes, listing["name"] == sizes[TABLE], "left")
    rows = joined.select(
        "source", "dataset_pos", "dataset", "name",
        F.coalesce("num_rows", F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce("variable_count", F.lit(0)).cast("long").alias("variable_count"))
    return global_rank(rows, ["name", "source", "dataset_pos"], "rank", ties="rank")


def tables_with_item_text(listing: DataFrame) -> DataFrame:
    """Lower-cased names of tables with an item-text companion, ranked by code point."""
    names = text_companions(listing).select(F.col("_key").alias("name"))
    return global_rank(names, ["name"], "rank")


def item_text(item_texts: DataFrame, listing: DataFrame, name: str) -> DataFrame:
    """Item wordings of ``name`` when a companion is listed (no rows otherwise)."""
    key = name.lower()
    # At most one row: the distinct companion keys equal to one literal.
    listed = text_companions(listing).where(F.col("_key") == key)
    rows = item_texts.withColumn("_key", drop_suffix(F.lower(F.col("items_table")), ITEMS_SUFFIX)) \
        .where(F.col("_key") == key)
    return rows.join(F.broadcast(listed), "_key", "left_semi").select(*item_texts.columns)


def item_text_coverage(matrix_labels: DataFrame, item_texts: DataFrame,
                       listing: DataFrame) -> DataFrame:
    """Per table with a listed item-text companion: each label, in the matrix or worded.

    ``matrix_labels`` holds ``table_name, item`` (see ``reshape.matrix_labels``).
    Tables match their companions ignoring case, and wordings are compared by
    matrix label (one leading ``item_`` removed), so ``3`` and ``item_3`` meet.
    Returns ``table`` (lower-cased), ``item``, ``in_matrix`` and ``has_text``:
    a label without a wording, a wording without a matrix column, or both.
    """
    companions = text_companions(listing)
    in_matrix = (matrix_labels.select(F.lower(TABLE).alias("_key"), "item").distinct()
                 .join(companions, "_key", "left_semi").withColumn("_m", F.lit(True)))
    worded = (item_texts.select(
                  drop_suffix(F.lower(F.col("items_table")), ITEMS_SUFFIX).alias("_key"),
                  item_label(F.col("item")).alias("item"))
              .where(F.col("_key").isNotNull()).distinct()
              .join(companions, "_key", "left_semi").withColumn("_t", F.lit(True)))
    both = in_matrix.join(worded, ["_key", "item"], "full")
    return both.select(F.col("_key").alias("table"), "item",
                       F.coalesce("_m", F.lit(False)).alias("in_matrix"),
                       F.coalesce("_t", F.lit(False)).alias("has_text"))


def source_summary(dataset_props: DataFrame) -> DataFrame:
    """Per source: tables, size in GiB, first creation and last update (UTC instants)."""
    return dataset_props.groupBy("source").agg(
        F.sum("tableCount").cast("long").alias("tables"),
        (F.sum("totalNumBytes") / F.lit(float(1 << 30))).alias("size_gib"),
        F.timestamp_millis(F.min("createdAt")).alias("created"),
        F.timestamp_millis(F.max("updatedAt")).alias("updated"))
