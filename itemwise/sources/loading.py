"""Loading study tables: numeric coercion, lookup through the listing, de-duplication.

Responses are stored stacked, one row per answer, with ``table_name`` naming the
study. A table is fetched by filtering on that column (a partition filter when
the responses were ingested partitioned by table) and checking the listing with
a semi join, so no table list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from itemwise.functions import nan_to_null, to_number
from itemwise.operators.dedup import dedup_report, dedup_responses
from itemwise.operators.joins import join_measured

TABLE = "table_name"
MAIN = "main"
SEARCH_ORDER = ("main", "sim", "comp")


# Floating columns whose NaN means "not recorded" and is read as null on load.
NAN_AS_NULL = ("rt",)


def coerce(responses: DataFrame) -> DataFrame:
    """``resp`` read as a number with ``resp_raw`` beside it; NaN response times become null.

    Every other column is copied unchanged. Already coerced rows (such as an
    ingested dataset, which carries ``resp_raw``) keep their raw text.
    """
    coerced = "resp_raw" in responses.columns
    cols = []
    for field in responses.schema.fields:
        name = field.name
        if name == "resp":
            cols.append(to_number(F.col(name), field.dataType).alias("resp"))
            if not coerced:
                cols.append(F.col(name).cast("string").alias("resp_raw"))
        elif name in NAN_AS_NULL and isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return responses.select(*cols)


def listed_names(listing: DataFrame, source: str = MAIN) -> DataFrame:
    """Distinct table names listed under ``source``, spelled as listed."""
    return listing.where(F.col("source") == source).select("name").distinct()


def fetch_table(responses: DataFrame, listing: DataFrame, name: str,
                source: str = MAIN) -> DataFrame:
    """Coerced rows of one table, empty when ``source`` does not list exactly that name."""
    if not name:
        raise ValueError("a table name is required")
    listed = listed_names(listing, source).where(F.col("name") == name) \
        .select(F.col("name").alias(TABLE))
    rows = responses.where(F.col(TABLE) == name)
    # ``listed`` holds at most one row (distinct names equal to one literal).
    return coerce(rows.join(F.broadcast(listed), TABLE, "left_semi").select(*responses.columns))


def name_frame(spark, names) -> DataFrame:
    """A one-column (``name``) frame of requested table names, repeats collapsed.

    Accepts any iterable of strings, such as a search result turned into a list.
    Raises ``ValueError`` when it is empty and ``TypeError`` for a non-string.
    """
    names = [names] if isinstance(names, str) else list(names)
    if not names:
        raise ValueError("no table names were given")
    bad = [n for n in names if not isinstance(n, str)]
    if bad:
        raise TypeError(f"table names must be strings, got {bad[0]!r}")
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")


def requested_tables(requested: DataFrame, listing: DataFrame, source: str = MAIN) -> DataFrame:
    """Requested names (column ``name``) that ``source`` lists exactly; repeats collapse."""
    return requested.select("name").distinct().join(listed_names(listing, source), "name",
                                                     "left_semi")


def fetch_many(responses: DataFrame, listing: DataFrame, requested: DataFrame,
               source: str = MAIN) -> DataFrame:
    """Coerced rows of every requested table that ``source`` lists, stacked."""
    found = requested_tables(requested, listing, source).select(F.col("name").alias(TABLE))
    rows = join_measured(responses, found, TABLE, "left_semi").select(*responses.columns)
    return coerce(rows)


def missing_tables(requested: DataFrame, listing: DataFrame, source: str = MAIN) -> DataFrame:
    """Requested names that ``source`` does not list."""
    return (requested.select("name").distinct()
            .join(listed_names(listing, source), "name", "left_anti")
            .withColumn("reason", F.lit("not found")))


def fetch_dedup(responses: DataFrame) -> DataFrame:
    """Coerced rows with one reproducible survivor per (table, id, item, wave)."""
    return coerce(dedup_responses(responses))


def fetch_dedup_report(responses: DataFrame) -> DataFrame:
    """Per table: whether ``fetch_dedup`` removed rows."""
    return dedup_report(responses)


def first_source(listing: DataFrame, name: str, order=SEARCH_ORDER) -> str | None:
    """First source in ``order`` whose listing has exactly ``name`` (one tiny lookup)."""
    found = {r[0] for r in listing.where((F.col("name") == name) & F.col("source").isin(*order))
             .select("source").distinct().collect()}
    return next((s for s in order if s in found), None)
