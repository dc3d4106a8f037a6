"""Fetching tables from every source at once, with a report on each requested name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed, join_measured
from itemwise.sources.loading import SEARCH_ORDER, TABLE, coerce


@dataclass(frozen=True)
class Fetched:
    """``rows``: coerced responses with their ``source``. ``report``: one row per source and name."""

    rows: DataFrame
    report: DataFrame


def fetch_sources(responses: DataFrame, listing: DataFrame, requested: DataFrame,
                  sources=SEARCH_ORDER) -> Fetched:
    """Load the requested names (column ``name``) from every source that lists exactly them.

    The report tells for each source and name whether it was found, the dataset that lists it
    first, how many rows were loaded and how many of their responses are readable. Names that
    a source does not list stay in the report, with nulls. Null names are ignored.
    """
    listed = listing.where(F.col("source").isin(*sources)).groupBy("source", "name").agg(
        F.min_by("dataset", F.struct("dataset_pos", "dataset")).alias("dataset"))
    wanted = requested.where(F.col("name").isNotNull()).select("name").distinct().select(
        F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"), "name")
    asked = checkpointed(wanted.join(listed.withColumn("found", F.lit(True)), ["source", "name"],
                                     "left"))
    found = asked.where("found").select("source", F.col("name").alias(TABLE))
    rows = coerce(join_measured(responses, found, TABLE))
    counts = rows.groupBy("source", F.col(TABLE).alias("name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("resp").alias("readable"))
    zero = F.when(F.col("found"), F.lit(0).cast("long"))
    report = asked.join(counts, ["source", "name"], "left").select(
        "source", "name", F.coalesce("found", F.lit(False)).alias("found"), "dataset",
        F.coalesce("rows", zero).alias("rows"), F.coalesce("readable", zero).alias("readable"))
    return Fetched(rows, report)
