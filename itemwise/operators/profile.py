"""Statistics of every study table computed from its responses.

These are the statistics the catalog searches on. ``n_responses`` counts
readable responses; the distinct counts ignore nulls; ``density`` is the share
of (respondent, item) pairs with a readable response. Responses are first counted
per (table, respondent, item); respondents, items and pairs follow from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.functions import to_number
from itemwise.operators.catalog import first_rows, name_key
from itemwise.sources.versions import publish

TABLE = "table_name"
#: Not variables of a study: its name, the load order and the answer before coercion.
_SKIP = {TABLE, "row_no", "resp_raw"}


def profile_tables(responses: DataFrame) -> DataFrame:
    """The seven published statistics per table, as column ``table``."""
    num = to_number(F.col("resp"), responses.schema["resp"].dataType)
    slots = responses.groupBy(TABLE, "id", "item").agg(F.count(num).alias("n"))

    def distinct(column: str, name: str) -> DataFrame:
        return (slots.where(F.col(column).isNotNull()).select(TABLE, column).distinct()
                .groupBy(TABLE).agg(F.count(F.lit(1)).alias(name)))

    pair = (F.col("n") > 0) & F.col("id").isNotNull() & F.col("item").isNotNull()
    totals = slots.groupBy(TABLE).agg(F.sum("n").alias("n_responses"),
                                      F.count_if(pair).alias("_pairs"))
    categories = (responses.select(TABLE, num.alias("_num")).where("_num is not null").distinct()
                  .groupBy(TABLE).agg(F.count(F.lit(1)).alias("n_categories")))
    agg = totals
    for part in (distinct("id", "n_participants"), distinct("item", "n_items"), categories):
        part = part.withColumnRenamed(TABLE, "_table")
        agg = agg.join(part, F.col(TABLE).eqNullSafe(F.col("_table")), "left").drop("_table")
    agg = agg.fillna(0, ["n_participants", "n_items", "n_categories"])
    cells = F.col("n_participants") * F.col("n_items")
    return agg.select(
        F.col(TABLE).alias("table"), "n_responses", "n_participants", "n_items", "n_categories",
        F.try_divide(F.col("n_responses"), F.col("n_participants")).alias("responses_per_participant"),
        F.try_divide(F.col("n_responses"), F.col("n_items")).alias("responses_per_item"),
        F.try_divide(F.col("_pairs"), cells).alias("density"))


def profile_variables(responses: DataFrame) -> DataFrame:
    """Per table: columns non-null somewhere, joined by ``|``, and whether wave or date is one."""
    cols = [c for c in responses.columns if c not in _SKIP]
    flags = responses.groupBy(TABLE).agg(
        *[F.max(F.col(c).isNotNull()).alias(c) for c in cols])
    present = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in cols]))
    longitudinal = F.lit(False)
    for c in ("wave", "date"):
        if c in cols:
            longitudinal = longitudinal | F.col(c)
    return flags.select(F.col(TABLE).alias("table"),
                        F.array_join(present, "|").alias("variables"),
                        longitudinal.alias("longitudinal"))


def statistics_table(responses: DataFrame) -> DataFrame:
    """The statistics table: seven statistics, variables and the longitudinal flag."""
    return profile_tables(responses).join(profile_variables(responses), "table")


def publish_statistics(responses: DataFrame, root: str) -> DataFrame:
    """Store the statistics table as the next version under ``root``; returns its rows.

    Readers take the latest version (``sources.versions.read_latest``), so each
    publication replaces the previous one without rewriting it.
    """
    return publish(statistics_table(responses), root)


def stats_drift(stats: DataFrame, responses: DataFrame) -> DataFrame:
    """Published against recomputed counts for every table that has published statistics."""
    num = to_number(F.col("resp"), responses.schema["resp"].dataType)
    fresh = responses.groupBy(TABLE).agg(
        F.count(num).alias("n_responses"),
        F.count_distinct("id").alias("n_participants"),
        F.count_distinct("item").alias("n_items"))
    published = first_rows(stats).select(
        "_key", F.col("n_responses").alias("pub_n_responses"),
        F.col("n_participants").alias("pub_n_participants"),
        F.col("n_items").alias("pub_n_items"))
    joined = fresh.join(published, name_key(TABLE) == F.col("_key"))
    return joined.select(TABLE, "pub_n_responses", "n_responses", "pub_n_participants",
                         "n_participants", "pub_n_items", "n_items")
