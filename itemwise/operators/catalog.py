"""The searchable catalog: every main table with statistics, tags, bibliography.

Names are matched ignoring case everywhere. When a side table holds several
rows for one table, the smallest row (column by column in stored order, nulls
first) is used, so the catalog never depends on file or row order. The inputs
grow with the number of studies, not with the responses; all joins are plain
equi-joins that the planner may broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from itemwise.functions import drop_suffix

KEY = "_key"
MAIN = "main"
TEXT_SOURCE = "text"
ITEMS_SUFFIX = "__items"

STATS_COLUMNS = ["n_responses", "n_participants", "n_items", "n_categories",
                 "responses_per_participant", "responses_per_item", "density",
                 "variables", "longitudinal"]
TAG_COLUMNS = ["construct_type", "construct_name", "age_range",
               "child_age__for_child_focused_studies_", "sample", "item_format",
               "measurement_tool", "primary_language_s_"]
BIBLIO_COLUMNS = ["Description", "Reference_x", "DOI__for_paper_", "URL__for_data_",
                  "Derived_License", "BibTex"]
# Catalog names of the raw tag and bibliography columns.
RENAMES = {
    "child_age__for_child_focused_studies_": "child_age",
    "primary_language_s_": "language",
    "Description": "description",
    "Reference_x": "reference",
    "DOI__for_paper_": "doi",
    "URL__for_data_": "url",
    "Derived_License": "license",
    "BibTex": "bibtex",
}
CATALOG_TAGS = [RENAMES.get(c, c) for c in TAG_COLUMNS]
CATALOG_BIBLIO = [RENAMES[c] for c in BIBLIO_COLUMNS]


def name_key(c: Column | str) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def first_rows(side: DataFrame, key_col: str = "table") -> DataFrame:
    """One row per lower-cased ``key_col``: the smallest by all columns, nulls first."""
    cols = side.columns
    best = side.groupBy(name_key(key_col).alias(KEY)).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return best.select(KEY, *[F.col(f"_row.{c}").alias(c) for c in cols])


def nullify_na(df: DataFrame, keep=("table",)) -> DataFrame:
    """Text cells exactly equal to ``NA`` become null (except in ``keep`` columns)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and f.name not in keep and f.name != KEY:
            cols.append(F.when(F.col(f.name) != "NA", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def main_tables(listing: DataFrame) -> DataFrame:
    """One row per lower-cased main name: spelling and dataset of its first listing row."""
    best = (listing.where(F.col("source") == MAIN).groupBy(name_key("name").alias(KEY))
            .agg(F.min(F.struct("dataset_pos", "name", "dataset")).alias("_row")))
    return best.select(KEY, F.col("_row.name").alias("name"),
                       F.col("_row.dataset").alias("source_dataset"))


def text_companions(listing: DataFrame) -> DataFrame:
    """Lower-cased table names that have an ``<name>__items`` companion listed."""
    base = drop_suffix(F.col("name"), ITEMS_SUFFIX)
    return (listing.where((F.col("source") == TEXT_SOURCE) & base.isNotNull())
            .select(F.lower(base).alias(KEY)).distinct())


def item_text_flags(listing: DataFrame) -> DataFrame:
    """``name, has_item_text`` for every distinct main listing name (never null)."""
    names = listing.where(F.col("source") == MAIN).select("name").distinct()
    flagged = text_companions(listing).withColumn("_has", F.lit(True))
    return (names.join(flagged, name_key("name") == F.col(KEY), "left")
            .select("name", F.coalesce("_has", F.lit(False)).alias("has_item_text")))


def prune_stale(side: DataFrame, listing: DataFrame, key_col: str = "table") -> DataFrame:
    """Rows of a side table whose table is listed in main, ignoring case."""
    listed = listing.where(F.col("source") == MAIN).select(name_key("name").alias(KEY)).distinct()
    return (side.withColumn(KEY, name_key(key_col)).join(listed, KEY, "left_semi")
            .select(*side.columns))


def build_catalog(listing: DataFrame, stats: DataFrame, tags: DataFrame,
                  biblio: DataFrame) -> DataFrame:
    """One row per main table: name, statistics, tags, then bibliography and flags."""
    tables = main_tables(listing)
    s = first_rows(stats).select(KEY, *STATS_COLUMNS)
    t = nullify_na(first_rows(tags)).select(KEY, *TAG_COLUMNS,
                                            F.col("n_categories").alias("_tag_n_categories"))
    b = first_rows(biblio).select(KEY, *BIBLIO_COLUMNS)
    flags = text_companions(listing).withColumn("_has", F.lit(True))
    joined = (tables.join(s, KEY, "left").join(t, KEY, "left").join(b, KEY, "left")
              .join(flags, KEY, "left"))
    stat_cols = [F.coalesce("n_categories", "_tag_n_categories").alias("n_categories")
                 if c == "n_categories" else F.col(c) for c in STATS_COLUMNS]
    return joined.select(
        "name", "source_dataset", *stat_cols,
        *[F.col(c).alias(RENAMES.get(c, c)) for c in TAG_COLUMNS],
        *[F.col(c).alias(RENAMES[c]) for c in BIBLIO_COLUMNS],
        F.coalesce("_has", F.lit(False)).alias("has_item_text"))


def catalog_with(stats: DataFrame, listing: DataFrame, tags: DataFrame,
                 biblio: DataFrame) -> DataFrame:
    """The catalog with complete statistics of one's own, so tags never stand in for them."""
    listing = listing.withColumn("name", F.when(F.col("source") == TEXT_SOURCE, F.lower("name"))
                                 .otherwise(F.col("name")))
    tags = first_rows(tags).drop(KEY).withColumn("n_categories", F.lit(None).cast("long"))
    return build_catalog(listing, stats, tags, biblio)


def combine_metadata(stats: DataFrame, tags: DataFrame, biblio: DataFrame) -> DataFrame:
    """One row per table with statistics, tags and bibliography attached as stored."""
    s = first_rows(stats)
    t = first_rows(tags).select(KEY, *TAG_COLUMNS,
                                F.col("n_categories").alias("tag_n_categories"))
    b = first_rows(biblio).select(KEY, *BIBLIO_COLUMNS)
    return (s.join(t, KEY, "left").join(b, KEY, "left")
            .select("table", *STATS_COLUMNS, *TAG_COLUMNS, "tag_n_categories", *BIBLIO_COLUMNS))


def stale_report(tags: DataFrame, biblio: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed tag and bibliography rows as ``side, table, row_json`` (nulls omitted)."""
    def side(df: DataFrame, label: str) -> DataFrame:
        kept = prune_stale(df, listing)
        others = [c for c in df.columns if c != "table"]
        return kept.select(F.lit(label).alias("side"), "table",
                           F.to_json(F.struct(*others)).alias("row_json"))
    return side(tags, "tags").unionByName(side(biblio, "biblio"))


def nested(catalog: DataFrame) -> DataFrame:
    """Catalog rows as records: name, stats, tags, biblio, has_item_text, dataset."""
    return catalog.select(
        "name",
        F.struct(*STATS_COLUMNS).alias("stats"),
        F.struct(*CATALOG_TAGS).alias("tags"),
        F.struct(*CATALOG_BIBLIO).alias("biblio"),
        "has_item_text",
        F.col("source_dataset").alias("dataset"))


def table_info(catalog: DataFrame, name: str) -> DataFrame:
    """The record of one table, matched ignoring case (no row when unknown)."""
    return nested(catalog.where(F.lower("name") == name.lower()))
