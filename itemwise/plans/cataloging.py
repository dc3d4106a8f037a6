"""Named catalog, listing, item-text, profiling and dataset-summary queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.operators import catalog, listing as listings, profile, reshape
from itemwise.plans.sql_parts import (BIBLIO_COLUMNS, CATALOG_CTE, STATS_COLUMNS, TAG_COLUMNS,
                                      TEXT_KEYS_SQL, first_row_sql, label_sql, na_null, num_sql,
                                      quoted)
from itemwise.plans.reshaping import cells_sql, matrix_sql
from itemwise.session import fresh_dir, shared_dir
from itemwise.sources import TableStore, metadata
from itemwise.sources.catalog_store import refresh_catalog as refresh_store
from itemwise.sources.versions import publish

INFO_TABLE = "POOLED_CLASSROOM_PANEL"
ITEM_TEXT_TABLE = "POOLED_classroom_panel"
#: What a study may record about an answer, in the order that variables are listed.
RESPONSE_VARIABLES = ["id", "item", "resp", "wave", "rater", "date", "rt", "cov_age", "cov_group"]


def _catalog(store: TableStore) -> DataFrame:
    return catalog.build_catalog(store.listing(), store.stats(), store.tags(), store.biblio())


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog and store it as a new Parquet table; returns the stored rows."""
    path = fresh_dir(spark, "catalog")
    built = _catalog(TableStore(spark, data_dir))
    built.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*built.columns)


def stored_root(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Stable folder, below the shared folder, for tables stored from one warehouse folder."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.strip("/"))
    return f"{shared_dir(spark)}/itemwise-{kind}/{slug}"


def catalog_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all statistics from the responses, store them, and store the catalog with them."""
    store = TableStore(spark, data_dir)
    responses = store.responses().select(F.lower(reshape.TABLE).alias(reshape.TABLE),
                                         *RESPONSE_VARIABLES)
    stats = profile.publish_statistics(responses, stored_root(spark, data_dir, "fresh-stats"))
    built = catalog.catalog_with(stats, store.listing(), store.tags(), store.biblio())
    return publish(built, stored_root(spark, data_dir, "fresh-catalog"))


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored catalog of this warehouse folder up to date; returns current rows.

    Repeated runs append only what changed (nothing when nothing did).
    """
    current, _ = refresh_store(_catalog(TableStore(spark, data_dir)),
                               stored_root(spark, data_dir, "catalog"))
    return current


def combine_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, tags and bibliography joined per table with statistics."""
    store = TableStore(spark, data_dir)
    return catalog.combine_metadata(store.stats(), store.tags(), store.biblio())


def prune_stale_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and bibliography rows of tables still listed in main, as JSON records."""
    store = TableStore(spark, data_dir)
    return catalog.stale_report(store.tags(), store.biblio(), store.listing())


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published statistics with NaN read as null."""
    return metadata.load_stats(TableStore(spark, data_dir).stats())


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of listed tables with 'NA' cells as null."""
    store = TableStore(spark, data_dir)
    return metadata.load_tags(store.tags(), store.listing())


def load_biblio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bibliography rows of listed tables."""
    store = TableStore(spark, data_dir)
    return metadata.load_biblio(store.biblio(), store.listing())


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested record of the pooled classroom panel, looked up ignoring case."""
    return catalog.table_info(_catalog(TableStore(spark, data_dir)), INFO_TABLE)


def table_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested record of every catalog table."""
    return catalog.nested(_catalog(TableStore(spark, data_dir)))


def flag_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every main name with whether an item-text companion exists."""
    return catalog.item_text_flags(TableStore(spark, data_dir).listing())


def tables_with_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with an item-text companion, ranked by name."""
    return listings.tables_with_item_text(TableStore(spark, data_dir).listing())


def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item wordings of the pooled classroom panel, named in another case."""
    store = TableStore(spark, data_dir)
    return listings.item_text(store.item_texts(), store.listing(), ITEM_TEXT_TABLE)


def item_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table with an item-text companion: matrix labels and wordings, matched by label."""
    store = TableStore(spark, data_dir)
    labels = reshape.matrix_labels(store.responses())
    return listings.item_text_coverage(labels, store.item_texts(), store.listing())


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table names of both main datasets, repeats kept."""
    return listings.union_listings(TableStore(spark, data_dir).listing())


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with its row and variable counts, ranked."""
    store = TableStore(spark, data_dir)
    return listings.list_tables(store.listing(), store.responses())


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: tables, GiB, first creation and last update."""
    return listings.source_summary(TableStore(spark, data_dir).dataset_props())


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven statistics of every table recomputed from its responses."""
    return profile.profile_tables(TableStore(spark, data_dir).responses())


def profile_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's variables and longitudinal flag from its responses."""
    return profile.profile_variables(TableStore(spark, data_dir).responses())


def publish_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the statistics table and store it as the latest version; returns its rows."""
    return profile.publish_statistics(TableStore(spark, data_dir).responses(),
                                      stored_root(spark, data_dir, "table-stats"))


def stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published against recomputed counts per table."""
    store = TableStore(spark, data_dir)
    return profile.stats_drift(store.stats(), store.responses())


CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM cat"

BUILD_CATALOG_SQL = CATALOG_SQL
REFRESH_CATALOG_SQL = CATALOG_SQL

_TAGS = [c for c in TAG_COLUMNS if c not in ("table", "n_categories")]
_BIB = [c for c in BIBLIO_COLUMNS if c != "table"]
_STATS = [c for c in STATS_COLUMNS if c != "table"]

COMBINE_METADATA_SQL = f"""WITH st AS {first_row_sql('table_stats', STATS_COLUMNS)},
tg AS {first_row_sql('table_tags', TAG_COLUMNS)},
bb AS {first_row_sql('table_biblio', BIBLIO_COLUMNS)}
SELECT st."table", {', '.join('st.' + c for c in _STATS)}, {', '.join('tg.' + c for c in _TAGS)},
       tg.n_categories AS tag_n_categories, {', '.join('bb.' + quoted(c) for c in _BIB)}
FROM st LEFT JOIN tg USING (k) LEFT JOIN bb USING (k)"""


def _json_sql(columns: list[str]) -> str:
    parts = ", ".join(f"CASE WHEN {quoted(c)} IS NOT NULL THEN '\"{c}\":' || to_json({quoted(c)}) END"
                      for c in columns)
    return f"'{{' || concat_ws(',', {parts}) || '}}'"


_MAIN_KEYS = "(SELECT lower(name) FROM table_listing WHERE source = 'main')"

PRUNE_STALE_METADATA_SQL = f"""
SELECT 'tags' AS side, "table", {_json_sql(TAG_COLUMNS[1:])} AS row_json FROM table_tags
WHERE lower("table") IN {_MAIN_KEYS}
UNION ALL
SELECT 'biblio' AS side, "table", {_json_sql(BIBLIO_COLUMNS[1:])} AS row_json FROM table_biblio
WHERE lower("table") IN {_MAIN_KEYS}"""

LOAD_STATS_SQL = f"""SELECT "table", n_responses, n_participants, n_items, n_categories,
  {', '.join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
             for c in ['responses_per_participant', 'responses_per_item', 'density'])},
  variables, longitudinal FROM table_stats"""

LOAD_TAGS_SQL = f"""SELECT "table", {', '.join(na_null(c) + ' AS ' + c for c in _TAGS)}, n_categories
FROM table_tags WHERE lower("table") IN {_MAIN_KEYS}"""

LOAD_BIBLIO_SQL = f"""SELECT * FROM table_biblio WHERE lower("table") IN {_MAIN_KEYS}"""

_NESTED = """SELECT name,
  struct_pack(n_responses := n_responses, n_participants := n_participants, n_items := n_items,
    n_categories := n_categories, responses_per_participant := responses_per_participant,
    responses_per_item := responses_per_item, density := density, variables := variables,
    longitudinal := longitudinal) AS stats,
  struct_pack(construct_type := construct_type, construct_name := construct_name,
    age_range := age_range, child_age := child_age, sample := sample, item_format := item_format,
    measurement_tool := measurement_tool, language := language) AS tags,
  struct_pack(description := description, reference := reference, doi := doi, url := url,
    license := license, bibtex := bibtex) AS biblio,
  has_item_text, source_dataset AS dataset FROM cat"""

TABLE_INFO_SQL = "WITH " + CATALOG_CTE + "\n" + _NESTED + f"\nWHERE lower(name) = '{INFO_TABLE.lower()}'"
TABLE_CARDS_SQL = "WITH " + CATALOG_CTE + "\n" + _NESTED

FLAG_ITEM_TEXT_SQL = f"""SELECT m.name, lower(m.name) IN (SELECT k FROM {TEXT_KEYS_SQL}) AS has_item_text
FROM (SELECT DISTINCT name FROM table_listing WHERE source = 'main') AS m"""

TABLES_WITH_ITEM_TEXT_SQL = f"""SELECT k AS name, row_number() OVER (ORDER BY k)::INTEGER AS rank
FROM {TEXT_KEYS_SQL}"""

ITEM_TEXT_SQL = f"""SELECT * FROM item_texts
WHERE ends_with(lower(items_table), '__items')
  AND left(lower(items_table), length(items_table) - 7) = '{ITEM_TEXT_TABLE.lower()}'
  AND '{ITEM_TEXT_TABLE.lower()}' IN (SELECT k FROM {TEXT_KEYS_SQL})"""

# Matrix labels (distinct labels of kept respondents' rows) against wordings, by lower-cased table.
ITEM_TEXT_COVERAGE_SQL = matrix_sql(cells_sql("avg(num)"), final=f"""ml AS (
  SELECT DISTINCT lower(table_name) AS tk, label AS item FROM k
  WHERE lower(table_name) IN (SELECT k FROM {TEXT_KEYS_SQL})),
wt AS (SELECT DISTINCT left(lower(items_table), length(lower(items_table)) - 7) AS tk,
              {label_sql()} AS item
       FROM item_texts WHERE ends_with(lower(items_table), '__items')),
t AS (SELECT * FROM wt WHERE tk IN (SELECT k FROM {TEXT_KEYS_SQL}))
SELECT coalesce(ml.tk, t.tk) AS "table", coalesce(ml.item, t.item) AS item,
       ml.tk IS NOT NULL AS in_matrix, t.tk IS NOT NULL AS has_text
FROM ml FULL JOIN t ON ml.tk = t.tk AND ml.item = t.item""")

UNION_LISTINGS_SQL = "SELECT dataset_pos, dataset, name FROM table_listing WHERE source = 'main'"

_RESPONSE_VARS = RESPONSE_VARIABLES

LIST_TABLES_SQL = f"""WITH sizes AS (SELECT table_name, count(*) AS num_rows,
  ({' + '.join(f'(count({c}) > 0)::INT' for c in _RESPONSE_VARS)})::BIGINT AS variable_count
  FROM responses GROUP BY table_name)
SELECT l.source, l.dataset_pos, l.dataset, l.name, coalesce(s.num_rows, 0) AS num_rows,
       coalesce(s.variable_count, 0) AS variable_count,
       rank() OVER (ORDER BY l.name, l.source, l.dataset_pos)::INTEGER AS rank
FROM table_listing AS l LEFT JOIN sizes AS s ON s.table_name = l.name"""

SOURCE_SUMMARY_SQL = """SELECT source, sum(tableCount)::BIGINT AS tables,
  sum(totalNumBytes) / 1073741824.0 AS size_gib,
  timezone('UTC', epoch_ms(min(createdAt))) AS created,
  timezone('UTC', epoch_ms(max(updatedAt))) AS updated FROM dataset_props GROUP BY source"""

_PROFILE_CTE = f"""WITH r AS (SELECT *, {num_sql()} AS num FROM responses),
p AS (SELECT table_name AS "table", count(num) AS n_responses, count(DISTINCT id) AS n_participants,
        count(DISTINCT item) AS n_items, count(DISTINCT num) AS n_categories,
        count(DISTINCT CASE WHEN num IS NOT NULL AND id IS NOT NULL AND item IS NOT NULL
                            THEN (id, item) END) AS pairs
      FROM r GROUP BY table_name),
pt AS (SELECT "table", n_responses, n_participants, n_items, n_categories,
        CASE WHEN n_participants > 0 THEN n_responses / n_participants END AS responses_per_participant,
        CASE WHEN n_items > 0 THEN n_responses / n_items END AS responses_per_item,
        CASE WHEN n_participants * n_items > 0 THEN pairs / (n_participants * n_items) END AS density
      FROM p),
pv AS (SELECT table_name AS "table",
        concat_ws('|', {', '.join(f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in _RESPONSE_VARS)})
          AS variables,
        count(wave) > 0 OR count(date) > 0 AS longitudinal
      FROM responses GROUP BY table_name)"""

PROFILE_TABLES_SQL = _PROFILE_CTE + "\nSELECT * FROM pt"
PROFILE_VARIABLES_SQL = _PROFILE_CTE + "\nSELECT * FROM pv"
PUBLISH_STATS_SQL = _PROFILE_CTE + "\nSELECT pt.*, pv.variables, pv.longitudinal FROM pt JOIN pv USING (\"table\")"

STATS_DRIFT_SQL = f"""WITH r AS (SELECT *, {num_sql()} AS num FROM responses),
f AS (SELECT table_name, count(num) AS n_responses, count(DISTINCT id) AS n_participants,
        count(DISTINCT item) AS n_items FROM r GROUP BY table_name),
st AS {first_row_sql('table_stats', STATS_COLUMNS)}
SELECT f.table_name, st.n_responses AS pub_n_responses, f.n_responses,
       st.n_participants AS pub_n_participants, f.n_participants,
       st.n_items AS pub_n_items, f.n_items
FROM f JOIN st ON st.k = lower(f.table_name)"""

# Statistics cover all responses whose table name matches, ignoring case.
CATALOG_FROM_RESPONSES_SQL = (
    _PROFILE_CTE.replace("FROM responses", """FROM (
        SELECT * REPLACE (lower(table_name) AS table_name) FROM responses)""")
    + """,
fresh AS (SELECT pt.*, pv.variables, pv.longitudinal FROM pt JOIN pv USING ("table")),
""" + CATALOG_CTE.replace("FROM table_stats", "FROM fresh").replace(
        "coalesce(st.n_categories, tg.n_categories)", "st.n_categories")
    + "\nSELECT * FROM cat")
