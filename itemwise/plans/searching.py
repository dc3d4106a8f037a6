"""Named catalog searches, facet summaries and search-then-load queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.operators import catalog, reshape, search
from itemwise.plans.reshaping import cells_sql, matrix_sql
from itemwise.plans.sql_parts import CATALOG_CTE, TAG_COLUMNS, num_sql, quoted, tokens_sql
from itemwise.sources import TableStore, loading

# Reported facet names (as stored in the tag and bibliography tables) and catalog columns.
FACETS = {
    "construct_type": "construct_type",
    "construct_name": "construct_name",
    "age_range": "age_range",
    "child_age__for_child_focused_studies_": "child_age",
    "sample": "sample",
    "item_format": "item_format",
    "measurement_tool": "measurement_tool",
    "primary_language_s_": "language",
    "Derived_License": "license",
}


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, data_dir)
    return catalog.build_catalog(store.listing(), store.stats(), store.tags(), store.biblio())


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with 1,000 to 50,000 published responses."""
    return search.search(_catalog(spark, data_dir), n_responses=[1000, 50000], density=None)


def filter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables in the default density range 0.5 to 1."""
    return search.search(_catalog(spark, data_dir))


def density_removed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalog tables the default density range removes."""
    return search.density_removed(_catalog(spark, data_dir))


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with a Cognitive or Personality construct type token."""
    return search.search(_catalog(spark, data_dir), construct_type=["Cognitive", "Personality"],
                         density=None)


def filter_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables with a covariate (prefix cov) and response times."""
    return search.search(_catalog(spark, data_dir), var=["cov_", "RT"], density=None)


def filter_longitudinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables flagged as not longitudinal."""
    return search.search(_catalog(spark, data_dir), longitudinal=False, density=None)


def filter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitudinal adult tables with waves, at least ten items, in the default density range."""
    return search.search(_catalog(spark, data_dir), n_items=[10, None], longitudinal=True,
                         age_range="Adult (18+)", var="wave")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of published response counts over the catalog."""
    return search.describe_numeric(_catalog(spark, data_dir), "n_responses")


def describe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole construct-type values by frequency."""
    return search.describe_tags(_catalog(spark, data_dir), "construct_type")


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable names by frequency across catalog tables."""
    return search.describe_variables(_catalog(spark, data_dir))


def describe_longitudinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables flagged longitudinal and not."""
    return search.describe_longitudinal(_catalog(spark, data_dir))


def facet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-value counts of every tag facet and the license, ranked within each facet."""
    return search.facet_summary(_catalog(spark, data_dir), FACETS)


def rank_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common construct-name tokens."""
    return search.top_tokens(_catalog(spark, data_dir), "construct_name", 10)


def tokenize_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tokens of every multi-valued tag cell."""
    columns = [c for c in TAG_COLUMNS if c not in ("table", "n_categories")]
    return search.tokenize_tags(TableStore(spark, data_dir).tags(), columns)


def filter_then_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced responses of student samples with ten or more items in the density range."""
    store = TableStore(spark, data_dir)
    cat = catalog.build_catalog(store.listing(), store.stats(), store.tags(), store.biblio())
    found = search.search(cat, n_items=[10, None], sample="Students").select("name")
    return loading.fetch_many(store.responses(), store.listing(), found)


def filter_then_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean matrices of non-longitudinal tables in the default density range."""
    store = TableStore(spark, data_dir)
    listing = store.listing()
    cat = catalog.build_catalog(listing, store.stats(), store.tags(), store.biblio())
    keys = search.search(cat, longitudinal=False).select(F.lower("name").alias("_k"))
    spellings = (loading.listed_names(listing).withColumn("_k", F.lower("name"))
                 .join(keys, "_k", "left_semi").select(F.col("name").alias(reshape.TABLE)))
    rows = store.responses().join(spellings, reshape.TABLE, "left_semi")
    return reshape.response_matrix(rows, "mean")


def _ranked_names(where: str) -> str:
    return ("WITH " + CATALOG_CTE + "\nSELECT name, row_number() OVER (ORDER BY name)::INTEGER AS rank "
            f"FROM cat WHERE {where}")


_DENSITY = "density BETWEEN 0.5 AND 1"

FILTER_NUMERIC_SQL = _ranked_names("n_responses BETWEEN 1000 AND 50000")
FILTER_DENSITY_SQL = _ranked_names(_DENSITY)
DENSITY_REMOVED_COUNT_SQL = ("WITH " + CATALOG_CTE + "\nSELECT count(*) AS total, count(*) FILTER "
                             f"(WHERE NOT coalesce({_DENSITY}, false)) AS removed FROM cat")
FILTER_TAGS_SQL = _ranked_names(
    f"list_has_any({tokens_sql('construct_type')}, ['Cognitive', 'Personality'])")
_VARS = tokens_sql("variables", r"\|", lower=True)
FILTER_VARIABLES_SQL = _ranked_names(
    f"len(list_filter({_VARS}, lambda x: starts_with(x, 'cov'))) > 0 AND list_contains({_VARS}, 'rt')")
FILTER_LONGITUDINAL_SQL = _ranked_names("longitudinal = false")
FILTER_TABLES_SQL = _ranked_names(
    f"{_DENSITY} AND n_items >= 10 AND longitudinal = true "
    f"AND list_contains({tokens_sql('age_range')}, 'Adult (18+)') AND list_contains({_VARS}, 'wave')")

DESCRIBE_NUMERIC_SQL = ("WITH " + CATALOG_CTE + """
SELECT min(n_responses)::DOUBLE AS min, max(n_responses)::DOUBLE AS max,
       avg(n_responses::DOUBLE) AS mean, median(n_responses::DOUBLE) AS median,
       stddev_samp(n_responses::DOUBLE) AS std, count(n_responses) AS count,
       count(*) - count(n_responses) AS null_count FROM cat""")

DESCRIBE_TAGS_SQL = ("WITH " + CATALOG_CTE + """
SELECT construct_type AS value, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, construct_type)::INTEGER AS rank
FROM cat WHERE construct_type IS NOT NULL GROUP BY construct_type""")

DESCRIBE_VARIABLES_SQL = ("WITH " + CATALOG_CTE + f""",
v AS (SELECT unnest({tokens_sql('variables', r'\|')}) AS value FROM cat WHERE variables IS NOT NULL)
SELECT value, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, value)::INTEGER AS rank
FROM v GROUP BY value""")

DESCRIBE_LONGITUDINAL_SQL = ("WITH " + CATALOG_CTE + """
SELECT v.value, count(c.longitudinal) AS count
FROM (VALUES (true), (false)) AS v(value) LEFT JOIN cat AS c ON c.longitudinal = v.value
GROUP BY v.value""")

FACET_SUMMARY_SQL = ("WITH " + CATALOG_CTE + ",\nf AS (" + "\n  UNION ALL ".join(
    f"SELECT '{facet}' AS facet, {col} AS value FROM cat WHERE {col} IS NOT NULL"
    for facet, col in FACETS.items()) + """)
SELECT facet, value, count(*) AS count,
       row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, value)::INTEGER AS rank
FROM f GROUP BY facet, value""")

RANK_FREQUENCIES_SQL = ("WITH " + CATALOG_CTE + f""",
t AS (SELECT unnest(list_distinct({tokens_sql('construct_name')})) AS token FROM cat),
c AS (SELECT token, count(*) AS count FROM t GROUP BY token)
SELECT token, count, row_number() OVER (ORDER BY count DESC, token)::INTEGER AS rank
FROM c ORDER BY count DESC, token LIMIT 10""")

_TAG_CELLS = [c for c in TAG_COLUMNS if c not in ("table", "n_categories")]
TOKENIZE_LISTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT "table", '{c}' AS "column", generate_subscripts(t, 1)::INTEGER AS pos, unnest(t) AS token
FROM (SELECT "table", {tokens_sql(quoted(c))} AS t FROM table_tags
      WHERE {quoted(c)} IS NOT NULL AND {quoted(c)} <> 'NA')""" for c in _TAG_CELLS)

FILTER_THEN_FETCH_SQL = ("WITH " + CATALOG_CTE + f"""
SELECT row_no, table_name, id, item, {num_sql()} AS resp, resp AS resp_raw, wave, rater, date,
       CASE WHEN isnan(rt) THEN NULL ELSE rt END AS rt, cov_age, cov_group
FROM responses WHERE table_name IN (SELECT name FROM cat WHERE {_DENSITY} AND n_items >= 10
  AND list_contains({tokens_sql('sample')}, 'Students'))
  AND table_name IN (SELECT name FROM table_listing WHERE source = 'main')""")

FILTER_THEN_MATRIX_SQL = matrix_sql(cells_sql("avg(num)"), source="responses WHERE table_name IN (\n"
    "  SELECT name FROM table_listing WHERE source = 'main' AND lower(name) IN (\n"
    "    SELECT lower(\"table\") FROM (SELECT *, row_number() OVER (PARTITION BY lower(\"table\") ORDER BY "
    + ", ".join(f"{quoted(c)} NULLS FIRST" for c in ["table", "n_responses", "n_participants",
                                                     "n_items", "n_categories",
                                                     "responses_per_participant",
                                                     "responses_per_item", "density",
                                                     "variables", "longitudinal"])
    + ") AS rn FROM table_stats) WHERE rn = 1 AND longitudinal = false AND " + _DENSITY + "))")

