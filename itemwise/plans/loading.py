"""Named loading, ingest and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.operators import reshape
from itemwise.operators.dedup import dedup_responses
from itemwise.plans.reshaping import cells_sql, matrix_sql
from itemwise.plans.sql_parts import num_sql
from itemwise.session import fresh_dir
from itemwise.sources import TableStore
from itemwise.sources import export, fetching, loading
from itemwise.sources.ingest import ingest_responses as ingest

EXAMPLE_TABLE = "pooled_classroom_panel"


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into a fresh table-partitioned dataset; returns its rows."""
    return ingest(TableStore(spark, data_dir).responses(), fresh_dir(spark, "responses"))


def fetch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced rows of the pooled classroom panel, if main lists it."""
    store = TableStore(spark, data_dir)
    return loading.fetch_table(store.responses(), store.listing(), EXAMPLE_TABLE)


def fetch_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table with one reproducible row per respondent, item and wave."""
    return loading.fetch_dedup(TableStore(spark, data_dir).responses())


def fetch_table_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: whether de-duplication removed rows."""
    return loading.fetch_dedup_report(TableStore(spark, data_dir).responses())


def _main_requests(store: TableStore) -> DataFrame:
    return loading.listed_names(store.listing())


def fetch_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced rows of every table listed in main, stacked."""
    store = TableStore(spark, data_dir)
    return loading.fetch_many(store.responses(), store.listing(), _main_requests(store))


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies with responses that cannot be fetched from main because it does not list them."""
    store = TableStore(spark, data_dir)
    asked = store.responses().select(F.col(reshape.TABLE).alias("name")).distinct()
    return loading.missing_tables(asked, store.listing())


def fetch_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default mean matrix of every main-listed, untimestamped table, in long form."""
    store = TableStore(spark, data_dir)
    names = loading.listed_names(store.listing()).select(F.col("name").alias(reshape.TABLE))
    rows = store.responses().join(names, reshape.TABLE, "left_semi")
    return reshape.response_matrix(rows, "mean")


def fetch_dedup_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-listed tables de-duplicated first, then each reshaped into the default mean matrix."""
    store = TableStore(spark, data_dir)
    names = loading.listed_names(store.listing()).select(F.col("name").alias(reshape.TABLE))
    rows = store.responses().join(names, reshape.TABLE, "left_semi")
    used = rows.select("row_no", reshape.TABLE, "id", "item", "resp", "wave", "date")
    return reshape.response_matrix(dedup_responses(used), "mean")


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw pooled classroom panel as CSV with a header; returns the rows written."""
    store = TableStore(spark, data_dir)
    result = export.export_table(store.responses(), store.listing(), EXAMPLE_TABLE,
                                 fresh_dir(spark, "export-csv"), fmt="csv", overwrite=True)
    return result.rows


def export_table_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first simulated table (by name) as Parquet; returns the rows written."""
    store = TableStore(spark, data_dir)
    listing = store.listing()
    name = listing.where(F.col("source") == "sim").agg(F.min("name")).first()[0]
    if name is None:
        return store.responses().limit(0)
    result = export.export_table(store.responses(), listing, name,
                                 fresh_dir(spark, "export-parquet"), fmt="parquet")
    return result.rows


def fetch_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask every source for every study named anywhere; one row per source and name."""
    store = TableStore(spark, data_dir)
    names = store.stats().select(F.col("table").alias("name")).union(
        store.responses().select(reshape.TABLE).distinct())
    return fetching.fetch_sources(store.responses(), store.listing(), names).report


_COERCED = f"""SELECT row_no, table_name, id, item, {num_sql()} AS resp, resp AS resp_raw, wave, rater,
       date, CASE WHEN isnan(rt) THEN NULL ELSE rt END AS rt, cov_age, cov_group FROM responses"""

MISSING_TABLES_SQL = """SELECT DISTINCT table_name AS name, 'not found' AS reason FROM responses
WHERE table_name NOT IN (SELECT name FROM table_listing WHERE source = 'main' AND name IS NOT NULL)"""

INGEST_RESPONSES_SQL = _COERCED

FETCH_TABLE_SQL = _COERCED + f"""
WHERE table_name = '{EXAMPLE_TABLE}'
  AND EXISTS (SELECT 1 FROM table_listing WHERE source = 'main' AND name = '{EXAMPLE_TABLE}')"""

FETCH_MANY_SQL = _COERCED + """
WHERE table_name IN (SELECT name FROM table_listing WHERE source = 'main')"""

FETCH_WIDE_SQL = matrix_sql(cells_sql("avg(num)"), source="""responses
  WHERE table_name IN (SELECT name FROM table_listing WHERE source = 'main')""")

EXPORT_TABLE_SQL = f"""SELECT * FROM responses WHERE table_name = '{EXAMPLE_TABLE}'
  AND EXISTS (SELECT 1 FROM table_listing WHERE source IN ('main', 'sim', 'comp')
              AND name = '{EXAMPLE_TABLE}')"""

EXPORT_TABLE_PARQUET_SQL = """SELECT * FROM responses
WHERE table_name = (SELECT min(name) FROM table_listing WHERE source = 'sim')"""

FETCH_SOURCES_SQL = f"""WITH n AS (
  SELECT "table" AS name FROM table_stats UNION SELECT table_name FROM responses),
l AS (SELECT source, name, first(dataset ORDER BY dataset_pos) AS dataset FROM table_listing
      GROUP BY source, name),
c AS (SELECT table_name AS name, count(*) AS rows, count({num_sql()}) AS readable FROM responses
      GROUP BY table_name)
SELECT s.source, n.name, l.name IS NOT NULL AS found, l.dataset,
       CASE WHEN l.name IS NOT NULL THEN coalesce(c.rows, 0) END AS rows,
       CASE WHEN l.name IS NOT NULL THEN coalesce(c.readable, 0) END AS readable
FROM n CROSS JOIN (VALUES ('main'), ('sim'), ('comp')) AS s (source)
LEFT JOIN l ON l.source = s.source AND l.name = n.name LEFT JOIN c ON c.name = n.name"""
