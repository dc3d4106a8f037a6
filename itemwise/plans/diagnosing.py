"""Named diagnostic and step-by-step reshape queries over the stacked responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemwise.operators import diagnostics, reshape
from itemwise.plans.sql_parts import (RESPONSE_COLUMNS, label_sql, missing_sql,
                                      modal_rows_sql, num_sql)
from itemwise.plans.cataloging import stored_root
from itemwise.sources import TableStore
from itemwise.sources.versions import publish


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).responses()


def modal_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's most common wave and its row count."""
    return diagnostics.modal_wave_report(_responses(spark, data_dir))


def id_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent on the modal wave: numeric responses and their share of the items."""
    return diagnostics.id_density(_responses(spark, data_dir))


def sparse_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: respondents removed by the density filter at 0.1."""
    return diagnostics.sparse_id_report(_responses(spark, data_dir), 0.1)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: repeated answers to one item after the sparse filter."""
    return diagnostics.duplicate_report(_responses(spark, data_dir), 0.1)


def rater_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters per table before any filter."""
    return diagnostics.rater_count(_responses(spark, data_dir))


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: numbers, missing markers and unreadable responses."""
    return diagnostics.coercion_report(_responses(spark, data_dir))


def dropped_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: modal-wave rows the reshape drops for a null item or id."""
    return diagnostics.dropped_keys_report(_responses(spark, data_dir))


def table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One diagnostic row per table, stored as the latest report version; returns its rows."""
    report = diagnostics.table_quality_report(_responses(spark, data_dir), 0.1)
    return publish(report, stored_root(spark, data_dir, "quality-report"))


def coerce_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its raw text and the number read from it."""
    return diagnostics.coerce_report_rows(_responses(spark, data_dir))


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per table with their matrix labels."""
    return diagnostics.normalized_items(_responses(spark, data_dir))


def collapse_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of repeated answers per respondent and label, over all rows."""
    return reshape.collapse_cells(_responses(spark, data_dir), "mean")


def collapse_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of repeated answers per respondent and label."""
    return reshape.collapse_cells(_responses(spark, data_dir), "median")


def collapse_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent answer per respondent and label, ties to the earliest row."""
    return reshape.collapse_cells(_responses(spark, data_dir), "mode")


def collapse_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer of the earliest row per respondent and label, even when unreadable."""
    return reshape.collapse_cells(_responses(spark, data_dir), "first")


def select_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table's modal wave, all columns."""
    return reshape.select_wave(_responses(spark, data_dir))


def filter_sparse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal-wave rows of respondents with density at least 0.1, all columns."""
    return reshape.filter_sparse_ids(_responses(spark, data_dir), 0.1)


def project_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape columns of every table that is not timestamped."""
    return reshape.project_responses(_responses(spark, data_dir))


def wave_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and wave: rows, respondents, readable answers and the modal flag."""
    return diagnostics.wave_profile(_responses(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and item label on the modal wave: counts, categories and value range."""
    return diagnostics.item_profile(_responses(spark, data_dir))


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated table: slots answered by several raters and the share that agree."""
    return diagnostics.rater_agreement(_responses(spark, data_dir))


def wave_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and wave: respondents, those seen again in the next wave, and new ones."""
    return diagnostics.wave_retention(_responses(spark, data_dir))


MODAL_WAVE_SQL = modal_rows_sql() + """
SELECT t.table_name, tw.target AS modal_wave, coalesce(tw.n, 0) AS rows_in_wave
FROM (SELECT DISTINCT table_name FROM responses) AS t LEFT JOIN tw USING (table_name)"""

ID_DENSITY_SQL = modal_rows_sql() + "\nSELECT table_name, id, response_count, density FROM d"

SPARSE_ID_REPORT_SQL = modal_rows_sql() + """
SELECT table_name, count(*) AS total, count(*) FILTER (WHERE density < 0.1) AS removed,
       100.0 * count(*) FILTER (WHERE density < 0.1) / count(*) AS percent
FROM d GROUP BY table_name"""

_KEPT_PAIRS = """,
k AS (SELECT g.* FROM g JOIN d USING (table_name, id) WHERE d.density >= 0.1),
p AS (SELECT table_name, id, label, count(*) AS n FROM k GROUP BY ALL)"""

DUPLICATE_REPORT_SQL = modal_rows_sql() + _KEPT_PAIRS + """
SELECT table_name, count(*) AS pairs, count(*) FILTER (WHERE n > 1) AS affected,
       sum(n - 1)::BIGINT AS surplus,
       CASE WHEN count(*) FILTER (WHERE n > 1) > 0
            THEN sum(n - 1) / count(*) FILTER (WHERE n > 1) ELSE 0 END AS surplus_per_affected,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE n > 1) / count(*)
            ELSE 0 END AS percent_affected
FROM p GROUP BY table_name"""

RATER_COUNT_SQL = "SELECT table_name, count(DISTINCT rater) AS raters FROM responses GROUP BY 1"

COERCION_REPORT_SQL = f"""
WITH r AS (SELECT table_name, resp, {num_sql()} AS num FROM responses)
SELECT table_name,
       count(*) FILTER (WHERE num IS NOT NULL) AS valid,
       count(*) FILTER (WHERE num IS NULL AND {missing_sql()}) AS missing,
       count(*) FILTER (WHERE num IS NULL AND NOT {missing_sql()}) AS invalid
FROM r GROUP BY table_name"""

DROPPED_KEYS_REPORT_SQL = modal_rows_sql() + """
SELECT r.table_name,
       count(*) FILTER (WHERE (tw.target IS NULL OR r.wave = tw.target) AND r.item IS NULL)
         AS null_item_rows,
       count(*) FILTER (WHERE (tw.target IS NULL OR r.wave = tw.target) AND r.item IS NOT NULL
                          AND r.id IS NULL) AS null_id_rows
FROM r LEFT JOIN tw USING (table_name) GROUP BY r.table_name"""

TABLE_QUALITY_REPORT_SQL = modal_rows_sql() + _KEPT_PAIRS + """,
whole AS (SELECT table_name, count(*) AS rows, count(DISTINCT rater) AS raters,
                 count(num) AS valid FROM r GROUP BY 1),
ids AS (SELECT table_name, count(*) AS ids, count(*) FILTER (WHERE density < 0.1) AS sparse_ids
        FROM d GROUP BY 1),
dup AS (SELECT table_name, count(*) FILTER (WHERE n > 1) AS affected_pairs,
               sum(n - 1)::BIGINT AS surplus_rows FROM p GROUP BY 1)
SELECT whole.table_name, rows, raters, valid, tw.target AS modal_wave,
       coalesce(ids, 0) AS ids, coalesce(sparse_ids, 0) AS sparse_ids,
       coalesce(affected_pairs, 0) AS affected_pairs, coalesce(surplus_rows, 0) AS surplus_rows
FROM whole LEFT JOIN tw USING (table_name) LEFT JOIN ids USING (table_name)
     LEFT JOIN dup USING (table_name)"""

COERCE_RESPONSES_SQL = f"""
SELECT row_no, table_name, resp AS resp_raw, {num_sql()} AS resp FROM responses"""

NORMALIZE_ITEMS_SQL = f"""
SELECT DISTINCT table_name, item, {label_sql()} AS label FROM responses WHERE item IS NOT NULL"""

_CELL_ROWS = f"""WITH r AS (SELECT row_no, table_name, id, {label_sql()} AS label, {num_sql()} AS num
           FROM responses WHERE id IS NOT NULL AND item IS NOT NULL)"""


def _collapse_sql(value: str) -> str:
    return _CELL_ROWS + f"""
SELECT table_name, id, label AS item, {value} AS value FROM r GROUP BY table_name, id, label"""


COLLAPSE_MEAN_SQL = _collapse_sql("avg(num)")
COLLAPSE_MEDIAN_SQL = _collapse_sql("median(num)")
COLLAPSE_FIRST_SQL = _collapse_sql("first(num ORDER BY row_no)")
COLLAPSE_MODE_SQL = _CELL_ROWS + """,
vc AS (SELECT table_name, id, label, num, count(*) AS cnt, min(row_no) AS seen
       FROM r WHERE num IS NOT NULL GROUP BY ALL),
vr AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, label ORDER BY cnt DESC, seen) AS rn
       FROM vc)
SELECT c.table_name, c.id, c.label AS item, vr.num AS value
FROM (SELECT DISTINCT table_name, id, label FROM r) AS c
LEFT JOIN vr ON vr.rn = 1 AND vr.table_name = c.table_name AND vr.id = c.id AND vr.label = c.label"""

SELECT_WAVE_SQL = modal_rows_sql() + f"""
SELECT {', '.join('r.' + c.strip() for c in RESPONSE_COLUMNS.split(','))}
FROM r LEFT JOIN tw USING (table_name) WHERE tw.target IS NULL OR r.wave = tw.target"""

FILTER_SPARSE_IDS_SQL = modal_rows_sql() + f"""
SELECT {', '.join('g.' + c.strip() for c in RESPONSE_COLUMNS.split(','))}
FROM g JOIN d USING (table_name, id) WHERE d.density >= 0.1"""

PROJECT_RESPONSES_SQL = """
SELECT table_name, id, item, resp, wave FROM responses
WHERE table_name NOT IN (SELECT table_name FROM responses WHERE date IS NOT NULL)"""

# Rows without a wave are their own group; the modal wave is the non-null wave with most rows.
WAVE_PROFILE_SQL = f"""WITH w AS (
  SELECT table_name, wave, count(*) AS rows, count(DISTINCT id) AS respondents,
         count({num_sql()}) AS answered
  FROM responses GROUP BY table_name, wave),
m AS (SELECT table_name, wave FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, wave) AS rn
        FROM w WHERE wave IS NOT NULL) WHERE rn = 1)
SELECT w.table_name, w.wave, w.rows, w.respondents, w.answered, m.wave IS NOT NULL AS is_modal
FROM w LEFT JOIN m ON w.table_name = m.table_name AND w.wave = m.wave"""

ITEM_PROFILE_SQL = modal_rows_sql() + """
SELECT table_name, label AS item, count(*) AS rows, count(DISTINCT id) AS respondents,
       count(num) AS answered, count(DISTINCT num) AS categories, avg(num) AS mean,
       min(num) AS min, max(num) AS max
FROM f GROUP BY table_name, label"""

# Slots: (table, wave, id, label) with readable answers from named raters.
RATER_AGREEMENT_SQL = f"""WITH s AS (
  SELECT table_name, min(rater) <> max(rater) AS multi, min(num) = max(num) AS same
  FROM (SELECT *, {label_sql()} AS label, {num_sql()} AS num FROM responses)
  WHERE rater IS NOT NULL AND num IS NOT NULL AND id IS NOT NULL AND label IS NOT NULL
  GROUP BY table_name, wave, id, label)
SELECT table_name, count(*) AS rated_slots, count(*) FILTER (WHERE multi) AS multi_rated_slots,
       count(*) FILTER (WHERE multi AND same) AS agreeing_slots,
       CASE WHEN count(*) FILTER (WHERE multi) > 0
            THEN (count(*) FILTER (WHERE multi AND same)) / (count(*) FILTER (WHERE multi)) END
         AS agreement
FROM s GROUP BY table_name"""

WAVE_RETENTION_SQL = """WITH pw AS (
  SELECT DISTINCT table_name, wave, id FROM responses WHERE id IS NOT NULL AND wave IS NOT NULL),
tw AS (SELECT table_name, wave, lead(wave) OVER (PARTITION BY table_name ORDER BY wave) AS next_wave
       FROM (SELECT DISTINCT table_name, wave FROM pw)),
v AS (SELECT *, lag(wave) OVER (PARTITION BY table_name, id ORDER BY wave) AS prev_w,
             lead(wave) OVER (PARTITION BY table_name, id ORDER BY wave) AS next_w FROM pw)
SELECT v.table_name, v.wave, tw.next_wave, count(*) AS respondents,
       CASE WHEN tw.next_wave IS NOT NULL
            THEN count(*) FILTER (WHERE v.next_w = tw.next_wave) END AS retained,
       count(*) FILTER (WHERE v.prev_w IS NULL) AS new_respondents
FROM v JOIN tw USING (table_name, wave) GROUP BY v.table_name, v.wave, tw.next_wave"""
