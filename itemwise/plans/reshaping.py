"""Named reshape queries over the stacked responses of a warehouse folder.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results in DuckDB over views named after the tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.operators import reshape
from itemwise.plans.sql_parts import label_sql, num_sql
from itemwise.sources import TableStore

PIVOT_TABLE = "pooled_classroom_panel"


def response_matrix_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-response matrix of every table on its modal wave, sparse respondents dropped."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "mean")


def response_matrix_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-median matrix of every table on its modal wave, sparse respondents dropped."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "median")


def response_matrix_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal-response matrix (ties to the value seen first in load order)."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "mode")


def response_matrix_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-response matrix: the earliest row in load order, even when unreadable."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "first")


def response_matrix_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean matrix for wave 2; tables without wave-2 rows pool all their waves."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "mean", wave=2)


def response_matrix_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean matrix on the modal wave keeping every respondent."""
    return reshape.response_matrix(TableStore(spark, data_dir).responses(), "mean",
                                   density_threshold=None)


def matrix_map_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default mean matrix with one row per table and respondent and a label-to-value map."""
    return reshape.response_maps(TableStore(spark, data_dir).responses(), "mean")


def refused_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables the reshape refuses, with the reason."""
    return reshape.refused_tables(TableStore(spark, data_dir).responses())


def pivot_matrix(spark: SparkSession, data_dir: str, study: str = PIVOT_TABLE) -> DataFrame:
    """Wide mean matrix of one study: id, then one column per label."""
    responses = TableStore(spark, data_dir).responses()
    one = responses.where(F.col(reshape.TABLE) == study)
    matrix = reshape.response_matrix(one, "mean").drop(reshape.TABLE)
    return reshape.pivot_matrix(matrix)


def cells_sql(value: str) -> str:
    return f"cells AS (SELECT table_name, id, label, {value} AS value FROM k GROUP BY table_name, id, label),"


# Mode per cell: count each numeric value, then the most rows win, ties to the earliest row.
MODE_CELLS_SQL = """vc AS (SELECT table_name, id, label, num, count(*) AS cnt, min(row_no) AS seen
       FROM k WHERE num IS NOT NULL GROUP BY ALL),
vr AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, label ORDER BY cnt DESC, seen) AS rn
       FROM vc),
cells AS (SELECT table_name, id, label, num AS value FROM vr WHERE rn = 1),"""


LONG_SELECT_SQL = """labs AS (SELECT DISTINCT table_name, label FROM k),
ids AS (SELECT DISTINCT table_name, id FROM k)
SELECT ids.table_name, ids.id, labs.label AS item, cells.value
FROM ids JOIN labs USING (table_name) LEFT JOIN cells USING (table_name, id, label)"""

# Each kept respondent's cells as one label -> value map.
MAP_SELECT_SQL = """entries AS (SELECT table_name, id, label, {'k': label, 'v': value} AS entry FROM cells)
SELECT table_name, id, map_from_entries(list(entry ORDER BY label)) AS cells
FROM entries GROUP BY table_name, id"""


def matrix_sql(cells: str, wave_rule="modal", threshold: float | None = 0.1,
               source: str = "responses", final: str = LONG_SELECT_SQL) -> str:
    """DuckDB statement of the matrix; ``cells`` defines one value per kept cell and
    ``final`` turns the cells into the result (the long layout by default)."""
    if wave_rule == "modal":
        target = """
wc AS (SELECT table_name, wave, count(*) AS n FROM r WHERE wave IS NOT NULL GROUP BY ALL),
tw AS (SELECT table_name, wave AS target FROM (
         SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n DESC, wave) AS rn FROM wc)
       WHERE rn = 1),"""
    else:
        target = f"""
tw AS (SELECT DISTINCT table_name, {int(wave_rule)} AS target FROM r
       WHERE wave = {int(wave_rule)} AND item IS NOT NULL),"""
    density = "" if threshold is None else f" HAVING count(g.num) / L.nl >= {threshold}"
    return f"""
WITH r AS (
  SELECT row_no, table_name, id, item, wave, date, {label_sql()} AS label, {num_sql()} AS num
  FROM {source}),{target}
f AS (
  SELECT r.* FROM r LEFT JOIN tw USING (table_name)
  WHERE r.item IS NOT NULL AND (tw.target IS NULL OR r.wave = tw.target)
    AND r.table_name NOT IN (SELECT table_name FROM r WHERE date IS NOT NULL)),
L AS (SELECT table_name, count(DISTINCT label) AS nl FROM f GROUP BY 1),
g AS (SELECT * FROM f WHERE id IS NOT NULL),
kept AS (SELECT g.table_name, g.id FROM g JOIN L USING (table_name)
         GROUP BY g.table_name, g.id, L.nl{density}),
k AS (SELECT g.* FROM g JOIN kept USING (table_name, id)),
{cells}
{final}
"""


MEAN_MATRIX_SQL = matrix_sql(cells_sql("avg(num)"))
MEDIAN_MATRIX_SQL = matrix_sql(cells_sql("median(num)"))
FIRST_MATRIX_SQL = matrix_sql(cells_sql("first(num ORDER BY row_no)"))
MODE_MATRIX_SQL = matrix_sql(MODE_CELLS_SQL)
WAVE2_MATRIX_SQL = matrix_sql(cells_sql("avg(num)"), wave_rule=2)
UNFILTERED_MATRIX_SQL = matrix_sql(cells_sql("avg(num)"), threshold=None)
MEAN_MAPS_SQL = matrix_sql(cells_sql("avg(num)"), final=MAP_SELECT_SQL)
