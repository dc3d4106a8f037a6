"""Named queries that analyse studies: items, scales, models, groups and wordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemwise.operators import codebook as codebooks
from itemwise.operators import comoments, effects, histories, rasch, wordings
from itemwise.plans.cataloging import stored_root
from itemwise.plans.reshaping import cells_sql, matrix_sql
from itemwise.plans.sql_parts import (TAG_COLUMNS, first_row_sql, label_sql, num_sql, strip_sql,
                                      tokens_sql)
from itemwise.session import fresh_dir
from itemwise.sources import TableStore
from itemwise.sources.versions import publish
from itemwise.streaming import follow_answers, read_answers


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).responses()


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of items within each study."""
    return comoments.item_correlations(_responses(spark, data_dir))


def item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's correlation with the rest of its scale, and reliability with and without it."""
    return comoments.item_analysis(_responses(spark, data_dir))


def rasch_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item difficulties of every two-category study; the respondents' abilities are stored."""
    found = rasch.calibrate(_responses(spark, data_dir))
    publish(found.abilities, stored_root(spark, data_dir, "abilities"))
    return found.difficulties


def shared_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of different studies that share at least half of their words."""
    return wordings.shared_wordings(TableStore(spark, data_dir).item_texts())


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect size and standard error of every study with treated and control respondents."""
    return effects.treatment_effects(_responses(spark, data_dir))


def construct_age_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of scaled scores by construct and age over all studies."""
    store = TableStore(spark, data_dir)
    return effects.construct_age_norms(store.responses(), store.tags())


def response_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each respondent's timed answers that were not rushed."""
    return effects.response_effort(_responses(spark, data_dir))


def latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dated responses and return each respondent's current answer per item."""
    store, folder = TableStore(spark, data_dir), fresh_dir(spark, "latest-answers")
    # As a pattern, the path may be a single file as well as a folder.
    landing = store.path("responses")[:-1] + f"[{store.fmt[-1]}]"
    query = follow_answers(spark, landing, f"{folder}/answers", f"{folder}/progress",
                           store.responses().schema)
    query.awaitTermination()
    return read_answers(spark, f"{folder}/answers")


def practice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated answer with its respondent's history up to that moment."""
    return histories.practice_history(_responses(spark, data_dir))


def wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change and stability of respondents' scores from each wave to the next."""
    return histories.wave_change(_responses(spark, data_dir))


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wordings and answer counts of all items, stored with a folder per study."""
    store = TableStore(spark, data_dir)
    return publish(codebooks.codebook(store.responses(), store.item_texts()),
                   stored_root(spark, data_dir, "codebook"), by="table_name")


def search_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item wordings that mention children, reading or school, with a score."""
    return wordings.search_wordings(TableStore(spark, data_dir).item_texts(), SEARCHED)


#: Phrase that the wording search looks for.
SEARCHED = "Child reading, school"

_FINITE = f"CASE WHEN isfinite({num_sql()}) THEN {num_sql()} END"
_FINITE_RESPONSES = f"""(SELECT * REPLACE (CASE WHEN isfinite({num_sql()}) THEN resp END AS resp)
        FROM responses)"""


def _answers_sql(final: str) -> str:
    return matrix_sql(cells_sql("avg(num)"), source=_FINITE_RESPONSES, final=f"""
c AS (SELECT * FROM cells WHERE value IS NOT NULL){final}""")


def _varies_sql(c: str) -> str:
    return f"max({c}) - min({c}) > 1e-12 * max(abs({c}))"


ITEM_CORRELATIONS_SQL = _answers_sql(f"""
SELECT a.table_name, a.label AS item_a, b.label AS item_b, count(*) AS n,
       CASE WHEN {_varies_sql('a.value')} AND {_varies_sql('b.value')}
            THEN corr(a.value, b.value) END AS r
FROM c AS a JOIN c AS b USING (table_name, id) WHERE a.label < b.label
GROUP BY a.table_name, a.label, b.label""")

# Alpha without a label is worked out from all covariances of the other labels.
ITEM_ANALYSIS_SQL = _answers_sql(f""",
s AS (SELECT table_name, id, sum(value) AS t, count(*) AS m FROM c GROUP BY ALL),
x AS (SELECT table_name, label, value, CASE WHEN m > 1 THEN value END AS own,
             CASE WHEN m > 1 THEN (t - value) / (m - 1) END AS rest
      FROM c JOIN s USING (table_name, id)),
i AS (SELECT table_name, label, count(*) AS n,
             CASE WHEN {_varies_sql('own')} AND {_varies_sql('rest')} THEN corr(own, rest) END AS rest_r
      FROM x GROUP BY ALL),
v AS (SELECT a.table_name, a.label AS la, b.label AS lb,
             CASE WHEN count(*) > 1 THEN covar_samp(a.value, b.value) END AS v
      FROM c AS a JOIN c AS b USING (table_name, id) GROUP BY ALL),
grid AS (SELECT a.table_name, a.label AS la, b.label AS lb, v.v
      FROM i AS a JOIN i AS b USING (table_name)
      LEFT JOIN v ON v.table_name = a.table_name AND v.la = a.label AND v.lb = b.label),
o AS (SELECT i.table_name, i.label, grid.* EXCLUDE (table_name)
      FROM i JOIN grid USING (table_name) WHERE grid.la <> i.label AND grid.lb <> i.label),
al AS (SELECT table_name, count(DISTINCT la) AS k, sum(v) FILTER (WHERE la = lb) AS d, sum(v) AS t,
              bool_and(v IS NOT NULL) AS ok FROM grid GROUP BY ALL),
ao AS (SELECT table_name, label, count(DISTINCT la) AS k, sum(v) FILTER (WHERE la = lb) AS d,
              sum(v) AS t, bool_and(v IS NOT NULL) AS ok FROM o GROUP BY ALL)
SELECT i.table_name, i.label AS item, i.n, i.rest_r,
       CASE WHEN al.k > 1 AND al.ok AND al.t > 1e-9 THEN al.k / (al.k - 1) * (1 - al.d / al.t) END
         AS alpha,
       CASE WHEN ao.k > 1 AND ao.ok AND ao.t > 1e-9 THEN ao.k / (ao.k - 1) * (1 - ao.d / ao.t) END
         AS alpha_without
FROM i JOIN al USING (table_name) LEFT JOIN ao USING (table_name, label)""")

# Every pair of items is compared.
SHARED_WORDINGS_SQL = """WITH t AS (
  SELECT DISTINCT regexp_replace(lower(items_table), '__items$', '') AS study, item,
         list_distinct(list_filter(string_split_regex(lower(item_text),
           '[\\s\\x0B\\x{85}\\p{Z}!-/:-@\\[-`{-~]+'), lambda w: w <> '')) AS words
  FROM item_texts WHERE item_text IS NOT NULL),
p AS (SELECT a.study AS study_a, a.item AS item_a, b.study AS study_b, b.item AS item_b,
             len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
      FROM t AS a JOIN t AS b ON a.study < b.study WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT study_a, item_a, study_b, item_b, max(common / (total - common)) AS similarity
FROM p WHERE 3 * common >= total GROUP BY ALL"""

TREATMENT_EFFECTS_SQL = f"""WITH p AS (
  SELECT table_name, id, min(arm) AS arm, avg(num) AS score
  FROM (SELECT table_name, id, lower({strip_sql('cov_group')}) AS arm, {_FINITE} AS num FROM responses)
  WHERE id IS NOT NULL AND arm IN ('treatment', 'control')
  GROUP BY table_name, id HAVING count(DISTINCT arm) = 1 AND count(num) > 0),
s AS (SELECT table_name, count(*) FILTER (WHERE arm = 'treatment') AS n_treatment,
             count(*) FILTER (WHERE arm = 'control') AS n_control,
             avg(score) FILTER (WHERE arm = 'treatment') AS mean_treatment,
             avg(score) FILTER (WHERE arm = 'control') AS mean_control,
             var_samp(score) FILTER (WHERE arm = 'treatment') AS vt,
             var_samp(score) FILTER (WHERE arm = 'control') AS vc
      FROM p GROUP BY table_name),
d AS (SELECT *, sqrt(((n_treatment - 1) * vt + (n_control - 1) * vc)
                     / (n_treatment + n_control - 2)) AS sd
      FROM s WHERE n_treatment > 1 AND n_control > 1),
e AS (SELECT *, CASE WHEN sd > 0 THEN (mean_treatment - mean_control) / sd END AS d FROM d)
SELECT table_name, n_treatment, n_control, mean_treatment, mean_control, d,
       sqrt(1 / n_treatment + 1 / n_control + d * d / (2 * (n_treatment + n_control))) AS se FROM e"""

CONSTRUCT_AGE_NORMS_SQL = f"""WITH r AS (
  SELECT table_name, id, cov_age, {_FINITE} AS num FROM responses),
m AS (SELECT table_name, min(num) AS low, max(num) AS high FROM r GROUP BY 1 HAVING min(num) < max(num)),
p AS (SELECT table_name, avg((num - low) / (high - low)) AS score, min(cov_age) AS age
      FROM r JOIN m USING (table_name) WHERE id IS NOT NULL GROUP BY table_name, id),
tg AS {first_row_sql('table_tags', TAG_COLUMNS)},
k AS (SELECT k, unnest(list_distinct({tokens_sql('construct_type')})) AS construct FROM tg)
SELECT construct, (floor(age / 10) * 10)::INTEGER AS age_from,
       count(DISTINCT table_name) AS studies, count(*) AS respondents, avg(score) AS mean_score,
       stddev_samp(score) AS sd_score
FROM p JOIN k ON k.k = lower(p.table_name)
WHERE construct <> 'NA' AND score IS NOT NULL AND age IS NOT NULL GROUP BY 1, 2"""

RESPONSE_EFFORT_SQL = f"""WITH t AS (
  SELECT table_name, id, {label_sql()} AS label, rt FROM responses
  WHERE id IS NOT NULL AND item IS NOT NULL AND isfinite(rt) AND rt >= 0),
l AS (SELECT table_name, label, least(avg(rt) / 10, 10) AS cut FROM t GROUP BY ALL)
SELECT table_name, id, count(*) AS answers, count(*) FILTER (WHERE rt < cut) AS rapid,
       1 - count(*) FILTER (WHERE rt < cut) / count(*) AS effort
FROM t JOIN l USING (table_name, label) GROUP BY table_name, id"""

LATEST_ANSWERS_SQL = f"""WITH r AS (
  SELECT table_name, id, {label_sql()} AS label, {num_sql()} AS num, date, row_no FROM responses
  WHERE date IS NOT NULL AND id IS NOT NULL AND item IS NOT NULL)
SELECT table_name, id, label AS item, first(num ORDER BY date DESC, row_no DESC) AS resp,
       max(date) AS date, first(row_no ORDER BY date DESC, row_no DESC) AS row_no,
       count(DISTINCT row_no) AS answers
FROM r GROUP BY table_name, id, label"""

PRACTICE_HISTORY_SQL = f"""WITH r AS (
  SELECT DISTINCT row_no, table_name, id, {label_sql()} AS item, date, {_FINITE} AS resp
  FROM responses WHERE date IS NOT NULL AND id IS NOT NULL AND item IS NOT NULL AND {_FINITE} IS NOT NULL)
SELECT row_no, table_name, id, item, date, resp, count(*) OVER p AS earlier,
       avg(resp) OVER p AS earlier_mean,
       (epoch_us(date) - max(epoch_us(date)) OVER p) / 1e6 AS gap_seconds,
       count(*) OVER i AS item_earlier, last_value(resp) OVER i AS item_last,
       (epoch_us(date) - max(epoch_us(date)) OVER i) / 1e6 AS item_gap_seconds
FROM r
WINDOW p AS (PARTITION BY table_name, id ORDER BY date, row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY table_name, id, item ORDER BY date, row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

WAVE_CHANGE_SQL = f"""WITH c AS (
  SELECT table_name, wave, id, {label_sql()} AS label, avg({_FINITE}) AS value FROM responses
  WHERE id IS NOT NULL AND item IS NOT NULL AND wave IS NOT NULL AND {_FINITE} IS NOT NULL GROUP BY ALL),
w AS (SELECT a.table_name, a.wave, min(b.wave) AS next_wave
      FROM (SELECT DISTINCT table_name, wave FROM c) AS a
      JOIN (SELECT DISTINCT table_name, wave FROM c) AS b
        ON a.table_name = b.table_name AND a.wave < b.wave GROUP BY ALL),
p AS (SELECT w.table_name, w.wave, next_wave, a.id, avg(a.value) AS before, avg(b.value) AS after
      FROM w JOIN c AS a ON a.table_name = w.table_name AND a.wave = w.wave
      JOIN c AS b ON b.table_name = w.table_name AND b.wave = next_wave AND b.id = a.id
        AND b.label = a.label GROUP BY ALL)
SELECT table_name, wave, next_wave, count(*) AS n, avg(before) AS mean_before,
       avg(after) AS mean_after, stddev_samp(after - before) AS sd_change,
       CASE WHEN {_varies_sql('before')} AND {_varies_sql('after')} THEN corr(before, after) END
         AS retest_r
FROM p GROUP BY ALL"""

CODEBOOK_SQL = f"""WITH a AS (
  SELECT table_name, {label_sql()} AS item, {num_sql()} AS answer, count(*) AS count
  FROM responses WHERE item IS NOT NULL GROUP BY ALL),
t AS (SELECT regexp_replace(lower(items_table), '__items$', '') AS study, {label_sql()} AS item,
             item_text AS wording, lang FROM item_texts WHERE item_text IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY study, {label_sql()}
                                 ORDER BY item_text, lang NULLS FIRST) = 1)
SELECT a.table_name, a.item, wording, lang, answer, count
FROM a LEFT JOIN t ON t.study = lower(a.table_name) AND t.item = a.item"""

SEARCH_WORDINGS_SQL = f"""WITH t AS (
  SELECT DISTINCT items_table, item, item_text, lang,
         list_filter(string_split_regex(lower(item_text),
           '[\\s\\x0B\\x{{85}}\\p{{Z}}!-/:-@\\[-`{{-~]+'), lambda w: w <> '') AS words FROM item_texts),
k AS (SELECT * FROM t WHERE len(words) > 0),
s AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM k),
q AS (SELECT DISTINCT unnest(string_split_regex(lower('{SEARCHED}'), '[ ,]+')) AS word),
n AS (SELECT word, count(*) AS n FROM q JOIN k ON list_contains(words, word) GROUP BY word)
SELECT items_table, item, item_text, lang, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
         / (f + 0.3 + 0.9 * len(words) / mean)) AS score
FROM (SELECT k.*, n, total, mean, len(list_filter(words, lambda w: w = word)) AS f
      FROM k JOIN n ON list_contains(words, word) CROSS JOIN s)
GROUP BY ALL"""
