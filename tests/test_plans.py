"""Physical plans: no Python evaluation, no window without partitioning, pushed-down scans."""

import contextlib
import io
import os
import re

import pytest

from itemwise.operators import reshape
from itemwise.operators.dedup import dedup_report, dedup_responses
from itemwise.plans import diagnosing, loading, reshaping


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    reshaping.response_matrix_mean, reshaping.response_matrix_mode, reshaping.response_matrix_first,
    diagnosing.duplicate_report, diagnosing.filter_sparse_ids, loading.fetch_table_dedup,
])
def test_plans_stay_in_the_jvm(spark, data_root, query):
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    for line in text.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition(specifiedwindowframe" in line:
            pytest.fail("window without partitioning: " + line)


def test_fetch_table_pushes_filter_and_prunes(spark, data_root):
    text = plan_text(loading.fetch_table(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,pooled_classroom_panel)]" in text


def test_matrix_reads_only_needed_columns(spark, data_root):
    text = plan_text(reshaping.response_matrix_mean(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("cov_group" not in s and "rater" not in s for s in schemas)


@pytest.mark.parametrize("query,partial", [
    (reshaping.response_matrix_mean, "partial_avg"),
    (reshaping.response_matrix_median, "partial_percentile"),
    (reshaping.response_matrix_first, "partial_min_by"),
    (reshaping.response_matrix_mode, "partial_count"),
    (loading.fetch_table_dedup, "partial_min"),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, data_root, query, partial):
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    assert partial in text


def final_plan(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    assert "isFinalPlan=true" in text
    return text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]


def _scans(text):
    return [line for line in text.splitlines()
            if "FileScan parquet" in line and "responses.parquet" in line]


def test_matrix_scans_responses_once(spark, data_root):
    text = final_plan(reshaping.response_matrix_mean(spark, os.path.join(data_root, "sf0.001")))
    assert len(_scans(text)) == 1


@pytest.mark.parametrize("query", [reshaping.response_matrix_mode, reshaping.response_matrix_mean])
def test_matrix_scans_responses_once_without_a_broadcast(spark, data_root, query):
    path = os.path.join(data_root, "sf0.001")
    expected = sorted(map(str, query(spark, path).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = query(spark, path)
        assert len(_scans(final_plan(matrix))) == 1
        assert sorted(map(str, matrix.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quality_report_scans_responses_twice_at_most(spark, data_root):
    from itemwise.operators.diagnostics import table_quality_report
    from itemwise.sources import TableStore
    responses = TableStore(spark, os.path.join(data_root, "sf0.001")).responses()
    assert len(_scans(final_plan(table_quality_report(responses)))) <= 2


UNDATED = ("row_no long, table_name string, id string, item string, resp string, wave int, "
           "date timestamp")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_of_deduplicated_rows_compares_keys_only(spark):
    rows = spark.createDataFrame([(1, "t", "a", "1", "2", 1, None), (2, "t", "a", "1", "3", 1, None)],
                                 UNDATED)
    profile = reshape.shape(reshape.prepared(dedup_responses(rows)))
    assert [tuple(r) for r in profile.collect()] == [("t", 1, "1", 1, False)]
    assert "min(struct" not in executed(profile)


@pytest.mark.parametrize("operator", [dedup_responses, dedup_report])
def test_rows_are_dealt_by_group_before_they_are_compared(spark, operator):
    rows = spark.createDataFrame(
        [(1, "t", "a", "1", "2", 1, None), (2, "t", "a", "1", "3", 1, None),
         (3, "t", None, "1", "2", 1, None), (4, "t", None, "1", "2", 1, None)], UNDATED)
    found = operator(rows)
    assert found.count() == (2 if operator is dedup_responses else 1)
    assert re.search(r"hashpartitioning\(table_name#\d+, id#\d+, item#\d+, wave#\d+, 8\), "
                     "REPARTITION_BY_NUM", executed(found))
