"""Properties checked against brute-force versions on generated rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemwise.operators.dedup import dedup_report, dedup_responses
from itemwise.operators.ranking import global_rank


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "B", "b", "é", "", "zz"]), st.integers(0, 3)),
                max_size=60))
def test_global_rank_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = sorted((r["k"], r["v"], r["rank"]) for r in
                 global_rank(df, ["k", "v"], ties="rank").collect())
    keys = sorted((k, v) for k, v in rows)
    expected = sorted((k, v, 1 + sum(1 for x in keys if x < (k, v))) for k, v in keys)
    assert got == expected
    numbered = sorted(r["n"] for r in global_rank(df, ["k"], "n").collect())
    assert numbered == list(range(1, len(rows) + 1))


def _responses(spark, rows):
    schema = "row_no long, table_name string, id string, item string, wave int, resp string"
    return spark.createDataFrame(rows, schema)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["t", "u"]), st.sampled_from(["1", "2", None]),
                          st.sampled_from(["1", "item_1", None]), st.sampled_from([1, 2, None]),
                          st.sampled_from(["0", "1", "x", None])), max_size=40))
def test_dedup_properties(spark, rows):
    rows = [(i % 17, *r) for i, r in enumerate(rows)]
    # Rows sharing a row_no are copies, as in loaded data.
    first = {}
    rows = [first.setdefault(r[0], r) for r in rows]
    df = _responses(spark, rows)
    kept = dedup_responses(df)
    got = sorted(map(tuple, kept.collect()), key=str)
    keys = {(r[1], r[2], r[3], r[4]) for r in rows}
    assert len(got) == len(keys)
    assert {(r[1], r[2], r[3], r[4]) for r in got} == keys
    assert set(got) <= set(rows)
    again = sorted(map(tuple, dedup_responses(_responses(spark, got)).collect()), key=str)
    assert again == got
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    other = sorted(map(tuple, dedup_responses(_responses(spark, shuffled).repartition(3))
                       .collect()), key=str)
    assert other == got
    report = {r["table_name"]: (r["rows"], r["kept"], r["removed"])
              for r in dedup_report(df).collect()}
    for table in {r[1] for r in rows}:
        n = sum(1 for r in rows if r[1] == table)
        k = sum(1 for key in keys if key[0] == table)
        assert report[table] == (n, k, n > k)


def test_dedup_keeps_timestamped_tables_whole(spark):
    rows = [(1, "t", "1", "1", None, "1"), (2, "t", "1", "1", None, "2")]
    df = _responses(spark, rows).withColumn(
        "date", F.when(F.col("row_no") == 1, F.current_timestamp()))
    assert dedup_responses(df).count() == 2
    assert dedup_responses(df.withColumn("date", F.lit(None).cast("timestamp"))).count() == 1
