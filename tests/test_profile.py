"""Statistics of a table against values worked out by hand."""

import pytest

from itemwise.operators import profile


def test_all_statistics_with_missing_ids_and_items(spark):
    rows = [("t", "1", "a", "1"), ("t", "1", "a", "2"), ("t", "1", "b", "NA"), ("t", "2", "a", "2.0"),
            ("t", None, "a", "5"), ("t", "2", None, "1"), ("u", "1", "a", None)]
    df = spark.createDataFrame(rows, "table_name string, id string, item string, resp string")
    got = {r["table"]: r.asDict() for r in profile.profile_tables(df).collect()}
    t = got["t"]
    # Readable: 1, 2, 2, 5, 1. Answered pairs: (1, a) and (2, a) of two people and two items.
    assert (t["n_responses"], t["n_participants"], t["n_items"], t["n_categories"]) == (5, 2, 2, 3)
    assert t["responses_per_participant"] == t["responses_per_item"] == 2.5
    assert t["density"] == pytest.approx(0.5)
    assert (got["u"]["n_responses"], got["u"]["n_categories"], got["u"]["density"]) == (0, 0, 0.0)


def test_responses_are_not_copied_per_distinct_count(spark):
    df = spark.createDataFrame([("t", "1", "a", "1")],
                               "table_name string, id string, item string, resp string")
    plan = profile.profile_tables(df)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
