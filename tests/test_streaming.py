"""Deliveries land once and answers stay current, across restarts."""

import datetime as dt
import os
import random

import pytest

from itemwise.operators.reshape import ReshapeError
from itemwise.streaming import follow_answers, ingest_deliveries, read_answers

SCHEMA = "row_no long, table_name string, id string, item string, resp string"


def run(spark, landing, target, checkpoint, schema):
    query = ingest_deliveries(spark, landing, target, checkpoint, schema)
    query.awaitTermination(120)
    assert query.exception() is None


def test_deliveries_are_written_exactly_once(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    # Invented deliveries, made up for the test; the second repeats one row of the first.
    first = spark.createDataFrame([(1, "a", "1", "1", " 2"), (2, "b", "1", "1", "NA")], SCHEMA)
    first.write.parquet(os.path.join(landing, "batch1"))
    run(spark, os.path.join(landing, "*"), target, checkpoint, schema)
    assert spark.read.parquet(target).count() == 2
    run(spark, os.path.join(landing, "*"), target, checkpoint, schema)
    assert spark.read.parquet(target).count() == 2
    second = spark.createDataFrame([(3, "a", "2", "1", "4"), (2, "b", "1", "1", "NA")], SCHEMA)
    second.write.parquet(os.path.join(landing, "batch2"))
    run(spark, os.path.join(landing, "*"), target, checkpoint, schema)
    out = spark.read.parquet(target)
    assert out.count() == 4
    assert sorted(r["resp"] for r in out.collect() if r["resp"] is not None) == [2.0, 4.0]


def test_missing_columns_are_refused(spark, scratch):
    schema = spark.createDataFrame([], "row_no long, table_name string, id string").schema
    with pytest.raises(ReshapeError, match="item, resp"):
        ingest_deliveries(spark, scratch, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                          schema)


ANSWERS = "row_no long, table_name string, id string, item string, resp string, date timestamp"


def test_current_answers_do_not_depend_on_delivery(spark, scratch):
    # Made-up answers: late, repeated and revised ones, and rows that don't count.
    day = [dt.datetime(2020, 1, k) for k in range(1, 10)]
    rows = [(k, "t", str(k % 3), f"item_{k % 2}" if k % 4 else str(k % 2), str(k), day[k * 5 % 9])
            for k in range(40)]
    rows += [(50, "t", "1", "1", "oops", day[8]), (51, "t", "1", "1", "7", None),
             (52, "t", None, "1", "7", day[8]), (53, "t", "1", None, "7", day[8])]
    expected = {}
    for no, table, person, item, resp, date in rows:
        if date and person and item:
            key = (table, person, item.removeprefix("item_"))
            last, seen = expected.get(key, ((day[0], -1), 0))
            expected[key] = (max(last, (date, no)), seen + 1)
    schema = spark.createDataFrame([], ANSWERS).schema
    for run in range(2):
        rng = random.Random(run)
        landing, target, progress = (os.path.join(scratch, f"{run}-{p}") for p in ("in", "out", "ckpt"))
        dealt = rows + rng.sample(rows, 20)  # delivered again
        rng.shuffle(dealt)
        for batch in range(4):  # each delivery is followed by a restart
            spark.createDataFrame(dealt[batch::4], ANSWERS).write.parquet(f"{landing}/{batch}")
            query = follow_answers(spark, f"{landing}/*", target, progress, schema,
                                   max_files_per_batch=2)
            query.awaitTermination(120)
            assert query.exception() is None
        found = {(r["table_name"], r["id"], r["item"]): ((r["date"], r["row_no"]), r["answers"])
                 for r in read_answers(spark, target).collect()}
        assert found == expected
        newest = read_answers(spark, target).where("row_no = 50").first()
        assert newest["resp"] is None
