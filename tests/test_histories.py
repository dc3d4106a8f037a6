"""Histories, wave change, codebook and wording search on made-up answers, worked out by hand."""

import math
from datetime import datetime, timedelta, timezone

import pytest

from itemwise.operators.codebook import codebook
from itemwise.operators.histories import practice_history, wave_change
from itemwise.operators.wordings import search_wordings
from itemwise.sources.versions import publish, read_latest

START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def test_each_answer_knows_the_earlier_ones(spark):
    schema = "row_no long, table_name string, id string, item string, date timestamp, resp string"
    rows = [(5, "t", "p", "item_1", 10.5, "4"), (1, "t", "p", "1", 0, "1"), (2, "t", "p", "2", 0, "3"),
            (3, "t", "p", "1", 4, "oops"), (4, "t", "q", "1", 1, "7"), (6, "u", "p", "1", 2, "8"),
            (7, "t", None, "1", 2, "8"), (8, "t", "p", None, 2, "8"), (5, "t", "p", "item_1", 10.5, "4")]
    answers = spark.createDataFrame(
        [(*r[:4], START + timedelta(seconds=r[4]), r[5]) for r in rows], schema)
    answers = answers.unionByName(spark.createDataFrame([(9, "t", "p", "1", None, "2")], schema))
    got = {r["row_no"]: tuple(r)[5:] for r in practice_history(answers).collect()}
    first = (0, None, None, 0, None, None)
    assert got == {1: (1.0, *first), 2: (3.0, 1, 1.0, 0.0, 0, None, None),
                   5: (4.0, 2, 2.0, 10.5, 1, 1.0, 10.5), 4: (7.0, *first), 6: (8.0, *first)}
    assert practice_history(answers.limit(0)).count() == 0


def test_waves_are_compared_on_shared_labels(spark):
    rows = [("t", 1, "a", "1", "1"), ("t", 1, "a", "item_1", "3"), ("t", 1, "a", "2", "9"),
            ("t", 4, "a", "1", "5"), ("t", 4, "a", "3", "0"),      # 2 before, 5 after
            ("t", 1, "b", "1", "4"), ("t", 4, "b", "1", "5"),      # 4 before, 5 after
            ("t", 1, "c", "1", "4"), ("t", 6, "c", "1", "5"),      # not seen in the next wave
            ("t", 6, "a", "3", "2"), ("t", 5, "a", "3", "NA"),     # wave 5 has no readable answer
            ("u", 1, "a", "1", "1"), ("u", None, "a", "1", "1")]
    answers = spark.createDataFrame(
        rows, "table_name string, wave int, id string, item string, resp string")
    got = sorted(map(tuple, wave_change(answers).collect()))
    assert got[0][:6] == ("t", 1, 4, 2, 3.0, 5.0)
    assert got[0][6] == pytest.approx(math.sqrt(2)) and got[0][7] is None  # all have 5 after
    assert got[1:] == [("t", 4, 6, 1, 0.0, 2.0, None, None)]


def test_codebook_counts_answers_and_can_be_read_by_study(spark, scratch):
    answers = spark.createDataFrame(
        [("T", "item_1", "1"), ("T", "1", " 1.0 "), ("T", "1", "NA"), ("T", "1", None), ("T", "2", "0"),
         ("T", None, "1"), ("01", "1", "1")], "table_name string, item string, resp string")
    texts = spark.createDataFrame(
        [("t__items", "1", "How old?", "eng"), ("t__items", "item_1", "How old?", None),
         ("t__items", "1", None, "deu"), ("t__items", "9", "Never asked", "eng")],
        "items_table string, item string, item_text string, lang string")
    expected = {("T", "1", "How old?", None, 1.0, 2), ("T", "1", "How old?", None, None, 2),
                ("T", "2", None, None, 0.0, 1), ("01", "1", None, None, 1.0, 1)}
    stored = publish(codebook(answers, texts), scratch, by="table_name")
    assert {tuple(r) for r in stored.collect()} == expected
    one = stored.where("table_name = 'T'")
    assert one.count() == 3 and len(one.inputFiles()) <= len(stored.inputFiles())
    assert "PartitionFilters: [isnotnull(table_name" in one._jdf.queryExecution().toString()
    assert read_latest(spark, scratch).count() == 4


def test_rare_words_count_more_in_a_search(spark):
    texts = spark.createDataFrame(
        [("a", "1", "The child, the school!", "eng"), ("a", "1", "The child, the school!", "eng"),
         ("a", "2", "The schools", "eng"), ("b", "1", "the", "eng"), ("b", "2", None, "eng"),
         ("b", "3", " ,.", "eng")], "items_table string, item string, item_text string, lang string")
    got = {(r[0], r[1]): r["score"] for r in search_wordings(texts, "SCHOOL the the").collect()}
    # Three texts of 4, 2 and 1 words; 'school' is in one of them, 'the' in all.
    mean, school, the = 7 / 3, math.log(1 + 2.5 / 1.5), math.log(1 + 0.5 / 3.5)

    def part(weight, uses, size):
        return weight * 2.2 * uses / (uses + 0.3 + 0.9 * size / mean)

    assert got == pytest.approx({("a", "1"): part(school, 1, 4) + part(the, 2, 4),
                                 ("a", "2"): part(the, 1, 2), ("b", "1"): part(the, 1, 1)})
    assert search_wordings(texts, " , ").count() == search_wordings(texts.limit(0), "the").count() == 0
