"""Column expressions: number reading, labels, token lists and citation rekeying."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemwise.functions import (NUMBER_PATTERN, drop_suffix, is_missing_marker, item_label,
                                rekey_citation, split_tags, split_variables, to_number)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")) \
        .first()["r"]


@pytest.mark.parametrize("text,expected", [
    (" 3", 3.0), ("3 ", 3.0), ("2.0", 2.0), ("1e0", 1.0), ("-4", -4.0), ("+.5", 0.5),
    ("1.", 1.0), ("\t7\n", 7.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("NA", None), ("nan", None), ("NaN", None), ("oops", None), ("1,5", None), ("3-4", None),
    ("３", None), ("٣", None), ("1d", None), ("0x10", None), ("1_000", None),
    ("", None), (None, None), ("e5", None), (".", None),
    ("1.e5", 1e5), ("1e+5", 1e5), ("1e400", math.inf), ("INF", math.inf), (".e5", None),
    ("+-1", None), ("5e", None), ("+", None), ("1.2.3", None), ("infinit", None), ("1 2", None),
])
def test_to_number(spark, text, expected):
    got = one(spark, lambda c: to_number(c), text)
    assert got == expected


def test_to_number_on_numeric_input(spark):
    assert one(spark, lambda c: to_number(c, spark.createDataFrame([], "v double")
                                          .schema["v"].dataType), float("nan"), "double") is None
    assert one(spark, lambda c: to_number(c, spark.createDataFrame([], "v int")
                                          .schema["v"].dataType), 4, "int") == 4.0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eEinfINFtyd ,\t", max_size=8), min_size=1,
                max_size=30))
def test_to_number_follows_the_pattern(spark, texts):
    got = [r["r"] for r in spark.createDataFrame([(t,) for t in texts], "v string")
           .select(to_number(F.col("v")).alias("r")).collect()]
    for text, value in zip(texts, got):
        stripped = text.strip(" \t\n\x0b\f\r")
        if re.fullmatch(NUMBER_PATTERN.strip("^$"), stripped):
            assert value == float(stripped)
        else:
            assert value is None


@pytest.mark.parametrize("text,missing", [
    (None, True), ("", True), (" na ", True), ("NaN", True), ("NULL", True), ("n/a", False),
    ("oops", False),
])
def test_missing_marker(spark, text, missing):
    assert one(spark, is_missing_marker, text) is missing


@pytest.mark.parametrize("item,label", [
    ("item_3", "3"), ("3", "3"), ("Item_3", "Item_3"), ("item_item_2", "item_2"),
    ("sub_item_2", "sub_item_2"), (" item_1", " item_1"), (None, None),
])
def test_item_label(spark, item, label):
    assert one(spark, item_label, item) == label


def test_drop_suffix(spark):
    assert one(spark, lambda c: drop_suffix(c, "__items"), "Alpha__items") == "Alpha"
    assert one(spark, lambda c: drop_suffix(c, "__items"), "notes") is None
    assert one(spark, lambda c: drop_suffix(c, "__items"), "x__ITEMS") is None


def test_token_lists(spark):
    assert one(spark, split_tags, "Cognitive, Personality,,  x ") == ["Cognitive", "Personality", "x"]
    assert one(spark, split_variables, "id| item|RT ||") == ["id", "item", "rt"]
    assert one(spark, lambda c: split_variables(c, lower=False), "id| RT") == ["id", "RT"]


def rekey(spark, entry, name):
    df = spark.createDataFrame([(entry, name)], "e string, n string")
    return df.select(rekey_citation("e", "n").alias("r")).first()["r"]


def test_rekey_first_entry_only(spark):
    # Invented entries, made up for the test.
    assert rekey(spark, "@article{k1, title={T}}", "ALPHA") == "@article{ALPHA, title={T}}"
    two = "@book{a1,\n title={x}}\n@misc{b2,\n title={y}}"
    assert rekey(spark, two, "t") == "@book{t,\n title={x}}\n@misc{b2,\n title={y}}"
    assert rekey(spark, "no entry here", "t") == "no entry here"


def test_rekey_keeps_dollar_and_backslash(spark):
    # Invented entry with characters that are special in replacement strings.
    entry = "@misc{k, title={$\\alpha$ costs \\$5}}"
    assert rekey(spark, entry, "a$1\\b") == "@misc{a$1\\b, title={$\\alpha$ costs \\$5}}"
