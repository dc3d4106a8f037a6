"""A hot table and a hot respondent: results equal a brute-force computation."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from itemwise.operators import diagnostics, reshape

N = 30000


@pytest.fixture(scope="module")
def skewed(spark):
    # Generated rows: a third belong to table 'hot', where respondent 'H' gave 40 % of them;
    # every 17th response is the marker 'NA' and every 13th row repeats an earlier answer.
    i = F.col("id")
    hot = (i % 3) == 0
    return spark.range(N).select(
        i.alias("row_no"),
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("t"), (i % 40).cast("string")))
        .alias("table_name"),
        F.when(hot & ((i % 5) < 2), F.lit("H"))
        .otherwise(F.concat(F.lit("p"), (i % 211).cast("string"))).alias("id"),
        F.when((i % 4) == 0, F.concat(F.lit("item_"), (i % 20).cast("string")))
        .otherwise((i % 20).cast("string")).alias("item"),
        F.when((i % 17) == 0, F.lit("NA")).otherwise(((i % 13) % 5).cast("string")).alias("resp"),
        F.when((i % 7) == 0, F.lit(2)).otherwise(F.lit(1)).alias("wave"))


def brute_force_mean(pdf: pd.DataFrame) -> dict:
    out = {}
    for table, t in pdf.groupby("table_name"):
        waves = t["wave"].dropna().value_counts()
        if len(waves):
            top = waves.max()
            t = t[t["wave"] == min(w for w, c in waves.items() if c == top)]
        t = t[t["item"].notna()].copy()
        t["label"] = [x[5:] if x.startswith("item_") else x for x in t["item"]]
        n_labels = t["label"].nunique()
        t = t[t["id"].notna()]
        t["num"] = pd.to_numeric(t["resp"].where(t["resp"].str.fullmatch(r"[0-9]+")),
                                 errors="coerce")
        answered = t.groupby("id")["num"].count()
        kept = answered[answered / n_labels >= 0.1].index
        t = t[t["id"].isin(kept)]
        labels = sorted(t["label"].unique())
        means = t.groupby(["id", "label"])["num"].mean()
        for pid in kept:
            for label in labels:
                value = means.get((pid, label), float("nan"))
                out[(table, pid, label)] = None if math.isnan(value) else value
    return out


def spark_mean(df) -> dict:
    return {(r["table_name"], r["id"], r["item"]): r["value"]
            for r in reshape.response_matrix(df, "mean").collect()}


def assert_close(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value), key


def spark_maps(df) -> dict:
    """The map layout read at every label of its table, in the long matrix's keys."""
    rows = reshape.response_maps(df, "mean").collect()
    labels = {}
    for r in rows:
        labels.setdefault(r["table_name"], set()).update(r["cells"])
    return {(r["table_name"], r["id"], label): r["cells"].get(label)
            for r in rows for label in labels[r["table_name"]]}


def brute_force_waves(pdf: pd.DataFrame) -> dict:
    out = {}
    pdf = pdf.assign(num=pd.to_numeric(pdf["resp"].where(pdf["resp"].str.fullmatch(r"[0-9]+")),
                                       errors="coerce"))
    for (table, wave), g in pdf.groupby(["table_name", "wave"], dropna=False):
        out[(table, wave)] = [len(g), g["id"].nunique(), int(g["num"].count()), False]
    for table in pdf["table_name"].unique():
        waves = {w: v[0] for (t, w), v in out.items() if t == table and not pd.isna(w)}
        if waves:
            top = max(waves.values())
            out[(table, min(w for w, c in waves.items() if c == top))][3] = True
    return out


def test_wave_profile_and_maps_on_hot_keys(spark, skewed):
    pdf = skewed.toPandas()
    got = {(r["table_name"], r["wave"]): [r["rows"], r["respondents"], r["answered"], r["is_modal"]]
           for r in diagnostics.wave_profile(skewed).collect()}
    assert got == brute_force_waves(pdf)
    assert_close(spark_maps(skewed), brute_force_mean(pdf))


def test_hot_table_and_respondent(spark, skewed):
    expected = brute_force_mean(skewed.toPandas())
    assert ("hot", "H", "3") in expected
    assert_close(spark_mean(skewed), expected)


def test_with_skew_splitting_forced(spark, skewed):
    expected = brute_force_mean(skewed.toPandas())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert_close(spark_mean(skewed), expected)
        assert_close(spark_maps(skewed), expected)
        kept = reshape.filter_sparse_ids(skewed)
        assert kept.where("table_name = 'hot' AND id = 'H'").count() == \
            skewed.where("table_name = 'hot' AND id = 'H' AND wave = 1").count()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_item_profile_on_hot_keys(spark, skewed):
    pdf = skewed.toPandas()
    expected = {}
    for table, t in pdf.groupby("table_name"):
        waves = t["wave"].dropna().value_counts()
        top = waves.max()
        t = t[(t["wave"] == min(w for w, c in waves.items() if c == top)) & t["item"].notna()]
        t = t.assign(label=[x[5:] if x.startswith("item_") else x for x in t["item"]],
                     num=pd.to_numeric(t["resp"].where(t["resp"].str.fullmatch(r"[0-9]+")),
                                       errors="coerce"))
        for label, g in t.groupby("label"):
            expected[(table, label)] = (len(g), g["id"].nunique(), int(g["num"].count()),
                                        g["num"].nunique(), g["num"].mean())
    got = {(r["table_name"], r["item"]): (r["rows"], r["respondents"], r["answered"],
                                          r["categories"], r["mean"])
           for r in diagnostics.item_profile(skewed).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key][:4] == value[:4], key
        assert got[key][4] == pytest.approx(value[4]), key


def test_rows_of_one_table_are_dealt_out_without_a_broadcast(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matrix = reshape.response_matrix(skewed, "mean")
        plan = matrix._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(table_name#\d+, _salt", plan)
        assert re.search(r"hashpartitioning\(table_name#\d+, id#\d+", plan)
        assert matrix.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
