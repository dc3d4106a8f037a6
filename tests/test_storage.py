"""Writes read back: partitioned ingest, table exports, the citation file and catalog refresh."""

import os

import pytest
from pyspark.sql import functions as F

from itemwise.operators.reshape import ReshapeError
from itemwise.sources.catalog_store import read_catalog, refresh_catalog, versions
from itemwise.sources.export import export_table, write_text_file
from itemwise.sources.ingest import ingest_responses

SCHEMA = "row_no long, table_name string, id string, item string, resp string, rt double"
# Invented responses, made up for the test (one table name looks like a number on purpose).
ROWS = [(1, "a", "1", "1", " 3", float("nan")), (2, "a", "1", "1", " 3", float("nan")),
        (3, "b", "2", "1", "NA", 1.5), (4, "Digits_01", None, "2", "x", None)]


@pytest.fixture
def responses(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_ingest_writes_each_row_once_and_only_its_partitions(spark, scratch, responses):
    target = os.path.join(scratch, "responses")
    out = ingest_responses(responses, target)
    assert out.count() == 4 and out.columns[4:6] == ["resp", "resp_raw"]
    parts = sorted(p for p in os.listdir(target) if p.startswith("table_name="))
    assert parts == ["table_name=Digits_01", "table_name=a", "table_name=b"]
    ingest_responses(responses.where("table_name = 'a'"), target)
    again = spark.read.parquet(target)
    assert again.count() == 4
    aside = [p for p in os.listdir(scratch) if p.startswith("responses.replaced-")]
    assert len(aside) == 1
    assert os.listdir(os.path.join(scratch, aside[0])) == ["table_name=a"]
    assert again.where("table_name = 'b'").count() == 1
    row = again.where("row_no = 1").first()
    assert row["resp"] == 3.0 and row["rt"] is None


def test_failed_ingest_leaves_the_dataset_as_it_was(spark, scratch, responses):
    target = os.path.join(scratch, "responses")
    ingest_responses(responses, target)
    broken = responses.withColumn("item", F.raise_error(F.lit("lost input")).cast("string"))
    with pytest.raises(Exception, match="lost input"):
        ingest_responses(broken, target)
    assert spark.read.parquet(target).count() == 4
    ingest_responses(responses, target)
    assert spark.read.parquet(target).count() == 4


def test_ingest_names_every_missing_column(spark, scratch, responses):
    target = os.path.join(scratch, "never")
    with pytest.raises(ReshapeError, match="id, resp"):
        ingest_responses(responses.drop("id", "resp"), target)
    assert not os.path.exists(target)


def test_export_table_csv_and_errors(spark, scratch, responses):
    listing = spark.createDataFrame([("sim", 1, "s", "b"), ("comp", 1, "c", "b")],
                                    "source string, dataset_pos int, dataset string, name string")
    path = os.path.join(scratch, "b_csv")
    result = export_table(responses, listing, "b", path, fmt="csv")
    assert result.source == "sim" and result.rows.count() == 1
    back = spark.read.option("header", "true").csv(path)
    assert back.columns == responses.columns and back.first()["resp"] == "NA"
    with pytest.raises(Exception):
        export_table(responses, listing, "b", path, fmt="csv")
    export_table(responses.withColumn("resp", F.lit("7")), listing, "b", path, fmt="csv",
                 overwrite=True)
    assert spark.read.option("header", "true").csv(path).first()["resp"] == "7"
    aside = [n for n in os.listdir(scratch) if n.startswith("b_csv.replaced-")]
    assert len(aside) == 1
    earlier = spark.read.option("header", "true").csv(os.path.join(scratch, aside[0]))
    assert earlier.first()["resp"] == "NA"
    missing = export_table(responses, listing, "a", os.path.join(scratch, "a_csv"))
    assert missing.status == "not found" and not os.path.exists(os.path.join(scratch, "a_csv"))


def test_text_file_one_entry_then_blank_line(spark, scratch):
    # Invented citation entries, made up for the test.
    entries = spark.createDataFrame([(2, "@b{y,\n t={é}}"), (1, "@a{x, t={$1}}")],
                                    "ord int, bibtex string")
    path = os.path.join(scratch, "refs.bib")
    assert write_text_file(entries, "bibtex", "ord", path)
    with open(path, encoding="utf-8") as fh:
        assert fh.read() == "@a{x, t={$1}}\n\n@b{y,\n t={é}}\n\n"
    assert write_text_file(entries.where("ord = 1"), "bibtex", "ord", path)
    with open(path, encoding="utf-8") as fh:
        assert fh.read() == "@a{x, t={$1}}\n\n"
    names = sorted(os.listdir(scratch))
    assert names[0] == "refs.bib" and len(names) == 2 and names[1].startswith("refs.bib.replaced-")
    with open(os.path.join(scratch, names[1]), encoding="utf-8") as fh:
        assert fh.read() == "@a{x, t={$1}}\n\n@b{y,\n t={é}}\n\n"
    empty = os.path.join(scratch, "none.bib")
    assert not write_text_file(entries.limit(0), "bibtex", "ord", empty)
    assert not os.path.exists(empty)


def test_refresh_appends_only_changes(spark, scratch):
    schema = "name string, n long"
    path = os.path.join(scratch, "catalog")
    first = spark.createDataFrame([("A", 1), ("b", 2), ("c", 3)], schema)
    current, appended = refresh_catalog(first, path)
    assert appended == 3 and sorted(map(tuple, current.collect())) == [("A", 1), ("b", 2), ("c", 3)]
    _, appended = refresh_catalog(first, path)
    assert appended == 0 and versions(spark, path) == [1]
    second = spark.createDataFrame([("a", 1), ("b", 5), ("d", None)], schema)
    current, appended = refresh_catalog(second, path)
    assert appended == 4
    assert sorted(map(tuple, current.collect()), key=str) == sorted(map(tuple, second.collect()),
                                                                     key=str)
    assert versions(spark, path) == [1, 2]
    assert sorted(map(tuple, read_catalog(spark, path, second.schema).collect()), key=str) == \
        sorted(map(tuple, second.collect()), key=str)


def test_refresh_skips_unfinished_version(spark, scratch):
    schema = "name string, n long"
    path = os.path.join(scratch, "catalog")
    refresh_catalog(spark.createDataFrame([("a", 1)], schema), path)
    os.makedirs(os.path.join(path, "version=2"))
    current, appended = refresh_catalog(spark.createDataFrame([("a", 2)], schema), path)
    assert appended == 1 and versions(spark, path) == [1, 3]
    assert [tuple(r) for r in current.collect()] == [("a", 2)]


def test_local_fallback_for_shared_dir(spark):
    from itemwise.session import fresh_dir, shared_dir
    assert shared_dir(spark)
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_fetch_by_listing(spark, responses):
    from itemwise.sources.loading import fetch_many, fetch_table, missing_tables
    listing = spark.createDataFrame([("main", 1, "m", "a"), ("sim", 1, "s", "b")],
                                    "source string, dataset_pos int, dataset string, name string")
    assert fetch_table(responses, listing, "a").count() == 2
    assert fetch_table(responses, listing, "b").count() == 0
    with pytest.raises(ValueError):
        fetch_table(responses, listing, "")
    req = spark.createDataFrame([("a",), ("a",), ("b",), ("zz",)], "name string")
    assert fetch_many(responses, listing, req).count() == 2
    assert sorted(r["name"] for r in missing_tables(req, listing).collect()) == ["b", "zz"]


def test_export_json_round_trip(spark, scratch, responses):
    listing = spark.createDataFrame([("main", 1, "m", "a")],
                                    "source string, dataset_pos int, dataset string, name string")
    path = os.path.join(scratch, "a_json")
    export_table(responses, listing, "a", path, fmt="json")
    back = spark.read.schema(responses.schema).json(path)
    assert sorted(r["row_no"] for r in back.collect()) == [1, 2]


def test_name_frame_checks_input(spark):
    from itemwise.sources.loading import name_frame
    assert [r["name"] for r in name_frame(spark, ["a", "b", "a"]).collect()] == ["a", "b"]
    with pytest.raises(ValueError):
        name_frame(spark, [])
    with pytest.raises(TypeError):
        name_frame(spark, ["a", 3])


def test_broadcast_limit_parsing(spark):
    from itemwise.operators.joins import broadcast_limit
    for value, expected in [("10MB", 10 << 20), ("1048576", 1 << 20), ("-1", -1), ("2g", 2 << 30)]:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
        assert broadcast_limit(spark) == expected
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_publish_replaces_by_version(spark, scratch):
    from itemwise.sources.versions import publish, read_latest, versions
    root = os.path.join(scratch, "stats")
    assert read_latest(spark, root) is None
    publish(spark.createDataFrame([("a", 1)], "table string, n long"), root)
    out = publish(spark.createDataFrame([("b", 2), ("c", 3)], "table string, n long"), root)
    assert out.count() == 2 and versions(spark, root) == [1, 2]
    assert sorted(r["table"] for r in read_latest(spark, root).collect()) == ["b", "c"]


def test_coerce_changes_only_resp_and_rt(spark):
    from itemwise.sources.loading import coerce
    df = spark.createDataFrame([(" 4", float("nan"), float("nan"))],
                               "resp string, rt double, score double")
    row = coerce(df).first()
    assert row["resp"] == 4.0 and row["resp_raw"] == " 4" and row["rt"] is None
    assert row["score"] != row["score"]


def test_fetch_from_ingested_dataset_prunes_partitions(spark, scratch, data_root):
    import contextlib
    import io

    from itemwise.sources import TableStore
    from itemwise.sources.loading import fetch_table
    raw = TableStore(spark, os.path.join(data_root, "sf0.001"))
    written = ingest_responses(raw.responses(), os.path.join(scratch, "responses.parquet"))
    ingested = TableStore(spark, scratch).responses(written.schema)
    name = "pooled_classroom_panel"
    got = fetch_table(ingested, raw.listing(), name)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    assert f"PartitionFilters: [isnotnull(table_name" in out.getvalue()
    assert f"(table_name#" in out.getvalue() and name in out.getvalue()
    expected = fetch_table(raw.responses(), raw.listing(), name)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()),
                                                                 key=str)
