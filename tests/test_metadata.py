"""Side tables of invented studies, with every expected row worked out by hand."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from itemwise.operators import catalog, listing, profile
from itemwise.sources.metadata import load_stats

STATS = ("table string, n_responses long, n_participants long, n_items long, n_categories long, "
         "responses_per_participant double, responses_per_item double, density double, "
         "variables string, longitudinal boolean")
TAGS = ("table string, construct_type string, construct_name string, age_range string, "
        "child_age__for_child_focused_studies_ string, sample string, item_format string, "
        "measurement_tool string, primary_language_s_ string, n_categories long")
BIBLIO = ("table string, Description string, Reference_x string, DOI__for_paper_ string, "
          "URL__for_data_ string, Derived_License string, BibTex string")
NAN = float("nan")

STATS_ROWS = [
    ("Alpha", 100, 10, 10, None, 10.0, 10.0, 1.0, "id|item|resp", False),
    ("alpha", 90, 9, 10, 5, 10.0, 9.0, NAN, "id|item|resp", True),  # another spelling of Alpha
    ("gone", 7, 7, 1, 2, 1.0, 7.0, 1.5, None, None),
]
TAG_ROWS = [
    ("ALPHA", "Cognitive", "NA", "Adult", None, "Clinic", "Likert", None, "eng", 4),
    ("ALPHA", "Affective", "Mood", "Adult", None, "Clinic", "Likert", None, "eng", 3),
    ("gone", "NA", None, None, None, None, None, None, None, None),
    ("beta", None, "Reading", None, "7", None, None, "Form B", "deu", 2),
]
BIBLIO_ROWS = [("alpha", "A study", "Doe 2001", "10.1/a", None, "CC BY 4.0", "@misc{a, title={A}}"),
               ("gone", "Old", None, None, None, None, None),
               ("gone", "Old", None, None, None, None, None)]
LISTING_ROWS = [("main", 1, "one", "Alpha"), ("main", 2, "two", "ALPHA"), ("main", 2, "two", "beta"),
                ("sim", 1, "made", "gone"), ("text", 1, "texts", "alpha__items"),
                ("text", 1, "texts", "notes")]


@pytest.fixture(scope="module")
def side(spark):
    return {
        "stats": spark.createDataFrame(STATS_ROWS, STATS),
        "tags": spark.createDataFrame(TAG_ROWS, TAGS),
        "biblio": spark.createDataFrame(BIBLIO_ROWS, BIBLIO),
        "listing": spark.createDataFrame(
            LISTING_ROWS, "source string, dataset_pos int, dataset string, name string"),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_statistics_keep_rows_and_types(side):
    got = load_stats(side["stats"].unionByName(side["stats"].limit(1)))
    assert got.schema == side["stats"].schema
    expected = [tuple(None if x is not None and x != x else x for x in r) for r in STATS_ROWS]
    assert rows(got) == sorted(expected + expected[:1], key=repr)


def test_metadata_is_combined_per_table_with_statistics(side):
    got = {r["table"]: r for r in catalog.combine_metadata(
        side["stats"], side["tags"], side["biblio"]).collect()}
    # 'Alpha' sorts before 'alpha'; of its tags, the row that starts with 'Affective' is smaller.
    assert set(got) == {"Alpha", "gone"}
    alpha, gone = got["Alpha"], got["gone"]
    assert (alpha["n_responses"], alpha["n_categories"], alpha["tag_n_categories"]) == (100, None, 3)
    assert (alpha["construct_name"], alpha["Reference_x"]) == ("Mood", "Doe 2001")
    assert (gone["construct_type"], gone["Description"], gone["BibTex"]) == ("NA", "Old", None)


def test_rows_of_listed_tables_are_reported(side):
    got = [(r["side"], r["table"], json.loads(r["row_json"])) for r in catalog.stale_report(
        side["tags"], side["biblio"], side["listing"]).collect()]
    shared = {"age_range": "Adult", "sample": "Clinic", "item_format": "Likert",
              "primary_language_s_": "eng"}
    expected = [
        ("tags", "ALPHA", {"construct_type": "Cognitive", "construct_name": "NA",
                           "n_categories": 4, **shared}),
        ("tags", "ALPHA", {"construct_type": "Affective", "construct_name": "Mood",
                           "n_categories": 3, **shared}),
        ("tags", "beta", {"construct_name": "Reading", "n_categories": 2, "primary_language_s_": "deu",
                          "child_age__for_child_focused_studies_": "7", "measurement_tool": "Form B"}),
        ("biblio", "alpha", {"Description": "A study", "Reference_x": "Doe 2001",
                             "DOI__for_paper_": "10.1/a", "Derived_License": "CC BY 4.0",
                             "BibTex": "@misc{a, title={A}}"}),
    ]
    assert len(got) == 4 and all(row in got for row in expected)


def test_one_table_is_described_as_a_record(side):
    built = catalog.build_catalog(side["listing"], side["stats"], side["tags"], side["biblio"])
    (got,) = catalog.table_info(built, "aLPHa").collect()
    assert got.asDict(recursive=True) == {
        "name": "Alpha", "dataset": "one", "has_item_text": True,
        "stats": {"n_responses": 100, "n_participants": 10, "n_items": 10, "n_categories": 3,
                  "responses_per_participant": 10.0, "responses_per_item": 10.0, "density": 1.0,
                  "variables": "id|item|resp", "longitudinal": False},
        "tags": {"construct_type": "Affective", "construct_name": "Mood", "age_range": "Adult",
                 "child_age": None, "sample": "Clinic", "item_format": "Likert",
                 "measurement_tool": None, "language": "eng"},
        "biblio": {"description": "A study", "reference": "Doe 2001", "doi": "10.1/a", "url": None,
                   "license": "CC BY 4.0", "bibtex": "@misc{a, title={A}}"}}
    (beta,) = catalog.table_info(built, "beta").collect()
    assert beta["stats"]["n_responses"] is None and beta["stats"]["n_categories"] == 2
    assert not beta["has_item_text"] and beta["dataset"] == "two"
    assert catalog.table_info(built, "gone").count() == 0


def test_sources_are_summed_up(spark):
    props = spark.createDataFrame(
        [("main", 1, 3, 1 << 30, 86_400_000, 90_000_000), ("main", 2, 4, 1 << 29, None, 86_400_001),
         ("sim", 1, 5, 0, None, None)],
        "source string, dataset_pos int, tableCount long, totalNumBytes long, createdAt long, "
        "updatedAt long")
    got = listing.source_summary(props).withColumns(
        {c: F.unix_micros(c) for c in ("created", "updated")})
    assert rows(got) == [("main", 7, 1.5, 86_400_000_000, 90_000_000_000), ("sim", 5, 0.0, None, None)]


def test_variables_are_those_with_a_value(spark):
    day = datetime(2020, 1, 1, tzinfo=timezone.utc)
    responses = spark.createDataFrame(
        [(1, "a", "p", "i", None, None, None, None), (2, "a", "p", None, "NA", None, "r", None),
         (3, "b", "p", "i", "1", 1, None, None), (4, "c", None, "i", "1", None, None, day)],
        "row_no long, table_name string, id string, item string, resp string, wave int, "
        "rater string, date timestamp")
    assert rows(profile.profile_variables(responses)) == [
        ("a", "id|item|resp|rater", False), ("b", "id|item|resp|wave", True),
        ("c", "item|resp|date", True)]


def test_listings_of_both_datasets_are_stacked(side):
    assert rows(listing.union_listings(side["listing"])) == [
        (1, "one", "Alpha"), (2, "two", "ALPHA"), (2, "two", "beta")]
