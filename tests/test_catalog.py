"""Catalog build, search and facets on a hand-built catalog; citations on invented entries."""

import pytest
from pyspark.sql import functions as F

from itemwise.operators import catalog, search
from itemwise.operators.listing import item_text, list_tables, tables_with_item_text

CATALOG_SCHEMA = ("name string, n_responses long, density double, variables string, "
                  "construct_type string, longitudinal boolean, license string")
# Invented catalog rows; 'eps' is listed but has no metadata.
CATALOG_ROWS = [
    ("Alpha", 1000, 1.0, "id|item|resp|cov_age", "Cognitive, Personality", False, "CC BY 4.0"),
    ("beta", 5000, 0.5, "id| item| resp| wave| RT", "Cognitive", True, "CC0"),
    ("gamma", 200, 0.2, "id|item|resp|covid", None, False, "CC BY 4.0"),
    ("delta", 800, 1.5, "id|item|resp|date", "cognitive", True, None),
    ("eps", None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def cat(spark):
    return spark.createDataFrame(CATALOG_ROWS, CATALOG_SCHEMA)


def names(df):
    return [r["name"] for r in df.orderBy("rank").collect()]


@pytest.mark.parametrize("criteria,expected", [
    ({}, ["Alpha", "beta"]),
    ({"density": None}, ["Alpha", "beta", "delta", "eps", "gamma"]),
    ({"var": "cov_", "density": None}, ["Alpha", "gamma"]),
    ({"var": "cov_", "density": None, "strict_prefix": True}, ["Alpha"]),
    ({"var": ["rt", "wave"]}, ["beta"]),
    ({"construct_type": "Cognitive", "density": None}, ["Alpha", "beta"]),
    ({"n_responses": [None, 1000], "density": None}, ["Alpha", "delta", "gamma"]),
    ({"n_responses": (800,), "density": None}, ["delta"]),
    ({"longitudinal": False, "density": None}, ["Alpha", "gamma"]),
    ({"license": ["CC0", "CC BY 4.0"], "density": None}, ["Alpha", "beta", "gamma"]),
])
def test_search(cat, criteria, expected):
    assert names(search.search(cat, **criteria)) == expected


def test_search_ranks_are_consecutive(cat):
    ranks = [r["rank"] for r in search.search(cat, density=None).orderBy("rank").collect()]
    assert ranks == [1, 2, 3, 4, 5]


def test_bad_criteria_raise(cat):
    with pytest.raises(search.SearchError):
        search.search(cat, colour="red")
    with pytest.raises(search.SearchError):
        search.search(cat, n_responses=[1, 2, 3])


def test_density_removed(cat):
    row = search.density_removed(cat).first()
    assert (row["total"], row["removed"]) == (5, 3)


def test_describe_numeric(cat):
    row = search.describe_numeric(cat, "n_responses").first()
    assert (row["min"], row["max"], row["mean"], row["median"]) == (200, 5000, 1750, 900)
    assert row["std"] == pytest.approx(2193.17, abs=0.01)
    assert (row["count"], row["null_count"]) == (4, 1)


def test_describe_numeric_all_null(spark):
    empty = spark.createDataFrame([(None,), (None,)], "n_items long")
    row = search.describe_numeric(empty, "n_items").first()
    assert row["min"] is None and row["std"] is None and row["count"] == 0


def test_describe_tags_and_facets(cat):
    tags = {r["value"]: (r["count"], r["rank"])
            for r in search.describe_tags(cat, "construct_type").collect()}
    assert tags == {"Cognitive": (1, 1), "Cognitive, Personality": (1, 2), "cognitive": (1, 3)}
    facets = {(r["facet"], r["value"]): (r["count"], r["rank"])
              for r in search.facet_summary(cat, {"license": "license"}).collect()}
    assert facets == {("license", "CC BY 4.0"): (2, 1), ("license", "CC0"): (1, 2)}


def test_describe_longitudinal_and_variables(cat):
    flags = {r["value"]: r["count"] for r in search.describe_longitudinal(cat).collect()}
    assert flags == {True: 2, False: 2}
    var = {r["value"]: r["count"] for r in search.describe_variables(cat).collect()}
    assert var["id"] == 4 and var["RT"] == 1 and var["cov_age"] == 1


def test_top_tokens(spark):
    df = spark.createDataFrame([("a, b",), ("b",), ("b, c, c",), (None,)], "construct_name string")
    got = [(r["token"], r["count"], r["rank"]) for r in
           search.top_tokens(df, "construct_name", 2).orderBy("rank").collect()]
    assert got == [("b", 3, 1), ("a", 1, 2)]


def test_tokenize_tags(spark):
    tags = spark.createDataFrame([("t", "A, B", "NA"), ("t", None, " x ,,y")],
                                 "table string, construct_type string, sample string")
    got = sorted(tuple(r) for r in search.tokenize_tags(tags, ["construct_type", "sample"]).collect())
    assert got == [("t", "construct_type", 1, "A"), ("t", "construct_type", 2, "B"),
                   ("t", "sample", 1, "x"), ("t", "sample", 2, "y")]


LISTING_SCHEMA = "source string, dataset_pos int, dataset string, name string"
LISTING = [
    ("main", 1, "core", "Alpha"), ("main", 1, "core", "beta"), ("main", 1, "core", "gamma"),
    ("main", 2, "extra", "ALPHA"), ("sim", 1, "simulated", "s1"),
    ("text", 1, "texts", "Alpha__items"), ("text", 1, "texts", "notes"),
]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(LISTING, LISTING_SCHEMA)


def test_item_text_companions(spark, listing):
    assert [r["name"] for r in tables_with_item_text(listing).collect()] == ["alpha"]
    flags = {r["name"]: r["has_item_text"] for r in catalog.item_text_flags(listing).collect()}
    assert flags == {"Alpha": True, "ALPHA": True, "beta": False, "gamma": False}
    texts = spark.createDataFrame([("ALPHA__items", "1", "How are you?", "en"),
                                   ("beta__items", "1", "x", "en")],
                                  "items_table string, item string, item_text string, lang string")
    assert item_text(texts, listing, "alpha").count() == 1
    assert item_text(texts, listing, "beta").count() == 0


def test_main_tables_take_first_dataset(listing):
    got = {r["name"]: r["source_dataset"] for r in catalog.main_tables(listing).collect()}
    assert got == {"Alpha": "core", "beta": "core", "gamma": "core"}


def test_list_tables_counts_rows_and_columns(spark, listing):
    responses = spark.createDataFrame([(1, "Alpha", "1", None), (2, "Alpha", "2", None),
                                       (3, "s1", "1", "x")],
                                      "row_no long, table_name string, id string, rater string")
    got = {(r["source"], r["name"]): (r["num_rows"], r["variable_count"], r["rank"])
           for r in list_tables(listing, responses).collect()}
    assert got[("main", "Alpha")] == (2, 1, 2)
    assert got[("main", "ALPHA")] == (0, 0, 1)
    assert got[("sim", "s1")] == (1, 2, 7)


def test_build_catalog_picks_smallest_rows_and_nulls_na(spark, listing):
    stats = spark.createDataFrame([("alpha", 10, None), ("Alpha", 20, 3)],
                                  "table string, n_responses long, n_categories long")
    for col, dtype in [("n_participants", "long"), ("n_items", "long"),
                       ("responses_per_participant", "double"), ("responses_per_item", "double"),
                       ("density", "double"), ("variables", "string"), ("longitudinal", "boolean")]:
        stats = stats.withColumn(col, F.lit(None).cast(dtype))
    tag_cols = catalog.TAG_COLUMNS
    tags = spark.createDataFrame([("ALPHA", "NA", 5)], "table string, construct_type string, "
                                                       "n_categories long")
    for col in tag_cols[1:]:
        tags = tags.withColumn(col, F.lit("NA"))
    tags = tags.select("table", *tag_cols, "n_categories")
    biblio = spark.createDataFrame([], "table string, " + ", ".join(
        f"{c} string" for c in catalog.BIBLIO_COLUMNS))
    rows = {r["name"]: r for r in catalog.build_catalog(listing, stats, tags, biblio).collect()}
    assert rows["Alpha"]["n_responses"] == 20
    assert rows["Alpha"]["n_categories"] == 3
    assert rows["Alpha"]["construct_type"] is None and rows["Alpha"]["has_item_text"] is True
    assert rows["beta"]["n_responses"] is None and rows["beta"]["has_item_text"] is False


# Invented bibliography and DOI lookup, made up for the test.
BIBLIO = [
    ("Alpha", None, None, None, None, None, "  @article{k1, title={T}}  "),
    ("beta", None, None, " 10.1/b ", None, None, "n/a"),
    ("gamma", None, None, None, None, None, "pending"),
]
DOIS = [("10.1/b", "@book{k2, year={2020}}")]


@pytest.fixture(scope="module")
def biblio(spark):
    return spark.createDataFrame(BIBLIO, "table string, " + ", ".join(
        f"{c} string" for c in catalog.BIBLIO_COLUMNS))


@pytest.fixture(scope="module")
def dois(spark):
    return spark.createDataFrame(DOIS, "doi string, bibtex string")


def test_describe_tags_split_counts_tokens(cat):
    got = {r["value"]: (r["count"], r["rank"])
           for r in search.describe_tags(cat, "construct_type", split=True).collect()}
    assert got == {"Cognitive": (2, 1), "Personality": (1, 2), "cognitive": (1, 3)}


def test_item_text_coverage(spark):
    from itemwise.operators.listing import item_text_coverage
    listing = spark.createDataFrame(
        [("text", "T__items"), ("text", "other__items"), ("text", "notes"), ("main", "t")],
        "source string, name string")
    labels = spark.createDataFrame([("t", "1"), ("t", "2"), ("x", "1")],
                                   "table_name string, item string")
    # Invented wordings; ghost__items has no listed companion and is ignored.
    texts = spark.createDataFrame(
        [("t__items", "item_1", "How often?"), ("t__items", "3", "Why?"),
         ("ghost__items", "1", "Unused")], "items_table string, item string, item_text string")
    got = {tuple(r) for r in item_text_coverage(labels, texts, listing).collect()}
    assert got == {("t", "1", True, True), ("t", "2", True, False), ("t", "3", False, True)}
