"""Hand-worked reshape cases on a dozen invented responses, plus error paths and properties."""

import pytest
from pyspark.sql import functions as F

from itemwise.operators import diagnostics, reshape
from itemwise.operators.dedup import dedup_responses

# Invented responses: id 1 answers item 1 three times (once as item_1), id 3 is sparse,
# wave 2 holds two late rows.
ROWS = [
    (1, "1", "1", "3", 1, "a"),
    (2, "1", "item_1", "1", 1, "b"),
    (3, "1", "1", "1", 1, "a"),
    (4, "1", "2", "NA", 1, "a"),
    (5, "1", "2", "4", 1, "a"),
    (6, "1", "10", "2", 1, "a"),
    (7, "2", "1", "5", 1, "a"),
    (8, "2", "1", "2", 1, "c"),
    (9, "2", "2", "oops", 1, "a"),
    (10, "3", "z", "", 1, "a"),
    (11, "1", "1", "0", 2, "a"),
    (12, "4", "2", "1", 2, "d"),
]
SCHEMA = "row_no long, id string, item string, resp string, wave int, rater string"


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("table_name", F.lit("t"))


def matrix(df):
    return {(r["id"], r["item"]): r["value"] for r in df.collect()}


def test_coercion_counts(responses):
    row = diagnostics.coercion_report(responses).first()
    assert (row["valid"], row["missing"], row["invalid"]) == (9, 2, 1)


def test_dedup_keeps_one_row_per_id_item_wave(responses):
    kept = dedup_responses(responses)
    assert kept.count() == 9
    assert kept.where("id = '1' AND wave = 1 AND item IN ('1', 'item_1')").count() == 2


def test_raters_and_modal_wave(responses):
    assert diagnostics.rater_count(responses).first()["raters"] == 4
    row = diagnostics.modal_wave_report(responses).first()
    assert (row["modal_wave"], row["rows_in_wave"]) == (1, 10)


def test_id_density(responses):
    dens = {r["id"]: r["density"] for r in diagnostics.id_density(responses).collect()}
    assert dens == {"1": 1.25, "2": 0.5, "3": 0.0}


def test_sparse_report_and_dropped_label(responses):
    rep = diagnostics.sparse_id_report(responses, 0.1).first()
    assert (rep["total"], rep["removed"]) == (3, 1)
    assert abs(rep["percent"] - 100 / 3) < 1e-9
    items = {r["item"] for r in reshape.response_matrix(responses).collect()}
    assert items == {"1", "10", "2"}


def test_duplicate_report(responses):
    rep = diagnostics.duplicate_report(responses).first()
    assert (rep["pairs"], rep["affected"], rep["surplus"]) == (5, 3, 4)
    assert rep["percent_affected"] == 60.0
    assert abs(rep["surplus_per_affected"] - 4 / 3) < 1e-12


@pytest.mark.parametrize("method,expected", [
    ("mean", {("1", "1"): 5 / 3, ("1", "10"): 2.0, ("1", "2"): 4.0,
              ("2", "1"): 3.5, ("2", "10"): None, ("2", "2"): None}),
    ("median", {("1", "1"): 1.0, ("1", "10"): 2.0, ("1", "2"): 4.0,
                ("2", "1"): 3.5, ("2", "10"): None, ("2", "2"): None}),
    ("mode", {("1", "1"): 1.0, ("1", "10"): 2.0, ("1", "2"): 4.0,
              ("2", "1"): 5.0, ("2", "10"): None, ("2", "2"): None}),
    ("first", {("1", "1"): 3.0, ("1", "10"): 2.0, ("1", "2"): None,
               ("2", "1"): 5.0, ("2", "10"): None, ("2", "2"): None}),
])
def test_matrix_methods(responses, method, expected):
    got = matrix(reshape.response_matrix(responses, method))
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value) if value is not None else got[key] is None


def test_mode_without_order_takes_smallest_tie(responses):
    got = matrix(reshape.response_matrix(responses.drop("row_no"), "mode", order_col=None))
    assert got[("2", "1")] == 2.0


def test_first_needs_an_order(responses):
    with pytest.raises(reshape.ReshapeError):
        reshape.response_matrix(responses.drop("row_no"), "first", order_col=None).collect()


def test_absent_wave_pools_all_waves(responses):
    got = matrix(reshape.response_matrix(responses, "mean", wave=9))
    assert {k[0] for k in got} == {"1", "2", "4"}
    assert got[("1", "1")] == pytest.approx(1.25)


def test_unknown_method_and_missing_columns_raise(responses):
    with pytest.raises(reshape.ReshapeError, match="sum"):
        reshape.response_matrix(responses, "sum")
    with pytest.raises(reshape.ReshapeError, match="resp"):
        reshape.response_matrix(responses.drop("resp"))
    with pytest.raises(reshape.ReshapeError, match="id, resp"):
        reshape.project_responses(responses.drop("resp", "id"))


def test_timestamped_table_is_refused(spark, responses):
    dated = responses.withColumn("date", F.current_timestamp()).withColumn("table_name", F.lit("d"))
    both = responses.withColumn("date", F.lit(None).cast("timestamp")).unionByName(dated)
    assert {r["table_name"] for r in reshape.response_matrix(both).collect()} == {"t"}
    assert [r["table_name"] for r in reshape.refused_tables(both).collect()] == ["d"]
    assert {r["table_name"] for r in reshape.project_responses(both).collect()} == {"t"}


def test_stacked_run_equals_per_table_runs(spark, responses):
    other = responses.withColumn("table_name", F.lit("u")).where("row_no <> 7")
    stacked = {(r["table_name"], r["id"], r["item"]): r["value"]
               for r in reshape.response_matrix(responses.unionByName(other)).collect()}
    single = {}
    for part in (responses, other):
        for r in reshape.response_matrix(part).collect():
            single[(r["table_name"], r["id"], r["item"])] = r["value"]
    assert stacked == single


def test_methods_agree_without_repeats(spark, responses):
    once = dedup_responses(responses.withColumn("item", F.regexp_replace("item", "^item_", "x_")))
    once = once.where("wave = 1")
    values = [matrix(reshape.response_matrix(once, m)) for m in reshape.METHODS]
    assert all(v == values[0] for v in values[1:])


def test_pivot_round_trip(spark, responses):
    long_form = reshape.response_matrix(responses).drop("table_name")
    wide = reshape.pivot_matrix(long_form)
    assert wide.columns == ["id", "1", "10", "2"]
    back = {}
    for row in wide.collect():
        for label in ["1", "10", "2"]:
            back[(row["id"], label)] = row[label]
    assert back == matrix(long_form)


def test_pivot_keeps_awkward_labels_apart(spark):
    cells = spark.createDataFrame(
        [("1", "Q", 1.0), ("1", "q", 2.0), ("1", "a.b", 3.0), ("1", "id", 4.0)],
        "id string, item string, value double")
    wide = reshape.pivot_matrix(cells)
    assert wide.columns == ["id", "Q", "a.b", "id_2", "q_2"]
    assert list(wide.first()) == ["1", 1.0, 3.0, 4.0, 2.0]


def test_select_and_sparse_filters_keep_columns(responses):
    waved = reshape.select_wave(responses)
    assert waved.columns == responses.columns and waved.count() == 10
    kept = reshape.filter_sparse_ids(responses)
    assert kept.columns == responses.columns
    assert {r["id"] for r in kept.collect()} == {"1", "2"}


def test_dropped_keys(spark):
    # Invented rows with missing ids and items, made up for the test.
    rows = [(1, None, "1", "1", 1), (2, "1", None, "1", 1), (3, "1", "1", "1", 1),
            (4, None, None, "1", 2)]
    df = spark.createDataFrame(rows, "row_no long, id string, item string, resp string, wave int") \
        .withColumn("table_name", F.lit("t"))
    row = diagnostics.dropped_keys_report(df).first()
    assert (row["null_item_rows"], row["null_id_rows"]) == (1, 1)


def test_same_results_without_broadcast(spark, responses):
    stacked = responses.unionByName(responses.withColumn("table_name", F.lit("u")))
    expected = {m: matrix(reshape.response_matrix(stacked, m)) for m in reshape.METHODS}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for method in reshape.METHODS:
            assert matrix(reshape.response_matrix(stacked, method)) == expected[method]
        assert reshape.filter_sparse_ids(stacked).count() == 2 * 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_then_matrix_equals_its_parts(spark, data_root):
    import os
    from itemwise.plans.loading import fetch_dedup_wide
    from itemwise.sources import TableStore
    folder = os.path.join(data_root, "odd")
    store = TableStore(spark, folder)
    names = store.listing().where("source = 'main'").select(F.col("name").alias("table_name"))
    rows = store.responses().join(names.distinct(), "table_name", "left_semi")
    expected = {(r["table_name"], r["id"], r["item"]): r["value"]
                for r in reshape.response_matrix(dedup_responses(rows)).collect()}
    got = {(r["table_name"], r["id"], r["item"]): r["value"]
           for r in fetch_dedup_wide(spark, folder).collect()}
    assert got == expected and len(got) > 0


def test_single_table_frame_without_table_name(spark, responses):
    one = responses.drop("table_name")
    got = reshape.response_matrix(one, "mean")
    assert got.columns == ["id", "item", "value"]
    assert {(r["id"], r["item"]): r["value"] for r in got.collect()} == \
        matrix(reshape.response_matrix(responses, "mean"))
    assert reshape.collapse_cells(one, "first").columns == ["id", "item", "value"]
    assert reshape.pivot_matrix(got).columns == ["id", "1", "10", "2"]


def test_wave_profile(spark, responses):
    # Invented table u: a tie between waves 1 and 2, rows without a wave, a null id.
    extra = spark.createDataFrame([
        (20, "a", "1", "1", 1, None), (21, "b", "1", "x", 2, None),
        (22, None, "1", "2", None, None), (23, "a", "2", None, None, None),
    ], SCHEMA).withColumn("table_name", F.lit("u"))
    got = {(r["table_name"], r["wave"]): (r["rows"], r["respondents"], r["answered"], r["is_modal"])
           for r in diagnostics.wave_profile(responses.unionByName(extra)).collect()}
    assert got == {
        ("t", 1): (10, 3, 7, True), ("t", 2): (2, 2, 2, False),
        ("u", 1): (1, 1, 1, True), ("u", 2): (1, 1, 0, False), ("u", None): (2, 1, 1, False),
    }


def test_maps_read_at_every_label_give_the_matrix(responses):
    maps = {(r["table_name"], r["id"]): r["cells"]
            for r in reshape.response_maps(responses, "mean").collect()}
    long = reshape.response_matrix(responses, "mean").collect()
    assert {(r["table_name"], r["id"]) for r in long} == set(maps)
    for r in long:
        assert maps[(r["table_name"], r["id"])].get(r["item"]) == r["value"]
    labels = {r["item"] for r in reshape.matrix_labels(responses).collect()}
    assert labels == {r["item"] for r in long}


def test_item_profile(responses):
    got = {r["item"]: (r["rows"], r["respondents"], r["answered"], r["categories"], r["mean"],
                       r["min"], r["max"])
           for r in diagnostics.item_profile(responses).collect()}
    # Wave 1 only; item_1 joins 1; 'NA', 'oops' and '' are not readable.
    assert got == {
        "1": (5, 2, 5, 4, 2.4, 1.0, 5.0), "2": (3, 2, 1, 1, 4.0, 4.0, 4.0),
        "10": (1, 1, 1, 1, 2.0, 2.0, 2.0), "z": (1, 1, 0, 0, None, None, None),
    }


def test_rater_agreement(spark):
    # Invented ratings: id 1 agreed (item 1 spelled two ways), id 2 disagreed, id 3 had one
    # rater twice, id 4 had an unreadable second rating, id 5 no rater; table q has no raters.
    rows = spark.createDataFrame([
        (1, "r", "1", "1", "2", 1, "a"), (2, "r", "1", "item_1", "2", 1, "b"),
        (3, "r", "2", "1", "3", 1, "a"), (4, "r", "2", "1", "4", 1, "b"),
        (5, "r", "3", "1", "1", 1, "a"), (6, "r", "3", "1", "2", 1, "a"),
        (7, "r", "4", "1", "oops", 1, "b"), (8, "r", "4", "1", "1", 1, "a"),
        (9, "r", "5", "1", "1", 1, None), (10, "q", "1", "1", "1", 1, None),
    ], "row_no long, table_name string, id string, item string, resp string, wave int, "
       "rater string")
    got = [tuple(r) for r in diagnostics.rater_agreement(rows).collect()]
    assert got == [("r", 4, 2, 1, 0.5)]


def test_wave_retention(spark):
    # Invented panel: wave 3 is the last; wave 2 is skipped by respondent b.
    rows = spark.createDataFrame([
        (1, "p", "a", 1), (2, "p", "a", 2), (3, "p", "a", 2), (4, "p", "b", 1), (5, "p", "b", 3),
        (6, "p", "c", 2), (7, "p", None, 1), (8, "p", "c", None), (9, "p", "d", 3),
    ], "row_no long, table_name string, id string, wave int")
    got = {r["wave"]: (r["next_wave"], r["respondents"], r["retained"], r["new_respondents"])
           for r in diagnostics.wave_retention(rows).collect()}
    assert got == {1: (2, 2, 1, 2), 2: (3, 2, 0, 1), 3: (None, 2, None, 1)}
