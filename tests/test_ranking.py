"""Ranks over many wide rows: every row is kept and numbered exactly."""

from pyspark.sql import functions as F

from itemwise.operators import listing

N = 100_000


def test_list_tables_ranks_a_large_listing(spark):
    name = F.format_string("study_%07d", F.floor(F.col("id") / 2))
    rows = spark.range(N).select(
        F.lit("main").alias("source"), F.lit(1).alias("dataset_pos"),
        F.sha2(F.col("id").cast("string"), 512).alias("dataset"), name.alias("name"))
    responses = spark.createDataFrame([(1, "study_0000003", "p")],
                                      "row_no long, table_name string, id string")
    got = listing.list_tables(rows, responses)
    # Two rows share each name, so ranks run 1, 1, 3, 3, ...
    expected = F.substring("name", 7, 7).cast("long") * 2 + 1
    assert got.count() == N
    assert got.where(F.col("rank") != expected).count() == 0
