"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has written. All but the last return documents with
their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.llm import packing, quality_rules, shingle_join, source_mixing, toxicity
from itemwise.llm.queries import tokenizer_path
from itemwise.session import fresh_dir


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality_rules.keep_good(docs, _labels(spark, data_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are not toxic."""
    return toxicity.keep_civil(docs, _labels(spark, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.keep_one(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order documents so that every stretch holds the sources by weight, repeating small ones."""
    return (source_mixing.mix(docs, F.length("text").cast("long"))
            .orderBy("mix_slot", "doc_id").select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences, in the order in which they were written."""
    ordered = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.row_index").alias("row"))
    return packing.pack(ordered, tokenizer_path(), order=("file", "row"))


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
