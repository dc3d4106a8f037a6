"""The corpus operators applied to the tables of a data folder.

Tokenizer files are looked up in the folder named by the environment variable
``TOKENIZER_DIR``; archives are written below the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemwise.llm import (byte_pairs, fingerprints, license_scan, packing, quality_classifier, quality_rules,
                          shingle_join, source_mixing, toxicity, url_filter, warc)
from itemwise.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the learnt rules' verdict for every document."""
    return quality_rules.judge(_table(spark, data_dir, "documents"),
                               _table(spark, data_dir, "labels"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score between 0 and 1 for every document."""
    return quality_classifier.score_quality(_table(spark, data_dir, "documents"),
                                            _table(spark, data_dir, "labels"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload facts and record type."""
    folder = fresh_dir(spark, "warc")
    files = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(files, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_scan.scan(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a stream that mixes sources to tempered weights."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", F.length("text").cast("long").alias("size"))
    return source_mixing.mix(docs, F.col("size"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score between 0 and 1 for every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"),
                                   _table(spark, data_dir, "labels"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_path())


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    tokens = byte_pairs.encode_documents(_table(spark, data_dir, "documents"), path, with_text=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under links of 85 % shared four-word shingles."""
    return shingle_join.link_documents(_table(spark, data_dir, "documents"), words=4, percent=85)
