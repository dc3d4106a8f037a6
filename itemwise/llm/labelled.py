"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str,
                   max_rows: int = MAX_ROWS) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents that are not held out.

    Labelled ids are drawn by hash, so the same tables give the same sample. Rows with a
    null id or label are left out. The drawn ids are broadcast: ``max_rows`` bounds them.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()
                         & ~held_out(F.col("doc_id")))
    drawn = (known.groupBy("doc_id").agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
