"""Quality rules: boosted trees over document statistics that can only get stricter.

The trees learn from labelled documents which mix of statistics marks a bad text. Chosen
statistics are constrained: more repeated words, duplicate lines, doubled words or symbols
can never raise a document's score, so a rule learnt from few examples stays a sane rule.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemwise.llm import boosted_trees
from itemwise.llm.document_stats import COUNTS, FEATURES, measure
from itemwise.llm.labelled import training_texts

#: Statistics that never raise the score as they grow.
NEVER_BETTER = ["symbol_share", "duplicate_line_share", "repeated_word_share",
                "doubled_word_share", "exclamation_share"]
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.3

_VERDICT = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,"
            "n_repeat_words:long,score:double>")


def feature_table(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of a bounded sample of ``text, label`` rows."""
    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return pd.Series([measure(t)[1] for t in text])

    rows = sample.select(features("text").alias("x"), F.col("label").cast("double")).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    order = np.lexsort(np.column_stack([x, rows["label"]]).T)  # the same fit for any partitioning
    return x[order], rows["label"].to_numpy(dtype=float)[order]


def fit_rules(docs: DataFrame, labels: DataFrame) -> boosted_trees.Forest:
    """Learn the rules from ``labels.quality``; without labels every document scores 0.5."""
    x, y = feature_table(training_texts(docs, labels, "quality"))
    return boosted_trees.fit(x, y, monotone={FEATURES.index(f): -1 for f in NEVER_BETTER})


def measured(text: Column, forest: boosted_trees.Forest) -> Column:
    """The document's counts and its score as one struct."""
    @F.pandas_udf(_VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        both = [measure(t) for t in texts]
        out = pd.DataFrame([counts for counts, _ in both], columns=COUNTS, dtype="int64")
        x = np.array([f for _, f in both], dtype=float).reshape(len(both), len(FEATURES))
        return out.assign(score=forest.score(x))

    return verdict(text)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them inside repeated passages."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``score``.

    A null or empty text has no words and fails. Repeated rows are judged alike, an empty
    table gives no rows, and other columns of ``docs`` are not looked at.
    """
    counts = F.col("_m")
    return (docs.select("doc_id", measured(F.col("text"), fit_rules(docs, labels)).alias("_m"))
            .select("doc_id", *[counts[c].alias(c) for c in COUNTS],
                    base_failed(counts).alias("base_failed"),
                    (~base_failed(counts) & (counts["score"] >= KEEP_FROM)).alias("kept"),
                    counts["score"].alias("score")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    counts = measured(docs["text"], fit_rules(docs, labels))
    return docs.where(~base_failed(counts) & (counts["score"] >= KEEP_FROM))
