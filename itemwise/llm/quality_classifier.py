"""Quality classifier: histogram gradient-boosted trees over document statistics.

Unlike the rules, the classifier's trees are free to use every statistic in both
directions, and its result is a score for ranking and thresholding, not a verdict.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.llm import boosted_trees
from itemwise.llm.document_stats import FEATURES, measure
from itemwise.llm.labelled import held_out, training_texts
from itemwise.llm.quality_rules import feature_table

GOOD_FROM = 0.3


def score_quality(docs: DataFrame, labels: DataFrame, trees: int = 120,
                  depth: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels come from ``labels.quality`` of documents that are not held out; only the text is
    scored. Null texts score as empty ones, repeated rows score alike, and without labels
    every score is 0.5.
    """
    x, y = feature_table(training_texts(docs, labels, "quality"))
    forest = boosted_trees.fit(x, y, trees=trees, depth=depth, rate=0.1)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([measure(t)[1] for t in texts], dtype=float)
        return pd.Series(forest.score(rows.reshape(len(texts), len(FEATURES))))

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
