"""Codebook: the wording of every item and how often each answer was given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.functions import drop_suffix, item_label, to_number
from itemwise.operators.catalog import ITEMS_SUFFIX
from itemwise.operators.cells import TABLE
from itemwise.operators.joins import join_measured


def codebook(responses: DataFrame, item_texts: DataFrame) -> DataFrame:
    """``table_name, item, wording, lang, answer, count``: one row per item label and answer.

    Unreadable and missing answers of an item are counted together under a null ``answer``. Of
    several wordings the first in text order is taken, then the first language; items without one
    have nulls. Wordings of items that nobody was asked are left out.
    """
    answers = (responses.where(F.col("item").isNotNull())
               .groupBy(TABLE, item_label("item").alias("item"),
                        to_number("resp", responses.schema["resp"].dataType).alias("answer"))
               .agg(F.count(F.lit(1)).alias("count")))
    name = F.lower("items_table")
    wordings = (item_texts.where(F.col("item_text").isNotNull())
                .groupBy(F.coalesce(drop_suffix(name, ITEMS_SUFFIX), name).alias("_study"),
                         item_label("item").alias("item"))
                .agg(F.min(F.struct("item_text", "lang")).alias("_text")))
    # Answers are counted first, so the wordings meet one row per answer, not per response.
    return join_measured(answers.withColumn("_study", F.lower(TABLE)), wordings,
                         ["_study", "item"], "left").select(
        TABLE, "item", F.col("_text.item_text").alias("wording"), F.col("_text.lang").alias("lang"),
        "answer", "count")
