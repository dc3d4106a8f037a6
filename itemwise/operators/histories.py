"""Answers over time: each answer's history so far, and change from one wave to the next.

Both sort one respondent's answers, which Spark does with spilling to disk. Only small facts, such
as the waves of each study, are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.functions import item_label
from itemwise.operators.cells import TABLE, with_finite_responses
from itemwise.operators.joins import join_measured


def _seconds_since(before: Column, now: str = "date") -> Column:
    return (F.unix_micros(F.col(now)) - F.unix_micros(before)) / 1e6


def practice_history(responses: DataFrame) -> DataFrame:
    """Every dated, readable answer with what its respondent had answered before.

    ``earlier``, ``earlier_mean`` and ``gap_seconds`` describe all earlier answers of the
    respondent in the study; ``item_earlier``, ``item_last`` and ``item_gap_seconds`` those to the
    same item label. Answers of one instant are ordered by ``row_no``. Rows delivered twice (equal
    in ``row_no``) count once; rows without a date, id, item or readable response don't count.
    """
    rows = (with_finite_responses(responses)
            .select("row_no", TABLE, "id", item_label("item").alias("item"), "date", "resp")
            .dropna(subset=["date", "id", "item", "resp"]))
    person = Window.partitionBy(TABLE, "id").orderBy("date", "row_no")
    # Copies are neighbours in this order, so they go without a shuffle of their own.
    rows = (rows.withColumn("_before", F.lag("row_no").over(person))
            .where(~F.col("row_no").eqNullSafe(F.col("_before"))).drop("_before"))
    item = Window.partitionBy(TABLE, "id", "item").orderBy("date", "row_no")
    so_far = person.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "*", (F.row_number().over(person) - 1).cast("long").alias("earlier"),
        F.avg("resp").over(so_far).alias("earlier_mean"),
        _seconds_since(F.lag("date").over(person)).alias("gap_seconds"),
        (F.row_number().over(item) - 1).cast("long").alias("item_earlier"),
        F.lag("resp").over(item).alias("item_last"),
        _seconds_since(F.lag("date").over(item)).alias("item_gap_seconds"))


def _varies(c: str) -> Column:
    """Whether values differ by more than rounding."""
    return F.max(c) - F.min(c) > 1e-12 * F.max(F.abs(c))


def wave_change(responses: DataFrame) -> DataFrame:
    """Change of respondents between each wave of a study and its next, and retest correlation.

    Respondents are compared by their mean over the item labels that they answered in both waves;
    those without such labels are left out. ``sd_change`` and ``retest_r`` are null for a single
    respondent, ``retest_r`` also where one of the two scores is the same for all. Rows without an
    id, item, wave or readable response don't count; studies with one wave give no rows.
    """
    cells = (with_finite_responses(responses)
             .select(TABLE, "wave", "id", item_label("item").alias("label"), "resp")
             .dropna().groupBy(TABLE, "wave", "id", "label").agg(F.avg("resp").alias("before")))
    waves = cells.select(TABLE, "wave").distinct().select(
        TABLE, "wave", F.lead("wave").over(Window.partitionBy(TABLE).orderBy("wave"))
        .alias("next_wave")).where("next_wave is not null")
    label = Window.partitionBy(TABLE, "id", "label").orderBy("wave")
    pairs = (cells.withColumn("_answered", F.lead("wave").over(label))
             .withColumn("after", F.lead("before").over(label)).where("_answered is not null"))
    people = (join_measured(pairs, waves, [TABLE, "wave"]).where("_answered = next_wave")
              .groupBy(TABLE, "wave", "next_wave", "id")
              .agg(F.avg("before").alias("before"), F.avg("after").alias("after")))
    # ``corr`` fails on constant scores.
    r = F.try_divide(F.covar_pop("before", "after"), F.stddev_pop("before") * F.stddev_pop("after"))
    return people.groupBy(TABLE, "wave", "next_wave").agg(
        F.count(F.lit(1)).alias("n"), F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.stddev_samp(F.col("after") - F.col("before")).alias("sd_change"),
        F.when(_varies("before") & _varies("after"), r).alias("retest_r"))
