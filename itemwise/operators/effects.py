"""Comparisons of respondents: treatment effects, norms by construct and age, response effort.

All of them first combine a respondent's rows into one, which Spark starts before the shuffle, and
then respondents into one row per study or construct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemwise.functions import item_label, split_tags, strip_space
from itemwise.operators.catalog import first_rows, name_key
from itemwise.operators.cells import TABLE, with_finite_responses
from itemwise.operators.joins import join_measured

#: An answer is rapid below this share of the item's mean time, and below this many seconds.
RAPID_SHARE = 0.1
RAPID_SECONDS = 10.0


def treatment_effects(responses: DataFrame) -> DataFrame:
    """Standardised mean difference between treated and control respondents of every study.

    Arms are told by ``cov_group`` (``treatment`` or ``control`` in any case). Respondents seen in
    both arms or without a readable response are left out, and studies with fewer than two scored
    respondents in an arm. ``d`` divides by the pooled standard deviation; it is null, like its
    standard error ``se``, if that is zero.
    """
    arm = F.lower(strip_space("cov_group"))
    people = (with_finite_responses(responses).where(F.col("id").isNotNull())
              .select(TABLE, "id", "resp", arm.alias("arm")).where(
                  F.col("arm").isin("treatment", "control"))
              .groupBy(TABLE, "id").agg(F.min("arm").alias("arm"), F.max("arm").alias("other"),
                                        F.avg("resp").alias("score"))
              .where((F.col("arm") == F.col("other")) & F.col("score").isNotNull()))

    def of(arm: str):
        return F.when(F.col("arm") == arm, F.col("score"))

    studies = people.groupBy(TABLE).agg(
        *[f(of(arm)).alias(f"{name}_{arm}") for name, f in
          (("n", F.count), ("mean", F.avg), ("variance", F.var_samp), ("least", F.min),
           ("most", F.max)) for arm in ("treatment", "control")])
    n_t, n_c = F.col("n_treatment"), F.col("n_control")
    pooled = ((n_t - 1) * F.col("variance_treatment") + (n_c - 1) * F.col("variance_control")) \
        / (n_t + n_c - 2)
    varies = (F.col("least_treatment") < F.col("most_treatment")) \
        | (F.col("least_control") < F.col("most_control"))
    d = F.when(varies, (F.col("mean_treatment") - F.col("mean_control")) / F.sqrt(pooled))
    se = F.sqrt(1 / n_t + 1 / n_c + F.col("d") * F.col("d") / (2 * (n_t + n_c)))
    return studies.where((n_t > 1) & (n_c > 1)).select(
        TABLE, "n_treatment", "n_control", "mean_treatment", "mean_control",
        d.alias("d")).withColumn("se", se)


def construct_age_norms(responses: DataFrame, tags: DataFrame) -> DataFrame:
    """Mean scores by construct and ten-year age band over all studies, on a scale from 0 to 1.

    Responses are scaled by the lowest and highest of their study; studies with fewer than two
    distinct values are left out. A respondent counts once under each construct of the study.
    """
    rows = with_finite_responses(responses).select(TABLE, "id", "resp", "cov_age")
    people = rows.groupBy(TABLE, "id").agg(
        F.avg("resp").alias("mean"), F.min("cov_age").alias("age"),
        F.min("resp").alias("least"), F.max("resp").alias("most"))
    ranges = people.groupBy(TABLE).agg(F.min("least").alias("low"), F.max("most").alias("high")) \
        .where("low < high")
    constructs = first_rows(tags).select("_key", F.explode(F.array_distinct(F.filter(
        split_tags("construct_type"), lambda t: t != "NA"))).alias("construct"))
    studies = ranges.join(constructs, name_key(TABLE) == F.col("_key")).drop("_key")
    scored = people.where("id is not null and mean is not null and age is not null").select(
        TABLE, "mean", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"))
    score = (F.col("mean") - F.col("low")) / (F.col("high") - F.col("low"))
    # Studies are counted from one row each, so a large one is not gathered anywhere.
    per_study = join_measured(scored, studies, TABLE).select(
        "construct", "age_from", TABLE, score.alias("score")).groupBy(
        "construct", "age_from", TABLE).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum"),
        F.coalesce(F.var_samp("score") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("within"))
    n, mean = F.sum("n"), F.sum("sum") / F.sum("n")
    bands = per_study.groupBy("construct", "age_from").agg(
        F.count(F.lit(1)).alias("studies"), n.alias("respondents"), mean.alias("mean_score"),
        F.sum("within").alias("within"),
        F.collect_list(F.struct("n", (F.col("sum") / F.col("n")).alias("mean"))).alias("parts"))
    between = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["n"]
                          * (p["mean"] - F.col("mean_score")) * (p["mean"] - F.col("mean_score")))
    sd = F.when(F.col("respondents") > 1,
                F.sqrt((F.col("within") + between) / (F.col("respondents") - 1)))
    return bands.select("construct", "age_from", "studies", "respondents", "mean_score",
                        sd.alias("sd_score"))


def response_effort(responses: DataFrame) -> DataFrame:
    """Share of each respondent's timed answers that were not given in a rush.

    An answer is rapid if its time is below a tenth of the item's mean time, and below ten seconds.
    Rows without an id or item, or without a finite time of at least 0, don't count.
    """
    timed = responses.select(TABLE, "id", item_label("item").alias("label"), "rt").where(
        "id is not null and label is not null and rt >= 0").where(F.col("rt") < float("inf"))
    limits = timed.groupBy(TABLE, "label").agg(
        F.least(F.avg("rt") * RAPID_SHARE, F.lit(RAPID_SECONDS)).alias("limit"))
    counted = join_measured(timed, limits, [TABLE, "label"]).groupBy(TABLE, "id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("rt") < F.col("limit")).alias("rapid"))
    return counted.withColumn("effort", 1 - F.col("rapid") / F.col("answers"))
