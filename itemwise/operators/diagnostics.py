"""Per-table diagnostics of the reshape, as DataFrames rather than console notes.

Each report is computed by its own function so that no transform runs a job
just to log a number. All are grouped by ``table_name`` and partially
aggregated, so a table holding a large share of all rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemwise.functions import is_missing_marker, item_label, to_number
from itemwise.operators import reshape
from itemwise.operators.joins import join_measured

TABLE = reshape.TABLE


def _num(df: DataFrame):
    return to_number(F.col("resp"), df.schema["resp"].dataType)


def _plan(responses: DataFrame, wave="modal"):
    rows = reshape.prepared(responses)
    return rows, reshape.table_plan(rows, wave, refuse_dated=False)


def modal_wave_report(responses: DataFrame) -> DataFrame:
    """Per table: modal wave (null without waves) and its row count (0 then)."""
    _, plan = _plan(responses)
    return plan.frame.select(TABLE, "modal_wave", "rows_in_wave")


def id_density(responses: DataFrame) -> DataFrame:
    """Per (table, id) on the modal wave: numeric responses and their share of ``L``."""
    rows, plan = _plan(responses)
    kept = reshape.kept_rows(rows, plan)
    return (kept.groupBy(TABLE, "n_labels", "id").agg(F.count("num").alias("response_count"))
            .select(TABLE, "id", "response_count",
                    (F.col("response_count") / F.col("n_labels")).alias("density")))


def sparse_id_report(responses: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per table: respondents, how many the density filter removes, and the percentage."""
    dens = id_density(responses)
    return (dens.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("density") < F.lit(threshold)).alias("removed"))
        .withColumn("percent", 100.0 * F.col("removed") / F.col("total")))


def _cells(responses: DataFrame, threshold: float | None):
    rows, plan = _plan(responses)
    cells = reshape.collapse(reshape.kept_rows(rows, plan), "mean")
    return reshape.dense_cells(cells, threshold), plan


def duplicate_report(responses: DataFrame, threshold: float | None = 0.1) -> DataFrame:
    """Per table after the sparse filter: pairs, pairs answered more than once, surplus rows.

    Unreadable and null responses count as rows. Ratios are unrounded and 0
    when undefined.
    """
    cells, _ = _cells(responses, threshold)
    agg = cells.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("n") > 1).alias("affected"),
        F.sum(F.col("n") - 1).alias("surplus"))
    return agg.select(
        TABLE, "pairs", "affected", F.col("surplus").cast("long").alias("surplus"),
        F.when(F.col("affected") > 0, F.col("surplus") / F.col("affected"))
         .otherwise(F.lit(0.0)).alias("surplus_per_affected"),
        F.when(F.col("pairs") > 0, 100.0 * F.col("affected") / F.col("pairs"))
         .otherwise(F.lit(0.0)).alias("percent_affected"))


def rater_count(responses: DataFrame) -> DataFrame:
    """Distinct non-null raters per table, before any filter (0 without raters)."""
    rater = F.col("rater") if "rater" in responses.columns else F.lit(None).cast("string")
    return responses.groupBy(TABLE).agg(F.count_distinct(rater).alias("raters"))


def coercion_report(responses: DataFrame) -> DataFrame:
    """Per table: responses read as numbers, missing markers, and unreadable text."""
    num = _num(responses)
    missing = num.isNull() & is_missing_marker(F.col("resp"))
    return responses.groupBy(TABLE).agg(
        F.count_if(num.isNotNull()).alias("valid"),
        F.count_if(missing).alias("missing"),
        F.count_if(num.isNull() & ~missing).alias("invalid"))


def dropped_keys_report(responses: DataFrame) -> DataFrame:
    """Per table on the modal wave: rows dropped for a null item, and for a null id."""
    rows, plan = _plan(responses)
    facts = plan.frame.select(TABLE, "target_wave")
    joined = join_measured(rows, facts, TABLE, rows=plan.tables)
    in_wave = F.col("target_wave").isNull() | (F.col("wave") == F.col("target_wave"))
    return joined.groupBy(TABLE).agg(
        F.count_if(in_wave & F.col("item").isNull()).alias("null_item_rows"),
        F.count_if(in_wave & F.col("item").isNotNull() & F.col("id").isNull()).alias("null_id_rows"))


def table_quality_report(responses: DataFrame, threshold: float = 0.1) -> DataFrame:
    """One row per table: size, raters, readable responses, modal wave, sparsity, duplicates."""
    whole = responses.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("rater") if "rater" in responses.columns
                         else F.lit(None).cast("string")).alias("raters"),
        F.count_if(_num(responses).isNotNull()).alias("valid"))
    cells, plan = _cells(responses, None)
    # One aggregate per respondent feeds every per-table count below.
    per_id = cells.groupBy(TABLE, "n_labels", "id").agg(
        F.sum("answered").alias("answered"),
        F.count_if(F.col("n") > 1).alias("affected"),
        F.sum(F.col("n") - 1).alias("surplus"))
    dense = F.col("answered") / F.col("n_labels") >= F.lit(threshold)
    per_table = per_id.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(~dense).alias("sparse_ids"),
        F.sum(F.when(dense, F.col("affected")).otherwise(0)).alias("affected_pairs"),
        F.sum(F.when(dense, F.col("surplus")).otherwise(0)).cast("long").alias("surplus_rows"))
    zero = F.lit(0).cast("long")
    return (whole.join(plan.frame.select(TABLE, "modal_wave"), TABLE, "left")
            .join(per_table, TABLE, "left")
            .select(TABLE, "rows", "raters", "valid", "modal_wave",
                    F.coalesce("ids", zero).alias("ids"),
                    F.coalesce("sparse_ids", zero).alias("sparse_ids"),
                    F.coalesce("affected_pairs", zero).alias("affected_pairs"),
                    F.coalesce("surplus_rows", zero).alias("surplus_rows")))


def coerce_report_rows(responses: DataFrame) -> DataFrame:
    """Every row with its raw response text and the number read from it."""
    return responses.select("row_no", TABLE, F.col("resp").alias("resp_raw"),
                            _num(responses).alias("resp"))


def normalized_items(responses: DataFrame) -> DataFrame:
    """Distinct (table, item) with the label used as matrix column."""
    return (responses.where(F.col("item").isNotNull()).select(TABLE, "item").distinct()
            .withColumn("label", item_label("item")))


def wave_profile(responses: DataFrame) -> DataFrame:
    """Per table and wave: rows, respondents, readable answers, and whether it is modal.

    Rows without a wave form their own group (``wave`` null). Counts are taken
    per (table, wave, id) first, so a table or respondent holding a large share
    of all rows is combined map-side before the per-wave totals are formed.
    The modal wave is the non-null wave with the most rows, smallest on ties,
    the wave the reshape keeps by default.
    """
    wave = F.col("wave") if "wave" in responses.columns else F.lit(None).cast("int")
    per_id = (responses.select(TABLE, wave.alias("wave"), "id", _num(responses).alias("num"))
              .groupBy(TABLE, "wave", "id")
              .agg(F.count(F.lit(1)).alias("n"), F.count("num").alias("readable")))
    per_wave = per_id.groupBy(TABLE, "wave").agg(
        F.sum("n").alias("rows"), F.count("id").alias("respondents"),
        F.sum("readable").alias("answered"))
    # One row per (table, wave): bounded by the number of waves per table.
    best = F.max(F.when(F.col("wave").isNotNull(), F.struct("rows", -F.col("wave")))) \
        .over(Window.partitionBy(TABLE))
    modal = F.col("wave").isNotNull() & (F.struct("rows", -F.col("wave")) == best)
    return per_wave.select(TABLE, "wave", "rows", "respondents", "answered",
                           F.coalesce(modal, F.lit(False)).alias("is_modal"))


def item_profile(responses: DataFrame, wave="modal") -> DataFrame:
    """Per table and matrix label on the kept wave: rows, respondents and readable answers,
    with the number of distinct readable values and their mean, minimum and maximum.

    Rows without an id count as rows but not as respondents. Distinct counts are
    partially aggregated per (table, label, value) before the shuffle, so an item
    answered by most respondents of a large table is spread over tasks.
    """
    rows, plan = _plan(responses, wave)
    kept = reshape.kept_rows(rows, plan, drop_null_ids=False)
    return kept.groupBy(TABLE, F.col("label").alias("item")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("respondents"),
        F.count("num").alias("answered"), F.count_distinct("num").alias("categories"),
        F.avg("num").alias("mean"), F.min("num").alias("min"), F.max("num").alias("max"))


def rater_agreement(responses: DataFrame) -> DataFrame:
    """Per table with raters: answer slots rated by several raters and how many agree.

    A slot is a (wave, id, item label) with a readable answer from a named
    rater. It is multi-rated when two different raters answered it readably,
    and agreeing when all those answers are one value. ``agreement`` is the
    share of multi-rated slots that agree (null without any). Each slot needs
    only the smallest and largest rater and value, so the per-slot step is one
    partially aggregated pass.
    """
    if "rater" not in responses.columns:
        return responses.sparkSession.createDataFrame(
            [], f"{TABLE} string, rated_slots long, multi_rated_slots long, "
                "agreeing_slots long, agreement double")
    wave = F.col("wave") if "wave" in responses.columns else F.lit(None).cast("int")
    rated = responses.select(TABLE, wave.alias("wave"), "id",
                             item_label(F.col("item")).alias("label"), "rater",
                             _num(responses).alias("num"))
    rated = rated.where(F.col("rater").isNotNull() & F.col("num").isNotNull()
                        & F.col("id").isNotNull() & F.col("label").isNotNull())
    slots = rated.groupBy(TABLE, "wave", "id", "label").agg(
        (F.min("rater") != F.max("rater")).alias("multi"),
        (F.min("num") == F.max("num")).alias("same"))
    per_table = slots.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("rated_slots"),
        F.count_if(F.col("multi")).alias("multi_rated_slots"),
        F.count_if(F.col("multi") & F.col("same")).alias("agreeing_slots"))
    return per_table.withColumn(
        "agreement", F.try_divide(F.col("agreeing_slots"), F.col("multi_rated_slots")))


def wave_retention(responses: DataFrame) -> DataFrame:
    """Per table and wave: respondents, those seen again in the table's next wave, and new ones.

    Only rows with an id and a wave count. ``retained`` is null for a table's
    last wave; ``new_respondents`` were in no earlier wave. The windows run per
    respondent over at most the table's number of waves.
    """
    if "wave" not in responses.columns:
        return responses.sparkSession.createDataFrame(
            [], f"{TABLE} string, wave int, next_wave int, respondents long, retained long, "
                "new_respondents long")
    present = (responses.where(F.col("id").isNotNull() & F.col("wave").isNotNull())
               .select(TABLE, "wave", "id").distinct())
    waves = present.select(TABLE, "wave").distinct().withColumn(
        "next_wave", F.lead("wave").over(Window.partitionBy(TABLE).orderBy("wave")))
    per_id = Window.partitionBy(TABLE, "id").orderBy("wave")
    visits = present.select(TABLE, "wave", "id",
                            F.lag("wave").over(per_id).alias("_prev"),
                            F.lead("wave").over(per_id).alias("_next"))
    joined = join_measured(visits, waves, [TABLE, "wave"])
    return joined.groupBy(TABLE, "wave", "next_wave").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.when(F.col("next_wave").isNotNull(),
               F.count_if(F.col("_next") == F.col("next_wave"))).alias("retained"),
        F.count_if(F.col("_prev").isNull()).alias("new_respondents"))
