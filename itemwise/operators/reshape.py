"""From long responses to person-by-item matrices, for many study tables at once.

Every step is keyed by ``table_name``, so one job reshapes thousands of stacked
tables, each with its own modal wave, item count and respondents.

The order of the steps is fixed:

1. a table with any non-null ``date`` is refused (timestamped data has no wave
   semantics here);
2. the modal wave (non-null wave with the most rows, smallest on ties) is kept,
   or a requested wave when the table has it; without either all rows stay;
3. rows without an item go; item labels lose one leading ``item_``;
4. ``L``, the number of distinct labels, is taken before rows without an id go;
5. respondents whose count of numeric responses divided by ``L`` is below the
   density threshold go, with all their rows;
6. repeated answers of a respondent to one label collapse to one value
   (mean, exact median, mode or first by load order);
7. the cells are laid out over every kept respondent and every label that kept
   respondents used; absent cells are null.

Scale notes. Steps 1-4 need only a small per-(table, wave, label) profile,
computed in one partially aggregated pass. Its per-table summary is broadcast
after its size is measured. Cells are partially aggregated before the shuffle,
so one huge table, respondent or cell does not land in one task. The density
window runs over cells, which are bounded by the table's width per respondent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.functions import item_label, to_number
from itemwise.operators.joins import checkpointed, join_measured

TABLE = "table_name"
REQUIRED = ("id", "item", "resp")
METHODS = ("mean", "median", "mode", "first")


class ReshapeError(ValueError):
    """The responses cannot be reshaped as asked."""


def check_columns(df: DataFrame, required=REQUIRED) -> None:
    """Raise naming every required column that is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ReshapeError(f"missing required response columns: {', '.join(missing)}")


def _opt(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def prepared(responses: DataFrame, order_col: str | None = "row_no") -> DataFrame:
    """Columns the reshape needs: table, id, item, label, num, wave, dated, order."""
    check_columns(responses)
    if TABLE not in responses.columns:
        raise ReshapeError(f"responses need a {TABLE} column; use with_table() for one table")
    resp_type = responses.schema["resp"].dataType
    cols = [F.col(TABLE), F.col("id"), F.col("item"),
            item_label(F.col("item").cast("string")).alias("label"),
            to_number(F.col("resp"), resp_type).alias("num"),
            _opt(responses, "wave", "int").alias("wave"),
            (_opt(responses, "date", "timestamp").isNotNull()).alias("dated")]
    if order_col and order_col in responses.columns:
        cols.append(F.col(order_col).alias("_order"))
    return responses.select(*cols)


def with_table(df: DataFrame, name: str) -> DataFrame:
    """Tag a single table's responses with its name so the stacked operators apply."""
    return df.withColumn(TABLE, F.lit(name))


def shape(rows: DataFrame) -> DataFrame:
    """Rows and timestamp presence per (table, wave, label); small, one pass."""
    return (rows.groupBy(TABLE, "wave", "label")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("dated").alias("dated")))


def modal_waves(profile: DataFrame) -> DataFrame:
    """Per table: the non-null wave with the most rows (smallest on ties) and its rows."""
    per_wave = (profile.where(F.col("wave").isNotNull())
                .groupBy(TABLE, "wave").agg(F.sum("rows").alias("n")))
    best = per_wave.groupBy(TABLE).agg(
        F.min_by(F.struct("wave", "n"), F.struct(-F.col("n"), F.col("wave"))).alias("b"))
    tables = profile.select(TABLE).distinct()
    return (tables.join(best, TABLE, "left")
            .select(TABLE, F.col("b.wave").alias("modal_wave"),
                    F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("rows_in_wave")))


@dataclass(frozen=True)
class TablePlan:
    """Per-table facts that steer the reshape, checkpointed and measured.

    ``frame`` has table_name, target_wave, refused, n_labels, modal_wave,
    rows_in_wave and label_bytes, one row per table.
    """

    frame: DataFrame
    tables: int        # number of tables, an upper bound for per-table frames
    labels: int        # sum of n_labels, an upper bound for (table, label) frames
    label_bytes: int   # bytes of the kept (table, label) texts, a size bound for label lists


def table_plan(rows: DataFrame, wave="modal", refuse_dated: bool = True) -> TablePlan:
    """Decide the wave to keep, refusal and ``L`` for every table.

    ``wave="modal"`` keeps the modal wave; an integer keeps that wave where a
    row with an item has it and pools all waves elsewhere; ``None`` pools all.
    """
    # Small (tables x waves x labels) and read by several steps: computed once.
    profile = checkpointed(shape(rows))
    modal = modal_waves(profile)
    dated = profile.groupBy(TABLE).agg(F.max("dated").alias("dated"))
    facts = modal.join(dated, TABLE)
    if wave == "modal":
        facts = facts.withColumn("target_wave", F.col("modal_wave"))
    elif wave is None:
        facts = facts.withColumn("target_wave", F.lit(None).cast("int"))
    else:
        has = (profile.where((F.col("wave") == F.lit(int(wave))) & F.col("label").isNotNull())
               .select(TABLE).distinct().withColumn("_has", F.lit(True)))
        facts = (facts.join(has, TABLE, "left")
                 .withColumn("target_wave", F.when(F.col("_has"), F.lit(int(wave)).cast("int")))
                 .drop("_has"))
    refused = F.col("dated") if refuse_dated else F.lit(False)
    facts = facts.withColumn("refused", F.coalesce(refused, F.lit(False)))
    kept = profile.alias("p").join(facts.select(TABLE, "target_wave").alias("f"), TABLE)
    in_wave = F.col("f.target_wave").isNull() | (F.col("p.wave") == F.col("f.target_wave"))
    labels = kept.where(in_wave & F.col("p.label").isNotNull()).select(TABLE, "p.label").distinct()
    counts = labels.groupBy(TABLE).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.sum(F.octet_length("label") + F.octet_length(TABLE) + 32).alias("label_bytes"))
    zero = F.lit(0).cast("long")
    frame = (facts.join(counts, TABLE, "left")
             .select(TABLE, "target_wave", "refused",
                     F.coalesce(F.col("n_labels"), zero).alias("n_labels"),
                     "modal_wave", "rows_in_wave",
                     F.coalesce(F.col("label_bytes"), zero).alias("label_bytes")))
    frame = checkpointed(frame)
    n, total_labels, text = frame.agg(F.count(F.lit(1)), F.sum("n_labels"),
                                      F.sum("label_bytes")).first()
    return TablePlan(frame, int(n), int(total_labels or 0), int(text or 0))


def kept_rows(rows: DataFrame, plan: TablePlan, drop_null_ids: bool = True) -> DataFrame:
    """Rows of the chosen wave with an item (and an id), of tables not refused; adds n_labels."""
    facts = plan.frame.select(TABLE, "target_wave", "refused", "n_labels")
    joined = join_measured(rows, facts, TABLE, rows=plan.tables)
    keep = (~F.col("refused") & F.col("label").isNotNull()
            & (F.col("target_wave").isNull() | (F.col("wave") == F.col("target_wave"))))
    if drop_null_ids:
        keep = keep & F.col("id").isNotNull()
    return joined.where(keep).drop("target_wave", "refused")


def _value_agg(method: str, has_order: bool) -> Column:
    if method == "mean":
        return F.avg("num")
    if method == "median":
        return F.median("num")
    if method == "first":
        if not has_order:
            raise ReshapeError("method 'first' needs an order column such as row_no")
        return F.min_by("num", "_order")
    raise ReshapeError(f"unknown method {method!r}; choose one of {', '.join(METHODS)}")


CELL_KEYS = [TABLE, "n_labels", "id", "label"]


def collapse(rows: DataFrame, method: str = "mean", keys=CELL_KEYS) -> DataFrame:
    """One row per cell with ``value``, ``answered`` (numeric rows) and ``n`` (all rows).

    mean, median and first are single partially aggregated passes. mode counts
    each value per cell first; the winner has the most rows, then the earliest
    load position (or the smallest value without an order column).
    """
    if method not in METHODS:
        raise ReshapeError(f"unknown method {method!r}; choose one of {', '.join(METHODS)}")
    has_order = "_order" in rows.columns
    if method != "mode":
        return rows.groupBy(*keys).agg(
            _value_agg(method, has_order).alias("value"),
            F.count("num").alias("answered"),
            F.count(F.lit(1)).alias("n"))
    seen = F.min("_order") if has_order else F.lit(None).cast("long")
    per_value = rows.groupBy(*keys, "num").agg(F.count(F.lit(1)).alias("c"), seen.alias("seen"))
    tie = F.col("seen") if has_order else F.col("num")
    rank = F.struct(F.col("num").isNull(), -F.col("c"), tie)
    return per_value.groupBy(*keys).agg(
        F.min_by("num", rank).alias("value"),
        F.sum(F.when(F.col("num").isNotNull(), F.col("c")).otherwise(0)).alias("answered"),
        F.sum("c").alias("n"))


def dense_cells(cells: DataFrame, threshold: float | None) -> DataFrame:
    """Cells of respondents whose numeric rows divided by ``L`` reach ``threshold``."""
    if threshold is None:
        return cells
    per_id = Window.partitionBy(TABLE, "id")
    density = F.sum("answered").over(per_id) / F.col("n_labels")
    dense = cells.withColumn("_density", density)
    return dense.where(F.col("_density") >= F.lit(float(threshold))).drop("_density")


def respondent_maps(cells: DataFrame, name: str = "cells",
                    sort_labels: bool = False) -> DataFrame:
    """One row per (table, id) with its cells as a ``label -> value`` map.

    A map holds at most the table's width of entries, so a respondent with many
    repeated answers still yields one bounded row; cells answered only with
    unreadable text keep their label with a null value.
    """
    entries = F.collect_list(F.struct("label", "value"))
    if sort_labels:
        entries = F.array_sort(entries)
    return cells.groupBy(TABLE, "id").agg(F.map_from_entries(entries).alias(name))


def layout(cells: DataFrame, label_bytes: int) -> DataFrame:
    """Every kept respondent times every label used by kept respondents of its table.

    Each respondent's cells become one ``label -> value`` map (at most the
    table's width), grouped on the ``(table, id)`` partitioning the density
    step already produced. Its entries are given out as they are, and null cells added
    for the labels of the table's list that it lacks, so the work grows with the number of
    cells and not with the square of the width. The list is broadcast only when the labels'
    measured bytes allow it.
    """
    per_id = respondent_maps(cells, "_cells")
    # Derived from the maps, not from the cells, so both branches share one plan
    # (and one shuffle) up to the per-respondent maps.
    labels = (per_id.select(TABLE, F.explode(F.map_keys("_cells")).alias("label"))
              .groupBy(TABLE).agg(F.array_sort(F.collect_set("label")).alias("_labels")))
    spread = join_measured(per_id, labels, TABLE, size_bytes=label_bytes)
    value = per_id.schema["_cells"].dataType.valueType
    unanswered = F.transform(F.array_except("_labels", F.map_keys("_cells")), lambda label: F.struct(
        label.alias("key"), F.lit(None).cast(value).alias("value")))
    cell = F.explode(F.concat(F.map_entries("_cells"), unanswered)).alias("_cell")
    return spread.select(TABLE, "id", cell).select(
        TABLE, "id", F.col("_cell.key").alias("item"), F.col("_cell.value").alias("value"))


def response_matrix(responses: DataFrame, method: str = "mean", wave="modal",
                    density_threshold: float | None = 0.1,
                    order_col: str | None = "row_no") -> DataFrame:
    """Long-form person-by-item matrix of every stacked table.

    Returns ``table_name, id, item, value`` with one row per kept respondent and
    matrix label of its table. Timestamped tables are left out; see
    ``refused_tables``. A frame without ``table_name`` is treated as one table
    and its result has no ``table_name`` either.
    """
    if method not in METHODS:
        raise ReshapeError(f"unknown method {method!r}; choose one of {', '.join(METHODS)}")
    single = TABLE not in responses.columns
    rows = prepared(with_table(responses, "") if single else responses, order_col)
    plan = table_plan(rows, wave)
    cells = collapse(kept_rows(rows, plan), method)
    matrix = layout(dense_cells(cells, density_threshold), plan.label_bytes)
    return matrix.drop(TABLE) if single else matrix


def _dense(responses: DataFrame, method: str, wave, density_threshold,
           order_col) -> DataFrame:
    rows = prepared(responses, order_col)
    plan = table_plan(rows, wave)
    return dense_cells(collapse(kept_rows(rows, plan), method), density_threshold)


def response_maps(responses: DataFrame, method: str = "mean", wave="modal",
                  density_threshold: float | None = 0.1,
                  order_col: str | None = "row_no") -> DataFrame:
    """The matrix as ``table_name, id, cells``: one row per kept respondent.

    ``cells`` maps each label the respondent used to its collapsed value, keys
    sorted. Reading a map at every label of its table gives the long matrix of
    :func:`response_matrix`; this layout suits tables too wide for one column
    per item and skips the respondents-times-labels expansion.
    """
    if method not in METHODS:
        raise ReshapeError(f"unknown method {method!r}; choose one of {', '.join(METHODS)}")
    return respondent_maps(_dense(responses, method, wave, density_threshold, order_col),
                           sort_labels=True)


def matrix_labels(responses: DataFrame, wave="modal",
                  density_threshold: float | None = 0.1) -> DataFrame:
    """``table_name, item``: the column labels the matrix of each table has.

    These are the labels kept respondents used on the kept wave, found from
    the cells without laying the matrix out.
    """
    cells = _dense(responses, "mean", wave, density_threshold, None)
    return cells.select(TABLE, F.col("label").alias("item")).distinct()


def refused_tables(responses: DataFrame) -> DataFrame:
    """Tables the reshape refuses because some row carries a ``date``."""
    if "date" not in responses.columns:
        return responses.sparkSession.createDataFrame([], f"{TABLE} string, reason string")
    return (responses.where(F.col("date").isNotNull()).select(TABLE).distinct()
            .withColumn("reason", F.lit("timestamped responses (date column)")))


def pivot_matrix(matrix: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Wide layout of one table's long matrix: ``id`` then one column per label.

    Labels are sorted as text (``1, 10, 2``) unless given; to find them, the matrix is stored
    once and read twice. Columns are named by
    position first and renamed afterwards, so labels such as ``a.b`` or ``id``
    and labels differing only in case stay distinct; a label equal to ``id`` or
    to an earlier column gets a ``_2``, ``_3`` suffix.
    """
    if labels is None:
        matrix = checkpointed(matrix)
        labels = [r[0] for r in matrix.select("item").distinct().orderBy("item").collect()]
    places = matrix.sparkSession.createDataFrame(
        list({label: i for i, label in enumerate(labels)}.items()), "item string, _slot int")
    slotted = join_measured(matrix, places, "item", "left", rows=len(labels))
    wide = slotted.groupBy("id").pivot("_slot", list(range(len(labels)))).agg(F.first("value"))
    names, seen = ["id"], {"id"}
    for label in labels:
        name, k = label, 1
        while name.lower() in seen:
            k += 1
            name = f"{label}_{k}"
        seen.add(name.lower())
        names.append(name)
    return wide.toDF(*names).orderBy("id")


def select_wave(responses: DataFrame, wave="modal") -> DataFrame:
    """Rows of each table's modal (or requested) wave, all columns unchanged.

    A table without a non-null wave keeps every row; otherwise rows of other
    waves and rows without a wave go.
    """
    plan = table_plan(prepared(responses), wave, refuse_dated=False)
    facts = plan.frame.select(TABLE, F.col("target_wave").alias("_target"))
    joined = join_measured(responses, facts, TABLE, rows=plan.tables)
    wave_col = F.col("wave") if "wave" in responses.columns else F.lit(None).cast("int")
    keep = F.col("_target").isNull() | (wave_col == F.col("_target"))
    return joined.where(keep).select(*responses.columns)


def filter_sparse_ids(responses: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Rows of respondents whose density reaches ``threshold``, all columns unchanged.

    Rows are those of the modal wave with an item and an id. Kept respondents
    are found by a partially aggregated count and applied with a semi join, so
    a respondent with very many rows is split across tasks by skew handling.
    """
    rows = prepared(responses)
    plan = table_plan(rows, "modal", refuse_dated=False)
    counts = (kept_rows(rows, plan).groupBy(TABLE, "n_labels", "id")
              .agg(F.count("num").alias("_answered")))
    kept_ids = counts.where(F.col("_answered") / F.col("n_labels") >= F.lit(float(threshold))) \
        .select(TABLE, "id")
    facts = plan.frame.select(TABLE, F.col("target_wave").alias("_target"))
    joined = join_measured(responses, facts, TABLE, rows=plan.tables)
    in_wave = F.col("_target").isNull() | (F.col("wave") == F.col("_target")) \
        if "wave" in responses.columns else F.lit(True)
    base = joined.where(in_wave & F.col("item").isNotNull() & F.col("id").isNotNull())
    return base.join(kept_ids, [TABLE, "id"], "left_semi").select(*responses.columns)


def collapse_cells(responses: DataFrame, method: str = "mean",
                   order_col: str | None = "row_no") -> DataFrame:
    """Cells of all rows with an id and an item, without wave or density filters."""
    if TABLE not in responses.columns:
        return collapse_cells(with_table(responses, ""), method, order_col).drop(TABLE)
    rows = prepared(responses, order_col)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    cells = collapse(rows, method, keys=[TABLE, "id", "label"])
    return cells.select(TABLE, "id", F.col("label").alias("item"), "value")


def project_responses(responses: DataFrame) -> DataFrame:
    """The reshape columns (table_name, id, item, resp, wave) of tables not refused."""
    check_columns(responses)
    wave = F.col("wave") if "wave" in responses.columns else F.lit(None).cast("int")
    cols = [F.col(TABLE), F.col("id"), F.col("item"), F.col("resp"), wave.alias("wave")]
    if "date" not in responses.columns:
        return responses.select(*cols)
    refused = responses.where(F.col("date").isNotNull()).select(TABLE).distinct()
    return join_measured(responses, refused, TABLE, "left_anti").select(*cols)
