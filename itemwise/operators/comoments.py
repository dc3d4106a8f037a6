"""Correlations and reliability of items, from the co-moments of item pairs.

Two items of a study are compared over the respondents who have both. The sums that this takes
can be added up in any order, so every task sums over the respondents it holds and
only one row per pair and task is shuffled, however many respondents a study has. Items are
dealt to blocks of labels and each pair of blocks is summed on its own: a respondent
with thousands of answers is spread over many rows, each of bounded length. Tasks get whole parts
of a study's respondents, so few tasks have sums of the same pair, and there are as many tasks as
the number of answers asks for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemwise.operators.cells import TABLE, answer_cells
from itemwise.operators.joins import checkpointed, join_measured

BLOCK = 64
#: Block pairs whose sums a task holds before it passes them on. Rows come sorted by block pair.
HELD_PAIRS = 16
#: Answers that a task groups by respondent, and those in one part of a study's respondents.
TASK_ANSWERS = 250_000
PART_ANSWERS = 25_000
#: Spread below this share of the largest value is rounding, so the values count as constant.
ROUNDING = 1e-12

_SUMS = "n double, sa double, sb double, saa double, sbb double, sab double"


def label_positions(cells: DataFrame, block: int = BLOCK) -> DataFrame:
    """``table_name, label, position, n_blocks, shift, answers, n_parts``: labels in text order.

    ``shift`` is a whole number near the label's mean; sums taken from there keep their
    precision, and those of whole-numbered answers are exact. ``answers`` counts the label's cells,
    and ``n_parts`` is the number of parts that the table's respondents are dealt to.
    """
    labels = cells.groupBy(TABLE, "label").agg(F.round(F.avg("value")).alias("shift"),
                                               F.count(F.lit(1)).alias("answers"))
    table = Window.partitionBy(TABLE)  # as many rows as the table has labels
    n_blocks = F.ceil(F.count(F.lit(1)).over(table) / block).cast("int")
    return labels.select(
        TABLE, "label", "shift", "answers",
        (F.row_number().over(table.orderBy("label")) - 1).alias("position"),
        n_blocks.alias("n_blocks"),
        F.ceil(F.sum("answers").over(table) / n_blocks / PART_ANSWERS).alias("n_parts"))


def _block_sums(block: int):
    """Function on batches: sums over respondents for each pair of labels in a row's two blocks."""

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            columns = [[] for _ in range(9)]
            for (table, low, high), (n, s, q, p) in held.items():
                start = 0 if low == high else block
                a, b = np.nonzero(n[:block, start:])
                if low == high:
                    a, b = a[a <= b], b[a <= b]
                j = b + start
                parts = (a + low * block, b + high * block, n[a, j], s[a, j], s[j, a], q[a, j], q[j, a],
                         p[a, j])
                columns[0].extend([table] * len(a))
                for column, part in zip(columns[1:], parts):
                    column.append(part)
            held.clear()
            arrays = [pa.array(columns[0], pa.string())]
            for k, column in enumerate(columns[1:]):
                kind = "i4" if k < 2 else "f8"
                arrays.append(pa.array(np.concatenate([np.empty(0, kind), *column]).astype(kind)))
            return pa.record_batch(arrays, names=[
                TABLE, "a", "b", "n", "sa", "sb", "saa", "sbb", "sab"])

        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            entries = batch.column(3)
            lengths = np.asarray(entries.value_lengths())
            flat = entries.flatten()
            position = flat.field("position").to_numpy(zero_copy_only=False)
            value = flat.field("x").to_numpy(zero_copy_only=False)
            number = {key: k for k, key in enumerate(dict.fromkeys(keys))}
            owner = np.repeat([number[key] for key in keys], lengths)
            row = np.repeat(np.arange(len(keys)), lengths)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(number) + 1))
            for k, key in enumerate(number):
                mine = order[ends[k]:ends[k + 1]]
                _, low, high = key
                column = position[mine] - low * block
                if low != high:
                    column = np.where(column < block, column, position[mine] - high * block + block)
                rows, at = np.unique(row[mine], return_inverse=True)
                width = block if low == high else 2 * block
                has, x = np.zeros((2, len(rows), width))
                has[at, column] = 1
                x[at, column] = value[mine]
                sums = np.stack([has.T @ has, x.T @ has, (x * x).T @ has, x.T @ x])
                if key in held:
                    held[key] += sums
                else:
                    if len(held) >= HELD_PAIRS:
                        yield passed_on()
                    held[key] = sums
        yield passed_on()

    return sums_of


def comoments(cells: DataFrame, block: int = BLOCK) -> DataFrame:
    """``table_name, item_a, item_b, n, ss_a, ss_b, sp`` per pair of labels that anyone has both of.

    ``ss_a`` and ``ss_b`` are sums of squared deviations and ``sp`` that of their products, over
    the ``n`` respondents with both. ``item_a`` comes first in text order; each label is
    also paired with itself. ``cells`` is read twice, so pass a stored frame.
    """
    positions = checkpointed(label_positions(cells, block))
    n_labels, answers = positions.agg(
        F.count(F.lit(1)), F.sum(F.col("answers") * F.col("n_blocks"))).first()
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism,
                math.ceil((answers or 0) / TASK_ANSWERS))
    placed = join_measured(cells, positions.drop("answers"), [TABLE, "label"], rows=n_labels)
    own = F.floor(F.col("position") / block).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    spread = placed.select(TABLE, "id", "position", (F.col("value") - F.col("shift")).alias("x"),
                           own.alias("own"), partner.alias("other"),
                           F.pmod(F.xxhash64("id"), F.col("n_parts")).alias("part"))
    dealt = spread.select(
        TABLE, "id", "part", "position", "x", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high")).repartition(tasks, TABLE, "low", "high", "part")
    rows = dealt.groupBy(TABLE, "low", "high", "part", "id").agg(
        F.collect_list(F.struct("position", "x")).alias("entries"))
    sums = (rows.select(TABLE, "low", "high", "entries").sortWithinPartitions(TABLE, "low", "high")
            .mapInArrow(_block_sums(block), f"{TABLE} string, a int, b int, {_SUMS}")
            .groupBy(TABLE, "a", "b")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]))

    def squares(total: str, squared: str) -> Column:
        left = F.col(squared) - F.col(total) * F.col(total) / F.col("n")
        # What n additions may lose to rounding.
        return F.when(left > F.col(squared) * F.col("n") * 1e-15, left).otherwise(0.0)

    named = positions.select(TABLE, "position", "label")
    for side in ("a", "b"):
        names = named.select(TABLE, F.col("position").alias(side),
                             F.col("label").alias(f"item_{side}"))
        sums = join_measured(sums, names, [TABLE, side], rows=n_labels)
    return sums.select(
        TABLE, "item_a", "item_b", F.col("n").cast("long").alias("n"),
        squares("sa", "saa").alias("ss_a"), squares("sb", "sbb").alias("ss_b"),
        (F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")).alias("sp"))


def item_correlations(responses: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pearson correlation of every pair of a study's labels over respondents with both.

    Returns ``table_name, item_a, item_b, n, r``; ``r`` is null for a single respondent or a
    constant side.
    """
    pairs = comoments(checkpointed(answer_cells(responses)), block).where("item_a <> item_b")
    r = F.col("sp") / (F.sqrt("ss_a") * F.sqrt("ss_b"))
    defined = (F.col("n") > 1) & (F.col("ss_a") > 0) & (F.col("ss_b") > 0)
    return pairs.select(TABLE, "item_a", "item_b", "n",
                        F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def correlation(a: str, b: str) -> Column:
    """Aggregate: Pearson correlation, null where either column is constant up to rounding."""
    def varies(c: str) -> Column:
        return F.max(c) - F.min(c) > ROUNDING * F.max(F.abs(c))
    return F.when(varies(a) & varies(b), F.try_divide(
        F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def with_rest(cells: DataFrame) -> DataFrame:
    """``cells`` with ``rest``, the mean of the respondent's other values; null without others."""
    person = Window.partitionBy(TABLE, "id")  # as many rows as the table has labels
    others = F.count(F.lit(1)).over(person) - 1
    return cells.withColumn("rest", F.when(
        others > 0, (F.sum("value").over(person) - F.col("value")) / others))


def _rest_correlations(cells: DataFrame) -> DataFrame:
    """Per label: number of cells, and the correlation of their ``value`` with their ``rest``."""
    together = cells.withColumn("own", F.when(F.col("rest").isNotNull(), F.col("value")))
    return together.groupBy(TABLE, "label").agg(F.count(F.lit(1)).alias("n"),
                                                correlation("own", "rest").alias("rest_r"))


def _alpha(k: Column, variances: Column, total: Column, scale: Column, complete: Column) -> Column:
    """Cronbach's alpha; null below two labels, with a missing covariance or without spread."""
    valid = complete & (k > 1) & (total > ROUNDING * scale)
    return F.when(valid, k / (k - 1) * (1 - variances / total))


def item_analysis(responses: DataFrame) -> DataFrame:
    """Each label's correlation with the rest of its scale, and the scale's reliability.

    Returns ``table_name, item, n, rest_r, alpha, alpha_without``. Covariances are taken over the
    respondents who have both labels; alpha is null if two of its labels share fewer than two.
    """
    # The cells come grouped by respondent, which the stored frame no longer tells.
    cells = checkpointed(with_rest(answer_cells(responses)))
    cov = comoments(cells).select(
        TABLE, "item_a", "item_b",
        F.when(F.col("n") > 1, F.col("sp") / (F.col("n") - 1)).alias("cov"))
    # Every covariance once under each of its two labels; a label's own variance apart.
    sides = F.when(F.col("item_a") == F.col("item_b"), F.array("item_a")).otherwise(
        F.array("item_a", "item_b"))
    own = F.when(F.col("item_a") == F.col("item_b"), F.col("cov"))
    shared = F.when(F.col("item_a") != F.col("item_b"), F.col("cov"))
    per_label = cov.select(TABLE, F.explode(sides).alias("label"), own.alias("own"),
                           shared.alias("shared")).groupBy(TABLE, "label").agg(
        F.sum("own").alias("variance"), F.coalesce(F.sum("shared"), F.lit(0.0)).alias("shared"),
        F.coalesce(F.sum(F.abs("shared")), F.lit(0.0)).alias("size"), F.count("shared").alias("known"))
    table = Window.partitionBy(TABLE)  # as many rows as the table has labels
    zero = F.coalesce("variance", F.lit(0.0))
    totals = per_label.select(
        "*", zero.alias("own"), F.count(F.lit(1)).over(table).alias("k"),
        F.sum(zero).over(table).alias("variances"),
        F.sum(zero + F.col("shared")).over(table).alias("total"),
        F.sum(zero + F.col("size")).over(table).alias("scale"),
        F.count_if(F.col("variance").isNull()).over(table).alias("no_variance"),
        F.sum("known").over(table).alias("all_known"))
    k = F.col("k")
    missing = k * (k - 1) - F.col("all_known")
    missing_here = 2 * (k - 1 - F.col("known"))
    alpha = _alpha(k, F.col("variances"), F.col("total"), F.col("scale"),
                   (F.col("no_variance") == 0) & (missing == 0))
    without = _alpha(k - 1, F.col("variances") - F.col("own"),
                     F.col("total") - F.col("own") - 2 * F.col("shared"), F.col("scale"),
                     (F.col("no_variance") == F.col("variance").isNull().cast("int"))
                     & (missing == missing_here))
    reliability = totals.select(TABLE, "label", alpha.alias("alpha"), without.alias("alpha_without"))
    return _rest_correlations(cells).join(reliability, [TABLE, "label"]).select(
        TABLE, F.col("label").alias("item"), "n", "rest_r", "alpha", "alpha_without")
