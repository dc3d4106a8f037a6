"""Rasch models of two-category studies, fitted by maximum marginal likelihood.

A respondent of ability t answers an item of difficulty b with the higher category with
probability 1 / (1 + exp(b - t)); abilities follow a standard normal distribution and are
integrated out on a grid. Respondents who answered the same items and reached the same score
have the same likelihood, so they are counted once as a group. Every iteration is one pass over the
stored groups: tasks add up expected answers per item, and all difficulties of all studies move
together by a Newton step. No study is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemwise.operators.cells import TABLE, answer_cells
from itemwise.operators.joins import checkpointed, join_measured

#: Difficulties are final once none moves by more than this.
TOLERANCE = 5e-4
MAX_STEPS = 200
#: Abilities beyond this many standard deviations have no weight.
REACH = 8.0


@dataclass(frozen=True)
class Calibration:
    """``difficulties``: table_name, item, n, difficulty. ``abilities``: table_name, id, ability."""

    difficulties: DataFrame
    abilities: DataFrame


def two_category_answers(cells: DataFrame) -> DataFrame:
    """``table_name, id, label, right`` (0 or 1) of the tables with exactly two values.

    ``cells`` is read twice, so pass a stored frame.
    """
    values = cells.groupBy(TABLE, "value").agg(F.count(F.lit(1)).alias("n"))
    two = values.groupBy(TABLE).agg(F.count(F.lit(1)).alias("k"), F.max("value").alias("high")) \
        .where("k = 2").select(TABLE, "high")
    return join_measured(cells, two, TABLE).select(
        TABLE, "id", "label", (F.col("value") == F.col("high")).cast("int").alias("right"))


def ability_grid(n_items: int) -> np.ndarray:
    """Abilities to sum over, close enough together for the posterior of ``n_items`` answers."""
    step = min(0.25, 1 / np.sqrt(1 + n_items / 4))
    half = int(np.ceil(REACH / step))
    return np.arange(-half, half + 1) * step


def posterior(has: np.ndarray, score: np.ndarray, difficulty: np.ndarray,
              grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the grid for each row of answered items, and chances by grid point and item."""
    gap = grid[:, None] - difficulty
    chance = 1 / (1 + np.exp(-gap))
    log = np.outer(score, grid) - has @ np.logaddexp(0, gap).T - grid ** 2 / 2
    weight = np.exp(log - log.max(axis=1, keepdims=True))
    return weight / weight.sum(axis=1, keepdims=True), chance


def _by_table(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``table, rows, answered items as 0/1, scores, difficulties`` of each table of a batch."""
    answered = batch.column("answered")
    lengths = np.asarray(answered.value_lengths())
    starts = np.cumsum(lengths) - lengths
    item = answered.flatten().to_numpy(zero_copy_only=False)
    score = batch.column("score").to_numpy(zero_copy_only=False)
    rows_of: dict[str, list[int]] = {}
    for row, table in enumerate(batch.column(TABLE).to_pylist()):
        rows_of.setdefault(table, []).append(row)
    for table, rows in rows_of.items():
        difficulty = np.array(batch.column("difficulties")[rows[0]].as_py())
        rows = np.array(rows)
        own = np.repeat(np.arange(len(rows)), lengths[rows])
        first = np.cumsum(lengths[rows]) - lengths[rows]
        at = np.arange(len(own)) - first[own] + starts[rows][own]
        has = np.zeros((len(rows), len(difficulty)))
        has[own, item[at]] = 1
        yield table, rows, has, score[rows], difficulty


def _expectations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per table and item: expected right answers and their information, given all answers.

    ``common`` is the variance of expected scores, given once per table at item 0.
    """
    for batch in batches:
        weight = batch.column("respondents").to_numpy(zero_copy_only=False)
        for table, rows, has, score, difficulty in _by_table(batch):
            grid = ability_grid(len(difficulty))
            chances, chance = posterior(has, score, difficulty, grid)
            count = weight[rows][:, None]
            total = has @ chance.T
            mean = (chances * total).sum(axis=1)
            common = np.zeros(len(difficulty))
            common[0] = (count[:, 0] * ((chances * total ** 2).sum(axis=1) - mean ** 2)).sum()
            at = has.T @ (count * chances)
            yield pa.record_batch(
                [pa.array([table] * len(difficulty), pa.string()),
                 pa.array(np.arange(len(difficulty), dtype="i4")),
                 pa.array((at * chance.T).sum(axis=1)),
                 pa.array((at * (chance * (1 - chance)).T).sum(axis=1)), pa.array(common)],
                names=[TABLE, "position", "expected", "information", "common"])


def _abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ability = np.zeros(batch.num_rows)
        for _, rows, has, score, difficulty in _by_table(batch):
            grid = ability_grid(len(difficulty))
            ability[rows] = posterior(has, score, difficulty, grid)[0] @ grid
        yield pa.record_batch([batch.column(TABLE), batch.column("id"), pa.array(ability)],
                              names=[TABLE, "id", "ability"])


def _attach(rows: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """``rows`` with their table's difficulties by position."""
    by_position = F.array_sort(F.collect_list(F.struct("position", "difficulty")))
    lists = items.groupBy(TABLE).agg(by_position.getField("difficulty").alias("difficulties"))
    return join_measured(rows, lists, TABLE, size_bytes=100 * n_items)


def _moved(items: DataFrame, groups: DataFrame, n_items: int) -> DataFrame:
    """``items`` after one Newton step, with the step taken.

    The information matrix is taken as its diagonal less one common part, as all items are
    tied together by the same ability; its inverse then needs only sums over the table.
    """
    sums = (_attach(groups, items, n_items).mapInArrow(
        _expectations, f"{TABLE} string, position int, expected double, information double, "
                       "common double")
        .groupBy(TABLE, "position").agg(*[F.sum(c).alias(c) for c in
                                          ("expected", "information", "common")]))
    table = Window.partitionBy(TABLE)  # as many rows as the table has labels
    surplus = F.col("expected") - F.col("right")
    information, common = (F.sum(c).over(table) for c in ("information", "common"))
    step = (surplus / F.col("information")
            + F.sum(surplus).over(table) * common / (information * (information - common)))
    step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
    return items.drop("step").join(sums, [TABLE, "position"]).select(
        *[c for c in items.columns if c not in ("difficulty", "step")],
        (F.col("difficulty") + step).alias("difficulty"), step.alias("step"))


def calibrate(responses: DataFrame) -> Calibration:
    """Difficulties of all labels and abilities of all respondents of two-category studies.

    Repeated answers count by their first. A label that everyone answered alike has no finite
    difficulty: it gets null and tells nothing about abilities. Respondents without any
    readable answer have no ability. Studies with other than two values are left out.
    """
    answers = two_category_answers(checkpointed(answer_cells(responses, "first")))
    labels = answers.groupBy(TABLE, "label").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("right").alias("right"))
    mixed = (F.col("right") > 0) & (F.col("right") < F.col("n"))
    order = Window.partitionBy(TABLE, mixed).orderBy("label")  # as many rows as labels
    start = -1.2 * F.log(F.col("right") / (F.col("n") - F.col("right")))
    labels = checkpointed(labels.select(
        TABLE, "label", "n", "right", F.when(mixed, F.row_number().over(order) - 1).alias("position"),
        F.when(mixed, start).alias("difficulty")))
    n_items = labels.count()
    items = labels.where("position is not null").withColumn("step", F.lit(0.0))

    placed = join_measured(answers.select(TABLE, "id", "label", F.col("right").alias("won")),
                           items.select(TABLE, "label", "position"), [TABLE, "label"], "left",
                           rows=n_items)
    informative = F.col("position").isNotNull()
    people = checkpointed(placed.groupBy(TABLE, "id").agg(
        F.array_sort(F.collect_list("position")).alias("answered"),
        F.coalesce(F.sum(F.when(informative, F.col("won"))), F.lit(0)).alias("score")))
    groups = checkpointed(people.where(F.size("answered") > 0).groupBy(TABLE, "answered", "score")
                          .agg(F.count(F.lit(1)).alias("respondents")))
    for _ in range(MAX_STEPS):
        items = checkpointed(_moved(items, groups, n_items))
        if (items.agg(F.max(F.abs("step"))).first()[0] or 0.0) < TOLERANCE:
            break
    else:
        raise RuntimeError(f"difficulties still move after {MAX_STEPS} steps")
    found = items.select(TABLE, "label", "difficulty")
    difficulties = labels.drop("difficulty").join(found, [TABLE, "label"], "left").select(
        TABLE, F.col("label").alias("item"), "n", "difficulty")
    kind = people.schema["id"].dataType.simpleString()
    known = _attach(people.where(F.size("answered") > 0), items, n_items).mapInArrow(
        _abilities, f"{TABLE} string, id {kind}, ability double")
    unknown = people.where(F.size("answered") == 0).select(TABLE, "id", F.lit(0.0).alias("ability"))
    return Calibration(difficulties, known.unionByName(unknown))
