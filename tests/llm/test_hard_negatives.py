"""Hard negatives against brute force, on made-up vectors."""

import math

import numpy as np
import pytest

from itemwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    kept = [(i, label, [math.floor(256 * np.float32(x).item()) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, v in kept:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in kept if j != i)
        for p, pos, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p]
            found |= {(i, pos, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("width,spread", [(40, 0.2), (5, 1.0)])
def test_negatives_equal_brute_force(spark, monkeypatch, width, spread):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(600):
        label = int(rng.integers(4))
        rows.append((i, label, [float(np.float32(x)) for x in
                                0.3 * centres[label] + spread * rng.normal(size=width)], "x"))
    copy = rows[3][2]
    rows += [(700, 1, copy, "x"), (701, 2, copy, "x"), (702, 2, copy, "x"),  # ties
             (703, None, copy, "x"), (704, 1, None, "x"), (705, 1, [math.nan] * width, "x"),
             (706, 1, [math.inf] * width, "x"), (707, 1, [None] * width, "x"), (708, 1, [], "x"),
             (710, 9, copy, "x"), (720, 1, [0.5], "x"), (730, 1, [0.0] * width, "x")]
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0")
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert hard_negatives.hard_negatives(rows.limit(0), "vec_id = 1").count() == 0
    assert hard_negatives.hard_negatives(rows, "vec_id = 2").count() == 0
    assert hard_negatives.hard_negatives(rows, "vec_id = 1").count() == 0


def test_threshold_join_finds_every_pair():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-50, 50, (300, 37)) * 1.0, rng.integers(-50, 50, (40, 37)) * 1.0
    least = rng.uniform(-3000, 12000, 40)
    query, row, score = hard_negatives.ListedVectors(rows).reaching(queries, least)
    exact = queries @ rows.T
    assert set(zip(query, row)) == set(zip(*np.nonzero(exact >= least[:, None])))
    assert (exact[query, row] == score).all()


def test_blocks_are_shuffled_and_not_broadcast(spark):
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, i % 2, rng.normal(size=4).tolist()) for i in range(60)],
                                 "vec_id long, label long, vector array<double>")
    found = hard_negatives._joined(rows.where("vec_id < 9"), 9, rows, 60,
                                   lambda a, b: hard_negatives.nearest_alike(a, b, 2))
    assert len(found.collect()) == 18
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin" not in plan
