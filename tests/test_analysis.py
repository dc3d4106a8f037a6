"""Item statistics, models and comparisons of groups against direct computation.

All responses here are made up for the tests.
"""

import math
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from compare import duck, duck_rows, spark_rows
from itemwise.operators import comoments, effects, rasch, wordings
from itemwise.plans import analysing

SCHEMA = ("row_no long, table_name string, id string, item string, resp string, wave int, "
          "date timestamp, rt double, cov_age int, cov_group string")


def responses(spark, rows):
    """Rows of ``(table, id, item, resp)`` with optional further columns by name."""
    full = []
    for k, (table, person, item, resp, *rest) in enumerate(rows):
        more = rest[0] if rest else {}
        full.append((k, table, person, item, resp, more.get("wave"), None, more.get("rt"),
                     more.get("age"), more.get("group")))
    return spark.createDataFrame(full, SCHEMA)


def random_study(seed, people, items, levels, missing=0.3):
    rng = random.Random(seed)
    return [(f"t{seed}", f"p{p}", f"q{i}", str(rng.randrange(levels))) for p in range(people)
            for i in range(items) if rng.random() > missing]


@pytest.mark.parametrize("block", [4, 64])
def test_correlations_equal_pairwise_complete_ones(spark, block):
    rows = random_study(1, 30, 11, 5) + random_study(2, 8, 5, 2, missing=0.6) + [
        ("one", "a", "x", "1"), ("one", "a", "item_y", "2"), ("one", "a", "z", "oops"),
        ("flat", "a", "x", "1"), ("flat", "b", "x", "1"), ("flat", "a", "y", "2"),
        ("flat", "b", "y", "3"), ("flat", "b", "y", "inf")]
    found = {(r["table_name"], r["item_a"], r["item_b"]): (r["n"], r["r"])
             for r in comoments.item_correlations(responses(spark, rows), block).collect()}
    expected = {("one", "x", "y"): (1, None), ("flat", "x", "y"): (2, None)}
    for table in ("t1", "t2"):
        frame = pd.DataFrame([r for r in rows if r[0] == table], columns=["t", "id", "item", "x"])
        wide = frame.assign(x=frame["x"].astype(float)).pivot(index="id", columns="item", values="x")
        labels = sorted(wide)
        for k, a in enumerate(labels):
            for b in labels[k + 1:]:
                both = wide[[a, b]].dropna()
                if len(both):
                    varies = len(both) > 1 and both[a].nunique() > 1 and both[b].nunique() > 1
                    expected[table, a, b] = (len(both), both[a].corr(both[b]) if varies else None)
    assert found.keys() == expected.keys()
    for key, (n, r) in expected.items():
        assert found[key][0] == n
        assert found[key][1] is None if r is None else found[key][1] == pytest.approx(r, abs=1e-9)


def test_a_wide_respondent_is_dealt_to_many_rows(spark):
    rows = [("t", p, f"q{i:03}", str((i * 7 + k) % 5)) for k, p in enumerate("abc")
            for i in range(100)]
    pairs = comoments.item_correlations(responses(spark, rows), block=8)
    assert pairs.count() == 100 * 99 // 2
    assert pairs.where("n = 3").count() == 100 * 99 // 2


def test_respondents_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    rows = random_study(3, 60, 9, 4) + [("t3", None, "q1", "2"), ("t3", "p1", None, "2"),
                                        ("t3", "p1", "q1", "3"), ("t3", "p1", "q1", "3")]

    def found():
        pairs = comoments.item_correlations(responses(spark, rows), block=4)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        tasks = re.search(r"hashpartitioning\(table_name#\d+, low#\d+, high#\d+, part#\d+L?, "
                          r"(\d+)\)", plan)
        return int(tasks[1]), {tuple(r)[:4]: r["r"] for r in pairs.collect()}

    few, expected = found()
    monkeypatch.setattr(comoments, "TASK_ANSWERS", 10)
    monkeypatch.setattr(comoments, "PART_ANSWERS", 7)
    many, pairs = found()
    assert few == spark.sparkContext.defaultParallelism < many
    assert pairs == pytest.approx(expected) and len(pairs) == 9 * 8 // 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reliability_equals_direct_computation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    names, found = spark_rows(analysing.item_analysis(spark, path))
    also, expected = duck_rows(duck(path), analysing.ITEM_ANALYSIS_SQL)
    assert names == also and len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:3] == b[:3]
        for x, y in zip(a[3:], b[3:]):
            assert x is y is None or x == pytest.approx(y, rel=1e-8, abs=1e-9)


def test_reliability_by_hand(spark):
    # Two items that agree fully: covariances 1, 1, 1, 1, so alpha is 2 * (1 - 2 / 4).
    rows = [("t", str(p), item, str(p)) for p in (1, 2, 3) for item in ("a", "b")]
    rows += [("lone", "1", "a", "1"), ("lone", "2", "a", "2")]
    # Nobody has both x and y, so only alpha without one of them could be known.
    rows += [("gap", str(p), item, str(p % 3)) for p in range(8)
             for item in (("x", "z", "w") if p % 2 else ("y", "z", "w"))]
    found = {(r["table_name"], r["item"]): r for r in
             comoments.item_analysis(responses(spark, rows)).collect()}
    assert found["t", "a"]["alpha"] == pytest.approx(1.0)
    assert found["t", "a"]["rest_r"] == pytest.approx(1.0)
    assert found["t", "a"]["alpha_without"] is None
    assert found["lone", "a"]["alpha"] is None and found["lone", "a"]["rest_r"] is None
    assert found["gap", "x"]["alpha"] is None
    assert found["gap", "x"]["alpha_without"] is not None
    assert found["gap", "z"]["alpha_without"] is None


def test_rest_of_repeated_missing_and_single_answers(spark):
    rows = [("t", "1", "a", "1"), ("t", "1", "a", "3"), ("t", "1", "b", "2"), ("t", "2", "a", "4"),
            ("t", "2", "b", "5"), ("t", "3", "a", "6"), ("t", "3", "b", "9"), ("t", "5", "a", "7"),
            ("t", None, "a", "9"), ("t", "1", None, "9"), ("t", "4", "a", None)]
    found = comoments.item_analysis(responses(spark, rows))
    by_item = {r["item"]: (r["n"], r["rest_r"]) for r in found.collect()}
    r = pytest.approx(np.corrcoef([2, 4, 6], [2, 5, 9])[0, 1])
    assert by_item == {"a": (4, r), "b": (3, r)}
    assert comoments.item_analysis(responses(spark, rows).where("false")).count() == 0
    # The stored answers aren't dealt out by respondent once more.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(table_name#\d+, id#\d+, \d+\)", plan)


def fit_directly(answers):
    """Difficulties that maximise the marginal likelihood, by plain Newton steps on a fine grid."""
    grid = np.linspace(-9, 9, 1201)
    has, right = ~np.isnan(answers), np.nan_to_num(answers)
    prior = np.exp(-grid ** 2 / 2)
    b = np.zeros(answers.shape[1])

    def slope(b):
        chance = 1 / (1 + np.exp(b - grid[:, None]))
        log = right @ np.log(chance).T + (has - right) @ np.log(1 - chance).T
        weight = np.exp(log - log.max(axis=1, keepdims=True)) * prior
        weight /= weight.sum(axis=1, keepdims=True)
        return ((weight @ chance) * has).sum(axis=0) - right.sum(axis=0), weight @ grid

    for _ in range(60):
        g, _ = slope(b)
        h = np.array([(slope(b + step)[0] - g) / 1e-4 for step in np.eye(len(b)) * 1e-4]).T
        move = np.clip(-np.linalg.solve(h, g), -1, 1)
        b = b + move
        if abs(move).max() < 1e-8:
            return b, slope(b)[1]
    raise AssertionError("no maximum found")


def test_difficulties_equal_a_direct_maximisation(spark):
    rng = np.random.default_rng(5)
    rows, direct = [], {}
    for table, people, items, missing in (("a", 300, 6, 0.0), ("b", 80, 12, 0.3), ("c", 120, 3, 0.2)):
        ability = rng.normal(size=(people, 1)) * 1.5
        hard = np.linspace(-2.5, 2, items)
        answers = (rng.random((people, items)) < 1 / (1 + np.exp(hard - ability))).astype(float)
        answers[rng.random(answers.shape) < missing] = np.nan
        answers = answers[~np.isnan(answers).all(axis=1)]
        direct[table] = fit_directly(answers)
        rows += [(table, f"{p:03}", f"q{i:02}", str(int(3 + x))) for p, row in enumerate(answers)
                 for i, x in enumerate(row) if not np.isnan(x)]
        rows += [(table, f"{p:03}", "same", "4") for p in range(20)]
    rows += [("three", str(k), "q", str(k)) for k in range(3)]
    found = rasch.calibrate(responses(spark, rows))
    difficulty = {(r["table_name"], r["item"]): r["difficulty"]
                  for r in found.difficulties.collect()}
    ability = {(r["table_name"], r["id"]): r["ability"] for r in found.abilities.collect()}
    assert {table for table, _ in difficulty} == {"a", "b", "c"}
    for table, (hard, able) in direct.items():
        assert difficulty.pop((table, "same")) is None
        for i, b in enumerate(hard):
            assert difficulty[table, f"q{i:02}"] == pytest.approx(b, abs=0.01)
        for p, t in enumerate(able):
            assert ability[table, f"{p:03}"] == pytest.approx(t, abs=0.01)


def test_no_two_category_study_gives_no_rows(spark):
    found = rasch.calibrate(responses(spark, []))
    assert found.difficulties.count() == 0 and found.abilities.count() == 0


def test_wordings_equal_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(14)]
    texts = [(f"S{rng.randrange(4)}__items", f"i{k % 40}",
              " ".join(rng.choice(words[:3 + k % 12]) for _ in range(rng.randrange(9))) + "?")
             for k in range(120)]
    texts += [("other", "a", "W1, w2!"), ("S1__ITEMS", "b", "w2 W1 w1"), ("S1__items", "c", None),
              ("S2__items", "d", " ?! "), ("S3__items", "e", "Äpfel　und"),
              ("S0__items", "e", "äpfel und")]
    found = {tuple(r[:4]): r[4] for r in wordings.shared_wordings(
        spark.createDataFrame(texts, "items_table string, item string, item_text string")).collect()}
    expected = {}
    sets = [(t.lower().removesuffix("__items"), i,
             {w.strip("?!,") for w in (x or "").lower().split()} - {""}) for t, i, x in texts]
    for s, i, a in sets:
        for t, j, b in sets:
            if s < t and a and b and 2 * len(a & b) >= len(a | b):
                expected[s, i, t, j] = max(expected.get((s, i, t, j), 0), len(a & b) / len(a | b))
    assert found == pytest.approx(expected)


def test_wordings_of_few_common_words_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(wordings, "SETS_PER_BLOCK", 40)
    monkeypatch.setattr(wordings, "WORDS_AT_ONCE", 5)
    rng = random.Random(5)
    sets = sorted({tuple(sorted(rng.sample("abcdefghijklmnopqrst", rng.randrange(1, 14))))
                   for _ in range(400)})
    found = wordings.similar_sets(spark.createDataFrame(
        list(enumerate(sets)), "set_id long, words array<string>"), 0.6).collect()
    expected = {}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            share = len({*a} & {*b}) / len({*a} | {*b})
            if share >= 0.6:
                expected[j, i] = share
    assert len(found) == len(expected)
    assert {(min(a, b), max(a, b)): share for a, b, share in found} == expected


def test_treatment_effect_by_hand(spark):
    arms = {"1": (" Treatment ", [4, 6]), "2": ("TREATMENT", [7]), "3": ("control", [1]),
            "4": ("control", [3])}
    rows = [("t", p, f"q{k}", str(x), {"group": g}) for p, (g, xs) in arms.items()
            for k, x in enumerate(xs)]
    rows += [("t", "5", "q", "9", {"group": g}) for g in ("control", "treatment")]  # in both arms
    rows += [("t", "6", "q", "oops", {"group": "control"}), ("t", None, "q", "1", {"group": "control"}),
             ("small", "1", "q", "1", {"group": "control"}),
             ("small", "2", "q", "2", {"group": "treatment"})]
    rows += [("flat", str(k), "q", "1", {"group": "control" if k % 2 else "treatment"})
             for k in range(4)]
    found = {r["table_name"]: r for r in effects.treatment_effects(responses(spark, rows)).collect()}
    assert set(found) == {"t", "flat"}
    t = found["t"]
    assert (t["n_treatment"], t["n_control"], t["mean_treatment"], t["mean_control"]) == (2, 2, 6, 2)
    d = 4 / math.sqrt(2)
    assert t["d"] == pytest.approx(d)
    assert t["se"] == pytest.approx(math.sqrt(1 + d * d / 8))
    assert found["flat"]["d"] is None and found["flat"]["se"] is None


def test_norms_by_hand(spark):
    tags = spark.createDataFrame(
        [("T", " Mood ,Skill,Mood,NA,"), ("t", "Zeal"), ("u", "Mood"), ("v", "Mood")],
        "table string, construct_type string")
    rows = [("t", "1", "q", "0", {"age": 31}), ("t", "1", "r", "10", {"age": 45}),
            ("t", "2", "q", "10", {"age": 39}), ("t", "3", "q", "5"), ("t", None, "q", "5"),
            ("u", "1", "q", "1", {"age": 30}), ("u", "2", "q", "3", {"age": 9}),
            ("v", "1", "q", "3", {"age": 9})]
    found = {(r["construct"], r["age_from"]): tuple(r)[2:] for r in
             effects.construct_age_norms(responses(spark, rows), tags).collect()}
    assert set(found) == {("Mood", 30), ("Skill", 30), ("Mood", 0)}
    assert found["Mood", 0] == (1, 1, 1.0, None)
    assert found["Mood", 30] == pytest.approx((2, 3, 0.5, 0.5))
    assert found["Skill", 30] == pytest.approx((1, 2, 0.75, math.sqrt(0.125)))


def test_effort_by_hand(spark):
    # Mean times 50 and 2,000 seconds: the limits are 5 seconds, and 10 rather than 200.
    rows = [("t", "1", "q", None, {"rt": 4.9}), ("t", "2", "item_q", "1", {"rt": 95.1}),
            ("t", "1", "r", "x", {"rt": 10.0}), ("t", "2", "r", "1", {"rt": 3990.0}),
            ("t", "1", "q", "1", {"rt": math.nan}), ("t", "1", "q", "1", {"rt": math.inf}),
            ("t", "1", "q", "1", {"rt": -1.0}), ("t", "1", None, "1", {"rt": 1.0}),
            ("t", "3", "q", "1")]
    found = {r["id"]: tuple(r)[2:] for r in effects.response_effort(responses(spark, rows)).collect()}
    assert found == {"1": (2, 1, 0.5), "2": (2, 0, 1.0)}


def test_sums_of_few_tables_are_held_at_once():
    entry = pa.struct([("position", pa.int32()), ("x", pa.float64())])
    rows = pa.record_batch(
        [pa.array([f"t{k // 2:03}" for k in range(200)]), pa.array([0] * 200, pa.int32()),
         pa.array([0] * 200, pa.int32()),
         pa.array([[{"position": 0, "x": 1.0}, {"position": 1, "x": 2.0}]] * 200, pa.list_(entry))],
        names=["table_name", "low", "high", "entries"])
    passed = list(comoments._block_sums(4)(iter([rows.slice(0, 101), rows.slice(101)])))
    assert max(len(set(b.column(0).to_pylist())) for b in passed) <= 16
    # Three pairs of labels per table, each once, though one table is split over two batches.
    assert sum(b.num_rows for b in passed) == 300
    assert {n for b in passed for n in b.column("n").to_pylist()} == {2.0}


def test_calibration_computes_its_cells_once(spark, monkeypatch):
    plans = []

    def noted(cells, original=rasch.two_category_answers):
        plans.append(cells._jdf.queryExecution().optimizedPlan().toString())
        return original(cells)

    monkeypatch.setattr(rasch, "two_category_answers", noted)
    rows = [("t", f"p{k}", item, str(int(k % n == 0))) for k in range(12) for n, item in
            ((2, "a"), (3, "b"))]
    assert rasch.calibrate(responses(spark, rows)).difficulties.count() == 2
    assert len(plans) == 1 and "Aggregate" not in plans[0]
