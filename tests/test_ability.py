"""Abilities and difficulties against a dense Newton solution, on answers made up here."""

import numpy as np
import pytest

from learnlog.operators.ability import learner_ability

SCHEMA = "user_id long, item_id string, answer int"


def exact(rows):
    """Chances by key, from Newton steps with the whole matrix of second derivatives."""
    keys = sorted({("user", str(u)) for u, _, _ in rows} | {("item", i) for _, i, _ in rows})
    at = {k: j for j, k in enumerate(keys)}
    design = np.zeros((len(rows), len(keys)))
    for j, (u, i, _) in enumerate(rows):
        design[j, at["user", str(u)]], design[j, at["item", i]] = 1, -1
    right, x = np.array([a for _, _, a in rows]), np.zeros(len(keys))
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ x))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(len(x)), design.T @ (p - right) + x)
        x -= step / max(1, np.abs(step).max())
    return {k: 1 / (1 + np.exp(-x[j] if k[0] == "user" else x[j])) for k, j in at.items()}


def test_equals_the_exact_solution(spark, scratch):
    rng = np.random.default_rng(3)
    # Two groups of learners with items of their own, joined by one learner; one item is always right, one learner always wrong.
    rows = [(u, f"q{u % 2}{i}", int(rng.random() < 1 / (1 + np.exp(i / 4 - u / 10)))) for u in range(30) for i in rng.integers(0, 12, 40)]
    rows += [(0, f"q1{i}", i % 2) for i in range(12)] + [(u, "easy", 1) for u in range(30)] * 5 + [(99, "q03", 0)] * 300
    log = spark.createDataFrame([*map(lambda r: (r[0], r[1], int(r[2])), rows), (7, "q03", None), (7, "unseen", -1)], SCHEMA)
    found, want = learner_ability(log, scratch).collect(), exact(rows)
    assert {(r.kind, r.key): r.chance for r in found} == {k: pytest.approx(v, rel=1e-3) for k, v in want.items()}
    assert {r.key: r.rows for r in found}["easy"] == 150 and sum(r.rows for r in found if r.kind == "user") == len(rows)


def test_no_answers(spark, scratch):
    assert learner_ability(spark.createDataFrame([(1, "q", -1)], SCHEMA), scratch).isEmpty()
