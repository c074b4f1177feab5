"""Whitening against exact fractions, on vectors made up here."""

import math
from fractions import Fraction

import numpy as np
import pytest

from learnlog.llm.whitening import cross_products, whitened_vectors

SCHEMA = "vec_id string, embedding array<float>, x int, component string"


def rounded(vector):
    return tuple(math.floor(256 * float(np.float32(c))) for c in vector)


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for x in (rng.integers(-300, 300, (1000, 7)), rng.integers(-2**43, 2**43, (65, 3)), np.zeros((1, 2), np.int64), np.full((70, 2), -5)):
        want = x.astype(object).T @ x.astype(object)
        assert (cross_products(x) == want).all()


def test_same_as_exact_covariance(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.1
    vectors = [v.tolist() for v in np.concatenate([x, np.repeat(x[:1], 200, 0)])]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, float("-inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], [1e12] * 6]
    rows = [(str(i), v, 0, "x") for i, v in enumerate(vectors)] + [(f"odd{i}", v, 0, "x") for i, v in enumerate(odd)] + [(None, vectors[0], 0, "x")] * 2
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(got) == 4 * (len(vectors) + 2) and not got["vec"].fillna("").str.startswith("odd").any()

    fit = sorted(set(map(rounded, vectors)))
    n, sums = len(fit), [sum(v[d] for v in fit) for d in range(6)]
    centred = [[v[d] - Fraction(sums[d], n) for d in range(6)] for v in fit]
    variance = np.array([[float(sum(v[a] * v[b] for v in centred) / n) for b in range(6)] for a in range(6)])
    values, axes = np.linalg.eigh(variance)
    assert set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    named = got.dropna(subset=["vec"]).set_index(["vec", "component"])
    for k in range(1, 5):
        part = named.xs(k, level="component")
        assert part["explained"].iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
        want = np.array([[float(c - Fraction(s, n)) for c, s in zip(rounded(v), sums)] for v in vectors]) @ axes[:, -k] / np.sqrt(values[-k])
        mine = part["whitened"].reindex([str(i) for i in range(len(vectors))]).to_numpy()
        assert np.allclose(mine * np.sign(mine @ want), want, rtol=1e-9, atol=1e-9)
        assert [int(d) for d in part["deviation"].reindex(["0", "7"])] == [sum((n * c - s) ** 2 for c, s in zip(rounded(vectors[i]), sums)) for i in (0, 7)]


def test_few_or_large_vectors(spark):
    def run(*vectors):
        return whitened_vectors(spark.createDataFrame([(str(i), list(v), 0, "") for i, v in enumerate(vectors)], SCHEMA)).orderBy("vec", "component").collect()

    assert run() == [] and run([1.0, 2.0]) == [] and run([1.0, 2.0], [1.0, 2.0]) == []
    assert [(r.component, round(abs(r.whitened), 12), r.explained) for r in run([1.0, 2.0], [1.0, 3.0])] == [(1, 1.0, 1.0)] * 2
    large = run([2.0**35, 0.0], [0.0, 0.0], [0.0, 2.0**34])
    assert len(large) == 6 and int(large[0].deviation) == (3 * 2**43 - 2**43) ** 2 + 2**84
