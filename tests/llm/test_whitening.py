"""Whitened vectors against NumPy's eigenvectors. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ticktape.llm.bidiagonal import leading_directions
from ticktape.llm.whitening import fixed_point, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, n int"


def whitened(spark, vectors):
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], SCHEMA)
    return {(r["vec_id"], r["component"]): r for r in whiten(fixed_point(table)).collect()}


def test_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 7)) * [5, 3, 2, 1.5, 1, 0.5, 0.1] + 40).tolist()
    vectors += [vectors[0]] * 200 + [None, [1.0] * 6 + [None], [math.nan] * 7, [math.inf] * 7, [], [1.0, 2.0]]
    got = whitened(spark, vectors)
    x = np.floor(np.array(vectors[:500]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert got.keys() == {(i, c) for i in range(500) for c in (1, 2, 3, 4)}
    for c in range(4):
        w = np.array([got[i, c + 1]["whitened"] for i in range(500)])
        assert np.allclose(w * np.sign(w[0]), want[:, c] * np.sign(want[0, c]), atol=1e-9)
        assert got[0, c + 1]["explained"] == pytest.approx(values[::-1][c] / values.sum())
    assert all(r["n"] == n and r["identity_error"] < 1e-9 and r["deviation"] == ((n * x[i] - total) ** 2).sum() for (i, _), r in got.items())


def test_few_and_extreme_vectors(spark):
    assert whitened(spark, []) == {} == whitened(spark, [None]) == whitened(spark, [[1.0, 2.0]] * 3)
    line = whitened(spark, [[0.0, 0.0, 1.0], [1.0, 1.0, 1.0], [2.0, 2.0, 1.0]])
    assert {c for _, c in line} == {1} and abs(line[0, 1]["whitened"]) == pytest.approx(math.sqrt(1.5))
    assert {r["deviation"] for r in whitened(spark, [[1e12, 0.0], [-1e12, 1.0]]).values()} == {None}
    square = whitened(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    assert len(square) == 8 and all(r["identity_error"] < 1e-9 and r["explained"] == pytest.approx(0.5) for r in square.values())


def test_directions_of_matrices_with_equal_and_zero_values():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    matrices = [np.diag([5.0, 5, 5, 1, 1, 1, 1e-9]), np.diag([5.0] * 3 + [4.999999999999] * 5 + [1] * 22) @ turned, np.eye(9), np.zeros((5, 5))]
    matrices += [rng.integers(-2, 3, (d, d)).astype(float) for d in range(1, 9) for _ in range(20)]
    for a in matrices:
        values, v = leading_directions(np.linalg.qr(a, mode="r"), 4)
        want = np.linalg.eigvalsh(a.T @ a)[::-1][:4]
        assert np.allclose(values, want[:len(values)], atol=1e-9) and np.allclose(want[len(values):], 0, atol=1e-9)
        assert np.allclose(a.T @ (a @ v), v * values, atol=1e-7) and np.allclose(v.T @ v, np.eye(len(values)), atol=1e-9)
