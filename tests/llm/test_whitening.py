"""Whitening against exact sums in plain Python and a floating-point covariance."""

from __future__ import annotations

import math

import numpy as np

from stakeledger.llm.whitening import cross_products, whiten

VECTORS = "vec_id long, embedding array<float>, n string, x int"


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high, rows in ((-300, 300, 1), (-5, 2**20, 70), (-(2**40), 2**40, 130)):
        numbers = draw.integers(low, high, (rows, 5))
        exact = numbers.astype(object)
        assert (cross_products(numbers) == exact.T @ exact).all()


def test_components_of_odd_rows(spark):
    draw = np.random.default_rng(2)
    points = (draw.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype("f4").tolist()
    odd = [None, [], [1.0, None, 0.0], [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v, "x", 0) for i, v in enumerate([*points, *points[:50], *odd])]
    result = whiten(spark.createDataFrame([*rows, rows[0]], VECTORS)).collect()
    x = np.floor(np.array(points, float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(result) == 251 * 4
    for r in result:
        own = x[r["vec_id"] % 200]
        k = -r["component"]
        assert r["n"] == len(fit)
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(own, fit.sum(axis=0)))
        assert abs(abs(r["whitened"]) - abs((own - fit.mean(axis=0)) @ vectors[:, k]) / math.sqrt(values[k])) < 1e-9
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-9
        assert r["identity_error"] < 1e-9


def test_no_variance_and_no_rows(spark):
    same = [(i, [1.0, 2.0], "x", 0) for i in range(3)]
    assert whiten(spark.createDataFrame(same, VECTORS)).count() == 0
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_vectors_of_two_lengths_are_whitened_apart(spark):
    rows = [(i, [float(i), 1.0][: 1 + i % 2], "x", 0) for i in range(10)]
    result = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in result) == [(i, 1, 5) for i in range(10)]
