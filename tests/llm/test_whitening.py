"""Whitening against numpy on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from cinestream.llm import whitening


def test_eigenvectors_to_double_precision():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    # A cluster closer than single precision can tell, equal values, and a wide range.
    values = np.array([9, 9 - 1e-7, 9 - 2e-7, 5, 5, 4, *np.geomspace(3, 1e-3, 34)])
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(got - np.sort(values)[::-1]).max() < 2e-14
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 2e-14
    assert np.abs(matrix @ vectors - vectors * got).max() < 2e-14


@pytest.mark.parametrize("factor", [1.0, 1e6])
def test_whitened_rows(spark, factor):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * factor).tolist()
    odd = [None, [1.0, None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = list(enumerate(data + data[:50] + odd))
    whole = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).cache()
    got = whole.drop("deviation").toPandas()
    x = np.floor(64 * np.array(data)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values = np.linalg.eigvalsh(spread)[::-1]
    assert len(got) == 350 * 6 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    by_row = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(by_row[:50], by_row[300:])
    # Products of whitened rows do not depend on the signs of the components.
    centred = x - total / n
    assert np.allclose(by_row[:300] @ by_row[:300].T, centred @ np.linalg.inv(spread) @ centred.T)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x]
    deviations = {r.vec_id: r.deviation for r in whole.filter("component = 1").collect()}
    assert [deviations[i] for i in range(300)] == [e if e < 1 << 63 else None for e in exact]
    assert np.allclose(got[got.vec_id == 0].sort_values("component").explained, values / values.sum())


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    same = [(i, [1.0, 2.0]) for i in range(5)]
    for rows in ([], same, [(1, None), (2, [])]):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).collect() == []
    line = whitening.whitened(spark.createDataFrame([*same, (5, [3.0, 4.0])], schema)).collect()
    assert {r.component for r in line} == {1} and len(line) == 6
