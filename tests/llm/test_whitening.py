"""Whitened vectors against the eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from meteoscope.llm.whitening import bidiagonal_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n long, x int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_matches_eigenvectors(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((80, 6)) * [3, 2, 2, 1, 0.5, 0]).astype(np.float32).tolist()
    data += [data[0]] * 40 + [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] * 6, [1.0, 2.0]]
    got = whitened_vectors(table(spark, data), components=16).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array(data[:120], float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[:0:-1], directions[:, :0:-1]  # the last entry never varies
    assert got.vec_id.unique().tolist() == list(range(120)) and set(got.n) == {80}
    z = got.whitened.to_numpy().reshape(120, 5)
    expected = (x - fit.mean(axis=0)) @ directions / np.sqrt(values)
    assert np.allclose(z * np.sign((z * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got.explained[:5], values / values.sum(), rtol=1e-9)
    assert got.deviation[got.component == 1].tolist() == ((80 * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9


def test_equal_values_and_missing_rank():
    rng = np.random.default_rng(2)
    basis, _ = np.linalg.qr(rng.standard_normal((9, 9)))
    sizes = np.array([5, 5, 5, 2, 2, 1, 1e-3, 0, 0])
    x = np.linalg.qr(rng.standard_normal((50, 9)))[0] * sizes @ basis.T
    square = x.T @ x
    values, right = bidiagonal_components(lambda v: ((x @ v) @ x, (x @ v) @ (x @ v)), 9)
    assert np.allclose(values, sizes, atol=1e-6)
    assert np.allclose(right.T @ right, np.eye(9), atol=1e-12)
    assert np.allclose(square @ right[:, :3], 25 * right[:, :3], atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_fit(spark, vectors):
    assert whitened_vectors(table(spark, vectors)).count() == 0


def test_very_large_entries(spark):
    got = whitened_vectors(table(spark, [[3e38, 0.0], [1.0, 1.0], [0.0, -1.0]]), components=1).collect()
    assert len(got) == 3 and got[0].deviation is None
