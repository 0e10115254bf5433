"""Whitened embeddings against a dense eigenvalue solver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from aidledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string, component string"


def table(spark, rows):
    return spark.createDataFrame([(*r, None, None, "kept out") for r in rows], SCHEMA)


def test_whitened_vectors_equal_a_dense_solver(spark):
    make = np.random.default_rng(3)
    vectors = (make.normal(size=(300, 12)) * np.linspace(0.2, 2, 12) + 5).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist())]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0])]
    got = whitening.whitened(table(spark, rows + odd)).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(1024 * np.array([v for _, v in rows], "f8")).astype("i8")
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    found = got["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert got["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 8).tolist()
    assert np.allclose(got["explained"].to_numpy()[:8], values[:8] / values.sum())
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [(1, None), (2, [])])).count() == 0
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_with_repeated_and_missing_eigenvalues(size):
    make = np.random.default_rng(size)
    turned = np.linalg.qr(make.normal(size=(size, size)))[0]
    for values in (np.ones(size), np.repeat(np.arange(size), 3)[:size], make.random(size) ** 9):
        matrix = turned @ np.diag(values) @ turned.T
        found, axes = whitening.principal_components((matrix + matrix.T) / 2, 8)
        largest = np.sort(values)[::-1][: len(found)]
        assert np.allclose(found, largest, atol=1e-12 * size)
        assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-11 * size)
        assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-11)
        assert len(found) == min(8, int((values > 1e-13).sum()))
