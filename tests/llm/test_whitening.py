"""Whitening against a plain eigendecomposition. All vectors are drawn for these tests."""

import numpy as np
import pytest

from frostline.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, id string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "n", "i") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("size, rank", [(1, 1), (6, 6), (7, 3), (40, 40), (5, 0)])
def test_components_are_eigenvectors(size, rank):
    factor = np.random.default_rng(size).normal(size=(size, rank))
    matrix = factor @ factor.T
    values, vectors = principal_components(matrix)
    assert len(values) == rank
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * values.max(initial=1))
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)


def test_whitened_vectors_equal_a_plain_computation(spark):
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    good += [good[0]] * 200
    odd = [None, [], [1.0, 2.0], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] + [1.0] * 5]
    found = whiten(_table(spark, good + odd), components=4, offset=1_000_000).toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == np.repeat(np.arange(500), 4).tolist()

    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (n * x - total) / n @ vectors / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-9)
    assert found.deviation.tolist() == np.repeat(((n * x - total) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(found.explained, np.tile(values / np.trace(covariance), 500))
    assert (found.n == n).all() and found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-10


def test_entries_beyond_the_grid(spark):
    found = whiten(_table(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]])).toPandas()
    assert len(found) == 6 and np.isfinite(found.whitened).all()
    assert found.deviation.isna().sum() == 4


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[float("nan")]]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    found = whiten(_table(spark, vectors))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []
