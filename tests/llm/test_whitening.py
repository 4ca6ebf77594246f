"""Whitening and its solver against numpy."""

import numpy as np
import pytest

from shoreflow.llm.bidiagonal import right_singular
from shoreflow.llm.whitening import whiten


def matrices():
    rng = np.random.default_rng(1)
    turn = lambda: np.linalg.qr(rng.normal(size=(40, 40)))[0]
    yield "spread", rng.normal(size=(40, 40))
    yield "equal", 10 * turn()
    yield "two values", turn() * np.repeat([3.0, 1.0], 20) @ turn()
    yield "close together", turn() * (1 + 1e-9 * np.arange(40)) @ turn()
    yield "few dimensions", rng.normal(size=(40, 9)) @ rng.normal(size=(9, 40))
    yield "diagonal", np.diag(np.arange(40.0))


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in matrices()])
def test_singular_vectors_are_exact_and_orthogonal(matrix):
    squares, vectors = right_singular(matrix, 9)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(squares, want, rtol=1e-12, atol=1e-12 * want[0])
    assert np.abs(vectors.T @ vectors - np.eye(9)).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares[:9]).max() < 1e-12 * want[0]


def test_whitened_coordinates_equal_the_eigenvectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), None) for i in range(300)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 20, 1), (903, [float("nan")] * 20, 1), (904, [float("inf")] * 20, 1), (905, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(7)
    got = whiten(table).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, centred = len(fit), x - fit.mean(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert set(got.vec_id) == set(range(800)) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(16):
        own = got[got.component == k + 1]
        want = centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(own.whitened[:500]), np.abs(want), atol=1e-8)
        assert np.allclose(own.whitened[500:], own.whitened.iloc[0]) and np.allclose(own.explained, values[-1 - k] / values.sum(), rtol=1e-9)
        assert own.deviation[:500].tolist() == ((n * x - fit.sum(0)) ** 2).sum(1).tolist()


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, abs(round(r.whitened, 9)), r.explained) for r in whiten(table).orderBy("vec_id").collect()] == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert whiten(table.where("vec_id < 3")).count() == 0 and whiten(table.limit(0)).columns == whiten(table).columns
