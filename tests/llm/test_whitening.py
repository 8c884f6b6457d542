"""Whitening against a plain computation, with clustered eigenvalues and odd rows."""

import numpy as np
import pytest

from rinkframe.llm import queries, whitening


@pytest.mark.parametrize("values", [
    np.linspace(85, 44, 64), np.r_[np.full(5, 9.0), 9 + 1e-9 * np.arange(5), np.full(3, 2.0), 1, 1e-3, 0, 0], np.array([5.0]), np.zeros(4)])
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values.max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 2e-15


def test_vectors_far_from_zero(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 5)) * [90, 50, 50, 20, 5]).astype(int) + 1_000_000
    # Made-up rows that can't be used: null, a null entry, no entries, another length.
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [1, None, 3, 4, 5], 1), (902, [], 1), (903, [7], 1), (None, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, deviation int").repartition(4)
    found = queries.whitened_components(table).collect()
    fitted = np.vstack([vectors, vectors[:1]])
    n, sums = len(fitted), fitted.sum(0)
    assert len(found) == 5 * n
    centred = fitted - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1] / np.sqrt(values[::-1]))
    for row in found:
        at = 0 if row.vec_id is None else row.vec_id
        assert row.n == n and row.deviation == ((n * fitted[at] - sums) ** 2).sum()
        assert abs(row.whitened) == pytest.approx(expected[at, row.component - 1], abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum()) and row.identity_error < 1e-10


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id bigint, vector array<bigint>")
    model = whitening.fit_whitening(table, "vector")
    assert [(row.deviation, row.whitened) for row in whitening.whiten(table, "vector", model).collect()] == [(0, []), (0, [])]
    assert queries.whitened_components(table.limit(0)).count() == 0


def test_finite_vectors(spark):
    rows = [([1.0, 2.0],), ([1.0, float("nan")],), ([float("inf")],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.is_finite_vector("v")).collect()
    assert [row[0] for row in found] == [True, False, False, False, False]


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(3, np.array([0, 3]), np.ones(0), np.ones(0), np.ones((2, 0)))
    assert model.deviations(np.array([[1, 2], [1 << 40, 0]])) == [18, None]
