"""Whitening against exact integer sums and numpy's eigenvectors."""

import math

import numpy as np
import pytest

from ironwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: correlated entries, one that never varies, copies, repeated ids and unusable rows."""
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9)) * np.logspace(0, -2, 9)).astype(np.float32)
    values[:, 4] = 0.25
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)] + [(1000 + i, values[7].tolist(), 1) for i in range(150)]
    odd = [(5, values[9].tolist(), None), (None, values[3].tolist(), 2), (2000, None, 0), (2001, [math.nan] * 9, 0),
           (2002, [None] + [0.0] * 8, 0), (2003, [math.inf] + [0.0] * 8, 0)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_coordinates_are_uncorrelated_with_variance_one(vectors):
    rows = whitening.whiten(vectors, 6).collect()
    usable = [r for r in vectors.collect() if r["embedding"] and None not in r["embedding"]
              and all(map(math.isfinite, r["embedding"]))]
    x = [tuple(math.floor(64 * c) + 1_000_000 for c in r["embedding"]) for r in usable]
    points = sorted(set(x))
    n, sums = len(points), [sum(column) for column in zip(*points)]
    assert len(rows) == 6 * len(usable) and {r["n"] for r in rows} == {n}

    centred = np.array(points) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = sorted((r["vec_id"] or -1, sum((n * a - s) ** 2 for a, s in zip(v, sums))) for r, v in zip(usable, x))
    for k in range(6):
        some = [r for r in rows if r["component"] == k + 1]
        assert sorted((r["vec_id"] or -1, r["deviation"]) for r in some) == expected
        assert some[0]["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        want = (np.array(x) - np.array(sums) / n) @ axes[:, k] / math.sqrt(values[k])
        got = np.sort([r["whitened"] for r in some])
        assert min(np.abs(got - np.sort(want)).max(), np.abs(got - np.sort(-want)).max()) < 1e-7
    assert rows[0]["identity_error"] < 1e-9


def test_dimensions_without_variance_have_no_component(vectors):
    assert {r["component"] for r in whitening.whiten(vectors).collect()} == set(range(1, 9))


def test_factor_and_rotations_keep_small_eigenvalues():
    rng = np.random.default_rng(1)
    turned = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    values = np.array([1e8, 1e4, 3.0, 3.0, 1.0, 1e-3, 0])
    matrix = turned * values @ turned.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (7, 6) and np.allclose(factor @ factor.T, matrix, atol=1e-6)
    found, axes = whitening.jacobi(factor)
    assert found[:5] == pytest.approx(values[:5], rel=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(6), atol=1e-12)


def test_vectors_of_different_length_and_extreme_entries(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, []), (4, [3.4e38, -3.4e38]), (5, [0.5, 0.5])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"] for r in found} == {1, 2, 3, 4, 5}
    assert all(math.isfinite(r["whitened"]) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], 3)] * 3])
def test_nothing_varies(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
