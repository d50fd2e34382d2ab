"""Whitening against LAPACK's eigenvectors, and on odd rows that the test makes up."""

import math

import numpy as np
import pytest

from quayside.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n long, x string"


@pytest.mark.parametrize("seed", range(60))
def test_eigenvectors_part_any_symmetric_matrix(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 12))
    # Whole numbers, so that variances repeat and coincide with entries of the diagonal.
    a = rng.integers(-3, 4, (size, size)).astype(float)
    a = a @ a.T if seed % 2 else a + a.T
    vectors = whitening.eigenvectors(a)
    turned = vectors.T @ a @ vectors
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
    assert np.abs(turned - np.diag(np.diag(turned))).max() < 1e-12 * max(1, np.linalg.norm(a))
    assert np.allclose(np.sort(np.diag(turned)), np.linalg.eigvalsh(a), atol=1e-12 * max(1, np.linalg.norm(a)))


def test_polar_factor_is_orthogonal_and_leaves_a_positive_part():
    a = np.random.default_rng(1).normal(size=(9, 9))
    a = a + a.T
    u = whitening.polar_factor(a)
    assert np.abs(u @ u.T - np.eye(9)).max() < 1e-13 and np.linalg.eigvalsh(u @ a).min() > -1e-12


def test_components_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = np.vstack((rows, rows[:1].repeat(500, axis=0)))  # copies count once
    table = spark.createDataFrame([(i, v.tolist(), 0, "own") for i, v in enumerate(rows)], SCHEMA).repartition(5)
    found = whitening.whitened_embeddings(table, components=4).orderBy("vec_id", "component").toPandas()

    x = np.floor(rows * 64).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum()) and set(found["n"]) == {300}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_unusable_vectors_have_no_rows(spark):
    good = [[0.0, 1.0], [1.0, 3.0], [2.0, -1.0]]
    bad = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, -math.inf], [1e300, 0.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, None, None) for i, v in enumerate(good + bad)] + [(None, good[0], None, None)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"] or 0, r["component"]) for r in found) == [
        (False, 0, 1), (False, 0, 2), (False, 1, 1), (False, 1, 2), (False, 2, 1), (False, 2, 2), (True, 0, 1), (True, 0, 2)]


def test_large_entries_stay_exact(spark):
    rows = [(0, [2.0 ** 30, 0.0]), (1, [0.0, 0.0]), (2, [-(2.0 ** 30), 1.0])]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, 'vec_id long, embedding array<double>')).collect()
    x = [(2 ** 36, 0), (0, 0), (-(2 ** 36), 64)]
    exact = {i: sum((3 * a - b) ** 2 for a, b in zip(v, (0, 64), strict=True)) for i, v in enumerate(x)}
    assert {r["vec_id"]: r["deviation"] for r in found} == {i: v if v < 2 ** 63 else None for i, v in exact.items()}


def test_tables_without_spread(spark):
    assert whitening.whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(5)], SCHEMA)
    assert whitening.whitened_embeddings(same).count() == 0
