"""Whitening against plain linear algebra on vectors made up for the tests."""

import numpy as np
import pytest

from airlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def expected(vectors):
    """(n, deviations, whitened values up to sign, shares) for whole vectors, learned from the different ones."""
    learned = np.unique(vectors, axis=0)
    n, total = len(learned), learned.sum(axis=0)
    covariance = np.cov(learned.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    deviations = [sum((n * int(a) - int(b)) ** 2 for a, b in zip(x, total)) for x in vectors]
    return n, deviations, np.abs((vectors - total / n) @ axes / np.sqrt(values)), values / np.trace(covariance)


def test_whitened_values_equal_linear_algebra(spark):
    rng = np.random.default_rng(3)
    raw = (rng.normal(size=(200, 12)) * np.arange(1, 13)).astype(np.float32)
    raw[50:60] = raw[50]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(raw)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 12, 1), (903, [float("inf")], 1)]
    found = whitening.whiten(spark.createDataFrame(rows + odd + rows[:1], SCHEMA).repartition(4)).collect()
    n, deviations, values, shares = expected(np.floor(raw.astype(float) * 256))
    assert len(found) == 201 * 4 and {r.id for r in found} == set(range(200))
    for r in found:
        assert (r.n, r.deviation) == (n, deviations[r.id]) and r.identity_error < 1e-12
        assert abs(r.whitened) == pytest.approx(values[r.id][r.component - 1], rel=1e-9, abs=1e-11)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-12)


def test_equal_roots_give_components_at_right_angles(spark):
    corners = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    found = whitening.whiten(spark.createDataFrame([(i, x, 1) for i, x in enumerate(corners)], SCHEMA)).collect()
    values = np.zeros((8, 3))
    for r in found:
        values[r.id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(1 / 3) and r.identity_error < 1e-12
    assert np.cov(values.T, bias=True) == pytest.approx(np.eye(3), abs=1e-12)


def test_short_and_constant_vectors(spark):
    found = whitening.whiten(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 1.0], 1), (3, [], 1), (3, [3e30, 0.0], 1)], SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 8
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_characteristic_polynomial_modulo_a_prime():
    rng = np.random.default_rng(5)
    a = rng.integers(-9, 9, (7, 7))
    a[:, 2] = 0
    got = whitening.characteristic_modulo(a.astype(object), 2**31 - 1)
    assert got.tolist() == [round(x) % (2**31 - 1) for x in np.poly(a)[::-1]]
