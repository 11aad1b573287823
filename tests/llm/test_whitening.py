"""Components against numpy's own eigenvectors, and whitened rows against a plain version."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.whitening import components, polar_factor, whiten


def with_spectrum(values: list[float], seed: int = 1) -> np.ndarray:
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return axes * np.array(values) @ axes.T


def test_polar_factor_is_the_sign():
    values = [5, 1e-9, -3, -1e-6, 2]
    assert np.allclose(polar_factor(with_spectrum(values)), with_spectrum(np.sign(values)), atol=1e-6)


@pytest.mark.parametrize(
    "values",
    [[9, 5, 3, 1.5, 1, 0.2], [7], [4, 4, 4], [1e9, 5, 4.9, 4.8, 1e-3, 0], [3, 3, 1, 1, 0, 0], [*range(1, 65)], [0, 0], [1e5, *np.linspace(1, 1.1, 40)]],
)
def test_components(values):
    matrix = with_spectrum(values)
    found, axes = components(matrix, 4)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12 * scale)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * scale)


def test_whitened_rows(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((300, 6)) * [90, 50, 30, 9, 5, 2] @ with_spectrum([1, 2, 3, 4, 5, 6])).astype(int) + 100_000
    vectors[7] = vectors[8]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    rows = [(i, vector.tolist(), "clashes") for i, vector in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, component_name string").repartition(5)
    found = whiten(table, k=3).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == np.repeat(np.arange(300), 3).tolist() and found["component"].tolist() == [1, 2, 3] * 300
    apart = 300 * vectors - vectors.sum(0)
    assert found["deviation"].tolist() == np.repeat((apart**2).sum(1), 3).tolist() and set(found["n"]) == {300}
    covariance = apart.T / 300 @ apart / 300 / 300
    values, axes = np.linalg.eigh(covariance)
    want = apart / 300 @ axes[:, :2:-1] / np.sqrt(values[:2:-1])
    got = found["whitened"].to_numpy().reshape(-1, 3)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9) and np.allclose(got.T @ got / 300, np.eye(3), atol=1e-9)
    assert np.allclose(found["explained"].to_numpy()[:3], values[:2:-1] / values.sum()) and found["identity_error"].max() < 1e-9


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
    assert whiten(table).dtypes == whiten(table.limit(0)).dtypes
