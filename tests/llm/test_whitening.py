"""Tests for whitening against NumPy's eigenvalue solver and exact integer arithmetic."""

import math

import numpy as np
import pytest
from likemind.llm.whitening import Whitening, jacobi_orthogonalise, pivoted_cholesky
from tests.support import frame, rows

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def assert_matches_numpy(result, vectors, n_components):
    width = max(len(vector) for _, vector in vectors)
    points = [
        [math.floor(256 * float(np.float32(c))) for c in v] + [0] * (width - len(v))
        for _, v in vectors
    ]
    unique_points = np.unique(points, axis=0)
    n = len(unique_points)
    totals = unique_points.sum(axis=0).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    assert result.count() == len(vectors) * n_components
    for component in range(1, n_components + 1):
        ids, _, sample_sizes, deviations, whitened, variance_ratios, errors = zip(
            *rows(result.where(f"component = {component}"))
        )
        expected = (
            (points - unique_points.mean(axis=0))
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        assert (list(ids), set(sample_sizes)) == (
            [vec_id for vec_id, _ in vectors],
            {n},
        )
        assert list(deviations) == [
            sum((n * x - total) ** 2 for x, total in zip(point, totals))
            for point in points
        ]
        np.testing.assert_allclose(
            whitened, expected * np.sign(expected @ whitened), atol=1e-9
        )
        np.testing.assert_allclose(
            variance_ratios, eigenvalues[-component] / eigenvalues.sum(), rtol=1e-12
        )
        assert len(set(errors)) == 1 and errors[0] < 1e-12


@pytest.mark.parametrize(
    ("width", "rank"), [(1, 1), (2, 2), (7, 7), (64, 64), (30, 5), (5, 0)]
)
def test_orthogonalised_cholesky_factor_recovers_eigenvalues_and_rank(width, rank):
    data = np.random.default_rng(width).normal(size=(width, rank))
    factor = pivoted_cholesky(data @ data.T)
    assert [np.count_nonzero(column) for column in factor] == list(
        range(width, width - rank, -1)
    )
    columns = jacobi_orthogonalise(factor)
    squared_norms = np.square(columns).sum(axis=1)
    np.testing.assert_allclose(columns.T @ columns, data @ data.T, atol=1e-10)
    np.testing.assert_allclose(columns @ columns.T, np.diag(squared_norms), atol=1e-10)
    np.testing.assert_allclose(
        np.sort(squared_norms),
        np.linalg.eigvalsh(data @ data.T)[width - rank :],
        atol=1e-10,
    )


def test_whitening_yields_identity_covariance_with_mixed_scales_and_large_mean(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e6) * np.logspace(
        -4, 3, 6
    )
    df = frame(
        spark,
        "embedding array<double>",
        [*((row,) for row in data.tolist()), *((row,) for row in INVALID_VECTORS)],
    )
    model = Whitening.fit(df.repartition(3))
    whitened = [row[0] for row in df.select(model.whitened("embedding")).collect()]
    assert whitened[300:] == [None] * len(INVALID_VECTORS)
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened[:300]), bias=True), np.eye(6), atol=1e-7
    )
