"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The first pass computes the mean and the second the centred scatter matrix, so a large mean costs no precision.
Only aggregates are collected to the driver. A pivoted Cholesky decomposition factorises the matrix and reveals its
rank, and Jacobi rotations orthogonalise the columns of the triangular factor (Veselic and Hari 1989). Their squared
norms are then the eigenvalues and their directions the components. This preserves the relative accuracy of small
eigenvalues, which matters because whitening divides by their square roots.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.vectors import from_matrix
from likemind.llm.arrays import flat_lists

MAX_DIMENSIONS = 8_192
_MAX_SWEEPS = 60
_EPSILON = np.finfo(float).eps


def is_valid_vector(vector: str | Column) -> Column:
    """Return whether a vector is non-null and all its elements are non-null and finite."""
    # When the value is not found, array_contains returns NULL instead of false if and only if the array has a NULL.
    elements = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    non_finite_checks = (
        F.array_contains(elements, F.lit(value))
        for value in (math.nan, math.inf, -math.inf)
    )
    return F.coalesce(~reduce(or_, non_finite_checks), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model holding the top principal components of ``n`` vectors.

    Attributes:
        variances: Eigenvalues of the population covariance matrix (divisor ``n``), in descending order.
        components: Unit eigenvectors, one per row. The largest-magnitude element of each is positive.
        total_variance: Trace of the covariance matrix.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", n_components: int | None = None
    ) -> "Whitening":
        """Fit the model on all valid vectors in ``column``, including duplicates.

        Short and empty vectors are zero-padded. Zero-variance directions cannot be whitened, so the number of
        components is capped at the rank of the covariance matrix, which is zero for an empty table or a single
        distinct vector. Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
        """
        n, mean, scatter = centred_scatter(
            df.select(column).where(is_valid_vector(column))
        )
        factor_columns = jacobi_orthogonalise(pivoted_cholesky(scatter))
        eigenvalues = np.square(factor_columns).sum(axis=1)
        top_idx = np.argsort(-eigenvalues, kind="stable")[:n_components]
        components = factor_columns[top_idx] / np.sqrt(eigenvalues[top_idx, None])
        signs = np.array([np.sign(row[np.abs(row).argmax()]) for row in components])
        return cls(
            n,
            mean,
            eigenvalues[top_idx] / max(n, 1),
            components * signs[:, None],
            scatter.trace() / max(n, 1),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, vector: str | Column) -> Column:
        """Return one whitened value per component, or NULL for an invalid vector. Extra dimensions are ignored."""

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                self._project(_to_padded_matrix(vectors, len(self.mean)))
            )

        is_valid = is_valid_vector(vector)
        udf_input = F.when(is_valid, F.slice(vector, 1, len(self.mean))).otherwise(
            F.array()
        )
        return F.when(is_valid, project(udf_input.cast("array<double>")))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

        Whitening centres on the fitted mean, so a single pass computes both the cross products and the residual mean.
        Returns 0 if there are no valid vectors.
        """
        n_dims = len(self.mean)
        size = len(self.variances) + 1

        def compute_moments(matrix: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([self._project(matrix), np.ones(len(matrix))])
            return (augmented.T @ augmented).ravel()

        vector = F.slice(column, 1, n_dims).cast("array<double>").alias("vector")
        sums = _total(
            df.where(is_valid_vector(column)).select(vector),
            n_dims,
            size * size,
            compute_moments,
        ).reshape(size, size)
        if not (n := sums[-1, -1]):
            return 0.0
        covariance = (sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / n) / n
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))

    def _project(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components.T / np.sqrt(self.variances)


def scaled_deviation(vector: str, n: int, totals: Sequence[int]) -> Column:
    """Compute ``sum((n * vector - totals) ** 2)`` exactly for an integer vector, or NULL on 64-bit overflow."""

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        matrix = flat_lists(vectors)[0].reshape(len(vectors), len(totals))
        diff_bound = n * np.abs(matrix.astype(float)).max(initial=0) + max(
            map(abs, totals), default=0
        )
        dtype = np.int64 if len(totals) * diff_bound**2 < 2.0**62 else object
        sums = np.square(n * matrix.astype(dtype) - np.array(totals, dtype)).sum(axis=1)
        is_overflow = sums > np.iinfo(np.int64).max
        return pa.array(
            np.where(is_overflow, 0, sums).astype(np.int64), mask=is_overflow
        )

    return deviation(vector)


def centred_scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and sum of ``(v - mean)(v - mean)'`` for a single-column table of finite vectors."""
    vectors = vectors.toDF("vector").select(F.col("vector").cast("array<double>"))
    n, n_dims = vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"the covariance of {n_dims} dimensions is too large; the limit is {MAX_DIMENSIONS}"
        )
    mean = _total(vectors, n_dims, n_dims, lambda matrix: matrix.sum(axis=0)) / max(
        n, 1
    )

    def compute_cross_products(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return (centred.T @ centred)[np.triu_indices(n_dims)]

    scatter = np.zeros((n_dims, n_dims))
    upper_idx = np.triu_indices(n_dims)
    scatter[upper_idx] = scatter.T[upper_idx] = _total(
        vectors, n_dims, len(upper_idx[0]), compute_cross_products
    )
    return n, mean, scatter


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return the transpose of a Cholesky factor L, where ``L L' = matrix`` and L is triangular in pivot order.

    Each step pivots on the largest remaining diagonal entry, skipping entries within rounding error of zero.
    """
    n_dims = len(matrix)
    columns = np.zeros((n_dims, n_dims))
    residual_diag = matrix.diagonal().copy()
    tolerance = 64 * n_dims * _EPSILON * residual_diag
    is_active = np.ones(n_dims, bool)
    for rank in range(n_dims):
        candidates = np.where(is_active & (residual_diag > tolerance), residual_diag, 0)
        pivot = candidates.argmax()
        if not candidates[pivot]:
            return columns[:rank]
        residual_row = matrix[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank, is_active] = residual_row[is_active] / np.sqrt(
            residual_row[pivot]
        )
        residual_diag -= columns[rank] ** 2
        is_active[pivot] = False
    return columns


def jacobi_orthogonalise(columns: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns of L, passed as rows, with one-sided Jacobi rotations that preserve ``L L'``.

    Each sweep visits the column pairs in round-robin order, so the rotations within a round can be vectorised.
    """
    n, n_dims = columns.shape
    columns = np.vstack([columns, np.zeros((n % 2, n_dims))])
    order = np.arange(len(columns))
    for _ in range(_MAX_SWEEPS):
        has_rotated = False
        for _ in range(len(order) - 1):
            left = order[: len(order) // 2]
            right = order[: len(order) // 2 - 1 : -1]
            x, y = columns[left], columns[right]
            xx = np.vecdot(x, x)
            yy = np.vecdot(y, y)
            xy = np.vecdot(x, y)
            needs_rotation = np.abs(xy) > np.sqrt(n_dims) * _EPSILON * np.sqrt(
                xx
            ) * np.sqrt(yy)
            cot_2theta = (yy - xx)[needs_rotation, None] / (
                2 * xy[needs_rotation, None]
            )
            tangent = np.copysign(1, cot_2theta) / (
                np.abs(cot_2theta) + np.hypot(1, cot_2theta)
            )
            cosine = 1 / np.hypot(1, tangent)
            columns[left[needs_rotation]] = cosine * (
                x[needs_rotation] - tangent * y[needs_rotation]
            )
            columns[right[needs_rotation]] = cosine * (
                y[needs_rotation] + tangent * x[needs_rotation]
            )
            has_rotated |= needs_rotation.any()
            order[1:] = np.roll(order[1:], 1)
        if not has_rotated:
            break
    return columns[:n]


def _total(
    vectors: DataFrame,
    n_dims: int,
    size: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the length-``size`` output of ``batch_fn`` over all batches. Partial sums merge in a shuffle, not the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_fn(_to_padded_matrix(batch["vector"], n_dims)) for batch in batches),
            np.zeros(size),
        )
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": nonzero_idx, "value": partial_sum[nonzero_idx]})

    sums = (
        vectors.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _to_padded_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    values, offsets = flat_lists(vectors)
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return matrix
