"""Batched ridge regression over users or items for one half-step of alternating least squares (ALS).

Each regression needs only one row of additive sufficient statistics, so the ratings of a heavily skewed entity can be
partially aggregated across several tasks and solved in another.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from likemind.functions.hashing import splitmix64_mix

_BLOCK_PIVOTS = 10
_MAX_PIVOTS = 10_000

# (vectors, total squared error, total regularisation penalty)
SolveResult = tuple[np.ndarray, float, float]


class Gram(NamedTuple):
    """Gram matrix (the sum of ``v v'`` over all fixed-side vectors), with its eigenvalues and eigenvectors."""

    matrix: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Gram":
        """Compute the eigendecomposition of the matrix."""
        return cls(matrix, *np.linalg.eigh(matrix))


@dataclass(frozen=True)
class Ridge:
    """Ridge solver that fits each entity's factor vector to its ratings, holding the other side's vectors fixed.

    Attributes:
        penalty: L2 regularisation on the factors, applied once if ``flat_penalty`` and otherwise once per rating.
        implicit: Treat ratings as confidences in a preference of 1. Unobserved pairs have preference 0, confidence 1.
        bias_penalty: L2 regularisation on the bias. If set, a bias term is appended to the factors on both sides.
        relaxation: Over-relaxation factor that scales the step from the previous vector to the solution. Alternating
            updates take small steps, so overshooting saves iterations. If that would increase an entity's loss,
            the unrelaxed solution is used instead, so the loss never increases.
        gradient_steps: If nonzero, update implicit-feedback vectors with this many warm-started conjugate gradient
            steps instead of an exact solve (Takacs, Pilaszy and Tikk 2011). This avoids building a matrix per entity.
    """

    factors: int
    penalty: float
    flat_penalty: bool = False
    implicit: bool = False
    nonnegative: bool = False
    bias_penalty: float | None = None
    relaxation: float = 1.0
    gradient_steps: int = 0

    @property
    def unknowns(self) -> int:
        """Number of coefficients to solve for: the factors plus the optional bias."""
        return self.factors + (self.bias_penalty is not None)

    @property
    def width(self) -> int:
        """Total vector size: the coefficients plus any auxiliary values."""
        return self.start(np.zeros(1, np.int64)).size

    def start(self, seeds: np.ndarray) -> np.ndarray:
        """Initialise one random vector of approximately unit norm per 64-bit seed."""
        noise = splitmix64_mix(
            seeds.view(np.uint64)[:, None] + np.arange(self.factors, dtype=np.uint64)
        )
        vectors = noise.view(np.int64) / 2.0**63 * np.sqrt(3 / self.factors)
        return _pad_to_width(
            np.abs(vectors) if self.nonnegative else vectors, self.unknowns
        )

    def fit(
        self,
        fixed_vectors: np.ndarray,
        ratings: np.ndarray,
        n: np.ndarray,
        gram: Gram | None,
        previous: np.ndarray | None,
    ) -> SolveResult:
        """Fit each entity from its ``n`` ratings and the matching fixed-side vectors, both zero-padded."""
        if not self._is_iterative(previous):
            return self.solve(self.sums(fixed_vectors, ratings, n), gram, previous)
        extra_confidence = ratings - 1

        def observed_matvec(vectors: np.ndarray) -> np.ndarray:
            return np.vecmat(
                extra_confidence * np.matvec(fixed_vectors, vectors), fixed_vectors
            )

        return self._descend(
            observed_matvec,
            np.vecmat(ratings, fixed_vectors),
            n[:, None],
            ratings.sum(),
            gram,
            previous,
        )

    def sums(
        self, fixed_vectors: np.ndarray, ratings: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Compute a row of sufficient statistics per entity from :meth:`fit` inputs. Partial rows are additive."""
        design = fixed_vectors[:, :, : self.factors]
        if self.bias_penalty is not None:
            design = np.dstack([design, np.arange(ratings.shape[1]) < n[:, None]])
            ratings = ratings - fixed_vectors[:, :, self.factors]
        weighted = design * (ratings[:, :, None] - 1) if self.implicit else design
        equations = design.mT @ np.dstack([weighted, ratings])
        base_error = (ratings if self.implicit else ratings**2).sum(axis=1)
        return np.column_stack(
            [
                equations.reshape(len(n), -1),
                n,
                base_error,
                fixed_vectors[:, :, self.unknowns :].sum(1),
            ]
        )

    def solve(
        self,
        stats: np.ndarray,
        gram: Gram | None = None,
        previous: np.ndarray | None = None,
    ) -> SolveResult:
        """Solve the regression for each row of sufficient statistics. ``gram`` is required if ``implicit``."""
        if not self._is_iterative(previous):
            return self._regress(
                stats, gram, np.zeros((len(stats), self.unknowns)), previous
            )
        matrices, rhs, n, base_error, _ = self._fields(stats)
        return self._descend(
            lambda vectors: np.matvec(matrices, vectors),
            rhs,
            n,
            base_error.sum(),
            gram,
            previous,
        )

    def _is_iterative(self, previous: np.ndarray | None) -> bool:
        return self.implicit and self.gradient_steps > 0 and previous is not None

    def _fields(self, stats: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unpack both sides of the normal equations, the rating count, the zero-vector error and auxiliary sums."""
        equations, *rest = np.split(
            stats, self.unknowns * (self.unknowns + 1) + np.arange(3), axis=1
        )
        equations = equations.reshape(len(stats), self.unknowns, self.unknowns + 1)
        return equations[:, :, :-1], equations[:, :, -1], *rest

    def _strength(self, n: np.ndarray) -> np.ndarray:
        """Return the L2 regularisation weight for each coefficient of each entity."""
        l2_weights = np.repeat(
            self.penalty * (np.ones_like(n) if self.flat_penalty else n),
            self.unknowns,
            axis=1,
        )
        l2_weights[:, self.factors :] = self.bias_penalty or 0
        return l2_weights

    def _regress(
        self,
        stats: np.ndarray,
        gram: Gram | None,
        prior: np.ndarray,
        previous: np.ndarray | None,
    ) -> SolveResult:
        matrices, rhs, n, base_error, _ = self._fields(stats)
        l2_weights = self._strength(n)
        diagonal = np.arange(self.unknowns)
        matrices, rhs = (
            matrices + (gram.matrix if self.implicit else 0),
            rhs + l2_weights * prior,
        )
        matrices[:, diagonal, diagonal] += l2_weights
        vectors = (
            _solve_nonnegative(matrices, rhs)
            if self.nonnegative
            else _solve(matrices, rhs)
        )

        def loss(candidate: np.ndarray) -> np.ndarray:
            return np.vecdot(candidate, np.matvec(matrices, candidate) - 2 * rhs)

        if previous is not None and self.relaxation != 1:
            initial = previous[:, : self.unknowns]
            relaxed = np.maximum(
                initial + self.relaxation * (vectors - initial),
                0 if self.nonnegative else -np.inf,
            )
            vectors = np.where(
                (loss(relaxed) <= loss(initial) + 1e-12)[:, None], relaxed, vectors
            )
        penalty = (l2_weights * (vectors - prior) ** 2).sum()
        return (
            vectors,
            base_error.sum()
            + (l2_weights * prior**2).sum()
            + loss(vectors).sum()
            - penalty,
            penalty,
        )

    def _descend(
        self,
        observed_matvec: Callable,
        rhs: np.ndarray,
        n: np.ndarray,
        base_error: float,
        gram: Gram,
        initial: np.ndarray,
    ) -> SolveResult:
        """Run conjugate gradient steps, preconditioned by the regularised Gram matrix.

        The result minimises the loss along the line from ``initial``, so any relaxation below 2 still reduces it.
        """
        l2_weights = self._strength(n)

        def matvec(candidate: np.ndarray) -> np.ndarray:
            return (
                observed_matvec(candidate)
                + candidate @ gram.matrix
                + l2_weights * candidate
            )

        initial_residual = rhs - matvec(initial)
        vectors = initial
        residual = initial_residual
        direction = 0.0
        previous_rho = np.inf
        for _ in range(self.gradient_steps):
            preconditioned = (
                residual @ gram.axes / (gram.values + l2_weights)
            ) @ gram.axes.T
            rho = np.vecdot(residual, preconditioned)[:, None]
            direction = preconditioned + _safe_divide(rho, previous_rho) * direction
            direction_product = matvec(direction)
            previous_rho = rho
            step_size = _safe_divide(
                rho, np.vecdot(direction, direction_product)[:, None]
            )
            vectors = vectors + step_size * direction
            residual = residual - step_size * direction_product
        vectors = initial + self.relaxation * (vectors - initial)
        residual = initial_residual + self.relaxation * (residual - initial_residual)
        penalty = (l2_weights * vectors**2).sum()
        return (
            vectors,
            base_error - (vectors * (rhs + residual)).sum() - penalty,
            penalty,
        )


class SvdppUserRidge(Ridge):
    """User-side SVD++ solver that regularises each user towards their implicit-feedback term instead of zero.

    Item vectors store their implicit factors after the coefficients. For a user with n ratings, the coefficients
    are the combined user vector, followed by the user-specific component times sqrt(n), and then n.
    """

    def start(self, seeds):
        return _pad_to_width(super().start(seeds), self.unknowns + self.factors + 1)

    def solve(self, stats, gram=None, previous=None):
        *_, n, _, implicit_sum = self._fields(stats)
        prior = _pad_to_width(implicit_sum / np.sqrt(n), self.unknowns)
        vectors, error, penalty = self._regress(stats, gram, prior, previous)
        return (
            np.hstack(
                [vectors, np.sqrt(n) * vectors[:, : self.factors] - implicit_sum, n]
            ),
            error,
            penalty,
        )


@dataclass(frozen=True)
class SvdppItemRidge(Ridge):
    """Item-side SVD++ solver that also fits an item's implicit factors to the component shared by its raters.

    The update is a gradient step on both regularisation terms. Dividing by the Hessian's row sum guarantees descent
    for any relaxation below 2. The penalty on the implicit factors is scaled by ``damping``.
    """

    damping: float = 1.0

    def solve(self, stats, gram=None, previous=None):
        *_, n, _, user_sums = self._fields(stats)
        vectors, error, penalty = super().solve(stats, gram, previous)
        previous_implicit = 0 if previous is None else previous[:, self.unknowns :]
        updated = (user_sums[:, :-1] + user_sums[:, -1:] * previous_implicit) / (
            user_sums[:, -1:] + self.damping * n
        )
        implicit = previous_implicit + self.relaxation * (updated - previous_implicit)
        return (
            np.hstack([vectors, implicit]),
            error,
            penalty + self.damping * self.penalty * (n * implicit**2).sum(),
        )


def _pad_to_width(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.hstack([vectors, np.zeros((len(vectors), width - vectors.shape[1]))])


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    """Divide, returning 0 where the denominator is not positive, as happens once an entity has converged."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _solve(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]


def _solve_nonnegative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve NNLS exactly by block principal pivoting (Judice and Pires 1994), then single pivots to avoid cycling."""
    solutions = np.zeros_like(rhs)
    is_free = np.ones(rhs.shape, bool)
    pending = np.arange(len(rhs))
    for iteration in range(_MAX_PIVOTS):
        free, lhs = is_free[pending], matrices[pending]
        reduced = np.where(
            free[:, :, None] & free[:, None, :], lhs, np.eye(rhs.shape[1])
        )
        solutions[pending] = candidate = _solve(reduced, rhs[pending] * free)
        infeasible = (
            np.where(
                free, candidate, (lhs @ candidate[:, :, None])[:, :, 0] - rhs[pending]
            )
            < -1e-11
        )
        is_free[pending] ^= (
            infeasible
            if iteration < _BLOCK_PIVOTS
            else infeasible & (infeasible.cumsum(axis=1) == 1)
        )
        pending = pending[infeasible.any(axis=1)]
        if not len(pending):
            break
    return np.maximum(solutions, 0)
