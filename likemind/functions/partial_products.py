"""Prune candidate vector pairs using partial dot products (Li, Chan, Yiu and Mamoulis 2017).

Points are projected onto their principal axes, so the leading dimensions dominate the dot product. The remaining
dimensions contribute at most the product of their norms. This bound takes one float32 matrix multiplication, and
the full product is computed only for pairs that pass it. Low-dimensional vectors are not split: their full float32
product costs little more and produces almost no false positives.
"""

from typing import NamedTuple

import numpy as np

# Below this dimensionality, the full dot product costs barely more than the bound.
MIN_WIDTH = 12
_MAX_WHOLE_WIDTH = 32


class Halves(NamedTuple):
    """Vectors of norm at most 1, split into ``lead`` (leading dimensions, then the tail norm) and the tail ``rest``."""

    lead: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Halves":
        """Split each row into its leading and trailing dimensions."""
        lead, rest = np.array_split(
            vectors,
            2 if vectors.shape[1] > _MAX_WHOLE_WIDTH else [vectors.shape[1]],
            axis=1,
        )
        return cls(
            np.float32(np.column_stack([lead, np.linalg.norm(rest, axis=1)])),
            np.float32(rest),
        )


class ProjectedQueries(NamedTuple):
    """Projected queries. The original dot product is ``offset + unit * projected product``, within ``slack`` units."""

    halves: Halves
    offsets: np.ndarray
    units: np.ndarray
    slack: float

    def limits(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the threshold that the projected dot product must exceed for each query to reach its score."""
        with np.errstate(over="ignore"):
            return np.float32(
                np.clip(
                    (scores - self.offsets[rows]) / self.units[rows] - self.slack, -2, 2
                )
            )


class ProjectedPoints:
    """Centred points projected onto their principal axes, with each axis's scale split between points and queries."""

    def __init__(self, points: np.ndarray):
        self.mean = points.mean(axis=0)
        centred = points - self.mean
        variances, axes = np.linalg.eigh(centred.T @ centred)
        axis_scales = np.maximum(variances[::-1] / (variances[-1] or 1), 1e-12) ** 0.25
        projected = centred @ (axes[:, ::-1] / axis_scales)
        max_norm = np.linalg.norm(projected, axis=1).max() or 1
        self.halves = Halves.of(projected / max_norm)
        self.query_axes = axes[:, ::-1] * axis_scales * max_norm

    def turn(self, queries: np.ndarray) -> ProjectedQueries:
        """Project queries onto the points' principal axes."""
        projected = queries @ self.query_axes
        norms = np.maximum(np.linalg.norm(projected, axis=1), 1e-150)
        tolerance = 4 * len(self.mean) * float(np.finfo(np.float32).eps)
        return ProjectedQueries(
            Halves.of(projected / norms[:, None]), queries @ self.mean, norms, tolerance
        )
