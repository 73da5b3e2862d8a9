"""Executor-side vector search helpers: space partitioning and per-region score bounds.

Higher scores are always better. A region is described by its centre and its *extent*, the
column-wise maximum of :meth:`Geometry.extents` over its points. Maxima are mergeable, so the same
representation works for a block within one task and for a region distributed across the cluster.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

KMEANS_ITERATIONS = 3
# Weight of the log norm relative to direction; short vectors can often be pruned by norm alone.
_LENGTH_WEIGHT = 2.5
_POINTS_PER_BATCH = 1_024


class Geometry(Protocol):
    """Interface for scoring queries against points. All scores lie between ``low`` and ``high``."""

    low: float
    high: float

    def pair_scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Score each query against the point in the same row using the direct formula."""

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        """Transform queries so that their dot products with :meth:`lift_points` equal the unclipped scores."""

    def lift_points(self, points: np.ndarray) -> np.ndarray:
        """Transform points for dot-product scoring. See :meth:`lift_queries`."""

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Map points to a clustering space where nearby points form regions with tight score bounds."""

    def extents(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return each point's extent relative to its region's centre."""

    def promise(
        self, queries: np.ndarray, centres: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        """Return a (regions, queries) matrix of estimated best scores, used to choose the probe order."""

    def bounds(
        self, queries: np.ndarray, centres: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        """Return a (regions, queries) matrix of upper bounds on the scores in each region."""


@dataclass(frozen=True)
class DotProduct:
    """Scores by ``q . x``, clipped to ``low..high``. Each region is a cone with a maximum norm."""

    low: float = -np.inf
    high: float = np.inf

    def pair_scores(self, queries, points):
        return np.clip((queries * points).sum(axis=1), self.low, self.high)

    def lift_queries(self, queries):
        return queries

    def lift_points(self, points):
        return points

    def coordinates(self, points):
        directions, norms = _normalise_with_norms(points)
        return np.column_stack([directions, _LENGTH_WEIGHT * np.log(norms + 1e-6)])

    def extents(self, points, centres):
        directions, norms = _normalise_with_norms(points)
        chords = np.linalg.norm(directions - _normalise_with_norms(centres)[0], axis=1)
        angles = np.where(
            centres.any(axis=1), 2 * np.arcsin(np.minimum(chords / 2, 1)), np.pi
        )
        return np.column_stack([angles, norms])

    def promise(self, queries, centres, extents):
        return (_normalise_with_norms(centres)[0] * extents[:, 1:]) @ queries.T

    def bounds(self, queries, centres, extents):
        directions, norms = _normalise_with_norms(queries)
        half_angle = extents[:, :1]
        cosine = _normalise_with_norms(centres)[0] @ directions.T
        # Round the sine up so the bound stays valid when the cosine loses floating-point precision.
        edge_cosine = cosine * np.cos(half_angle) + np.sqrt(
            np.abs(1 - cosine * cosine) + 1e-14
        ) * np.sin(half_angle)
        max_cosine = np.where(
            cosine >= np.cos(half_angle), 1, np.maximum(edge_cosine, 0)
        )
        return np.clip(max_cosine * extents[:, 1:] * norms, self.low, self.high)


class Distance:
    """Scores by negative squared Euclidean distance. Each region is a bounding box."""

    low = -np.inf
    high = 0.0

    def pair_scores(self, queries, points):
        return -np.square(queries - points).sum(axis=1)

    def lift_queries(self, queries):
        return np.column_stack(
            [2 * queries, np.ones(len(queries)), -np.square(queries).sum(axis=1)]
        )

    def lift_points(self, points):
        return np.column_stack(
            [points, -np.square(points).sum(axis=1), np.ones(len(points))]
        )

    def coordinates(self, points):
        return points

    def extents(self, points, centres):
        return np.column_stack([points - centres, centres - points])

    def promise(self, queries, centres, extents):
        return negative_squared_distances(centres, queries)

    def bounds(self, queries, centres, extents):
        upper_extents, lower_extents = np.split(extents, 2, axis=1)
        queries_t = queries.T.copy()
        boxes = zip(
            (centres - lower_extents)[:, :, None], (centres + upper_extents)[:, :, None]
        )
        deltas = (
            queries_t - np.minimum(np.maximum(queries_t, low), high)
            for low, high in boxes
        )
        return -np.array([np.einsum("ij,ij->j", delta, delta) for delta in deltas])


@dataclass(frozen=True)
class Partition:
    """K-means partitioning of the vector space, so that regions follow the clusters in the data."""

    geometry: Geometry
    centroids: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, geometry: Geometry, points: np.ndarray, n_regions: int) -> "Partition":
        """Fit at most ``n_regions`` regions to in-memory points."""
        coordinates = geometry.coordinates(points)
        centroids = np.unique(
            np.random.default_rng(0).permutation(coordinates)[:n_regions], axis=0
        )
        for _ in range(KMEANS_ITERATIONS):
            regions = _assign_to_centroids(coordinates, centroids)
            centroids = _compute_centroids(coordinates, regions)
        return cls(geometry, centroids, _compute_centroids(points, regions))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the region index of each point."""
        return _assign_to_centroids(self.geometry.coordinates(points), self.centroids)


@dataclass(frozen=True)
class NormBands:
    """Range partitioning by descending norm, split at ``limits``. Bands have no direction, so ``centres`` are zero.

    The highest dot products usually involve the largest norms (Teflioudi, Gemulla and Mykytiuk 2015). Every query
    therefore probes the first band first, and the scores found there prune most other bands by norm.
    """

    limits: np.ndarray
    centres: np.ndarray

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the region index of each point."""
        return np.searchsorted(-self.limits, -np.linalg.norm(points, axis=1)).astype(
            np.int32
        )


def negative_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise negative squared distances between the rows of ``left`` and ``right``."""
    return Distance().lift_queries(left) @ Distance().lift_points(right).T


def get_region_ranks(priorities: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the rank of each query's given region: the number of regions with a higher probe priority."""
    return (priorities > priorities[regions, np.arange(len(regions))]).sum(axis=0)


def estimate_probes_for_recall(ranks: np.ndarray, recall: float) -> list[int]:
    """Estimate the number of probes needed at each search level to reach the overall target ``recall``.

    ``ranks`` has one row per level, holding :func:`get_region_ranks` for the ground-truth results of a sample.
    """
    limits = np.unique(np.sort(ranks, axis=1), axis=1).T
    sufficient_limits = (
        limit
        for limit in limits
        if (ranks <= limit[:, None]).all(axis=0).mean() >= recall
    )
    return (next(sufficient_limits, np.zeros(len(ranks), int)) + 1).tolist()


def build_probe_mask(priorities: np.ndarray, probes: int | None) -> np.ndarray:
    """Return a (regions, queries) mask of each query's top ``probes`` regions. ``None`` selects all regions."""
    if probes is None or probes >= len(priorities):
        return np.broadcast_to(True, priorities.shape)
    return priorities >= np.partition(priorities, -probes, axis=0)[-probes]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
    return np.concatenate(
        [
            negative_squared_distances(batch, centroids).argmax(axis=1)
            for batch in batches
        ]
    ).astype(np.int32)


def _compute_centroids(points: np.ndarray, regions: np.ndarray) -> np.ndarray:
    sizes = np.bincount(regions)
    sums = np.column_stack([np.bincount(regions, column) for column in points.T])
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _normalise_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and their original L2 norms. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
