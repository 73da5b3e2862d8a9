"""Score one batch of queries against one shard of points, pruning blocks and pairs that cannot affect the result."""

import math
from functools import cached_property

import numpy as np

from likemind.functions.geometry import (
    DotProduct,
    Geometry,
    Partition,
    build_probe_mask,
    get_region_ranks,
)
from likemind.functions.numeric import SCORE_UNIT, STEPS_PER_UNIT, STEPS_PER_UNIT_UP
from likemind.functions.partial_products import (
    MIN_WIDTH,
    ProjectedPoints,
    ProjectedQueries,
)

BLOCK_ROWS = 256
# If more than 1 in N pairs survive pruning, a dense matrix product is cheaper than scoring each pair separately.
_SPARSE_ONE_IN = 6
_MAIN_AXES = 8
# Pairs per tile, sized so that the single-precision products stay in the CPU cache until they are read.
_TILE_PAIRS = 131_072

# Two aligned arrays: the query index and the point index of each pair to exclude.
ExcludedPairs = tuple[np.ndarray, np.ndarray]
NO_EXCLUSIONS = (np.empty(0, dtype=int), np.empty(0, dtype=int))


def rounded(scores: np.ndarray) -> np.ndarray:
    """Round scores; the NumPy equivalent of :func:`likemind.functions.numeric.round_score`."""
    return np.rint(scores * STEPS_PER_UNIT_UP) / STEPS_PER_UNIT


def cluster_into_blocks(
    geometry: Geometry, points: np.ndarray, block_rows: int = BLOCK_ROWS
) -> np.ndarray:
    """Cluster points into blocks of near neighbours and return each point's block label."""
    return Partition.fit(geometry, points, math.ceil(len(points) / block_rows)).locate(
        points
    )


class Shard:
    """Points in ascending id order, grouped by :func:`cluster_into_blocks`. Ties go to the lower row index.

    ``full_products`` counts the pairs whose full product was computed, in full precision or from both halves.
    """

    def __init__(
        self,
        geometry: Geometry,
        points: np.ndarray,
        block_rows: int = BLOCK_ROWS,
        labels: np.ndarray | None = None,
    ):
        regions = (
            cluster_into_blocks(geometry, points, block_rows)
            if labels is None
            else labels
        )
        region_rows = np.split(
            np.argsort(regions, kind="stable"), np.cumsum(np.bincount(regions))[:-1]
        )
        limit = 4 * block_rows
        self.blocks = [
            rows[start : start + limit]
            for rows in region_rows
            for start in range(0, len(rows), limit)
        ]
        self.block_of = np.empty(len(points), dtype=np.int64)
        for block, rows in enumerate(self.blocks):
            self.block_of[rows] = block
        self.centres = np.array([points[rows].mean(axis=0) for rows in self.blocks])
        point_extents = geometry.extents(points, self.centres[self.block_of])
        self.extents = np.array(
            [point_extents[rows].max(axis=0) for rows in self.blocks]
        )
        self.geometry = geometry
        self.points = points
        self.lifted = geometry.lift_points(points)
        self.noise = np.array(
            [_rounding_error_bound(points[rows]).max() for rows in self.blocks]
        )
        self.full_products = 0

    def block_places(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """For each query and point, return the 0-based rank of the point's block in the probe order."""
        return get_region_ranks(self._careful_promise(queries), self.block_of[points])

    def top(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded: ExcludedPairs = NO_EXCLUSIONS,
        probes: int | None = None,
    ) -> np.ndarray:
        """Return each query's top ``k`` points that meet its minimum score, best first and padded with -1.

        Each query scans its highest-priority block first, and the resulting k-th score prunes most of the
        rest: whole blocks by their geometric bounds, and single points by a partial product. If ``probes`` is
        set, a query scans more than that many blocks only while it has fewer than ``k`` points.
        """
        sentinel = len(self.points)
        best_scores = np.repeat(min_scores[:, None], k, axis=1)
        best_points = np.full((len(queries), k), sentinel)
        lifted = self.geometry.lift_queries(queries)
        query_error = _rounding_error_bound(queries)
        exclusions = self._by_block(excluded)
        bounds = self.geometry.bounds(queries, self.centres, self.extents)
        priority = (
            self._promise(queries) if probes is None else self._careful_promise(queries)
        )
        # Scan blocks of high-norm vectors first, since they raise the pruning thresholds for later blocks.
        order = np.argsort(-priority.max(axis=1), kind="stable")
        projected = self._turned.turn(lifted) if lifted.shape[1] >= MIN_WIDTH else None

        def scan_blocks(scan_mask: np.ndarray) -> None:
            for block in order[scan_mask.any(axis=1)[order]]:
                members = self.blocks[block]
                active = np.flatnonzero(scan_mask[block])
                # Only a lower id can win a tie with the k-th best, which keeps heavily duplicated data cheap to scan.
                margin = np.where(
                    members[0] < best_points[active, -1],
                    -SCORE_UNIT / 2,
                    SCORE_UNIT / 2,
                )
                error = query_error[active] + self.noise[block]
                thresholds = best_scores[active, -1] + margin - error
                can_qualify = bounds[block, active] >= thresholds
                active = active[can_qualify]
                thresholds = thresholds[can_qualify]
                error = error[can_qualify]
                masked = self._places(exclusions[block], active, block, len(queries))
                candidates = projected and self._reaching(
                    projected, active, block, masked, thresholds
                )
                rows, columns = candidates or self._contenders(
                    self._scores(lifted, active, block, masked), thresholds, error, k
                )
                rows, points = active[rows], members[columns]
                exact_scores = rounded(
                    self.geometry.pair_scores(queries[rows], self.points[points])
                )
                _merge_top_k(best_scores, best_points, rows, exact_scores, points)

        is_first_block = np.arange(len(self.blocks))[:, None] == priority.argmax(axis=0)
        scan_blocks(is_first_block)
        kth_scores = best_scores[:, -1].copy()
        is_candidate_block = (
            bounds >= kth_scores - SCORE_UNIT - query_error - self.noise[:, None]
        )
        scan_blocks(
            is_candidate_block
            & ~is_first_block
            & (build_probe_mask(priority, probes) | np.isneginf(kth_scores))
        )
        return np.where(best_points == sentinel, -1, best_points)

    def count_ahead(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        tie_rows: np.ndarray,
        excluded: ExcludedPairs,
    ) -> np.ndarray:
        """For each query, count the points that score above its threshold, or equal it and precede its tie row."""
        counts = np.zeros(len(queries), dtype=np.int64)
        lifted = self.geometry.lift_queries(queries)
        exclusions = self._by_block(excluded)
        bounds = self.geometry.bounds(queries, self.centres, self.extents)
        for block, members in enumerate(self.blocks):
            active = np.flatnonzero(bounds[block] >= thresholds - SCORE_UNIT)
            scores = self._scores(
                lifted,
                active,
                block,
                self._places(exclusions[block], active, block, len(queries)),
            )
            at_or_above = scores > (thresholds[active] - SCORE_UNIT / 2)[:, None]
            above = scores > (thresholds[active] + SCORE_UNIT / 2)[:, None]
            counts[active] += (
                above | at_or_above & (members < tie_rows[active, None])
            ).sum(axis=1)
        return counts

    def _promise(self, queries: np.ndarray) -> np.ndarray:
        return self.geometry.promise(queries, self.centres, self.extents)

    def _careful_promise(self, queries: np.ndarray) -> np.ndarray:
        """Return probe priorities. For dot products, estimate each block's maximum from its mean and deviation."""
        if not isinstance(self.geometry, DotProduct):
            return self._promise(queries)
        return self.centres @ queries.T + [
            np.linalg.norm(queries @ axes, axis=1) for axes in self._main_axes
        ]

    @cached_property
    def _main_axes(self) -> list[np.ndarray]:
        """Each block's principal axes, scaled by the expected maximum projection of its points onto them."""
        axes = []
        for rows, centre in zip(self.blocks, self.centres):
            _, singular_values, directions = np.linalg.svd(
                self.points[rows] - centre, full_matrices=False
            )
            axes.append(
                (directions.T * singular_values)[:, :_MAIN_AXES]
                * math.sqrt(2 * math.log(len(rows)) / len(rows))
            )
        return axes

    def _by_block(self, excluded: ExcludedPairs) -> list[ExcludedPairs]:
        queries, points = excluded
        blocks = self.block_of[points]
        ends = np.cumsum(np.bincount(blocks, minlength=len(self.blocks)))[:-1]
        return [
            (queries[rows], points[rows]) for rows in np.split(np.argsort(blocks), ends)
        ]

    @cached_property
    def _turned(self) -> ProjectedPoints:
        return ProjectedPoints(self.lifted)

    def _places(
        self, excluded: ExcludedPairs, active: np.ndarray, block: int, n_queries: int
    ) -> ExcludedPairs:
        """Map excluded pairs to row and column indices in the active queries' score matrix for one block."""
        query_to_row = np.full(n_queries, -1)
        query_to_row[active] = np.arange(len(active))
        rows = query_to_row[excluded[0]]
        return rows[rows >= 0], np.searchsorted(
            self.blocks[block], excluded[1][rows >= 0]
        )

    def _scores(
        self, lifted: np.ndarray, active: np.ndarray, block: int, masked: ExcludedPairs
    ) -> np.ndarray:
        """Compute the active queries' unclipped scores for one block, setting ``masked`` entries to ``-inf``."""
        scores = lifted[active] @ self.lifted[self.blocks[block]].T
        scores[masked] = -np.inf
        self.full_products += scores.size
        return scores

    def _reaching(
        self,
        queries: ProjectedQueries,
        active: np.ndarray,
        block: int,
        masked: ExcludedPairs,
        thresholds: np.ndarray,
    ) -> ExcludedPairs | None:
        """Return the rows and columns of pairs that may meet their threshold, or ``None`` if too few are pruned."""
        members = self.blocks[block]
        query_halves = queries.halves
        point_halves = self._turned.halves
        limits = queries.limits(
            active, np.where(thresholds <= self.geometry.low, -np.inf, thresholds)
        )
        if not point_halves.rest.size:
            return self._reaching_whole(
                query_halves.lead.take(active, axis=0),
                point_halves.lead[members],
                masked,
                limits,
            )
        bounds = query_halves.lead[active] @ point_halves.lead[members].T
        bounds[masked] = -np.inf
        candidates = np.flatnonzero(bounds > limits[:, None])
        if _SPARSE_ONE_IN * len(candidates) > bounds.size:
            return None
        self.full_products += len(candidates)
        rows, columns = np.divmod(candidates, len(members))
        query, point = active[rows], members[columns]
        residual = np.einsum(
            "ij,ij->i",
            query_halves.rest.take(query, axis=0),
            point_halves.rest.take(point, axis=0),
        )
        above_limit = (
            bounds.take(candidates)
            - query_halves.lead[query, -1] * point_halves.lead[point, -1]
            + residual
            > limits[rows]
        )
        return rows[above_limit], columns[above_limit]

    def _reaching_whole(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        masked: ExcludedPairs,
        limits: np.ndarray,
    ) -> ExcludedPairs | None:
        """Like :meth:`_reaching`, for unsplit vectors. A query's maximum product usually prunes all of its pairs."""
        candidates = [NO_EXCLUSIONS[0]]
        budget = len(queries) * len(points) // _SPARSE_ONE_IN
        step = max(1, _TILE_PAIRS // len(points))
        for start in range(0, len(queries), step):
            products = points @ queries[start : start + step].T
            tile_limits = limits[start : start + step]
            active = np.flatnonzero(products.max(axis=0) > tile_limits)
            rows, columns = np.divmod(
                np.flatnonzero(products.T[active] > tile_limits[active, None]),
                len(points),
            )
            candidates.append((start + active[rows]) * len(points) + columns)
            if (budget := budget - len(rows)) < 0:
                return None
        candidates = np.concatenate(candidates)
        self.full_products += len(candidates)
        return np.divmod(
            candidates[~np.isin(candidates, masked[0] * len(points) + masked[1])],
            len(points),
        )

    def _contenders(
        self, scores: np.ndarray, thresholds: np.ndarray, error: np.ndarray, k: int
    ) -> ExcludedPairs:
        """Return the rows and columns of scores that meet their threshold and may be in their row's top ``k``."""
        low, high = self.geometry.low, self.geometry.high

        def find_above(limit: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                scores > np.where(limit <= low, -np.inf, limit)[:, None]
            )

        candidates = find_above(thresholds)
        if len(candidates) > 2 * k * len(scores):
            kth_scores = np.minimum(np.partition(scores, -k, axis=1)[:, -k], high)
            candidates = find_above(
                np.maximum(thresholds, kth_scores - SCORE_UNIT - 2 * error)
            )
        return np.divmod(candidates, scores.shape[1])


def _rounding_error_bound(vectors: np.ndarray) -> np.ndarray:
    """Return a conservative bound on the rounding error that each vector contributes to a matrix product."""
    return 1e-13 * (1 + np.square(vectors).sum(axis=1))


def _merge_top_k(
    best_scores: np.ndarray,
    best_points: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    points: np.ndarray,
) -> None:
    """Merge new ``(row, score, point)`` entries, grouped by row, into each row's sorted top-k list in place."""
    if len(rows) == 0:
        return
    k = best_scores.shape[1]
    unique_rows, starts, inverse, counts = np.unique(
        rows, return_index=True, return_inverse=True, return_counts=True
    )
    all_scores = np.full((len(unique_rows), k + counts.max()), -np.inf)
    all_points = np.full(all_scores.shape, np.iinfo(np.int64).max)
    all_scores[:, :k], all_points[:, :k] = (
        best_scores[unique_rows],
        best_points[unique_rows],
    )
    columns = k + np.arange(len(rows)) - starts[inverse]
    all_scores[inverse, columns], all_points[inverse, columns] = scores, points
    order = np.lexsort((all_points, -all_scores), axis=1)[:, :k]
    best_scores[unique_rows] = np.take_along_axis(all_scores, order, axis=1)
    best_points[unique_rows] = np.take_along_axis(all_points, order, axis=1)
