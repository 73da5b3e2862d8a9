"""Overlap sums for high-frequency links, computed by tiled sparse matrix multiplication.

Two subjects often share many high-frequency links, and a join would emit one row per shared link. Instead, subjects
are hashed into bands, and each task receives the high-frequency cells of one band from each side. It aggregates over
all links at once and emits one row per pair. See :mod:`likemind.operators.overlaps` for terminology.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.types import StructType

from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.session import spread

BAND_SUBJECTS = 512
# A link shared by 1 in N subjects appears in nearly every band, so replicating its cells across tiles wastes little.
POPULAR_ONE_IN = 64

# Polynomial expansion of each supported SQL term, as (coefficient, power of x, power of y) tuples.
_PRODUCTS = {
    "1L": [(1, 0, 0)],
    "x": [(1, 1, 0)],
    "y": [(1, 0, 1)],
    "x * x": [(1, 2, 0)],
    "y * y": [(1, 0, 2)],
    "x * y": [(1, 1, 1)],
    "(x - y) * (x - y)": [(1, 2, 0), (1, 0, 2), (-2, 1, 1)],
}
# A link shared by at least 1 in N pairs of a tile is cheaper to process as a dense column than pairwise.
_DENSE_ONE_IN = 200
_LINKS_PER_PRODUCT = 1_024
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class TileSums:
    """Specification of the sums and passthrough columns to output for each pair of subjects.

    Attributes:
        sums: Mapping from output column name to a SQL expression in ``x`` and ``y``.
        n_splits: If nonzero, each sum is computed once per split, as ``<name>_<split>``, excluding cells that
            have that split's bit set in ``value_x`` or ``value_y``.
        half: Whether to return only pairs with ``subject <= other``.
        mine: Left-side passthrough columns, starting with ``subject``. They must depend only on the subject.
        theirs: The equivalent right-side columns, starting with ``other``.
    """

    sums: Mapping[str, str]
    n_splits: int = 0
    half: bool = False
    mine: Sequence[str] = ("subject",)
    theirs: Sequence[str] = ("other",)

    @property
    def has_product_form(self) -> bool:
        """Whether all sums can be computed as matrix products."""
        return all(term in _PRODUCTS for term in self.sums.values())

    def over(
        self,
        left: DataFrame,
        right: DataFrame,
        n_left: int,
        n_right: int,
        band_size: int,
    ) -> DataFrame:
        """Sum over links where at most one cell is ``on_anchor``. ``n_left`` and ``n_right`` are subject counts."""
        n_rows, n_cols = (max(1, math.ceil(n / band_size)) for n in (n_left, n_right))
        schema = StructType(
            [*left.select(*self.mine).schema, *right.select(*self.theirs).schema]
        ).toNullable()
        for _, suffix in self._splits:
            for name, term in self.sums.items():
                schema.add(name + suffix, "long" if term == "1L" else "double")

        def group_by_tile(
            cells: DataFrame, keep_cols: list[str], tile_row: Column, tile_col: Column
        ) -> GroupedData:
            col_names = [*keep_cols, "link", "on_anchor"]
            tiled_df = cells.select(*col_names, tile_row, tile_col).toDF(
                *col_names, "row", "column"
            )
            return spread(tiled_df, "row", "column").groupBy("row", "column")

        left = group_by_tile(
            left,
            [*self.mine, "x", "value_x"],
            hash_bucket(n_rows, "subject"),
            explode_buckets(n_cols),
        )
        right = group_by_tile(
            right,
            [*self.theirs, "y", "value_y"],
            explode_buckets(n_rows),
            hash_bucket(n_cols, "other"),
        )
        return left.cogroup(right).applyInArrow(
            lambda lhs, rhs: self._in_tile(lhs, rhs), schema
        )

    @property
    def _splits(self) -> list[tuple[int | None, str]]:
        return [(split, f"_{split}") for split in range(self.n_splits)] or [(None, "")]

    def _in_tile(self, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({})
        links = pc.unique(
            pa.chunked_array([*left["link"].chunks, *right["link"].chunks])
        )
        (subjects, x), (others, y) = _Cells.of(left, "x", links), _Cells.of(
            right, "y", links
        )
        # Each link has a second column for right-side anchors. Omit left-side anchors from it so anchors never pair up.
        off_anchor = x.where(x.links % 2 == 0)
        shape = (len(subjects), len(others))
        parts = x._replace(links=x.links & ~1), off_anchor._replace(
            links=off_anchor.links + 1
        )
        x = _Cells(*map(np.concatenate, zip(*parts)))
        rows, cols = np.nonzero(_power_product_sums(x, y, shape, {(0, 0)})[0, 0])
        if self.half:
            in_upper_triangle = pc.less_equal(
                subjects["subject"].take(rows), others["other"].take(cols)
            ).to_numpy()
            rows, cols = rows[in_upper_triangle], cols[in_upper_triangle]
        result = {name: subjects[name].take(rows) for name in self.mine}
        result |= {name: others[name].take(cols) for name in self.theirs}

        powers = {
            (0, 0),
            *((p, q) for term in self.sums.values() for _, p, q in _PRODUCTS[term]),
        }
        for split, suffix in self._splits:
            products = _power_product_sums(
                x.outside(split), y.outside(split), shape, powers
            )
            pair_sums = {
                power: matrix[rows, cols] for power, matrix in products.items()
            }
            for name, term in self.sums.items():
                first, *rest = (
                    coefficient * pair_sums[p, q]
                    for coefficient, p, q in _PRODUCTS[term]
                )
                total = sum(rest, first)
                # Zero out the floating-point error left when terms cancel.
                total[np.abs(total) < 4e-15 * pair_sums[0, 0] * np.abs(first)] = 0
                result[name + suffix] = (
                    total.astype(np.int64) if term == "1L" else total
                )
        return pa.table(result)


class _Cells(NamedTuple):
    """One side of a tile, stored as a sparse subject-by-link matrix in coordinate (COO) format."""

    rows: np.ndarray
    links: np.ndarray
    ratings: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, cells: pa.Table, rating: str, links: pa.Array
    ) -> tuple[pa.Table, "_Cells"]:
        """Return ``cells`` deduplicated by subject (its first column), along with the sparse matrix."""
        _, first_indices, rows, _ = np.unique_all(
            pc.index_in(cells[0], pc.unique(cells[0])).to_numpy()
        )
        cols = (
            2 * pc.index_in(cells["link"], links).to_numpy()
            + cells["on_anchor"].to_numpy()
        )
        ratings = cells[rating].to_numpy().astype(float)
        values = cells[f"value_{rating}"].to_numpy()
        return cells.take(first_indices), cls(rows, cols, ratings, values)

    def where(self, indexer: np.ndarray) -> "_Cells":
        return _Cells(*(field[indexer] for field in self))

    def outside(self, split: int | None) -> "_Cells":
        return self if split is None else self.where(self.values >> split & 1 == 0)

    def dense(self, n_rows: int, links: np.ndarray) -> np.ndarray:
        """Return dense matrices of ratings to the powers 0, 1 and 2 for ``links``, which must be sorted ascending."""
        cells = self.where(np.isin(self.links, links))
        matrices = np.zeros((3, n_rows, len(links)))
        matrices[:, cells.rows, np.searchsorted(links, cells.links)] = (
            cells.ratings ** np.arange(3)[:, None]
        )
        return matrices


def _power_product_sums(
    left: _Cells, right: _Cells, shape: tuple[int, int], powers: set
) -> dict[tuple[int, int], np.ndarray]:
    """For each ``(p, q)``, compute the pairwise matrix of ``sum(x ** p * y ** q)`` over shared links."""
    n_links = 1 + max(left.links.max(initial=0), right.links.max(initial=0))
    n_left, n_right = (
        np.bincount(side.links, minlength=n_links) for side in (left, right)
    )
    is_dense = _DENSE_ONE_IN * n_left * n_right >= math.prod(shape)
    totals = {power: np.zeros(shape) for power in powers}
    dense_links = np.flatnonzero(is_dense)
    for start in range(0, len(dense_links), _LINKS_PER_PRODUCT):
        links = dense_links[start : start + _LINKS_PER_PRODUCT]
        x = left.dense(shape[0], links)
        y = right.dense(shape[1], links)
        for p, q in powers:
            totals[p, q] += x[p] @ y[q].T

    left, right, link_ends = (
        left.where(~is_dense[left.links]),
        right.where(np.argsort(right.links)),
        np.cumsum(n_right),
    )
    batch_ids = np.cumsum(n_right[left.links]) // _PAIRS_PER_STEP
    for batch in (
        np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
    ):
        n_matches = n_right[left.links[batch]]
        offsets = np.repeat(
            link_ends[left.links[batch]] - n_matches.cumsum(), n_matches
        )
        lhs = left.where(np.repeat(batch, n_matches))
        rhs = right.where(np.arange(len(offsets)) + offsets)
        flat_indices = lhs.rows * shape[1] + rhs.rows
        for p, q in powers:
            totals[p, q] += np.bincount(
                flat_indices, lhs.ratings**p * rhs.ratings**q, math.prod(shape)
            ).reshape(shape)
    return totals
