"""Executor-side scoring for large recommendation tables: expand shared item lists and aggregate by user and item."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from likemind.functions.numeric import SCORE_UNIT
from likemind.functions.scan import rounded

# Approximate number of user-to-item paths expanded per batch of users, sized to fit in the CPU cache.
_BATCH_PATHS = 32_768


def sum_paths(
    batches: Iterable[pa.RecordBatch],
    n: int | None,
    signed: bool,
    long_offers: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(user, item, total, total_weight, n_neighbours, is_seen)``, limited to each user's top ``n`` if set.

    An input row holds a list of ``items`` with their ``weights``, ``values`` and ``sizes``, plus its ``readers`` (see
    :class:`likemind.operators.recommendation.Recommender`). A row without readers is a seen ``user``/``item`` pair,
    unless it references the user's ``longest`` list in ``long_offers``. That list contributes to top-n ranking but is
    excluded from the output sums. Items that overlap its leading entries are also returned.
    """
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    if long_offers is not None:
        list_refs = table.filter(table["longest"].is_valid())
        table = table.filter(table["longest"].is_null())
    is_list = pc.list_value_length(table["readers"]).to_numpy() > 0
    lists = table.filter(is_list)
    seen = table.filter(~is_list)
    readers = pc.list_flatten(lists["readers"])
    users, reader_users, seen_users = _numbered(
        pc.struct_field(readers, "user"), seen["user"]
    )
    items, entry_items, seen_items = _numbered(
        pc.list_flatten(lists["items"]), seen["item"]
    )
    reader_weights, baselines, counts = (
        _to_float_array(pc.struct_field(readers, name))
        for name in ("trust", "base", "counts")
    )
    weights, values, sizes = (
        _to_float_array(pc.list_flatten(lists[name]))
        for name in ("weights", "values", "sizes")
    )
    lengths, n_readers = (
        pc.list_value_length(lists[name]).to_numpy() for name in ("items", "readers")
    )
    list_idx = np.repeat(np.arange(len(lists)), n_readers)
    offsets = (np.cumsum(lengths) - lengths)[list_idx]
    n_paths = lengths[list_idx]
    long_lists = (
        None
        if long_offers is None
        else _LongListLookup(long_offers.value, list_refs, users, items)
    )

    user_order = np.argsort(reader_users, kind="stable")
    seen_keys = np.sort(seen_users * len(items) + seen_items)
    cumulative_paths = np.bincount(reader_users, n_paths, len(users)).cumsum()
    splits = np.flatnonzero(np.diff(cumulative_paths // _BATCH_PATHS)) + 1
    seen_batches = np.split(seen_keys, np.searchsorted(seen_keys, splits * len(items)))
    for batch, seen_batch in zip(
        np.split(user_order, np.searchsorted(reader_users[user_order], splits)),
        seen_batches,
    ):
        repeats = n_paths[batch]
        reader_idx = np.repeat(batch, repeats)
        entry_idx = np.repeat(
            offsets[batch] - (np.cumsum(repeats) - repeats), repeats
        ) + np.arange(len(reader_idx))
        keys, pair_idx = np.unique_inverse(
            np.append(
                reader_users[reader_idx] * len(items) + entry_items[entry_idx],
                seen_batch,
            )
        )
        weight = reader_weights[reader_idx] * weights[entry_idx]
        terms = (
            weight * (baselines[reader_idx] + values[entry_idx]),
            weight,
            counts[reader_idx] * sizes[entry_idx],
        )
        total, total_weight, n_neighbours = (
            _sum_by_pair(pair_idx[: len(reader_idx)], term, len(keys)) for term in terms
        )
        is_seen = np.bincount(pair_idx[len(reader_idx) :], minlength=len(keys)) > 0
        selected = np.arange(len(keys))
        if n is not None:
            full_sums = (total, total_weight, n_neighbours)
            overlap_rows = selected[:0]
            if long_lists is not None:
                full_sums, overlap_rows = long_lists.completed(keys, full_sums, n)
            has_weight = (
                np.abs(full_sums[1]) >= SCORE_UNIT if signed else full_sums[1] > 0
            )
            selected = np.flatnonzero(has_weight & (full_sums[2] > 0) & ~is_seen)
            selected = selected[
                _best(
                    keys[selected] // len(items),
                    rounded(full_sums[0][selected] / full_sums[1][selected]),
                    n,
                )
            ]
            selected = np.union1d(selected, overlap_rows)
        user_idx, item_idx = np.divmod(keys[selected], len(items))
        sums = (
            total[selected],
            total_weight[selected],
            n_neighbours[selected].astype(np.int64),
            is_seen[selected],
        )
        names = ["user", "item", "total", "total_weight", "n_neighbours", "is_seen"]
        yield pa.record_batch(
            [users.take(user_idx), items.take(item_idx), *sums], names
        )


class _LongListLookup:
    """Lookup of the entries in each user's longest list, restricted to a task's ``users`` and ``items``."""

    def __init__(
        self, offers: pa.Table, list_refs: pa.Table, users: pa.Array, items: pa.Array
    ):
        list_refs = list_refs.filter(pc.is_in(list_refs["user"], users))
        user_idx = pc.index_in(list_refs["user"], users).to_numpy()
        longest = list_refs["longest"]
        self.n_items = len(items)
        self.lists = np.full(len(users), -1)
        self.readers = np.zeros((3, len(users)))
        self.lists[user_idx] = pc.struct_field(longest, "number").to_numpy()
        self.readers[:, user_idx] = [
            _to_float_array(pc.struct_field(longest, name))
            for name in ("trust", "base", "counts")
        ]
        offers = offers.filter(pc.is_in(offers["item"], items.drop_null()))
        keys = (
            offers["number"].to_numpy() * np.int64(len(items))
            + pc.index_in(offers["item"], items).to_numpy()
        )
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.offers = np.array(
            [
                _to_float_array(offers[name])[order]
                for name in ("weight", "value", "size", "position")
            ]
        )

    def completed(
        self, keys: np.ndarray, sums: tuple[np.ndarray, ...], n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the user-item sums including the longest list's terms, and rows overlapping its leading entries."""
        rows = np.flatnonzero(self.lists[keys // self.n_items] >= 0)
        users, items = np.divmod(keys[rows], self.n_items)
        lookup_keys = self.lists[users] * self.n_items + items
        match_idx = np.searchsorted(self.keys, lookup_keys)
        rows, users, match_idx = (
            column[self.keys[match_idx] == lookup_keys]
            for column in (rows, users, match_idx)
        )
        (reader_weight, baseline, counts), (weight, value, size, position) = (
            self.readers[:, users],
            self.offers[:, match_idx],
        )
        terms = np.array(
            [
                reader_weight * weight * (baseline + value),
                reader_weight * weight,
                counts * size,
            ]
        )
        full_sums = np.array(sums)
        full_sums[:, rows] += np.where(np.isnan(terms), 0, terms)
        # The top n items may also appear early in the list and force a deeper scan, so cover 2 * n entries.
        prefix_idx = np.flatnonzero(position < np.bincount(users)[users] + 2 * n)
        prefix_idx = prefix_idx[np.lexsort((position[prefix_idx], users[prefix_idx]))]
        n_preceding = np.arange(len(prefix_idx)) - np.searchsorted(
            users[prefix_idx], users[prefix_idx]
        )
        return full_sums, rows[prefix_idx[position[prefix_idx] - n_preceding < 2 * n]]


def _numbered(
    first: pa.ChunkedArray, second: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two columns. Return the distinct ids in Spark's ascending order and each column's indices."""
    ids = pc.unique(pa.chunked_array([*first.chunks, *second.chunks], first.type))
    ids = pa.concat_arrays([ids.filter(ids.is_null()), ids.drop_null().sort()])
    return ids, *(
        pc.index_in(column, ids).to_numpy().astype(np.int64)
        for column in (first, second)
    )


def _to_float_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(float)


def _sum_by_pair(pair_idx: np.ndarray, terms: np.ndarray, n_pairs: int) -> np.ndarray:
    """Sum terms by user-item pair, ignoring missing values as SQL does."""
    return np.bincount(pair_idx, np.where(np.isnan(terms), 0, terms), n_pairs).astype(
        float
    )


def _best(users: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of each user's top ``n`` scores. Rows must be grouped by user; ties go to the earlier row."""
    is_top_n = np.ones(len(users), bool)
    bounds = np.flatnonzero(np.diff(users, prepend=-1, append=-1))
    for group in np.flatnonzero(np.diff(bounds) > n):
        rows = slice(bounds[group], bounds[group + 1])
        threshold = np.partition(scores[rows], -n)[-n]
        is_top_n[rows] = is_above = scores[rows] > threshold
        is_top_n[rows][
            np.flatnonzero(scores[rows] == threshold)[: max(0, n - is_above.sum())]
        ] = True
    return is_top_n
