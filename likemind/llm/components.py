"""Connected components by randomised contraction (Bogeholz, Brand and Todor 2020).

Each pass assigns new random ranks to the nodes. Each task contracts its edges into stars centred on the
lowest-ranked node, and the next pass processes only the centres of stars that share a node. The graph shrinks by a
constant factor on average, even if it is one long chain, until the remaining edges fit in a single task.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.llm.lookups import salted_lookup
from likemind.storage import materialize, materialize_with_count, release

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node in edges ``(a, b)``, all 64-bit integers; connected nodes share a root."""
    roots_by_pass = []
    edges, n_edges = materialize_with_count(edges)
    while n_edges > task_edges:
        # Range partitioning co-locates a node's edges to lower-ranked nodes, unless they do not fit in one task.
        sort_keys = F.greatest("rank_a", "rank_b"), F.least("rank_a", "rank_b")
        partitioned = _ranked(edges, len(roots_by_pass)).repartitionByRange(
            math.ceil(n_edges / task_edges), *sort_keys
        )
        stars = materialize(
            _contract_local_components(
                partitioned.sortWithinPartitions(*sort_keys), task_edges
            )
        )
        roots = materialize(
            stars.groupBy("node").agg(F.min_by("centre", "centre_rank").alias("root"))
        )
        roots_by_pass.append(roots)
        centre_edges = (
            stars.join(roots, "node")
            .where("centre != root")
            .selectExpr("centre AS a", "root AS b")
        )
        contracted, n_edges = materialize_with_count(centre_edges.distinct())
        release(edges, stars)
        edges = contracted

    labels = materialize(
        _contract_local_components(
            _ranked(edges, 0).coalesce(1), task_edges
        ).selectExpr("node", "centre AS root")
    )
    for roots in reversed(roots_by_pass):
        final_roots = materialize(
            roots.groupBy("root")
            .count()
            .join(labels.toDF("root", "final"), "root", "left")
        )
        joined = salted_lookup(roots, final_roots, "root", "count", "node")
        labels = materialize(
            joined.select("node", F.coalesce("final", "root").alias("root"))
        )
    return labels


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node id in each node's component, given a ``(2, n_edges)`` array of 0-based node ids."""
    labels = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return labels


class UnionFind:
    """A task-local disjoint-set structure over 0-based node ids, with batched unions."""

    def __init__(self, n_nodes: int):
        self._parents = np.arange(n_nodes)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's current root, which is the lowest node id in its set."""
        roots = self._parents[nodes]
        while ((parents := self._parents[roots]) != roots).any():
            roots = parents
        self._parents[nodes] = roots
        return roots

    def unite(self, edges: np.ndarray) -> None:
        """Merge the sets connected by ``edges``, a ``(2, n_edges)`` array of node ids."""
        roots, inverse = np.unique(self.roots(edges), return_inverse=True)
        self._parents[roots] = roots[
            find_component_roots(inverse.reshape(edges.shape), len(roots))
        ]


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_columns: int
) -> Iterator[np.ndarray]:
    """Stack arrays horizontally into batches of at least ``min_columns`` columns. The last batch may be smaller."""
    buffer, n_columns = [], 0
    for array in arrays:
        if array.size:
            buffer.append(array)
            n_columns += array.shape[1]
        if n_columns >= min_columns:
            yield np.hstack(buffer)
            buffer, n_columns = [], 0
    if buffer:
        yield np.hstack(buffer)


def _ranked(edges: DataFrame, salt: int) -> DataFrame:
    """Rank both endpoints by hash. For a given salt, XXH64 is a bijection on 64-bit integers, so ranks never tie."""
    return edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(salt), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )


def _contract_local_components(ranked_edges: DataFrame, task_edges: int) -> DataFrame:
    """Map each node to its component's lowest-ranked node (``centre``) per batch of about ``task_edges`` edges."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in coalesce_arrays(
            (np.array(batch.columns) for batch in batches), task_edges
        ):
            ranks, first_indices, endpoints = np.unique(
                edge_batch[2:], return_index=True, return_inverse=True
            )
            nodes = edge_batch[:2].ravel()[first_indices]
            centres = find_component_roots(endpoints.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "centre": nodes[centres], "centre_rank": ranks[centres]}
            )

    return ranked_edges.mapInArrow(
        contract_partition, "node bigint, centre bigint, centre_rank bigint"
    )
