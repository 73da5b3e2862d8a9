"""Top-k search between two DataFrames of vectors, without a cross join.

:mod:`likemind.operators.vector_index` partitions points into regions by cluster or norm, and splits each region into
shards that fit in a task. Each query first probes its highest-priority region. The k-th score found there becomes a
threshold (``floor``), and regions whose upper bound is below it are pruned. Tasks compute scores by matrix
multiplication and return at most ``k`` rows per query, so vector pairs are never materialized in Spark.

Queries are ``(query, vector)``, points are ``(point, vector)`` and exclusions are distinct ``(query, point)`` pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likemind.functions.geometry import (
    DotProduct,
    Geometry,
    build_probe_mask,
    get_region_ranks,
    estimate_probes_for_recall,
)
from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.functions.numeric import SCORE_UNIT, round_score
from likemind.functions.scan import NO_EXCLUSIONS, ExcludedPairs, Shard
from likemind.functions.vectors import to_matrix
from likemind.operators.ordering import top_per_group
from likemind.operators.splits import sample_by_hash
from likemind.operators.vector_index import (
    SHARD_ROWS,
    VectorIndex,
    lookup_by_region,
    store_vectors,
)
from likemind.session import run_concurrently, partitions_for
from likemind.storage import materialize

_CALIBRATION_SAMPLE = 256
_QUERIES_PER_TASK = 65_536
_QUERIES_PER_SCAN = 8_192
_QUERIES_PER_ROUTING = 512

# Takes a shard, the shard's rows and one task's queries, and yields batches of result columns.
ShardSearchFn = Callable[[Shard, pa.Table, pa.Table], Iterator[list]]


def nearest(
    queries: DataFrame,
    points: DataFrame,
    geometry: Geometry,
    k: int,
    excluded: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
    recall: float = 1.0,
) -> DataFrame:
    """Return each query's top ``k`` points as ``(query, rank, point, score)``, plus any other columns of ``points``.

    Scores are rounded to nine decimals for ranking, with ties broken by lowest point id. The search is exact
    unless ``recall`` is below 1, in which case an exact search on a sample of queries estimates how many regions
    and blocks to probe to reach approximately that recall. This calibration runs once for the whole search,
    so results do not depend on the input partitioning or the number of tasks.
    """
    (queries, n_queries), (points, n_points) = _materialize_vectors(queries, points)
    if n_points > shard_rows and excluded is None:
        # Among duplicate vectors, only the k lowest ids can appear in the results.
        [(points, n_points)] = _materialize_vectors(
            top_per_group(points, ["vector"], ["point"], k).drop("rank")
        )
    by_norm = recall >= 1 and isinstance(geometry, DotProduct)
    index = VectorIndex.build(points, n_points, geometry, shard_rows, by_norm)
    return _search(index, queries, n_queries, k, excluded, recall)


def nearest_in(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Run the :func:`nearest` search against a prebuilt index."""
    return _search(index, *store_vectors(queries), k, excluded, recall)


def _search(
    base_index: VectorIndex,
    queries: DataFrame,
    n_queries: int,
    k: int,
    excluded: DataFrame | None,
    recall: float,
) -> DataFrame:
    index = _Index(**vars(base_index))
    points = base_index.points.drop("region", "block", "vector")
    schema = (
        StructType([queries.schema["query"]])
        .add("rank", "integer")
        .add(points.schema["point"])
    )
    schema = StructType([*schema.add("score", "double"), *points.drop("point").schema])
    unbounded = queries.withColumn("floor", F.lit(-math.inf))
    if excluded is not None and not index.is_single_shard:
        excluded = materialize(excluded)
    n_regions = n_blocks = None
    if recall < 1 and n_queries:
        sample = sample_by_hash(unbounded, ["query"], _CALIBRATION_SAMPLE, n_queries)
        n_regions, n_blocks = index.probes_for(sample, k, schema, excluded, recall)
    search = partial(
        index.visit,
        answer=partial(_search_shard_top_k, k=k, probes=n_blocks),
        schema=schema,
        excluded=excluded,
    )
    if index.is_single_shard:
        return search(_Visits.to_only_region(unbounded, n_queries))

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["query"], [round_score(F.col("score")).desc(), "point"], k
        )

    first_pass = materialize(
        select_top_k(search(index.route(unbounded, home=True, away=False)))
    )
    thresholds = first_pass.where(F.col("rank") == k).select(
        "query", round_score(F.col("score")).alias("floor")
    )
    bounded = queries.join(thresholds, "query", "left").fillna(-math.inf, "floor")
    return select_top_k(
        first_pass.unionByName(
            search(index.route(bounded, home=False, away=True, probes=n_regions))
        )
    )


def count_ahead(
    targets: DataFrame,
    points: DataFrame,
    geometry: Geometry,
    excluded: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Count the points that rank above ``point`` for each ``(query, vector, point, floor)`` row.

    ``floor`` is the rounded, unclipped score of ``point``. Returns ``(query, point, n_ahead)``.
    This threshold can fall anywhere in the score distribution and rarely prunes a region, so points are
    hash-partitioned into as few shards as possible and each target row is replicated to every shard.
    """
    (targets, n_targets), (points, n_points) = _materialize_vectors(targets, points)
    index = _Index(
        points.withColumn("region", F.lit(0)),
        geometry,
        {0: max(1, math.ceil(n_points / shard_rows))},
    )
    routes = _Visits.to_only_region(targets, n_targets)
    schema = StructType([targets.schema["query"], targets.schema["point"]]).add(
        "n_ahead", "long"
    )
    partial_counts = index.visit(routes, _count_higher_ranked, schema, excluded)
    return partial_counts.groupBy("query", "point").agg(
        F.sum("n_ahead").alias("n_ahead")
    )


@dataclass(frozen=True)
class _Visits:
    """Routed queries, with one row per query and ``region`` to probe, and the query count for each region."""

    rows: DataFrame
    demand: dict[int, int]

    @classmethod
    def to_only_region(cls, queries: DataFrame, n_queries: int) -> "_Visits":
        return cls(queries.withColumn("region", F.lit(0)), {0: n_queries})


class _Index(VectorIndex):
    """A vector index extended with query routing, recall calibration and search execution."""

    def route(
        self,
        queries: DataFrame,
        home: bool = True,
        away: bool = True,
        probes: int | None = None,
    ) -> _Visits:
        """Route queries to their top region (``home``), others that can reach their ``floor`` (``away``), or both."""
        geometry = self.geometry
        region_bounds = (self.centres, self.extents)
        regions = np.array(list(self.shards), dtype=np.int32)

        def select_regions(vectors: np.ndarray, thresholds: np.ndarray) -> pa.Array:
            priority = geometry.promise(vectors, *region_bounds)
            mask = np.zeros(priority.shape, dtype=bool)
            if away:
                allowed = build_probe_mask(priority, probes) | np.isneginf(thresholds)
                mask = allowed & (
                    geometry.bounds(vectors, *region_bounds)
                    >= thresholds - SCORE_UNIT * (1 + np.abs(thresholds))
                )
            mask[priority.argmax(axis=0), np.arange(len(vectors))] = home
            offsets = np.append(0, np.cumsum(mask.sum(axis=0))).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, regions[mask.T.nonzero()[1]])

        @F.arrow_udf("array<int>")
        def select_regions_udf(vectors: pa.Array, threshold_col: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            thresholds = threshold_col.to_numpy()
            batches = _batch_slices(len(matrix), _QUERIES_PER_ROUTING)
            return pa.concat_arrays(
                [select_regions(matrix[batch], thresholds[batch]) for batch in batches]
            )

        routed = materialize(
            queries.withColumn("region", select_regions_udf("vector", "floor"))
        )
        query_regions = routed.withColumn("region", F.explode("region"))
        return _Visits(
            query_regions, dict(query_regions.groupBy("region").count().collect())
        )

    def probes_for(
        self,
        sample: DataFrame,
        k: int,
        schema: StructType,
        excluded: DataFrame | None,
        recall: float,
    ) -> list[int]:
        """Estimate how many regions, and blocks in each, to probe for ``recall`` from an exact search on ``sample``."""
        sample = materialize(sample)
        routes = (
            _Visits.to_only_region(sample, 1)
            if self.is_single_shard
            else self.route(sample)
        )
        exclusions = (
            None if excluded is None else excluded.join(sample, "query", "left_semi")
        )
        hits = self.visit(
            routes,
            partial(_search_shard_top_k, k=k, locate=True),
            StructType([*schema]).add("block", "long"),
            exclusions,
        )
        exact_top_k = top_per_group(
            hits, ["query"], [round_score(F.col("score")).desc(), "point"], k
        )
        neighbours = (
            exact_top_k.join(self.points.select("point", "region"), "point")
            .join(sample, "query")
            .toArrow()
        )
        probe_ranks = np.zeros((2, len(neighbours)), int)
        probe_ranks[1] = neighbours["block"]
        if len(neighbours) and not self.is_single_shard:
            priority = self.geometry.promise(
                to_matrix(neighbours["vector"]), self.centres, self.extents
            )
            probe_ranks[0] = get_region_ranks(
                priority, np.searchsorted(list(self.shards), neighbours["region"])
            )
        return estimate_probes_for_recall(probe_ranks, recall)

    def visit(
        self,
        routes: _Visits,
        answer: ShardSearchFn,
        schema: StructType,
        excluded: DataFrame | None,
    ) -> DataFrame:
        """Cogroup each shard with each bucket of the queries routed to its region, and apply ``answer``."""
        n_shards, n_buckets, task_offset, n_tasks = self._layout(routes.demand)
        probed_points = self.points.where(F.col("region").isin(list(routes.demand)))

        def assign_tasks(df: DataFrame, shard: Column, bucket: Column) -> DataFrame:
            task_id = (task_offset + F.col("shard") * n_buckets + F.col("part")).alias(
                "task"
            )
            return (
                df.withColumn("shard", shard)
                .withColumn("part", bucket)
                .select(task_id, *df.drop("region").columns)
            )

        shard_id = hash_bucket(n_shards, "point")
        bucket_id = hash_bucket(n_buckets, "query")
        queries_df = assign_tasks(routes.rows, explode_buckets(n_shards), bucket_id)
        points_df = assign_tasks(probed_points, shard_id, explode_buckets(n_buckets))
        if excluded is not None:
            pairs = assign_tasks(
                excluded.join(probed_points.select("point", "region"), "point"),
                shard_id,
                bucket_id,
            )
            exclusions = pairs.groupBy("task", "query").agg(
                F.collect_list("point").alias("hidden")
            )
            queries_df = queries_df.join(exclusions, ["task", "query"], "left")
        geometry = self.geometry
        output_cols = schema.names

        def run_task(queries: pa.Table, points: pa.Table) -> pa.Table:
            if not len(queries) or not len(points):
                return pa.table({})
            points = points.sort_by("point")
            labels = (
                points["block"].to_numpy() if "block" in points.column_names else None
            )
            payload = points.select(
                [
                    name
                    for name in points.column_names
                    if name not in ("task", "vector", "block")
                ]
            )
            batches = answer(
                Shard(geometry, to_matrix(points["vector"]), labels=labels),
                payload,
                queries,
            )
            return pa.concat_tables(pa.table(batch, output_cols) for batch in batches)

        queries_df, points_df = (
            df.repartitionById(n_tasks, "task").groupBy("task")
            for df in (queries_df, points_df)
        )
        return queries_df.cogroup(points_df).applyInArrow(run_task, schema)

    def _layout(
        self, query_counts: dict[int, int]
    ) -> tuple[Column, Column, Column, int]:
        """Return columns for each region's shard count, query bucket count and task offset, plus the task count."""
        regions = range(max(self.shards) + 1)
        n_shards, n_queries = (
            np.array([counts.get(r, 0) for r in regions])
            for counts in (self.shards, query_counts)
        )
        n_scans = max(1, int(n_queries @ n_shards))
        scans_per_task = math.ceil(
            n_scans
            / partitions_for(self.points.sparkSession, n_scans, 1, _QUERIES_PER_TASK)
        )
        n_buckets = np.maximum(1, np.ceil(n_queries / scans_per_task)).astype(int)
        n_tasks = n_shards * n_buckets * (n_queries > 0)
        columns = (
            lookup_by_region(dict(enumerate(arr)))
            for arr in (n_shards, n_buckets, n_tasks.cumsum() - n_tasks)
        )
        return *columns, max(1, int(n_tasks.sum()))


def _search_shard_top_k(
    shard: Shard,
    points: pa.Table,
    queries: pa.Table,
    k: int,
    probes: int | None = None,
    locate: bool = False,
) -> Iterator[list]:
    queries = queries.sort_by("query")
    vectors = to_matrix(queries["vector"])
    thresholds = queries["floor"].to_numpy()
    for batch in _batch_slices(len(queries), _QUERIES_PER_SCAN):
        top_k = shard.top(
            vectors[batch],
            k,
            thresholds[batch],
            _get_exclusions(queries[batch], points),
            probes,
        )
        rows, ranks = np.nonzero(top_k >= 0)
        scores = shard.geometry.pair_scores(
            vectors[batch][rows], shard.points[top_k[rows, ranks]]
        )
        query_ids = queries["query"][batch].take(rows)
        hits = points.take(top_k[rows, ranks])
        block_ranks = (
            [shard.block_places(vectors[batch][rows], top_k[rows, ranks])]
            if locate
            else []
        )
        yield [
            query_ids,
            ranks.astype(np.int32) + 1,
            hits["point"],
            scores,
            *hits.drop("point").columns,
            *block_ranks,
        ]


def _count_higher_ranked(
    shard: Shard, points: pa.Table, targets: pa.Table
) -> Iterator[list]:
    for batch in (
        targets[rows] for rows in _batch_slices(len(targets), _QUERIES_PER_SCAN)
    ):
        tie_rows = np.searchsorted(
            points["point"].to_numpy(), batch["point"].to_numpy()
        )
        vectors = to_matrix(batch["vector"])
        thresholds = batch["floor"].to_numpy()
        yield [
            batch["query"],
            batch["point"],
            shard.count_ahead(
                vectors, thresholds, tie_rows, _get_exclusions(batch, points)
            ),
        ]


def _get_exclusions(queries: pa.Table, points: pa.Table) -> ExcludedPairs:
    if "hidden" not in queries.column_names:
        return NO_EXCLUSIONS
    excluded_ids = queries["hidden"].combine_chunks()
    query_indices = np.repeat(
        np.arange(len(excluded_ids)), excluded_ids.value_lengths().fill_null(0)
    )
    return (
        query_indices,
        pc.index_in(excluded_ids.flatten(), points["point"]).to_numpy(),
    )


def _materialize_vectors(*dfs: DataFrame) -> list[tuple[DataFrame, int]]:
    return run_concurrently(dfs[0].sparkSession, store_vectors, dfs)


def _batch_slices(n_rows: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
