"""Block-partitioned alternating least squares (ALS), used for all factor models and data sizes.

The ratings (matrix cells) are packed into blocks once by user and once by item. In a half-step, each block receives
the vectors it needs from the opposite axis, solves for its entities in batches, and sends each updated vector once
to every opposite block that needs it. A half-step therefore takes one shuffle, and ratings are never joined again.
Only data needed by other blocks is shuffled: a block's ratings and vectors stay cached in its partition.
For large inputs, users and items in the same community are co-located in one block to reduce shuffle volume.

To handle skew, the ratings of a hot key (a user or item flagged ``is_giant``) are never gathered in one task. The
opposite blocks already hold those ratings and send partial sums instead of vectors. Block and chunk sizes therefore
affect the result only through floating-point rounding.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial
from itertools import batched, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED, hash_bucket
from likemind.functions.ridge import Ridge
from likemind.functions.vectors import from_matrix, to_matrix
from likemind.operators.communities import (
    find_communities,
    compute_community_ranges,
    with_partition_id,
)
from likemind.operators.overlaps import opposite_axis
from likemind.operators.solver_blocks import (
    MESSAGE_SCHEMA,
    VECTOR_KINDS,
    KeyedMessage,
    Block,
    HalfStep,
    matrix_of,
    messages,
    pack_block,
    per_addressed,
    per_block,
)
from likemind.session import run_concurrently, partitions_for
from likemind.storage import materialize, release

log = logging.getLogger(__name__)

AXES = ("user", "item")
CHUNK_CELLS = 65_536
# Interval for materializing vectors and checking convergence. The iterations in between run as one Spark job.
ITERATIONS_PER_CHECK = 5
# Without early stopping, vectors are materialized only to limit recomputation after an executor is lost.
_ITERATIONS_PER_STORE = 10
# Executors retain a job's messages and vectors until it ends, so iterations per job are capped to fit this budget.
_QUERY_BYTES = 20_000_000_000
_BLOCK_CELLS = (15_000, 500_000)
# Maximum vector elements per task. A task may receive one vector per rating, so wider vectors mean smaller blocks.
_BLOCK_VALUES = 10_000_000
# Up to this many blocks exchange partial Gram matrices directly. With more, the sum is computed from stored vectors.
_DIRECT_GRAM_BLOCKS = 256
# Partial sums are smaller than vectors only if they cover enough ratings, so the skew threshold grows once the
# block count exceeds this.
_BLOCKS_PER_CHUNK = 2_048
# Below this many ratings, community detection takes longer than sending the vectors to every block.
_COMMUNITY_CELLS = 150_000
_RESIDENT = StorageLevel.MEMORY_AND_DISK


class BlockedCells:
    """``(user, item, rating)`` rows partitioned into blocks for repeated solves.

    ``cells`` should preferably be materialized, and its ids may be of any type. ``width`` is the vector dimension,
    which limits the block size.
    """

    def __init__(
        self,
        cells: DataFrame,
        seed: int = DEFAULT_SEED,
        chunk_cells: int = CHUNK_CELLS,
        width: int = 1,
    ):
        def index_ids(axis: str) -> tuple[DataFrame, int, int, int]:
            ids = materialize(
                cells.groupBy(axis)
                .count()
                .withColumn("number", F.monotonically_increasing_id())
            )
            return (
                ids,
                *ids.agg(
                    F.zeroifnull(F.max("count")),
                    F.zeroifnull(F.sum("count")),
                    F.count("*"),
                ).first(),
            )

        self.spark = cells.sparkSession
        ids, max_counts, (self.n_cells, _), self.n_ids = zip(
            *run_concurrently(self.spark, index_ids, AXES)
        )
        max_block_cells = min(_BLOCK_CELLS[1], _BLOCK_VALUES // width)
        self.n_blocks = partitions_for(
            self.spark, self.n_cells, min(chunk_cells, _BLOCK_CELLS[0]), max_block_cells
        )
        skew_threshold = chunk_cells * math.ceil(self.n_blocks / _BLOCKS_PER_CHUNK)
        self.ids, assigned = {}, cells.select(*AXES, F.col("rating").cast("double"))
        for axis, indexed_ids in zip(AXES, self._with_blocks(cells, ids)):
            self.ids[axis] = indexed_ids
            init_seed = F.xxhash64(F.lit(seed), axis).alias("draw")
            is_hot_key = F.col("count") > skew_threshold
            location = F.struct(
                "block", "number", init_seed, is_hot_key.alias("is_giant")
            ).alias(f"{axis}_at")
            assigned = assigned.join(self.ids[axis], axis).select(
                *assigned.columns, location
            )
        packed = (
            self._pack(assigned, axis, n > skew_threshold)
            for axis, n in zip(AXES, max_counts)
        )
        self.blocks = dict(zip(AXES, run_concurrently(self.spark, materialize, packed)))

    def alternate(
        self, rules: Mapping[str, Ridge], iterations: int, tolerance: float
    ) -> list[DataFrame]:
        """Run ALS from random user vectors and return the ``(user, vector)`` and ``(item, vector)`` DataFrames.

        Stops after ``iterations``, or once an iteration's relative improvement in the regularised loss is below
        ``tolerance``. Only one copy of each vector is materialized; the messages derived from it never are.
        """
        if iterations < 1:
            raise ValueError(f"a fit needs at least one iteration, not {iterations}")
        reduce_gram = rules["item"].implicit and self.n_blocks > _DIRECT_GRAM_BLOCKS
        half_steps = (
            product(range(1, iterations + 1), reversed(AXES)) if self.n_cells else []
        )
        state = _init_user_factors(self.blocks["user"], rules["user"])
        intervals = batched(
            half_steps,
            2 * (ITERATIONS_PER_CHECK if tolerance else _ITERATIONS_PER_STORE),
        )
        with self._resident(self.blocks) as cells:
            steps_per_job = 2 * self._iterations_within(_QUERY_BYTES, rules["user"])
            for steps in (
                steps
                for interval in intervals
                for steps in batched(interval, steps_per_job)
            ):
                iteration, axes = steps[-1][0], [axis for _, axis in steps]
                previous_state, state = state, self._advance(
                    state, axes, rules, cells, reduce_gram
                )
                release(previous_state)
                if (
                    tolerance
                    and iteration % ITERATIONS_PER_CHECK == 0
                    and _has_converged(state, iteration, tolerance)
                ):
                    break
        return [self._vectors(state, axis) for axis in AXES]

    def solve(self, axis: str, solver: Ridge, fixed_factors: DataFrame) -> DataFrame:
        """Run one half-step and return ``(<axis>, vector)``.

        ``fixed_factors`` must contain ``factors`` for every id on the opposite axis of the ratings.
        """
        other_axis = opposite_axis(axis)
        gram = gram_matrix(fixed_factors, solver.factors) if solver.implicit else None

        def to_state(rows: pa.Table) -> pa.Table:
            vectors = to_matrix(rows.sort_by("number")["factors"]).astype(float)
            return messages(
                VECTOR_KINDS[other_axis], rows["block"][:1], 0, vectors.reshape(1, -1)
            )

        assigned = (
            self.ids[other_axis]
            .join(fixed_factors, other_axis)
            .select("block", "number", "factors")
        )
        state = self._by_block(assigned).applyInArrow(to_state, MESSAGE_SCHEMA)
        with self._resident(self.blocks) as cells:
            return self._vectors(
                self._advance(state, [axis], {axis: solver}, cells, gram=gram), axis
            )

    def _with_blocks(
        self, cells: DataFrame, ids: Sequence[DataFrame]
    ) -> list[DataFrame]:
        """Assign a ``block`` to each user and item id."""
        if self.n_cells < _COMMUNITY_CELLS or self.n_blocks == 1:
            return [
                df.withColumn("block", hash_bucket(self.n_blocks, axis))
                for axis, df in zip(AXES, ids)
            ]
        labels = find_communities(cells)
        members = {
            axis: df.join(labels[axis], axis, "left") for axis, df in zip(AXES, ids)
        }
        users, items = (
            df.selectExpr("community", "count AS load") for df in members.values()
        )
        community_ranges = compute_community_ranges(users.union(items))
        assigned = (
            with_partition_id(
                members[axis], axis, community_ranges, self.n_blocks, "block"
            )
            for axis in AXES
        )
        return run_concurrently(self.spark, materialize, assigned)

    def _iterations_within(self, max_bytes: int, solver: Ridge) -> int:
        """Return the number of iterations that fit in ``max_bytes``, with a minimum of one.

        In each iteration, a vector is cached once and sent once to every other block that needs it.
        """
        n_sent = sum(
            self.blocks["user"]
            .union(self.blocks["item"])
            .agg(F.zeroifnull(F.sum("key")))
            .first()
        )
        return max(
            1,
            max_bytes
            // max(
                1,
                (sum(self.n_ids) + n_sent) * solver.start(np.zeros(1, np.int64)).nbytes,
            ),
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.n_blocks, "block").groupBy("block")

    def _pack(self, assigned: DataFrame, axis: str, has_hot_keys: bool) -> DataFrame:
        partner = f"{opposite_axis(axis)}_at"
        partner_cols = (
            f"{partner}.number AS partner",
            f"{partner}.block AS to",
            f"{partner}.is_giant AS to_giant",
        )
        cells = assigned.selectExpr(f"{axis}_at.*", "rating", *partner_cols)
        if has_hot_keys:
            is_remote_sum = F.expr("is_giant AND NOT to_giant")
            routes = (
                cells.where(is_remote_sum)
                .withColumns({"rating": F.lit(0.0), "partner": F.lit(0)})
                .distinct()
            )
            cells = cells.where(~is_remote_sum).union(routes)
        return self._by_block(cells).applyInArrow(pack_block, MESSAGE_SCHEMA)

    def _advance(
        self,
        state: DataFrame,
        axes: Sequence[str],
        rules: Mapping[str, Ridge],
        cells: Mapping[str, RDD],
        reduce_gram: bool = False,
        gram: np.ndarray | None = None,
    ) -> DataFrame:
        """Run one half-step per entry in ``axes``, starting from ``state``, and materialize the resulting vectors."""
        gram_blocks = (
            self.n_blocks
            if rules[axes[0]].implicit and not reduce_gram and gram is None
            else 0
        )
        get_task = cache(lambda *args: _make_half_step_task(*args, gram, gram_blocks))
        with self._resident(
            {axis: state.where(F.col("kind") == VECTOR_KINDS[axis]) for axis in AXES}
        ) as initial:
            vectors, cached_rdds = dict(initial), []
            try:
                for axis in axes:
                    other, solver = opposite_axis(axis), rules[axis]
                    solve = get_task(axis, solver, None)
                    if reduce_gram:
                        solve = _make_half_step_task(
                            axis,
                            solver,
                            None,
                            _sum_gram_matrices(vectors[other], solver.factors),
                            0,
                        )
                    outgoing = _union_copartitioned(
                        cells[other], vectors[other]
                    ).mapPartitions(get_task(other, None, solver))
                    inputs = _union_copartitioned(
                        cells[axis], *vectors.values(), self._delivered(outgoing)
                    )
                    vectors[axis] = inputs.mapPartitions(
                        solve, preservesPartitioning=True
                    ).persist(_RESIDENT)
                    cached_rdds.append(vectors[axis])
                rows = _union_copartitioned(*vectors.values()).map(itemgetter(1))
                return materialize(
                    self.spark.createDataFrame(rows, MESSAGE_SCHEMA, verifySchema=False)
                )
            finally:
                _release_cached(cached_rdds)

    @contextmanager
    def _resident(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, RDD]]:
        """Yield the message DataFrames as cached RDDs partitioned by block, and unpersist them on exit."""
        keyed_rdds = {
            name: df.rdd.map(lambda row: (row.block, tuple(row)))
            for name, df in tables.items()
        }
        # Mapping after the shuffle gives these the same serializer as the other cached RDDs, so unions skip
        # reserialization.
        cached = {
            name: self._delivered(rdd).mapValues(tuple).persist(_RESIDENT)
            for name, rdd in keyed_rdds.items()
        }
        try:
            yield cached
        finally:
            _release_cached(list(cached.values()))

    def _delivered(self, keyed_messages: RDD) -> RDD:
        return keyed_messages.partitionBy(self.n_blocks, int)

    def _in_blocks(self, state: DataFrame, axis: str) -> DataFrame:
        """Co-locate ``state`` with the packed ratings, using one partition per block.

        The union adds only one small message per block and avoids the sort that a join would need.
        """
        return state.union(self.blocks[axis]).repartitionById(self.n_blocks, "block")

    def _numbered(self, state: DataFrame, axis: str) -> DataFrame:
        def unpack(incoming: pa.Table) -> pa.Table:
            indices = Block.read(incoming).entities
            return pa.table(
                {
                    "number": indices,
                    "factors": from_matrix(matrix_of(incoming, kind, len(indices))),
                }
            )

        kind = VECTOR_KINDS[axis]
        partitioned = self._in_blocks(state.where(F.col("kind") == kind), axis)
        return partitioned.mapInArrow(
            _BlockTask(partial(per_block, unpack)), "number long, factors array<double>"
        )

    def _vectors(self, state: DataFrame, axis: str) -> DataFrame:
        return (
            self.ids[axis]
            .join(self._numbered(state, axis), "number")
            .selectExpr(axis, "factors AS vector")
        )


def gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix, the sum of outer products ``v v'`` over the ``factors`` column."""

    def compute_partial_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["factors"]).astype(float)
            yield pa.record_batch(
                {
                    "cell": np.arange(width * width),
                    "value": (vectors.T @ vectors).ravel(),
                }
            )

    partial_grams = df.select("factors").mapInArrow(
        compute_partial_grams, "cell long, value double"
    )
    totals = dict(partial_grams.groupBy("cell").sum("value").collect())
    return np.reshape(
        [totals.get(cell, 0.0) for cell in range(width * width)], (width, width)
    )


class _BlockTask:
    """Wraps a per-block function so that it is pickled once and reused across half-steps."""

    def __init__(self, func: Callable[[Iterable], Iterator]):
        self.pickled = cloudpickle.dumps(func)

    def __call__(self, partition: Iterable) -> Iterator:
        return pickle.loads(self.pickled)(partition)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _make_half_step_task(*settings) -> _BlockTask:
    return _BlockTask(partial(per_addressed, HalfStep(*settings, by_reference=True)))


def _union_copartitioned(*rdds: RDD) -> RDD:
    """Union co-partitioned RDDs, which Spark does partition by partition without a shuffle."""
    unioned = rdds[0].context.union(list(rdds))
    if unioned.getNumPartitions() != rdds[0].getNumPartitions():
        raise RuntimeError("the messages for a block are not all in the same partition")
    return unioned


def _sum_gram_matrices(vectors: RDD, width: int) -> np.ndarray:
    def compute_block_gram(keyed_message: KeyedMessage) -> np.ndarray:
        _, (_, _, _, values, *_) = keyed_message
        matrix = np.frombuffer(values).reshape(-1, width)
        return matrix.T @ matrix

    return vectors.map(compute_block_gram).treeReduce(np.add)


def _release_cached(rdds: Sequence[RDD]) -> None:
    """Remove the RDDs' shuffle files, then unpersist the RDDs.

    The order matters: Spark's lineage traversal stops at cached RDDs and would otherwise follow every path.
    """
    for rdd in rdds:
        rdd.cleanShuffleDependencies()
    for rdd in rdds:
        rdd.unpersist()


def _init_user_factors(blocks: DataFrame, solver: Ridge) -> DataFrame:
    def generate_random_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            vectors = solver.start(Block.read(packed).draws)
            yield from messages(
                VECTOR_KINDS["user"], packed["block"], 0, vectors.reshape(1, -1)
            ).to_batches()

    return blocks.mapInArrow(generate_random_vectors, MESSAGE_SCHEMA)


def _has_converged(state: DataFrame, iteration: int, tolerance: float) -> bool:
    objective, previous_objective = state.agg(
        F.sum("objective"), F.sum("former_objective")
    ).first()
    log.info("penalised error after %d iterations: %g", iteration, objective)
    return objective >= (1 - tolerance) * previous_objective
