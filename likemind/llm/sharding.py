"""Balance shards on multiple metrics using the dot-product heuristic for vector bin packing (Panigrahy et al. 2011).

Each group of rows is represented as a vector of its fractions of total bytes, tokens and rows. Groups are assigned,
largest first, to the shard whose residual capacity has the highest dot product with that vector. The heuristic is
sequential, so only the largest groups are assigned on the driver. The rest are hash-partitioned into buckets of
bounded size (``lane``), and each bucket packs its share of the remaining capacity in a separate task.
``lane_groups`` sets the target number of groups per bucket.

When metrics conflict, the first takes priority: its weight is increased until it is balanced.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.llm.documents import doc_id, unwrap, sanitize_text, word_count
from likemind.llm.lookups import salted_lookup
from likemind.operators.ordering import with_position
from likemind.storage import materialize

GROUPS_PER_LANE = 50_000
LARGEST_GROUPS = 10_000
ROW_OVERHEAD = 16
# Relative penalty for imbalance in each metric.
BALANCE_WEIGHTS = {"size": 32.0, "n_tokens": 1.0, "n_rows": 1.0}
TOLERANCE = 0.01
_EXTRA_WEIGHTS = (1, 2**5, 2**10, 2**20)


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tokens: Column | None = None,
    carry: Sequence[str | Column] = (),
    **options,
) -> DataFrame:
    """Return ``(doc_id, size, n_tokens, ...carry, shard, slot)`` for every row; identical texts share a shard.

    ``size`` is the text's UTF-8 byte length plus :data:`ROW_OVERHEAD`. ``tokens`` is the token count expression and
    defaults to the word count. ``carry`` lists passthrough columns; include ``text`` to write the shards directly
    from the result. Output columns override passthrough columns of the same name. Slots are ordered by ``doc_id``,
    and ``options`` are forwarded to :func:`assign_shards`.
    """
    metrics_df = docs.select(
        doc_id(),
        (F.octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD).alias("size"),
        (word_count() if tokens is None else tokens).alias("n_tokens"),
        F.lit(1).alias("n_rows"),
        F.unhex(F.sha2(sanitize_text(), 256)).alias("text_digest"),
        F.struct(*(carry or ["doc_id"])).alias("carried"),
    )
    leading = ["doc_id", "size", "n_tokens"]
    trailing = ["shard", "slot"]
    passthrough = (
        c
        for c in metrics_df.schema["carried"].dataType.names
        if c.lower() not in leading + trailing
    )
    sharded = assign_shards(
        metrics_df, n_shards, "text_digest", BALANCE_WEIGHTS, "doc_id", **options
    )
    return sharded.select(
        *leading,
        *(F.col("carried").getField(c).alias(c) for c in passthrough),
        *trailing,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: str,
    importance: Mapping[str, float],
    order: str,
    lane_groups: int = GROUPS_PER_LANE,
    largest_groups: int = LARGEST_GROUPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within each shard, sorted by ``order``.

    ``importance`` maps the metric columns to their weights; NULL values count as 0. Rows with the same ``group``
    share a shard, even if they alone exceed its capacity; the other shards are then balanced among themselves.
    Ties are broken by lowest group hash and lowest shard, so the result is independent of input partitioning.

    On the first metric, shards with multiple groups exceed the least-loaded shard by at most the fraction
    ``tolerance``, unless the groups are too coarse to achieve this even when that metric's weight dominates.
    """
    metric_cols = [f"amount_{i}" for i in range(len(importance))]
    rows = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64(group).alias("group"),
            *(
                F.zeroifnull(metric).cast("long").alias(name)
                for metric, name in zip(importance, metric_cols)
            ),
        )
    )
    totals = (F.sum(name).alias(name) for name in metric_cols)
    groups = materialize(
        rows.groupBy("group").agg(F.count("*").alias("members"), *totals)
    )
    primary_weight, *other_weights = importance.values()
    for multiplier in _EXTRA_WEIGHTS:
        assignments = materialize(
            _assign_groups_to_shards(
                groups,
                n_shards,
                [primary_weight * multiplier, *other_weights],
                lane_groups,
                largest_groups,
            )
        )
        shard_loads = assignments.groupBy("shard").agg(
            F.sum("load").alias("load"), F.count("*").alias("n_groups")
        )
        if not shard_loads.selectExpr(
            f"max(if(n_groups > 1, load, 0)) > {1 + tolerance} * min(load)"
        ).first()[0]:
            break
    sharded = salted_lookup(
        rows, assignments.drop("load"), "group", "members", "number"
    ).select("row", "number", "shard")
    numbered = with_position(
        sharded, [F.col("row").getField(order), "number"], by=["shard"]
    )
    return unwrap(numbered, {"shard": F.col("shard"), "slot": F.col("position")})


def place(vectors: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each vector a shard by the dot-product heuristic, largest norm first. Updates ``residual`` in place."""
    shards = np.zeros(len(vectors), np.int32)
    for i in np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable"):
        shards[i] = shard = (residual @ vectors[i]).argmax()
        residual[shard] -= vectors[i]
    return shards


def _assign_groups_to_shards(
    groups: DataFrame,
    n_shards: int,
    importance: Sequence[float],
    lane_groups: int,
    largest_groups: int,
) -> DataFrame:
    metric_cols = groups.columns[2:]
    n_groups, *totals = groups.agg(
        F.count("*"), *(F.greatest(F.sum(c), F.lit(1)) for c in metric_cols)
    ).first()
    scale = np.sqrt(importance) / totals

    def to_vectors(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[c].to_numpy() for c in metric_cols]) * scale

    def assign_groups(table: pa.Table, residual: np.ndarray) -> pa.Table:
        shards = place(to_vectors(table), residual)
        return pa.table(
            {
                "group": table["group"],
                "members": table["members"],
                "load": table[2],
                "shard": shards,
            }
        )

    # At most largest_groups groups can exceed this fraction of each metric, which bounds the driver-side collect.
    is_large = (
        F.greatest(
            F.lit(0), *(F.col(c) / total for c, total in zip(metric_cols, totals))
        )
        > 1 / largest_groups
    )
    large_groups = groups.where(is_large).toArrow().sort_by("group")
    residual = np.tile(np.sqrt(importance) / n_shards, (n_shards, 1))
    large_assignments = assign_groups(large_groups, residual)
    capacity_shares = np.column_stack(
        [_remaining_capacity_shares(metric_residual) for metric_residual in residual.T]
    )

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        return assign_groups(bucket, capacity_shares * to_vectors(bucket).sum(axis=0))

    n_buckets = max(1, math.ceil(n_groups / lane_groups))
    bucketed = (
        groups.where(~is_large)
        .withColumn("lane", hash_bucket(n_buckets, "group"))
        .repartitionById(n_buckets, "lane")
    )
    small_assignments = bucketed.groupBy("lane").applyInArrow(
        assign_bucket, "group bigint, members bigint, load bigint, shard int"
    )
    return small_assignments.unionByName(
        groups.sparkSession.createDataFrame(large_assignments)
    )


def _remaining_capacity_shares(residual: np.ndarray) -> np.ndarray:
    """Return each shard's share of a metric's remaining load, equalizing the shards that are not yet overloaded."""
    sorted_residual = np.sort(residual)[::-1]
    slack = (
        (np.cumsum(sorted_residual) - residual.sum()) / np.arange(1, len(residual) + 1)
    ).max()
    capacity = np.maximum(residual - slack, 0)
    return (
        capacity / capacity.sum()
        if capacity.any()
        else np.full(len(capacity), 1 / len(capacity))
    )
