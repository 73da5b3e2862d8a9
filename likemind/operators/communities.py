"""Co-locate densely connected users and items in the same partition.

Neighbour data, such as vectors or lists, is shuffled to a partition once, however many of its members need it.
With hash partitioning, members rarely share neighbours. Communities are detected from the cells alone using label
propagation (Raghavan, Albert and Kumara 2007). They affect only data placement, never results. Data without
community structure is distributed as evenly as with hash partitioning and sees no benefit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.operators.ordering import running_totals
from likemind.operators.overlaps import HOT_DEGREE, opposite_axis
from likemind.storage import materialize, release

_PROPAGATION_ORDER = ("user", "item", "user", "item", "user")
# A label's count is packed into the bits above it, so a single max finds the most frequent label and breaks ties.
_LABEL_RANGE = 1 << 48
_DRAW_RANGE = 1 << 20


def find_communities(cells: DataFrame) -> dict[str, DataFrame]:
    """Return materialised ``(user, community)`` and ``(item, community)`` tables for ``(user, item)`` pairs.

    Users and items alternately adopt the most frequent label among their neighbours. High-degree nodes span many
    communities, so they are excluded from both propagation and the output.
    """
    edges = cells.select("user", "item")
    for axis in edges.columns:
        edges = edges.join(
            cells.groupBy(axis).count().where(F.col("count") > HOT_DEGREE),
            axis,
            "left_anti",
        )
    edges = materialize(edges)
    labels = {}
    materialized = []
    for axis in _PROPAGATION_ORDER:
        if labels:
            votes = (
                edges.join(labels[opposite_axis(axis)], opposite_axis(axis))
                .select(axis, "community")
                .repartition(axis)
            )
            candidates = votes.groupBy(axis, "community").count()
            best_label = (
                F.max(F.col("count") * _LABEL_RANGE + F.col("community")) % _LABEL_RANGE
            )
        else:
            candidates = edges
            best_label = F.max(F.pmod(F.xxhash64("item"), F.lit(_LABEL_RANGE)))
        labels[axis] = materialize(
            candidates.groupBy(axis).agg(best_label.alias("community"))
        )
        materialized.append(labels[axis])
    release(edges, *materialized[: -len(labels)])
    return labels


def compute_community_ranges(members: DataFrame) -> DataFrame:
    """Map ``(community, load)`` rows to a load-proportional range of [0, 1] per community, as ``start`` and ``share``."""
    loads = (
        members.where("community IS NOT NULL AND load > 0")
        .groupBy("community")
        .agg(F.sum("load").alias("load"))
    )
    cumulative = running_totals(
        materialize(loads), ["community"], {"end": F.col("load")}
    )
    return materialize(
        cumulative.selectExpr(
            "community",
            "(end - load) / end_total AS start",
            "load / end_total AS share",
        )
    )


def with_partition_id(
    members: DataFrame, key: str, ranges: DataFrame, n_partitions: int, output_col: str
) -> DataFrame:
    """Replace ``community`` with a partition id by splitting [0, 1] into ``n_partitions`` intervals of equal load.

    A community is split, by the hash of ``key``, only at partition boundaries. Rows without one are hash-partitioned.
    """
    position = (
        F.col("start") + F.col("share") * hash_bucket(_DRAW_RANGE, key) / _DRAW_RANGE
    )
    partition_id = F.coalesce(
        F.floor(position * n_partitions).cast("int") % n_partitions,
        hash_bucket(n_partitions, key),
    )
    return (
        members.join(ranges, "community", "left")
        .withColumn(output_col, partition_id)
        .drop(*ranges.columns)
    )
