"""Validation, aggregation, filtering and profiling of explicit ratings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale
from likemind.session import run_concurrently
from likemind.storage import materialize


def rating_status(scale: Scale) -> Column:
    """Return each row's validation status: ``missing_id``, ``missing_rating``, ``off_scale`` or ``ok``."""
    rating = F.col("rating")
    return (
        F.when(F.col("user").isNull() | F.col("item").isNull(), "missing_id")
        .when(rating.isNull() | F.isnan(rating), "missing_rating")
        .when(~rating.between(*scale), "off_scale")
        .otherwise("ok")
    )


def valid_ratings(ratings: DataFrame, scale: Scale) -> DataFrame:
    """Keep rows with non-null user and item ids and a rating within ``scale``."""
    return ratings.where(
        F.col("user").isNotNull()
        & F.col("item").isNotNull()
        & F.col("rating").between(*scale)
    )


def mean_cells(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per ``(user, item)`` by averaging the ratings."""
    return ratings.groupBy("user", "item").agg(F.avg("rating").alias("rating"))


def global_mean(cells: DataFrame) -> float | None:
    """Return the mean rating, or ``None`` if there are no ratings."""
    return cells.agg(F.avg("rating")).first()[0]


def with_mean(cells: DataFrame, by: str = "user") -> DataFrame:
    """Add a ``mean`` column with the mean rating per user or item."""
    return cells.join(
        materialize(cells.groupBy(by).agg(F.avg("rating").alias("mean"))), by
    )


def filter_by_support(
    ratings: DataFrame, min_user_ratings: int, min_item_ratings: int
) -> DataFrame:
    """Keep rows whose user and item meet the minimum rating counts, adding ``user_ratings`` and ``item_ratings``.

    Both counts are computed once, before filtering, so a retained user or item may end up below its threshold.
    """
    min_counts = {"user": min_user_ratings, "item": min_item_ratings}
    counts = ratings.withColumn("count", F.lit(1))
    users, items = run_concurrently(
        ratings.sparkSession,
        lambda axis: _ids_with_min_support(counts, axis, min_counts),
        min_counts,
    )
    return ratings.join(users, "user").join(items, "item")


def filter_to_k_core(
    ratings: DataFrame, min_user_ratings: int, min_item_ratings: int
) -> DataFrame:
    """Return the k-core: the largest subset in which every user and item meets its minimum rating count.

    Alternates between filtering users and items, recounting on the remaining rows, until a pass removes
    no ids. Each iteration materializes only the retained ids, never the ratings.
    """
    min_counts = {"user": min_user_ratings, "item": min_item_ratings}
    cells = remaining = materialize(ratings.groupBy("user", "item").count())
    retained_ids, id_counts = {}, {}
    for axis in cycle(min_counts):
        retained_ids[axis] = _ids_with_min_support(remaining, axis, min_counts)
        previous_count, id_counts[axis] = (
            id_counts.get(axis),
            retained_ids[axis].count(),
        )
        if id_counts[axis] == previous_count:
            break
        remaining = cells.join(retained_ids[axis], axis, "left_semi")
    return ratings.join(retained_ids["user"], "user").join(retained_ids["item"], "item")


def _ids_with_min_support(
    counts: DataFrame, axis: str, min_counts: dict[str, int]
) -> DataFrame:
    column = f"{axis}_ratings"
    return materialize(
        counts.groupBy(axis)
        .agg(F.sum("count").alias(column))
        .where(F.col(column) >= min_counts[axis])
    )


def sparsity(n_cells_col: str, n_users_col: str, n_items_col: str) -> Column:
    """Compute the fraction of empty matrix cells from three count columns, or NULL if the matrix has no rows."""
    return 1 - F.try_divide(
        F.col(n_cells_col), F.col(n_users_col).cast("double") * F.col(n_items_col)
    )


def profile(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact counts, rating range, mean rating and sparsity, overall or per group."""
    cells = ratings.groupBy(*group_cols, "user", "item").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    summary = cells.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n")).alias("n_ratings"),
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"),
        F.count("*").alias("n_cells"),
        F.min("lowest").cast("double").alias("min_rating"),
        F.max("highest").cast("double").alias("max_rating"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    sparsity_ratio = sparsity("n_cells", "n_users", "n_items")
    return summary.withColumns(
        {"sparsity": sparsity_ratio, "sparsity_pct": 100 * sparsity_ratio}
    )
