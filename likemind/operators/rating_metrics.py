"""Evaluation metrics for rating predictions and rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.numeric import ratio_or_zero
from likemind.operators.ordering import top_per_group
from likemind.operators.overlaps import HOT_DEGREE, tiled_join
from likemind.storage import materialize


def error_summary(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_total``, ``n_scored``, ``mae`` and ``rmse`` for ``prediction`` against ``rating``.

    Rows with a null prediction count only towards ``n_total``, so coverage is always reported alongside the error.
    """
    error = F.col("prediction") - F.col("rating")
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_total"),
        F.count("prediction").alias("n_scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def fill_missing_groups(
    summary: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    """Return one summary row for each of ``groups``, with zero counts and null metrics for missing groups."""
    all_groups = summary.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(groups))).alias(group_col)
    )
    count_cols = [name for name, dtype in summary.dtypes if dtype == "bigint"]
    return all_groups.join(summary, group_col, "left").fillna(0, count_cols)


def percentile_ranks(
    scores: DataFrame, train: DataFrame, test: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each test item's percentile rank among the items its user has not rated in the training set.

    Items are ordered by descending score, with unscored items last and ties broken by item. Ranks are computed by
    counting rather than sorting. Unscored items are never enumerated: the number preceding an item is derived
    from its catalogue position.

    Args:
        scores: ``(user, item, score)`` for the unseen items that have a score.
        catalogue: Every ``item`` with its ``position`` and ``group_size``, as returned by ``with_position``.
    """
    scores = materialize(scores.select("user", "item", "score"))
    targets = materialize(
        test.select("user", "item").join(scores, ["user", "item"], "left")
    )
    comparison_items = scores.toDF("user", "other", "other_score").unionByName(
        train.selectExpr("user", "item AS other"), allowMissingColumns=True
    )
    counts = (
        tiled_join(
            targets.withColumnRenamed("item", "subject"),
            comparison_items,
            ["user"],
            HOT_DEGREE,
        )
        .groupBy("user", F.col("subject").alias("item"))
        .agg(
            F.expr(
                "count_if(other_score > score OR other_score = score AND other < subject) AS n_better"
            ),
            F.expr("count(other_score) AS n_scored"),
            F.expr("count(other) - count(other_score) AS n_seen"),
            F.expr("count_if(other < subject) AS n_listed_before"),
        )
    )
    targets_with_counts = targets.join(counts, ["user", "item"], "left").fillna(
        0, counts.columns[2:]
    )
    ranks = targets_with_counts.join(catalogue, "item").selectExpr(
        "user",
        "item",
        "1 + if(score IS NULL, n_scored + position - n_listed_before, n_better) AS rank",
        "group_size - n_seen AS n_candidates",
    )
    return with_percentile(ranks)


def with_percentile(ranks: DataFrame) -> DataFrame:
    """Add ``percentile`` as ``100 * rank / n_candidates``. Lower is better; a random ranking averages about 50."""
    return ranks.withColumn("percentile", 100.0 * F.col("rank") / F.col("n_candidates"))


def precision_recall_at_k(
    predictions: DataFrame, k: int, threshold: float
) -> DataFrame:
    """Compute precision@k and recall@k per user, with ``threshold`` as the minimum for both rating and prediction."""
    is_relevant = F.col("rating") >= threshold
    relevant = predictions.groupBy("user").agg(
        F.count_if(is_relevant).alias("n_relevant")
    )
    recommended = (
        top_per_group(predictions, ["user"], [F.desc("prediction"), "item"], k)
        .where(F.col("prediction") >= threshold)
        .groupBy("user")
        .agg(
            F.count("*").alias("n_recommended"), F.count_if(is_relevant).alias("n_hits")
        )
    )
    return (
        relevant.join(recommended, "user", "left")
        .fillna(0, ["n_recommended", "n_hits"])
        .withColumn("precision", ratio_or_zero(F.col("n_hits"), F.col("n_recommended")))
        .withColumn("recall", ratio_or_zero(F.col("n_hits"), F.col("n_relevant")))
    )
