"""k-nearest-neighbour (k-NN) classification of rows with ``id``, ``features`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.geometry import Distance
from likemind.operators.vector_search import nearest


def find_nearest_neighbours(
    train: DataFrame, queries: DataFrame, k: int, recall: float = 1.0
) -> DataFrame:
    """Return ``(id, rank, neighbour, neighbour_label, distance)`` for each query's ``k`` nearest training rows.

    Uses Euclidean distance and breaks ties by lowest id. A ``recall`` below 1 makes the search approximate.
    """
    neighbours = nearest(
        queries.select("id", "features").toDF("query", "vector"),
        train.select("id", "features", "label").toDF("point", "vector", "label"),
        Distance(),
        k,
        recall=recall,
    )
    return neighbours.selectExpr(
        "query AS id",
        "rank",
        "point AS neighbour",
        "label AS neighbour_label",
        "sqrt(abs(score)) AS distance",
    )


def predict_probability(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Add ``probability``, the fraction of the ``k`` nearest neighbours with label 1, or NULL if ``train`` is empty."""
    probs = (
        find_nearest_neighbours(train, queries, k)
        .groupBy("id")
        .agg(F.avg("neighbour_label").alias("probability"))
    )
    return queries.join(probs, "id", "left")


def accuracy_by_k(
    train: DataFrame, queries: DataFrame, max_k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and majority-vote ``accuracy`` for every ``k`` up to ``max_k``.

    Votes are a running sum over rank, so one search covers every ``k``. A tied vote predicts 0. If ``k``
    exceeds the number of training rows, all of them are used.
    """
    max_rank = train.limit(max_k).count()
    positive_votes = F.sum("neighbour_label").over(
        Window.partitionBy("id").orderBy("rank")
    )
    counts_by_rank = (
        find_nearest_neighbours(train, queries, max_k)
        .withColumn("predicted", (2 * positive_votes > F.col("rank")).cast("int"))
        .join(queries.select("id", "label", *group_cols), "id")
        .groupBy(*group_cols, "rank")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
        )
    )
    return counts_by_rank.selectExpr(
        *group_cols,
        f"explode(sequence(rank, if(rank = {max_rank}, {max_k}, rank))) AS k",
        "n_rows",
        "n_correct",
        "n_correct / n_rows AS accuracy",
    )
