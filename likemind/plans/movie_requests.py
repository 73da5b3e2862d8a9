"""Neighbourhood-based rating predictions for requested user-movie pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import round_score
from likemind.functions.similarity import Measure, get_measure
from likemind.operators.prediction import (
    DEFAULT_NEIGHBOURS,
    predict,
    predict_normalised,
    with_fallback,
)
from likemind.plans.common import CELL
from likemind.plans.movie_ratings import (
    MOVIE_SCALE,
    to_movie_columns,
    to_rating_columns,
    read_cells,
)
from likemind.sources.tables import read_table
from likemind.storage import materialize


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the rating requests."""
    return (
        to_rating_columns(read_table(spark, data_dir, "rating_requests"))
        .select("request_id", *CELL)
        .distinct()
    )


def request_user_based_predictions(
    spark: SparkSession, data_dir: str, *, measure: str | Measure = "pearson"
) -> DataFrame:
    """Predict from all users with positive similarity, and include the known rating if there is one."""
    cells = materialize(read_cells(spark, data_dir))
    predictions = predict(
        cells, read_requests(spark, data_dir), "user", get_measure(measure).rounded()
    )
    with_known_ratings = predictions.join(
        cells.withColumnRenamed("rating", "known_rating"), list(CELL), "left"
    )
    return to_movie_columns(
        with_known_ratings.select(
            "request_id", *CELL, "known_rating", "prediction", "n_neighbours"
        )
    )


def request_item_based_predictions(
    spark: SparkSession, data_dir: str, *, measure: str | Measure = "pearson"
) -> DataFrame:
    """Predict from the user's ratings weighted by signed movie similarities, so results may be out of range."""
    cells = materialize(read_cells(spark, data_dir))
    predictions = predict(
        cells,
        read_requests(spark, data_dir),
        "item",
        get_measure(measure),
        positive_only=False,
    )
    return to_movie_columns(
        predictions.withColumn("prediction", round_score(F.col("prediction")))
    )


def request_knn_basic(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | Measure = "msd",
    k: int = DEFAULT_NEIGHBOURS,
    by: str = "user",
) -> DataFrame:
    """Predict from the ``k`` most similar users (or items), falling back to the global mean."""
    cells = materialize(read_cells(spark, data_dir))
    predictions = predict(
        cells, read_requests(spark, data_dir), by, get_measure(measure).rounded(), k
    )
    return _format_knn_predictions(with_fallback(predictions, cells))


def request_knn_with_means(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | Measure = "pearson",
    k: int = DEFAULT_NEIGHBOURS,
    by: str = "user",
) -> DataFrame:
    """Predict the user's mean plus the weighted average of the ``k`` nearest neighbours' mean-centred ratings."""
    cells = materialize(read_cells(spark, data_dir))
    requests = read_requests(spark, data_dir)
    return _format_knn_predictions(
        predict_normalised(
            cells, requests, by, get_measure(measure).rounded(), k, MOVIE_SCALE
        )
    )


def request_knn_with_zscore(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | Measure = "msd",
    k: int = DEFAULT_NEIGHBOURS,
    by: str = "user",
) -> DataFrame:
    """Predict from the ``k`` nearest neighbours' z-scores, rescaled to the user's mean and standard deviation."""
    cells = materialize(read_cells(spark, data_dir))
    requests = read_requests(spark, data_dir)
    measure = get_measure(measure).rounded()
    return _format_knn_predictions(
        predict_normalised(cells, requests, by, measure, k, MOVIE_SCALE, z_scores=True)
    )


def _format_knn_predictions(answers: DataFrame) -> DataFrame:
    return to_movie_columns(
        answers.withColumn("n_neighbours", F.col("n_neighbours").cast("int"))
    )
