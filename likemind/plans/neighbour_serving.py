"""Fit and save a k-NN model of the movie ratings, then serve predictions from it without refitting."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.functions.similarity import Measure
from likemind.operators.neighbour_lists import recommend_from_neighbours
from likemind.operators.neighbour_models import FittedNeighbours, NeighbourModel
from likemind.operators.prediction import DEFAULT_NEIGHBOURS
from likemind.plans.common import Targets, union_variants, resolve_target_ids
from likemind.plans.movie_ratings import (
    MOVIE_SCALE,
    to_movie_columns,
    to_rating_columns,
    read_cells,
)
from likemind.plans.movie_requests import read_requests
from likemind.session import run_concurrently
from likemind.sources.output import Output
from likemind.storage import materialize

DEPLOYED_MODELS = {
    "user_pearson": NeighbourModel("user", "pearson"),
    "item_cosine": NeighbourModel("item", "cosine"),
}


def fit_neighbour_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    measure: str | Measure = "msd",
    k: int = DEFAULT_NEIGHBOURS,
    by: str = "user",
    means: bool = False,
) -> DataFrame:
    """Fit and save a k-NN model and its similarities, overwriting any model in ``model_dir``; return row counts."""
    fitted_model = NeighbourModel(by, measure, k, means).fit(
        materialize(read_cells(spark, data_dir)), MOVIE_SCALE
    )
    fitted_model.save(model_dir)
    n_similarities = (
        fitted_model.similarities.agg(F.count("*")).scalar().alias("n_similarities")
    )
    return fitted_model.seen.agg(F.count("*").alias("n_cells")).select(
        "n_cells", n_similarities
    )


def neighbour_model_ratings(
    spark: SparkSession,
    model_dir: str,
    *,
    pairs: DataFrame | str | None = None,
    users: Targets = None,
) -> DataFrame:
    """Predict ratings for either ``pairs`` or all movies unseen by ``users``, using only a saved k-NN model.

    ``pairs`` is a DataFrame or Parquet path with ``user_id`` and ``movie_id``; other columns are passed through.
    """
    if (pairs is None) == (users is None):
        raise ValueError(
            "give either the pairs to rate or the users whose unseen movies are to be rated"
        )
    fitted_model = FittedNeighbours.load(spark, model_dir)
    if pairs is None:
        return to_movie_columns(
            fitted_model.predict_unseen(resolve_target_ids(spark, users))
        )
    return to_movie_columns(
        fitted_model.predict(
            to_rating_columns(
                spark.read.parquet(pairs) if isinstance(pairs, str) else pairs
            )
        )
    )


def neighbour_model_top_lists(
    spark: SparkSession, model_dir: str, *, n: int = 10, users: Targets = None
) -> DataFrame:
    """Return the top ``n`` unseen movies for ``users`` (all users by default), using only a saved k-NN model."""
    return to_movie_columns(
        recommend_from_neighbours(
            FittedNeighbours.load(spark, model_dir), n, resolve_target_ids(spark, users)
        )
    )


def movie_knn_model_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Mapping[str, NeighbourModel | Mapping] = DEPLOYED_MODELS,
    calls: int = 3,
) -> DataFrame:
    """Fit k-NN models, save them under ``models``, and score the requests in ``calls`` batches per saved model.

    A model may also be given as a config mapping, e.g. ``{"mine": {"by": "item", "measure": "cosine", "k": 20}}``.
    """
    output = Output(spark, output_dir)
    cells, requests = run_concurrently(
        spark,
        lambda reader: materialize(reader(spark, data_dir)),
        [read_cells, read_requests],
    )

    def deploy_and_score(name: str) -> DataFrame:
        model = models[name]
        model_dir = output.path(f"models/{name}")
        (NeighbourModel(**model) if isinstance(model, Mapping) else model).fit(
            cells, MOVIE_SCALE
        ).save(model_dir)
        batches = (
            requests.where(hash_bucket(calls, "request_id") == bucket)
            for bucket in range(calls)
        )
        predictions = run_concurrently(
            spark,
            lambda batch: neighbour_model_ratings(spark, model_dir, pairs=batch),
            batches,
        )
        return reduce(DataFrame.union, predictions)

    return union_variants(
        spark, "model_name", {name: partial(deploy_and_score, name) for name in models}
    )
