"""Matrix factorisation jobs for the movie ratings.

A job's ``solver`` sets the iterations, tolerance and regularisation; ``factors`` and ``seed`` override its values.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import Scale, clip
from likemind.operators.factor_model import FactorModel
from likemind.operators.factorization import (
    NONNEGATIVE_SETTINGS,
    Settings,
    fit_biased,
    fit_nonnegative,
    fit_with_implicit_feedback,
)
from likemind.operators.ratings import global_mean
from likemind.operators.splits import TestSize, assign_folds, cross_validate
from likemind.plans.common import (
    CELL,
    TEST_SHARE,
    Targets,
    evaluate_factor_model,
    union_variants,
    split_cells,
    resolve_target_ids,
    validate,
)
from likemind.plans.movie_ratings import MOVIE_SCALE, to_movie_columns, read_cells
from likemind.sources.output import Output
from likemind.storage import materialize

VALIDATED_MODELS = {
    kind: {"kind": kind} for kind in ("implicit_feedback", "nonnegative")
}


def movie_factor_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scale: Scale = MOVIE_SCALE,
    factors: int = 50,
    solver: Settings = Settings(),
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a biased factor model on the training set, predict both splits and report ``errors`` per split."""
    split_df = split_cells(read_cells(spark, data_dir, scale), test_size, seed)
    return to_movie_columns(
        evaluate_factor_model(
            split_df, scale, solver.sized(factors, seed), Output(spark, output_dir)
        )
    )


def movie_factor_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: int = 50,
    solver: Settings = Settings(),
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate the biased factor model, comparing each fold's error with a training-mean baseline."""

    def evaluate_fold(train: DataFrame, test: DataFrame) -> DataFrame:
        model = fit_biased(train, MOVIE_SCALE, solver.sized(factors, seed))
        error = F.col("prediction") - F.col("rating")
        return model.predict(test).agg(
            F.lit(train.count()).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.sqrt(F.avg((F.col("rating") - model.mean) ** 2)).alias("baseline_rmse"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    cells_with_folds = materialize(
        assign_folds(read_cells(spark, data_dir), CELL, folds, seed)
    )
    return cross_validate(cells_with_folds, folds, evaluate_fold).where("n_test > 0")


def movie_factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: int = 50,
    solver: Settings = Settings(),
    n: int = 10,
    users: Targets = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a biased factor ``model``, and write each user's top ``n`` unseen movies to ``recommendations``."""
    output = Output(spark, output_dir)
    cells = materialize(read_cells(spark, data_dir))
    model = fit_biased(cells, MOVIE_SCALE, solver.sized(factors, seed)).save(
        output.path("model")
    )
    return output.table(
        "recommendations",
        to_movie_columns(model.recommend(cells, n, resolve_target_ids(spark, users))),
    )


def movie_factor_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: int = 50,
    solver: Settings = Settings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a biased factor model on all ratings and return its global mean, biases and factors, keyed by raw id."""
    cells = materialize(read_cells(spark, data_dir))
    model = fit_biased(cells, MOVIE_SCALE, solver.sized(factors, seed))
    return _summarize_entities(
        model, cells, F.lit(model.mean).alias("global_mean"), "bias", "factors"
    )


def movie_implicit_feedback_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: int = 50,
    solver: Settings = Settings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a biased model that treats rating a movie as implicit feedback (SVD++), and return its parameters.

    A user's full vector is ``factors + sum(implicit_factors) / sqrt(n_cells)``, summing over the movies they rated.
    """
    cells = materialize(read_cells(spark, data_dir))
    model = fit_with_implicit_feedback(cells, MOVIE_SCALE, solver.sized(factors, seed))
    explicit_factors = F.coalesce("own_factors", "factors").alias("factors")
    return _summarize_entities(
        model,
        cells,
        F.lit(model.mean).alias("global_mean"),
        "bias",
        explicit_factors,
        "implicit_factors",
    )


def movie_nonnegative_factors(
    spark: SparkSession, data_dir: str, *, settings: Settings = NONNEGATIVE_SETTINGS
) -> DataFrame:
    """Run non-negative matrix factorisation (NMF); the factors can be interpreted as additive preferences."""
    cells = materialize(read_cells(spark, data_dir))
    return _summarize_entities(fit_nonnegative(cells, settings), cells, "factors")


def movie_factor_model_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Mapping[str, Mapping] = VALIDATED_MODELS,
    test_size: TestSize = TEST_SHARE,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the holdout and cross-validation ``errors`` of factor models, and report their ``fold_means``.

    Each model config has a ``kind`` (biased, implicit_feedback or nonnegative) and optional overrides of that
    kind's defaults, e.g. ``{"small": {"kind": "biased", "factors": 10}}``. Models are refitted for every split.
    """

    def predict(train: DataFrame, test: DataFrame, kind: str, **overrides) -> DataFrame:
        fit_predict, settings = _KINDS[kind]
        return fit_predict(
            train, test, replace(settings, **{"seed": seed, **overrides})
        )

    def predict_all(train: DataFrame, test: DataFrame) -> DataFrame:
        variants = {
            name: partial(predict, train, test, **config)
            for name, config in models.items()
        }
        return union_variants(spark, "model_name", variants)

    return validate(
        read_cells(spark, data_dir),
        predict_all,
        test_size,
        folds,
        seed,
        Output(spark, output_dir),
    )


def _predict_biased(
    fit: Callable, train: DataFrame, test: DataFrame, settings: Settings
) -> DataFrame:
    return fit(train, MOVIE_SCALE, settings).predict(test)


def _predict_nonnegative(
    train: DataFrame, test: DataFrame, settings: Settings
) -> DataFrame:
    """Predict with NMF. It has no global mean term, so cold-start users and movies fall back to the training mean."""
    scored = fit_nonnegative(train, settings).score(test)
    prediction = F.when(
        F.col("user_known") & F.col("item_known"), F.col("raw_score")
    ).otherwise(global_mean(train))
    return scored.select(
        *test.columns, clip(prediction, MOVIE_SCALE).alias("prediction")
    )


_KINDS = {
    "biased": (partial(_predict_biased, fit_biased), Settings()),
    "implicit_feedback": (
        partial(_predict_biased, fit_with_implicit_feedback),
        Settings(),
    ),
    "nonnegative": (_predict_nonnegative, NONNEGATIVE_SETTINGS),
}


def _summarize_entities(model: FactorModel, cells: DataFrame, *columns) -> DataFrame:
    def summarize_axis(factors_df: DataFrame, axis: str, entity_kind: str) -> DataFrame:
        with_counts = factors_df.join(
            cells.groupBy(axis).agg(F.count("*").alias("n_cells")), axis
        )
        return with_counts.withColumnRenamed(axis, "entity_id").withColumn(
            "entity_kind", F.lit(entity_kind)
        )

    entities = summarize_axis(model.users, "user", "user").unionByName(
        summarize_axis(model.items, "item", "movie"), allowMissingColumns=True
    )
    return entities.select("entity_kind", "entity_id", "n_cells", *columns)
