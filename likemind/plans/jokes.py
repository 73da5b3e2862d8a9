"""Jobs for joke ratings, ingested as raw text lines. The dataset has few items, most rated by many users."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import SCORE_UNIT, round_score
from likemind.functions.similarity import (
    PEARSON,
    AnyMeasure,
    Measure,
    get_measure,
    mean_absolute_closeness,
)
from likemind.operators.factorization import Settings
from likemind.operators.matrix import dense_rows, index_axes, unrated_pairs
from likemind.operators.overlaps import Profiles, similarities
from likemind.operators.prediction import (
    DEFAULT_NEIGHBOURS,
    predict,
    predict_grid,
    with_fallback,
)
from likemind.operators.rating_metrics import error_summary, fill_missing_groups
from likemind.operators.ratings import global_mean, mean_cells
from likemind.operators.recommendation import recommend
from likemind.operators.splits import TestSize, split_train_test
from likemind.plans.common import (
    CELL,
    HOLDOUT_CELLS,
    TEST_SHARE,
    compare_cf_methods,
    evaluate_factor_model,
    report_support_filter,
    union_variants,
    split_cells,
)
from likemind.sources.lines import OK, REJECTED, parse_whitespace_ratings, read_lines
from likemind.sources.output import Output
from likemind.sources.tables import read_table
from likemind.storage import materialize

JOKE_SCALE = (-10.0, 10.0)
NOT_RATED_CODE = 99.0
# Minimum support: users must meet a rating count; jokes must meet either a count or a percentage of all ratings.
MIN_USER_RATINGS = 100
MIN_JOKE_RATINGS = 20_000
MIN_JOKE_PERCENT = 1


def to_joke_columns(result: DataFrame) -> DataFrame:
    """Rename ``user`` and ``item`` to ``user_id`` and ``joke_id``."""
    return result.withColumnsRenamed({"user": "user_id", "item": "joke_id"})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw line into its rating fields and a parse status."""
    return parse_whitespace_ratings(lines, JOKE_SCALE, NOT_RATED_CODE)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid ratings, including duplicates."""
    parsed = parse_lines(read_table(spark, data_dir, "joke_rating_lines"))
    return parsed.where(F.col("status") == OK).select(*CELL, "rating")


def joke_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_files: bool = False,
) -> DataFrame:
    """Parse raw lines into a ``ratings`` table, and write rejected lines to ``quarantine`` with their original text.

    If ``text_files`` is set, ``data_dir`` is read as a directory of rating files, with or without headers.
    """
    lines = (
        read_lines(spark, data_dir)
        if text_files
        else read_table(spark, data_dir, "joke_rating_lines")
    )
    parsed = materialize(to_joke_columns(parse_lines(lines)))
    Output(spark, output_dir).tables(
        ratings=parsed.where(F.col("status") == OK).drop("status", "raw_line"),
        quarantine=parsed.where(F.col("status") == REJECTED).select(
            "line_no", "raw_line"
        ),
    )
    return parsed.drop("raw_line")


def joke_rating_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot ratings into one dense array per user, and write each joke's array index to ``joke_positions``."""
    cells = _read_cells(spark, data_dir).withColumn(
        "rating", round_score(F.col("rating"))
    )
    users, jokes = index_axes(cells)
    Output(spark, output_dir).table("joke_positions", jokes.toDF("joke_id", "position"))
    return to_joke_columns(users.join(dense_rows(cells, jokes), "user"))


def joke_unrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unrated user-joke pairs as scoring candidates, imputed with the global mean rating."""
    cells = _read_cells(spark, data_dir)
    return to_joke_columns(
        unrated_pairs(cells).withColumn(
            "fill_rating", F.lit(global_mean(cells)).cast("double")
        )
    )


def joke_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise joke correlations over co-rating users; ``is_complete`` flags pairs rated by all users."""
    cells = _read_cells(spark, data_dir)
    overlapping_pairs = materialize(
        similarities(Profiles.of(cells, "item"), [PEARSON.rounded()])
    )
    disjoint_pairs = unrated_pairs(
        overlapping_pairs.select("subject", "other").toDF(*CELL)
    )
    n_users = cells.agg(F.count_distinct("user")).scalar()
    return (
        overlapping_pairs.union(disjoint_pairs.select("*", F.lit(0), F.lit(None)))
        .toDF("joke_a", "joke_b", "n_common", "correlation")
        .withColumn("is_complete", F.col("n_common") == n_users)
    )


def joke_custom_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | AnyMeasure = mean_absolute_closeness,
    n: int = 5,
) -> DataFrame:
    """Generate item-based joke recommendations using a custom similarity, defined as an aggregate of two columns."""
    return to_joke_columns(
        recommend(_read_cells(spark, data_dir), "item", get_measure(measure), n).drop(
            "n_neighbours"
        )
    )


def joke_custom_similarity_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str | AnyMeasure = "spearman",
    test_size: TestSize = HOLDOUT_CELLS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate user-based and item-based predictions on held-out ratings using a custom similarity measure.

    The measure can be sum-based, rank-based, a Spark aggregate, or any function of two aligned arrays wrapped with
    ``make_udf_measure``. User-based predictions use only positive similarities, whereas item-based predictions use
    signed weights. Writes ``errors``, ``predictions`` and ``line_counts``.
    """
    output, measure = Output(spark, output_dir), get_measure(measure)
    cells = mean_cells(_read_ratings_with_count(spark, data_dir, output)[0]).withColumn(
        "rating", round_score(F.col("rating"))
    )
    train, test = split_train_test(split_cells(cells, test_size, seed))
    methods = {
        "user_based": lambda: predict(train, test, "user", measure, above=SCORE_UNIT),
        "item_based": lambda: predict(
            train, test, "item", measure, positive_only=False
        ),
    }
    rounded_cols = {
        "prediction": round_score(F.col("prediction")),
        "error": round_score(F.expr("prediction - rating")),
    }
    combined = union_variants(spark, "method", methods).select(
        "method", *CELL, "rating", "n_neighbours", "prediction"
    )
    predictions = output.table(
        "predictions", to_joke_columns(combined.withColumns(rounded_cols))
    )
    output.table(
        "errors",
        fill_missing_groups(
            error_summary(predictions, ["method"]), "method", list(methods)
        ),
    )
    return predictions


def joke_method_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    test_size: TestSize = HOLDOUT_CELLS,
    measures: Sequence[str | Measure] = ("cosine", "euclid"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare user-based and item-based collaborative filtering on held-out joke ratings, with no support filter."""
    return compare_cf_methods(
        split_cells(mean_cells(read_ratings(spark, data_dir)), test_size, seed),
        measures,
    )


def joke_knn_similarity_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_user: int = MIN_USER_RATINGS,
    min_joke: int = MIN_JOKE_RATINGS,
    min_joke_percent: float = MIN_JOKE_PERCENT,
    test_size: TestSize = TEST_SHARE,
    measures: Sequence[str | Measure] = ("pearson", "cosine", "msd"),
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare similarity measures by user-based k-NN prediction error on a single train/test split."""
    cells = _read_supported_cells(
        spark, data_dir, Output(spark, output_dir), min_user, min_joke, min_joke_percent
    )
    train, test = split_train_test(split_cells(cells, test_size, seed))
    rounded_measures = [get_measure(measure).rounded() for measure in measures]
    errors = (
        with_fallback(
            predict_grid(train, test, "user", rounded_measures, [k], dense=True), train
        )
        .groupBy("measure")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if("was_impossible").alias("n_impossible"),
            F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
        )
    )
    return fill_missing_groups(
        errors, "measure", [measure.name for measure in rounded_measures]
    )


def joke_factor_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_user: int = MIN_USER_RATINGS,
    min_joke: int = MIN_JOKE_RATINGS,
    min_joke_percent: float = MIN_JOKE_PERCENT,
    factors: int = 50,
    solver: Settings = Settings(),
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a biased factor model to the joke ratings that meet minimum support, and write ``errors`` per split."""
    output = Output(spark, output_dir)
    cells = _read_supported_cells(
        spark, data_dir, output, min_user, min_joke, min_joke_percent
    )
    split_df = split_cells(cells, test_size, seed)
    return to_joke_columns(
        evaluate_factor_model(split_df, JOKE_SCALE, solver.sized(factors, seed), output)
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(mean_cells(read_ratings(spark, data_dir)))


def _read_ratings_with_count(
    spark: SparkSession, data_dir: str, output: Output
) -> tuple[DataFrame, int]:
    """Return the valid ratings and their count, and write the number of lines per status to ``line_counts``."""
    parsed = materialize(
        parse_lines(read_table(spark, data_dir, "joke_rating_lines")).drop(
            "line_no", "raw_line"
        )
    )
    line_counts = dict(
        output.table("line_counts", parsed.groupBy("status").count()).collect()
    )
    return parsed.where(F.col("status") == OK), line_counts.get(OK, 0)


def _read_supported_cells(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    min_user: int,
    min_joke: int,
    min_joke_percent: float,
) -> DataFrame:
    """Return cells for users and jokes that meet minimum support. Writes ``line_counts`` and ``support_counts``."""
    ratings, n_ratings = _read_ratings_with_count(spark, data_dir, output)
    min_joke = min(min_joke, math.ceil(n_ratings * min_joke_percent / 100))
    return mean_cells(report_support_filter(ratings, min_user, min_joke, output))
