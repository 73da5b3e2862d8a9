"""Classify screenings with k-nearest neighbours and tune ``k``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import round_score
from likemind.operators.classifiers import with_decision
from likemind.operators.knn import (
    accuracy_by_k,
    find_nearest_neighbours,
    predict_probability,
)
from likemind.operators.ordering import mark_best, top_per_group
from likemind.operators.splits import TestSize, assign_folds, cross_validate
from likemind.plans.screenings import (
    IS_TEST,
    IS_TRAIN,
    TEST_SHARE,
    to_screening_columns,
    read_scaled,
    write_classification_metrics,
)
from likemind.sources.output import Output
from likemind.storage import materialize

NEIGHBOURS = 11


def screening_knn_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = NEIGHBOURS,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify each test row by majority vote of its ``k`` nearest training rows; write metrics and ROC."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    scored_df = with_decision(
        predict_probability(scaled_df.where(IS_TRAIN), scaled_df.where(IS_TEST), k)
    )
    predictions_df = output.table("predictions", scored_df.drop("features"))
    write_classification_metrics(predictions_df, output, roc=True)
    return to_screening_columns(predictions_df.drop("split_name"))


def screening_knn_k_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 14,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare training and test accuracy for every ``k``. A training row is its own nearest neighbour."""
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    accuracy_df = accuracy_by_k(
        scaled_df.where(IS_TRAIN), scaled_df, max_k, ["split_name"]
    )
    return mark_best(accuracy_df, [F.desc("n_correct")], ["split_name"])


def screening_knn_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 49,
    folds: int = 5,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``k`` by stratified cross-validation on the training set, holding out the test set."""
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    folds_df = materialize(
        assign_folds(scaled_df.where(IS_TRAIN), ["id"], folds, seed, ["label"])
    )
    fold_accuracy_df = cross_validate(
        folds_df,
        folds,
        lambda train_df, test_df: accuracy_by_k(train_df, test_df, max_k),
    )
    mean_accuracy_df = fold_accuracy_df.groupBy("k").agg(
        F.avg("accuracy").alias("mean_accuracy")
    )
    return mark_best(
        mean_accuracy_df, [round_score(F.col("mean_accuracy")).desc(), "k"]
    )


def approx_screening_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    recall: float = 0.99,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each test row's approximate nearest neighbours in the training set at the target ``recall``."""
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    neighbours_df = find_nearest_neighbours(
        scaled_df.where(IS_TRAIN), scaled_df.where(IS_TEST), k, recall
    )
    ranked_df = top_per_group(neighbours_df, ["id"], ["distance", "neighbour"], k)
    return ranked_df.toDF(
        "screening_id", "rank", "neighbour_id", "neighbour_outcome", "distance"
    )
