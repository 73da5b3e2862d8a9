"""Evaluate precomputed classifier scores, grouped by model and split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.vectors import all_between, argmax
from likemind.operators.class_metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    gain_and_lift,
    roc_auc,
    roc_curve,
    threshold_counts,
)
from likemind.sources.tables import read_table

GROUP = ("model_name", "split_name")


def scores_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, including zero-count cells, with totals under class -1."""
    matrix_df = confusion_matrix(_compute_confusion_counts(spark, data_dir), GROUP)
    return matrix_df.withColumnsRenamed(
        {"label": "true_class", "predicted": "predicted_class"}
    )


def scores_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    return classification_report(_compute_confusion_counts(spark, data_dir), GROUP)


def scores_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of every binary model, using each distinct score as a threshold."""
    return roc_curve(
        threshold_counts(_read_binary_scores(spark, data_dir), GROUP), GROUP
    )


def scores_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of every binary model, without binning."""
    return roc_auc(threshold_counts(_read_binary_scores(spark, data_dir), GROUP), GROUP)


def scores_gain_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift curves for both classes of every binary model."""
    return gain_and_lift(_read_binary_scores(spark, data_dir), GROUP)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scored cases whose probabilities are all in [0, 1] and include an entry for the true class."""
    cases_df = read_table(spark, data_dir, "scored_cases").withColumnRenamed(
        "true_class", "label"
    )
    return cases_df.where(
        all_between("probabilities", 0, 1)
        & F.col("label").between(0, F.size("probabilities") - 1)
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(
        _read_valid_scores(spark, data_dir).withColumn(
            "predicted", argmax("probabilities")
        ),
        GROUP,
    )


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    binary_df = _read_valid_scores(spark, data_dir).where(F.size("probabilities") == 2)
    return binary_df.withColumn("score", F.get("probabilities", 1))
