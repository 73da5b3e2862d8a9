"""Train/test splitting, feature scaling and shared evaluation reports for the health screening classifiers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import is_finite, round_score
from likemind.operators import class_metrics
from likemind.operators.scaling import Scaler
from likemind.operators.splits import TestSize, mark_test_rows, split_name
from likemind.session import run_concurrently
from likemind.sources.output import Output
from likemind.sources.tables import read_table
from likemind.storage import materialize

MEASUREMENTS = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
)
TEST_SHARE = 1 / 3
IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def to_screening_columns(result: DataFrame) -> DataFrame:
    """Rename ``id`` and ``label`` to the screening table's ``screening_id`` and ``outcome``."""
    return result.withColumnsRenamed({"id": "screening_id", "label": "outcome"})


def read_valid_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``id``, ``label`` and measurements for screenings whose measurements are all finite. Zeros are valid."""
    all_finite = reduce(and_, (is_finite(F.col(name)) for name in MEASUREMENTS))
    valid_df = read_table(spark, data_dir, "screenings").where(all_finite)
    return valid_df.withColumnsRenamed({"screening_id": "id", "outcome": "label"})


def read_split(
    spark: SparkSession, data_dir: str, test_size: TestSize, seed: int
) -> DataFrame:
    """Read the labelled screenings and assign each a ``split_name``, stratified by outcome."""
    labelled_df = read_valid_screenings(spark, data_dir).where(
        F.col("label").isin(0, 1)
    )
    return mark_test_rows(labelled_df, ["id"], test_size, seed, ["label"]).select(
        *labelled_df.columns, split_name()
    )


def read_scaled(
    spark: SparkSession, data_dir: str, test_size: TestSize, seed: int
) -> tuple[DataFrame, Scaler]:
    """Return standardised ``(id, split_name, label, features)`` rows and the scaler, fitted on training data only."""
    split_df = read_split(spark, data_dir, test_size, seed)
    scaler = Scaler.fit(split_df.where(IS_TRAIN), MEASUREMENTS)
    return (
        split_df.select(
            "id", "split_name", "label", scaler.features().alias("features")
        ),
        scaler,
    )


def write_classification_metrics(
    predictions_df: DataFrame,
    output: Output,
    by: Sequence[str] = (),
    *,
    roc: bool = False,
    lift: bool = False,
) -> None:
    """Write ``accuracy``, ``confusion_matrix`` and ``class_report`` per split, plus optional test ROC and lift."""

    def build_class_reports() -> dict[str, DataFrame]:
        group_cols = [*by, "split_name"]
        counts_df = materialize(
            class_metrics.confusion_counts(predictions_df, group_cols)
        )
        return {
            "accuracy": class_metrics.accuracy(counts_df, group_cols),
            "confusion_matrix": class_metrics.confusion_matrix(counts_df, group_cols),
            "class_report": class_metrics.classification_report(counts_df, group_cols),
        }

    def build_lift_report() -> dict[str, DataFrame]:
        test_df = predictions_df.where(IS_TEST).withColumn(
            "probabilities", F.expr("array(1 - probability, probability)")
        )
        return {"gain_and_lift": class_metrics.gain_and_lift(test_df, by)}

    builders = [build_class_reports]
    if roc:
        builders.append(lambda: build_roc_reports(predictions_df, by))
    if lift:
        builders.append(build_lift_report)
    run_concurrently(output.spark, lambda build: output.tables(**build()), builders)


def build_roc_reports(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the ``roc_curve`` and ``roc_auc`` tables for the test set."""
    scores_df = predictions_df.where(IS_TEST).withColumnRenamed("probability", "score")
    counts_df = class_metrics.threshold_counts(scores_df, by)
    return {
        "roc_curve": class_metrics.roc_curve(counts_df, by),
        "roc_auc": class_metrics.roc_auc(counts_df, by),
    }


def screening_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the screenings into training and test sets, stratified by outcome."""
    return to_screening_columns(
        read_split(spark, data_dir, test_size, seed).select("id", "label", "split_name")
    )


def screening_standard_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Standardise both splits with the training statistics, and write those to ``scaling`` for later scoring."""
    scaled_df, scaler = read_scaled(spark, data_dir, test_size, seed)
    Output(spark, output_dir).table("scaling", scaler.to_table(spark))
    return to_screening_columns(
        scaled_df.withColumn("features", F.transform("features", round_score))
    )
