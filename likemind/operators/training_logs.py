"""Identify checkpoint epochs and the best epoch of each run from per-epoch training logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.numeric import finite_or_null

CURVES = ("loss", "accuracy", "val_loss", "val_accuracy")
EPOCHS_PER_SPAN = 16_384


def mark_checkpoints(
    logs_df: DataFrame, epochs_per_span: int = EPOCHS_PER_SPAN
) -> DataFrame:
    """Return one row per run and epoch, with checkpoint flags.

    ``is_saved`` marks each new best ``val_accuracy`` and ``is_best`` marks the last of those. The running maximum
    is computed within spans of epochs and then combined across spans, so a very long run is split across tasks.
    """
    epochs_df = logs_df.select(
        "run_name",
        "epoch_no",
        *(finite_or_null(F.col(metric)).alias(metric) for metric in CURVES),
        F.floor(F.col("epoch_no") / epochs_per_span).alias("span"),
    )
    by_run = Window.partitionBy("run_name")
    span_max_df = (
        epochs_df.groupBy("run_name", "span")
        .agg(F.max("val_accuracy").alias("peak"))
        .withColumn(
            "earlier_spans",
            F.max("peak").over(
                by_run.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("peak", F.max("peak").over(by_run))
    )
    prior_epochs = (
        Window.partitionBy("run_name", "span")
        .orderBy("epoch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_best = F.greatest("earlier_spans", "earlier_epochs", F.lit(float("-inf")))
    is_saved = F.coalesce(F.col("val_accuracy") > previous_best, F.lit(False))
    return (
        epochs_df.distinct()
        .withColumn("earlier_epochs", F.max("val_accuracy").over(prior_epochs))
        .join(span_max_df, ["run_name", "span"])
        .select(
            "run_name",
            "epoch_no",
            *CURVES,
            is_saved.alias("is_saved"),
            (is_saved & (F.col("val_accuracy") == F.col("peak"))).alias("is_best"),
        )
    )


def get_best_epochs(logs_df: DataFrame) -> DataFrame:
    """Return each run's ``n_epochs``, ``last_epoch`` and earliest epoch with the highest finite ``val_accuracy``.

    The result is independent of row order, and ``logs_df`` may be a streaming DataFrame.
    """
    val_accuracy = finite_or_null(F.col("val_accuracy")) + 0.0
    best = F.min(
        F.when(
            val_accuracy.isNotNull(),
            F.struct((-val_accuracy).alias("negated"), "epoch_no"),
        )
    )
    return (
        logs_df.dropDuplicates(["run_name", "epoch_no"])
        .groupBy("run_name")
        .agg(
            F.count("*").alias("n_epochs"),
            F.max("epoch_no").alias("last_epoch"),
            best["epoch_no"].alias("best_epoch"),
            (-best["negated"]).alias("best_val_accuracy"),
        )
    )
