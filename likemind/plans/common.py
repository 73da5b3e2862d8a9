"""Pipeline steps shared by the movie, joke, book and article jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale
from likemind.functions.similarity import Measure, get_measure
from likemind.operators.factor_model import FactorModel
from likemind.operators.factorization import Settings, fit_biased, fit_implicit
from likemind.operators.prediction import predict, predict_grid, with_fallback
from likemind.operators.rating_metrics import error_summary, fill_missing_groups
from likemind.operators.ratings import global_mean, filter_by_support
from likemind.operators.splits import (
    TestSize,
    assign_folds,
    mark_test_rows,
    split_train_test,
)
from likemind.session import run_concurrently
from likemind.sources.output import Output
from likemind.storage import fingerprint, materialize

CELL = ("user", "item")
TEST_SHARE = 0.002
HOLDOUT_CELLS = 100

# A list of IDs, or a DataFrame or Parquet path with IDs in its first column. None selects all IDs.
Targets = Sequence[int | str] | DataFrame | str | None


def resolve_target_ids(
    spark: SparkSession, targets: Targets, axis: str = "user", id_type: str = "long"
) -> DataFrame | None:
    """Return the target IDs as a DataFrame with a single column named by ``axis``, or None if ``targets`` is None."""
    if targets is None:
        return None
    if isinstance(targets, str):
        targets = spark.read.parquet(targets)
    elif not isinstance(targets, DataFrame):
        targets = spark.createDataFrame(
            pa.table({axis: pa.array(map(str, targets), pa.string())})
        )
    return targets.select(targets[0].cast(id_type).alias(axis))


def union_variants(
    spark: SparkSession,
    label: str,
    variants: Mapping[str, Callable[[], DataFrame]],
    rows_each: int = 0,
) -> DataFrame:
    """Build variants with :func:`run_concurrently` and union them, with their names in a leading ``label`` column."""
    results = run_concurrently(
        spark, lambda name: variants[name](), variants, rows_each
    )
    labelled_dfs = (
        result.select(F.lit(name).alias(label), "*")
        for name, result in zip(variants, results)
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def split_cells(cells: DataFrame, test_size: TestSize, seed: int) -> DataFrame:
    """Add an ``is_test`` flag to the cells. The result is backed by a materialized table."""
    return mark_test_rows(cells, CELL, test_size, seed)


def mark_splits(
    cells: DataFrame, test_size: TestSize, folds: int, seed: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the materialized cells and the test-set predicates for the ``holdout`` and each fold, keyed by name."""
    split_df = materialize(
        assign_folds(mark_test_rows(cells, CELL, test_size, seed), CELL, folds, seed)
    )
    return split_df, {"holdout": F.col("is_test")} | {
        f"fold{fold}": F.col("fold") == fold for fold in range(folds)
    }


def report_validation(errors: DataFrame, output: Output) -> DataFrame:
    """Write and return the ``errors`` of each model and split, and write each model's ``fold_means``."""
    errors = output.table(
        "errors", errors.select("model_name", *errors.drop("model_name").columns)
    )
    by_model = errors.where("split_name != 'holdout'").groupBy("model_name")
    output.table(
        "fold_means",
        by_model.agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae")),
    )
    return errors


def validate(
    cells: DataFrame,
    predict_all: Callable[[DataFrame, DataFrame], DataFrame],
    test_size: TestSize,
    folds: int,
    seed: int,
    output: Output,
) -> DataFrame:
    """Evaluate models with a holdout split and k-fold cross-validation, and write ``errors`` and ``fold_means``.

    ``predict_all(train, test)`` must return the test cells with a ``prediction`` for each ``model_name``. Splits
    with an empty training or test set are omitted from the result.
    """
    split_df, test_predicates = mark_splits(cells, test_size, folds, seed)

    def evaluate_split(is_test: Column) -> DataFrame:
        train, test = (
            split_df.where(predicate).select(*CELL, "rating")
            for predicate in (~is_test, is_test)
        )
        train_mean = F.lit(global_mean(train)).cast("double")
        error = F.col("prediction") - F.col("rating")
        errors = (
            predict_all(train, test)
            .groupBy("model_name")
            .agg(
                F.count("*").alias("n_test"),
                F.sqrt(F.avg((train_mean - F.col("rating")) ** 2)).alias(
                    "baseline_rmse"
                ),
                F.sqrt(F.avg(error**2)).alias("rmse"),
                F.avg(F.abs(error)).alias("mae"),
            )
        )
        return materialize(errors.where(train_mean.isNotNull()))

    evaluators = {
        name: partial(evaluate_split, is_test)
        for name, is_test in test_predicates.items()
    }
    return report_validation(
        union_variants(cells.sparkSession, "split_name", evaluators, split_df.count()),
        output,
    )


def report_support_filter(
    ratings: DataFrame, min_user: int, min_item: int, output: Output
) -> DataFrame:
    """Apply the minimum support filter and write the row counts before and after it to ``support_counts``."""
    filtered_df = materialize(filter_by_support(ratings, min_user, min_item))
    rows_before = ratings.agg(F.count("*")).scalar().alias("rows_before")
    output.table(
        "support_counts",
        filtered_df.agg(F.count("*").alias("rows_after")).select(
            rows_before, "rows_after"
        ),
    )
    return filtered_df


def compare_measures(
    split: DataFrame, by: str, measures: Sequence[Measure]
) -> DataFrame:
    """Return test-set coverage and mean absolute error for each similarity measure, using all neighbours.

    User-based predictions use only positive similarities, whereas item-based predictions use signed weights.
    """
    predictions = predict_grid(
        *split_train_test(split), by, measures, positive_only=by == "user"
    )
    errors = error_summary(predictions, ["measure"]).drop("rmse")
    return fill_missing_groups(
        errors, "measure", [measure.name for measure in measures]
    )


def compare_cf_methods(
    split: DataFrame, measures: Sequence[str | Measure]
) -> DataFrame:
    """Run :func:`compare_measures` for each ``method`` (``user_based`` and ``item_based``) and union the results."""
    rounded_measures = [get_measure(measure).rounded() for measure in measures]
    methods = {
        f"{axis}_based": partial(compare_measures, split, axis, rounded_measures)
        for axis in CELL
    }
    return union_variants(split.sparkSession, "method", methods)


def evaluate_item_knn(
    split: DataFrame, measure: str | Measure, k: int, output: Output
) -> DataFrame:
    """Predict test cells from the ``k`` nearest items, falling back to the training mean, and write ``errors``."""
    train, test = split_train_test(split)
    predictions = with_fallback(
        predict(train, test, "item", get_measure(measure).rounded(), k), train
    )
    predictions = output.table(
        "predictions",
        predictions.withColumn("n_neighbours", F.expr("int(n_neighbours)")),
    )
    output.table("errors", error_summary(predictions))
    return predictions


def evaluate_factor_model(
    split: DataFrame, scale: Scale, settings: Settings, output: Output
) -> DataFrame:
    """Fit a biased factor model to the training cells, predict all cells and write ``errors`` per split."""
    train, _ = split_train_test(split)
    predictions = output.table(
        "predictions", fit_biased(train, scale, settings).predict(split)
    )
    output.table("errors", error_summary(predictions, ["is_test"]))
    return predictions


def load_or_fit_implicit_model(
    strengths: DataFrame, settings: Settings, alpha: float, output: Output
) -> FactorModel:
    """Load the saved implicit ``model`` if its training data and settings match; otherwise fit and save a new one."""
    provenance = f"cells {fingerprint(strengths.select(*CELL, 'rating'))}, alpha {alpha}, {settings}"
    saved_model = FactorModel.load_if_saved(
        strengths.sparkSession, output.path("model"), provenance
    )
    return saved_model or fit_implicit(strengths, settings, alpha).save(
        output.path("model"), provenance
    )
