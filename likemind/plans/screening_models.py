"""Train, compare and deploy classifiers for the screenings dataset."""

from collections.abc import Sequence

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.operators.classifiers import (
    NetworkTraining,
    fit_kernel_machines,
    fit_logistic,
    fit_network,
    naive_bayes,
    network_weights,
    with_decision,
    with_probability,
)
from likemind.operators.knn import predict_probability
from likemind.operators.scaling import Scaler
from likemind.operators.splits import TestSize
from likemind.operators.trees import (
    feature_importance,
    fit_tree,
    full_tree_probabilities,
)
from likemind.plans.common import union_variants
from likemind.plans.screening_neighbours import NEIGHBOURS
from likemind.plans.screenings import (
    IS_TEST,
    IS_TRAIN,
    MEASUREMENTS,
    TEST_SHARE,
    to_screening_columns,
    read_valid_screenings,
    read_scaled,
    read_split,
    write_classification_metrics,
    build_roc_reports,
)
from likemind.session import run_concurrently
from likemind.sources.delimited import read_csv, write_csv
from likemind.sources.output import Output

LOGISTIC_C = 0.01
PRUNED_DEPTH = 3


def screening_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = LOGISTIC_C,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a regularised logistic regression and score every row; write metrics, ROC and ``gain_and_lift``."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    predictions_df = _write_predictions(
        with_probability(fit_logistic(scaled_df.where(IS_TRAIN), c), scaled_df), output
    )
    write_classification_metrics(predictions_df, output, roc=True, lift=True)
    return to_screening_columns(predictions_df)


def screening_logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    c: float = LOGISTIC_C,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the logistic regression's intercept and coefficients, with each feature's scaling statistics."""
    scaled_df, scaler = read_scaled(spark, data_dir, test_size, seed)
    model = fit_logistic(scaled_df.where(IS_TRAIN), c)
    coef = F.lit(model.coefficients.toArray().tolist())[F.col("position")]
    coef_df = scaler.to_table(spark).select(
        "term", coef.alias("coefficient"), "train_mean", "train_deviation"
    )
    intercept_df = coef_df.limit(1).select(
        F.lit("intercept"), F.lit(model.intercept), F.lit(None), F.lit(None)
    )
    return coef_df.union(intercept_df)


def screening_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify the test set with Gaussian naive Bayes and write classification metrics."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    predictions_df = _write_predictions(
        naive_bayes(
            scaled_df.where(IS_TRAIN), scaled_df.where(IS_TEST), len(MEASUREMENTS)
        ),
        output,
    )
    write_classification_metrics(predictions_df, output)
    return to_screening_columns(predictions_df.drop("split_name"))


def screening_decision_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = PRUNED_DEPTH,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every row with a fully grown tree and a depth-limited tree; the metrics show the former overfitting."""
    output = Output(spark, output_dir)
    features_df = _read_unscaled(spark, data_dir, test_size, seed)
    train_df = features_df.where(IS_TRAIN)
    shallow_tree = fit_tree(train_df, depth)
    trees = {
        "full": lambda: full_tree_probabilities(
            train_df, features_df, top=shallow_tree
        ),
        f"depth_{depth}": lambda: shallow_tree.score(features_df).drop("leaf"),
    }
    predictions_df = _write_predictions(
        union_variants(spark, "tree_name", trees), output
    )
    write_classification_metrics(predictions_df, output, ["tree_name"])
    return to_screening_columns(predictions_df)


def screening_tree_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = PRUNED_DEPTH,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a shallow tree's decision ``rules``, with unscaled thresholds, and its feature ``importance``."""
    output = Output(spark, output_dir)
    features_df = _read_unscaled(spark, data_dir, test_size, seed)
    rules_df = fit_tree(features_df.where(IS_TRAIN), depth).rules(spark, MEASUREMENTS)
    return output.tables(
        rules=rules_df, importance=feature_importance(rules_df, MEASUREMENTS)
    )[0]


def screening_neural_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training: NetworkTraining = NetworkTraining(),
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a feed-forward network and score every row; write metrics, ``loss_curve`` and ``weights``."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    network = fit_network(scaled_df.where(IS_TRAIN), training, seed)
    predictions_df = _write_predictions(
        with_probability(network.model, scaled_df), output
    )
    output.tables(
        loss_curve=network.loss_curve(spark),
        weights=network_weights(spark, network.model),
    )
    write_classification_metrics(predictions_df, output)
    return to_screening_columns(predictions_df)


def screening_svm_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gammas: Sequence[float] = (0.1, 1),
    penalties: Sequence[float] = (1, 10),
    landmarks: int = 512,
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit an RBF-kernel SVM for each combination of gamma and penalty, and write classification metrics."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)

    def build_margin_columns(gamma: float) -> dict:
        models = fit_kernel_machines(
            scaled_df.where(IS_TRAIN), gamma, penalties, landmarks, seed
        )
        return {
            f"gamma{gamma:g}_c{c:g}": model.margin()
            for c, model in zip(penalties, models)
        }

    named_margins = [
        item
        for margins in run_concurrently(spark, build_margin_columns, gammas)
        for item in margins.items()
    ]
    margin_map = F.create_map(
        *(column for name, margin in named_margins for column in (F.lit(name), margin))
    )
    scored_df = (
        scaled_df.where(IS_TEST)
        .withColumn("margins", margin_map)
        .select(
            "id", "split_name", "label", F.explode("margins").alias("setting", "margin")
        )
        .withColumn("predicted", (F.col("margin") > 0).cast("int"))
    )
    predictions_df = output.table("predictions", scored_df)
    write_classification_metrics(predictions_df, output, ["setting"])
    return to_screening_columns(
        predictions_df.select("setting", "id", "label", "margin", "predicted")
    )


def screening_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training: NetworkTraining = NetworkTraining(),
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare five classifiers by accuracy and ROC AUC on the same split; write ``predictions`` and ``roc_curve``."""
    output = Output(spark, output_dir)
    scaled_df, _ = read_scaled(spark, data_dir, test_size, seed)
    train_df = scaled_df.where(IS_TRAIN)
    test_df = scaled_df.where(IS_TEST)
    models = {
        "logistic": lambda: with_probability(
            fit_logistic(train_df, LOGISTIC_C), test_df
        ),
        "knn": lambda: predict_probability(train_df, test_df, NEIGHBOURS),
        "naive_bayes": lambda: naive_bayes(train_df, test_df, len(MEASUREMENTS)),
        "tree": lambda: fit_tree(train_df, PRUNED_DEPTH).score(test_df).drop("leaf"),
        "network": lambda: with_probability(
            fit_network(train_df, training, seed).model, test_df
        ),
    }
    predictions_df = _write_predictions(
        union_variants(spark, "model_name", models), output
    )
    _, auc_df = output.tables(**build_roc_reports(predictions_df, ["model_name"]))
    summary_df = predictions_df.groupBy("model_name").agg(
        F.count("*").alias("n_test"),
        F.sum("label").alias("n_positive"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
    )
    return summary_df.join(auc_df.select("model_name", "auc"), "model_name", "left")


def score_screenings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Score the unlabelled screenings with a deployed model, without refitting, and write ``predictions`` as CSV."""
    unlabelled_df = read_valid_screenings(spark, data_dir).where(
        F.col("label").isNull()
    )
    return _score_with_saved_model(unlabelled_df, model_dir, Output(spark, output_dir))


def screening_model_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training: NetworkTraining = NetworkTraining(),
    test_size: TestSize = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save a trained network and its scaler to ``model``, then reload both to score the test and unlabelled rows.

    ``same_as_unsaved`` indicates whether each prediction from the reloaded model matches the in-memory model's.
    """
    output = Output(spark, output_dir)
    split_df = read_split(spark, data_dir, test_size, seed)
    scaler = Scaler.fit(split_df.where(IS_TRAIN), MEASUREMENTS)
    train_df = split_df.where(IS_TRAIN).withColumn("features", scaler.features())
    network = fit_network(train_df, training, seed).model
    output.table("model/scaling", scaler.to_table(spark))
    network.write().overwrite().save(output.path("model/network"))

    unlabelled_df = read_valid_screenings(spark, data_dir).where(
        F.col("label").isNull()
    )
    inference_df = split_df.where(IS_TEST).unionByName(
        unlabelled_df.withColumn("split_name", F.lit("unlabelled"))
    )
    expected_df = with_decision(
        with_probability(
            network, inference_df.withColumn("features", scaler.features())
        )
    )
    return (
        _score_with_saved_model(inference_df, output.path("model"), output)
        .join(
            expected_df.selectExpr(
                "id AS screening_id", "split_name AS origin", "predicted AS unsaved"
            ),
            "screening_id",
        )
        .selectExpr(
            "screening_id",
            "origin",
            "predicted",
            "predicted = unsaved AS same_as_unsaved",
        )
    )


def _score_with_saved_model(
    rows: DataFrame, model_dir: str, output: Output
) -> DataFrame:
    spark = rows.sparkSession
    scaler = Scaler.from_table(spark.read.parquet(f"{model_dir}/scaling"))
    network = MultilayerPerceptronClassificationModel.load(f"{model_dir}/network")
    scored_df = with_decision(
        with_probability(
            network, rows.select("id", scaler.features().alias("features"))
        )
    )
    predictions_df = to_screening_columns(scored_df.select("id", "predicted"))
    write_csv(predictions_df, output.path("predictions"))
    return read_csv(spark, output.path("predictions"), predictions_df.schema)


def _read_unscaled(
    spark: SparkSession, data_dir: str, test_size: TestSize, seed: int
) -> DataFrame:
    features = F.array(*MEASUREMENTS).cast("array<double>").alias("features")
    return read_split(spark, data_dir, test_size, seed).select(
        "id", "split_name", "label", features
    )


def _write_predictions(scored_df: DataFrame, output: Output) -> DataFrame:
    return output.table("predictions", with_decision(scored_df.drop("features")))
