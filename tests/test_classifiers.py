"""Tests for tabular classifiers and their job reports, using NumPy references and data with known structure."""

import numpy as np
import pytest
from likemind.plans import screening_models, screening_neighbours, screenings
from likemind.plans.screenings import MEASUREMENTS
from tests.support import frame, rows

LABELLED_SCHEMA = "id long, features array<double>, label int"


@pytest.fixture(scope="module")
def scaled(spark, small_dir):
    return (
        screenings.screening_standard_scaling(spark, small_dir)
        .toPandas()
        .set_index("screening_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def rings(spark):
    """Return train and test sets that are not linearly separable: label 1 inside a disc and label 0 outside."""
    points = np.random.default_rng(6).normal(size=(900, 2))
    df = frame(
        spark,
        LABELLED_SCHEMA,
        [(n, point, int(np.hypot(*point) < 1.1)) for n, point in enumerate(points)],
    )
    return df.where("id < 600"), df.where("id >= 600")


def report(spark, output_dir, name):
    return spark.read.parquet(f"{output_dir}/{name}").toPandas()


def accuracy(predictions):
    return (predictions.predicted == predictions.outcome).mean()


def auc(outcomes, scores):
    return np.mean(
        (
            np.sign(
                np.subtract.outer(
                    scores[outcomes == 1].values, scores[outcomes == 0].values
                )
            )
            + 1
        )
        / 2
    )


def test_logistic_regression_matches_newton_solver_and_writes_reports(
    spark, small_dir, output_dir, scaled
):
    design_matrix = np.column_stack([np.stack(scaled.features), np.ones(len(scaled))])
    x = design_matrix[scaled.split_name == "train"]
    y = scaled.outcome[scaled.split_name == "train"].to_numpy()
    weights = np.zeros(9)
    ridge = np.diag([1.0] * 8 + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            ridge + 0.01 * (x.T * p * (1 - p)) @ x,
            ridge @ weights + 0.01 * x.T @ (p - y),
        )

    coefficients = (
        screening_models.screening_logistic_coefficients(spark, small_dir)
        .toPandas()
        .set_index("term")
    )
    np.testing.assert_allclose(
        coefficients.coefficient[[*MEASUREMENTS, "intercept"]], weights, atol=1e-6
    )
    assert (
        coefficients.train_mean.isna().tolist()
        == (coefficients.index == "intercept").tolist()
    )

    predictions = screening_models.screening_logistic_regression(
        spark, small_dir, output_dir
    ).toPandas()
    expected = 1 / (1 + np.exp(-design_matrix @ weights))
    np.testing.assert_allclose(
        predictions.sort_values("screening_id").probability, expected, atol=1e-6
    )
    test = predictions[predictions.split_name == "test"]
    accuracy_report = report(spark, output_dir, "accuracy").set_index("split_name")
    assert accuracy_report.accuracy["test"] == pytest.approx(accuracy(test))
    assert report(spark, output_dir, "roc_auc").auc[0] == pytest.approx(
        auc(test.outcome, test.probability)
    )
    assert report(spark, output_dir, "gain_and_lift").groupby(
        "target_class"
    ).gain.max().tolist() == [1, 1]
    assert len(report(spark, output_dir, "confusion_matrix")) == 2 * 9
    assert len(report(spark, output_dir, "class_report")) == 2 * 5


def test_knn_classifier_reports_roc_auc(spark, small_dir, output_dir):
    predictions = screening_neighbours.screening_knn_classifier(
        spark, small_dir, output_dir
    ).toPandas()
    assert report(spark, output_dir, "roc_auc").auc[0] == pytest.approx(
        auc(predictions.outcome, predictions.probability)
    )


def test_all_models_outperform_majority_class_baseline(spark, medium_dir, output_dir):
    summary = screening_models.screening_model_comparison(
        spark, medium_dir, output_dir
    ).toPandas()
    assert sorted(summary.model_name) == [
        "knn",
        "logistic",
        "naive_bayes",
        "network",
        "tree",
    ]
    assert summary.accuracy.between(0.7, 0.85).all()
    assert summary.auc.between(0.75, 0.92).all()
    roc_curves = (
        report(spark, output_dir, "roc_curve")
        .sort_values("point_no")
        .groupby("model_name")
    )
    auc_by_model = {
        name: np.trapezoid(curve.tpr, curve.fpr) for name, curve in roc_curves
    }
    assert auc_by_model == pytest.approx(dict(zip(summary.model_name, summary.auc)))


def test_tree_rule_counts_match_training_data(spark, small_dir, output_dir):
    rules_df = screening_models.screening_tree_rules(spark, small_dir, output_dir)
    rules = {rule.node_path: rule for rule in rules_df.collect()}
    train = (
        screenings.read_split(spark, small_dir, screenings.TEST_SHARE, 42)
        .where(screenings.IS_TRAIN)
        .toPandas()
    )
    samples_by_node = {"root": train}
    for path, rule in sorted(rules.items()):
        samples = samples_by_node.pop(path)
        assert (rule.n_rows, rule.n_positive, rule.predicted) == (
            len(samples),
            samples.label.sum(),
            samples.label.mean() > 0.5,
        )
        if rule.feature:
            left_mask = samples[rule.feature] <= rule.threshold
            samples_by_node |= {
                f"{path}L": samples[left_mask],
                f"{path}R": samples[~left_mask],
            }
    assert not samples_by_node
    assert rules["root"].feature == "glucose"
    importance = report(spark, output_dir, "importance")
    assert sorted(importance.feature) == sorted(MEASUREMENTS)
    assert importance.importance.sum() == pytest.approx(1)


def test_full_tree_overfits_and_shallow_tree_generalises(spark, medium_dir):
    predictions = screening_models.screening_decision_trees(
        spark, medium_dir
    ).toPandas()
    scores = {
        key: accuracy(group)
        for key, group in predictions.groupby(["tree_name", "split_name"])
    }
    assert scores["full", "train"] > 0.95
    assert scores["depth_3", "test"] > max(0.71, scores["full", "test"])
    assert predictions[predictions.tree_name == "depth_3"].probability.nunique() <= 8


def test_svm_grid_search_reports_accuracy_per_setting(spark, small_dir, output_dir):
    predictions = screening_models.screening_svm_grid(
        spark, small_dir, output_dir
    ).toPandas()
    scores = {
        setting: accuracy(group) for setting, group in predictions.groupby("setting")
    }
    assert list(scores) == ["gamma0.1_c1", "gamma0.1_c10", "gamma1_c1", "gamma1_c10"]
    assert scores["gamma0.1_c1"] > 0.72
    assert report(spark, output_dir, "accuracy").set_index(
        "setting"
    ).accuracy.to_dict() == pytest.approx(scores)
