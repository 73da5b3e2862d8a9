"""Tests that check jobs against values computed by hand or by brute force, independently of the reference SQL."""

from itertools import product

import numpy as np
import pytest

from likemind.operators.splits import assign_folds
from likemind.plans import (
    jokes,
    movie_ratings,
    movie_requests,
    profiles,
    saved_models,
    scores,
    screening_neighbours,
    screenings,
)
from likemind.streaming.jobs import follow_best_checkpoints
from tests import brute_force
from tests.support import rows, write_table

CELLS = brute_force.make_skewed_cells()
# (true label, probability of class 1). A tie at 0.5 is predicted as class 0.
CASES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (1, 0.2), (0, 0.1)]
EPOCHS = [
    ("a", epoch, 1.0, 0.5, 1.0, value)
    for epoch, value in enumerate([0.5, 0.4, 0.7, float("nan"), 0.7])
]


@pytest.fixture
def cases_dir(data_dir):
    write_table(
        data_dir,
        "scored_cases",
        [(n, "m", "test", label, [1 - p, p]) for n, (label, p) in enumerate(CASES)],
    )
    return data_dir


@pytest.fixture
def movies_dir(data_dir):
    write_table(
        data_dir, "movie_ratings", [(*pair, rating) for pair, rating in CELLS.items()]
    )
    return data_dir


def test_confusion_matrix(spark, cases_dir):
    counts = [row[-1] for row in rows(scores.scores_confusion_matrix(spark, cases_dir))]
    assert np.reshape(counts, (3, 3)).tolist() == [[6, 3, 3], [2, 1, 1], [4, 2, 2]]


def test_classification_report(spark, cases_dir):
    report = {
        row[2]: row[3:]
        for row in rows(scores.scores_classification_report(spark, cases_dir))
    }
    assert report == {
        "0": pytest.approx((1 / 3, 1 / 2, 2 / 5, 2)),
        "1": pytest.approx((2 / 3, 1 / 2, 4 / 7, 4)),
        "macro": pytest.approx((1 / 2, 1 / 2, 17 / 35, 6)),
        "weighted": pytest.approx((5 / 9, 1 / 2, 18 / 35, 6)),
        "accuracy": pytest.approx((1 / 2, 1 / 2, 1 / 2, 6)),
    }


def test_gain_and_lift(spark, cases_dir):
    curve = rows(
        scores.scores_gain_and_lift(spark, cases_dir).where("target_class = 1")
    )
    expected = [
        (0.9, 1 / 6, 0.25, 1.5),
        (0.8, 0.5, 0.5, 1),
        (0.5, 2 / 3, 0.75, 9 / 8),
        (0.2, 5 / 6, 1, 1.2),
    ]
    np.testing.assert_allclose([row[4:] for row in curve], [*expected, (0.1, 1, 1, 1)])


def test_best_epochs_batch(spark, data_dir):
    write_table(data_dir, "training_logs", EPOCHS + EPOCHS[:1])
    flags = [row[-2:] for row in rows(profiles.training_best_epochs(spark, data_dir))]
    assert flags == [
        (True, False),
        (False, False),
        (True, True),
        (False, False),
        (False, False),
    ]


def test_best_epochs_streaming(spark, data_dir, output_dir):
    write_table(data_dir, "training_logs", EPOCHS[::-1] + EPOCHS[:1])
    assert rows(follow_best_checkpoints(spark, data_dir, output_dir)) == [
        ("a", 5, 4, 2, 0.7)
    ]


def test_movie_matrix_preview(spark, data_dir):
    write_table(
        data_dir,
        "movie_ratings",
        [(7, 30, 1.0), (7, 30, 2.0), (5, 10, 4.0), (9, 10, 5.0), (5, 40, 3.0)],
    )
    preview = rows(
        movie_ratings.movie_matrix_corner(spark, data_dir, rows=2, columns=2)
    )
    assert preview == [
        (0, 0, 5, 10, 4.0),
        (0, 1, 5, 30, None),
        (1, 0, 7, 10, None),
        (1, 1, 7, 30, 1.5),
    ]


def test_joke_matrix(spark, data_dir):
    write_table(
        data_dir,
        "joke_rating_lines",
        enumerate(["8 20 1", "8 20 4", "3 5 -2.5", "3 100 7", "3 20 99"]),
    )
    matrix = rows(jokes.joke_rating_matrix(spark, data_dir))
    assert matrix == [(3, 0, [-2.5, None, 7.0]), (8, 1, [None, 2.5, None])]


def test_precision_and_recall(spark, data_dir):
    biases = (1.0, 0.5, 0.25, -1.0)
    ratings = (5.0, 2.0, 4.0, 4.0)
    write_table(
        data_dir,
        "saved_factors",
        [(movie, "movie", bias, [0.0] * 50) for movie, bias in enumerate(biases)],
    )
    write_table(
        data_dir,
        "movie_ratings",
        [*((1, *movie_rating) for movie_rating in enumerate(ratings)), (2, 3, 1.0)],
    )
    metrics = rows(saved_models.movie_precision_recall_at_k(spark, data_dir, k=2))
    assert metrics == [(1, 3, 2, 1, 1 / 2, 1 / 3), (2, 0, 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("answer", "measure", "z_scores"),
    [
        (movie_requests.request_knn_with_means, "pearson", False),
        (movie_requests.request_knn_with_zscore, "msd", True),
    ],
)
def test_normalised_knn_predictions(spark, movies_dir, answer, measure, z_scores):
    pairs = list(product(sorted(brute_force.profiles(CELLS, "user"))[::2], (3, 7, 11)))
    write_table(
        movies_dir,
        "rating_requests",
        [(request_id, *pair) for request_id, pair in enumerate(pairs)],
    )
    expected = [
        brute_force.predict_normalised(CELLS, pair, "user", measure, 3, z_scores)
        for pair in pairs
    ]
    np.testing.assert_allclose(
        [row[3:5] for row in rows(answer(spark, movies_dir, k=3))], expected
    )


def test_knn_classifier_grid_search(spark, tiny_dir):
    scaled_df, _ = screenings.read_scaled(spark, tiny_dir, screenings.TEST_SHARE, 42)
    train_pdf = (
        assign_folds(scaled_df.where(screenings.IS_TRAIN), ["id"], 2, strata=["label"])
        .toPandas()
        .sort_values("id")
    )
    features = np.stack(train_pdf.features)
    labels = train_pdf.label.to_numpy()
    folds = train_pdf.fold.to_numpy()
    distances = np.where(
        folds[:, None] == folds,
        np.inf,
        np.square(features[:, None] - features).sum(axis=2).round(9),
    )
    votes = labels[np.argsort(distances, kind="stable")[:, :5]].cumsum(axis=1)
    is_correct = (2 * votes > np.arange(1, 6)) == labels[:, None]
    expected = np.mean(
        [is_correct[folds == fold].mean(axis=0) for fold in (0, 1)], axis=0
    )
    actual = rows(
        screening_neighbours.screening_knn_grid_search(
            spark, tiny_dir, max_k=5, folds=2
        )
    )
    assert [row[1] for row in actual] == pytest.approx(expected)
    assert [row[0] for row in actual if row[2]] == [expected.round(9).argmax() + 1]
