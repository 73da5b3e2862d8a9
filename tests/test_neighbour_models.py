"""Tests for fitted k-NN models: predictions, top-N lists, persistence and validation against brute force."""

from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from likemind.operators import top_lists as thresholds
from likemind.operators.overlaps import Profiles
from likemind.operators.top_lists import ScoreBoundLists
from likemind.plans import movie_neighbours, neighbour_serving
from likemind.session import run_concurrently
from likemind.storage import materialize
from tests import brute_force
from tests.brute_force import make_hot_item_cells
from tests.support import assert_same_rows, frame, rows, write_table

SCALE = (1.0, 5.0)
SKEWED_CELLS = brute_force.make_skewed_cells()
TABLES = {"lopsided": SKEWED_CELLS, "blockbusters": make_hot_item_cells(48, 2)}
# At this degree threshold, the most-rated items and most active users in both tables are hot keys.
LOW_DEGREE = 6


@pytest.mark.parametrize("scale", [None, SCALE])
def test_iterative_top_n_pruning_is_exact_with_ties_and_clipped_scores(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(thresholds, "_ENTRIES_PER_ROUND", 0)
    rng, batch_sizes = np.random.default_rng(1), []
    values = rng.integers(0, 8, (2, 300)) / 2
    bases = rng.integers(-2, 6, (30, 2)) / 2
    bounds = np.clip((bases[:, :, None] + values).max(axis=1), *(scale or (-9, 9)))
    scores = bounds - (rng.random(bounds.shape) < np.linspace(0, 0.95, 30)[:, None]) / 2
    schema = "user long, item long, score double, n_neighbours int"
    scores_df = materialize(
        frame(
            spark, schema, [(*pair, score, 1) for pair, score in np.ndenumerate(scores)]
        )
    )
    bound_lists = ScoreBoundLists(
        frame(
            spark,
            "list long, item long, value double",
            [(*key, value) for key, value in np.ndenumerate(values)],
        ),
        frame(
            spark,
            "user long, list long, base double",
            [(*key, base) for key, base in np.ndenumerate(bases)],
        ),
        scale,
    )

    def score(pairs_df):
        batch_sizes.append(pairs_df.count())
        return pairs_df.join(scores_df, ["user", "item"])

    empty_df = scores_df.limit(0)
    actual = rows(
        bound_lists.top(
            2,
            empty_df,
            empty_df.selectExpr("user", "item", "score AS bound"),
            empty_df,
            score,
        )
    )
    assert [row[2] for row in actual] == np.argsort(-scores, axis=1, kind="stable")[
        :, :2
    ].ravel().tolist()
    assert len(batch_sizes) > 1 and sum(batch_sizes) < scores.size / 4


def test_refit_overwrites_saved_model_and_serves_without_source_ratings(
    spark, data_dir, output_dir
):
    fit = partial(neighbour_serving.fit_neighbour_model, spark, data_dir, output_dir)
    write_table(data_dir, "movie_ratings", [(1, 1, 5.0)])
    fit()
    write_table(
        data_dir,
        "movie_ratings",
        [(1, 1, 4), (2, 1, 4), (2, 2, 1), (3, 1, 3), (3, 2, 4), (4, 3, 2)],
    )
    assert rows(fit()) == [(6, 6)]
    Path(data_dir, "movie_ratings.parquet").write_bytes(b"")
    predictions_df = neighbour_serving.neighbour_model_ratings(
        spark, output_dir, users=[1]
    )
    assert rows(predictions_df) == [
        (1, 2, (1 * 1.0 + 0.5 * 4.0) / 1.5, 2, False),
        (1, 3, 3.0, 0, True),
    ]
    assert rows(
        neighbour_serving.neighbour_model_top_lists(spark, output_dir, n=1, users=[1])
    ) == [(1, 1, 3, 3.0, 0)]


def test_request_batching_does_not_change_results(spark, tiny_dir):
    deploy = partial(
        neighbour_serving.movie_knn_model_deployment,
        spark,
        tiny_dir,
        models={"mine": {"k": 2}},
    )
    assert_same_rows(
        *run_concurrently(spark, lambda n_calls: deploy(calls=n_calls), (1, 4))
    )


def test_user_correlations_match_brute_force(spark, data_dir):
    write_table(
        data_dir,
        "movie_ratings",
        [(*pair, rating) for pair, rating in SKEWED_CELLS.items()],
    )
    profiles = sorted(brute_force.profiles(SKEWED_CELLS, "user").items())
    expected = [
        (
            a,
            b,
            len(ratings_a.keys() & ratings_b.keys()),
            brute_force.similarity("pearson", ratings_a, ratings_b),
        )
        for (a, ratings_a), (b, ratings_b) in product(profiles, profiles)
    ]
    actual = rows(movie_neighbours.movie_user_correlations(spark, data_dir))
    assert actual == [
        pytest.approx(row, abs=2e-9) for row in expected if row[3] is not None
    ]
