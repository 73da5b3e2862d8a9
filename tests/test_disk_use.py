"""Tests for executor disk usage during long-running jobs."""

import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from likemind import session
from likemind.functions.similarity import SPEARMAN
from likemind.operators import least_squares, overlaps
from likemind.operators.factorization import (
    Settings,
    fit_implicit,
    fit_with_implicit_feedback,
)
from likemind.operators.splits import cross_validate
from likemind.plans.common import validate
from likemind.sources.output import Output
from likemind.storage import materialize
from tests import brute_force
from tests.support import assert_same_rows, make_cells_df, rows, count_shuffled_rows


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists shuffle files created during the test that are still on disk."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def list_remaining_files() -> set[Path]:
        # Poll because executors delete shuffle files asynchronously.
        deadline = time.monotonic() + 3
        while (
            remaining_files := list_shuffle_files() - initial_files
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        return remaining_files

    initial_files = list_shuffle_files()
    return list_remaining_files


def test_materialize_removes_shuffle_files_and_preserves_session(
    spark, new_shuffle_files
):
    original_conf = spark.conf.getAll
    counts_df = spark.range(1_000).groupBy((F.col("id") % 4).alias("rest")).count()
    materialized_df = materialize(counts_df)
    assert not new_shuffle_files()
    assert materialized_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        rows(materialized_df)
        == rows(counts_df)
        == rows(counts_df)
        == [(remainder, 250) for remainder in range(4)]
    )


def test_als_with_large_shuffles_materializes_factors_more_often_with_same_result(
    spark, monkeypatch
):
    ratings_df = make_cells_df(spark, brute_force.make_skewed_cells())
    half_step_counts = []
    original_advance = least_squares.BlockedCells._advance

    def spy_advance(self, state, axes, *args):
        half_step_counts.append(len(axes))
        return original_advance(self, state, axes, *args)

    def fit_factors():
        model = fit_with_implicit_feedback(
            ratings_df, (1, 5), Settings(factors=3, tolerance=0.9)
        )
        return rows(model.users), rows(model.items)

    monkeypatch.setattr(least_squares.BlockedCells, "_advance", spy_advance)
    expected = fit_factors()
    monkeypatch.setattr(least_squares, "_QUERY_BYTES", 1)
    assert fit_factors() == expected
    assert half_step_counts == [10, 2, 2, 2, 2, 2]


def test_large_splits_are_validated_sequentially(spark, monkeypatch):
    ratings_df = make_cells_df(spark, brute_force.make_skewed_cells())
    thread_ids = []

    def predict_all(_, test_df):
        thread_ids.append(threading.get_ident())
        return test_df.selectExpr("*", "'exact' AS model_name", "rating AS prediction")

    monkeypatch.setattr(session, "_CONCURRENT_ROWS", ratings_df.count())
    metrics_df = validate(ratings_df, predict_all, 10, 2, 42, Output(spark))
    assert rows(metrics_df.select("split_name", "rmse")) == [
        ("fold0", 0),
        ("fold1", 0),
        ("holdout", 0),
    ]
    assert thread_ids == thread_ids[:1] * 3


def test_fitting_and_saving_model_leaves_no_large_shuffle_files(
    spark, new_shuffle_files, output_dir
):
    ratings_df = materialize(
        spark.range(20_000).selectExpr(
            "id % 2000 AS user", "id % 1999 AS item", "1D AS rating"
        )
    )
    model = fit_implicit(
        ratings_df, Settings(factors=8, iterations=2, tolerance=0)
    ).save(output_dir)
    assert sum(path.stat().st_size for path in new_shuffle_files()) < 5_000
    assert (model.users.count(), model.items.count()) == (2_000, 1_999)


def test_spearman_ranks_small_overlaps_in_one_shuffle_and_matches_large_overlap_path(
    spark, monkeypatch
):
    profiles = overlaps.Profiles.of(
        make_cells_df(spark, brute_force.make_skewed_cells()), "user"
    )
    results = []

    def collect_neighbours():
        results.append(overlaps.neighbours(profiles, SPEARMAN).toArrow())

    assert (
        count_shuffled_rows(spark, collect_neighbours)
        < profiles.co_ratings().count() + 3 * profiles.cells.count()
    )
    monkeypatch.setattr(overlaps, "_SORTED_OVERLAP", 1)
    collect_neighbours()
    assert len(results[0]) > 0
    assert_same_rows(*results)


def test_large_folds_are_evaluated_sequentially(spark, monkeypatch):
    thread_ids = []

    def evaluate(_, test_df):
        thread_ids.append(threading.get_ident())
        return test_df.agg(F.count("*").alias("n_test"))

    monkeypatch.setattr(session, "_CONCURRENT_ROWS", 30)
    counts_df = cross_validate(
        spark.range(30).withColumn("fold", F.col("id") % 3), 3, evaluate
    )
    assert rows(counts_df) == [(0, 10), (1, 10), (2, 10)]
    assert thread_ids == thread_ids[:1] * 3
