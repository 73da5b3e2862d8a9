"""Tests for shuffle volume in the expensive recommendation and training steps."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import DataFrame
from likemind.functions.similarity import EUCLID_SQUARED, PEARSON
from likemind.operators import overlaps, recommendation
from likemind.operators.overlaps import Profiles
from likemind.operators.recommendation import Recommender
from likemind.operators.tile_products import TileSums
from likemind.plans import rating_files
from likemind.sources.delimited import write_csv
from likemind.storage import materialize
from tests.support import (
    assert_same_rows,
    make_cells_df,
    frame,
    count_shuffled_rows,
    collect_stage_metrics,
)


@pytest.fixture
def sparse_cells(spark):
    """Return ratings for 300 users who each rate six of 200 items. Every third user also rates item 0."""
    rng = np.random.default_rng(1)
    items_by_user = {
        user: [*1 + rng.choice(200, 6, replace=False), *[0] * (user % 3 == 0)]
        for user in range(300)
    }
    ratings = {
        (user, int(item)): float(rng.integers(1, 6))
        for user in items_by_user
        for item in items_by_user[user]
    }
    return materialize(make_cells_df(spark, ratings))


@pytest.mark.parametrize("hot_degree", [1_000, 50])
def test_large_sparse_table_packs_pairs_to_reduce_shuffle_records(
    spark, monkeypatch, sparse_cells, hot_degree
):
    def collect_similarities(results: list, profiles: Profiles) -> None:
        results.append(
            overlaps.similarities(profiles, [PEARSON], skip_anchors=True).toArrow()
        )

    collect_similarities(
        results := [], Profiles.of(sparse_cells, "user", hot_degree=hot_degree)
    )
    monkeypatch.setattr(overlaps, "_SMALL_TABLE", 0)
    profiles = Profiles.of(sparse_cells, "user", hot_degree=hot_degree)
    assert (
        count_shuffled_rows(spark, partial(collect_similarities, results, profiles))
        <= 2 * sparse_cells.count()
        < len(results[0]) / 2
    )
    assert_same_rows(*results)


@pytest.fixture
def second_hit_cells(spark, sparse_cells):
    """Add item -1 with 20 raters: enough to be a hot key, but too few to be an anchor alongside item 0."""
    return materialize(
        sparse_cells.union(
            make_cells_df(
                spark, {(user, -1): 1.0 + user % 4 for user in range(0, 40, 2)}
            )
        )
    )


@pytest.mark.parametrize("skip_anchors", [True, False])
def test_similarities_use_packed_pairs_with_few_hot_keys(
    spark, monkeypatch, second_hit_cells, skip_anchors
):
    def compute_similarities() -> DataFrame:
        profiles = Profiles.of(second_hit_cells, "user", hot_degree=18)
        assert profiles.n_hot > profiles.n_anchors
        return overlaps.similarities(
            profiles, [PEARSON, EUCLID_SQUARED], skip_anchors=skip_anchors
        )

    expected = compute_similarities().toArrow()
    monkeypatch.setattr(overlaps, "_SMALL_TABLE", 0)
    monkeypatch.delattr(Profiles, "co_ratings")
    monkeypatch.delattr(TileSums, "over")
    assert_same_rows(compute_similarities(), expected)


def test_secondary_hot_item_does_not_trigger_tile_products_for_anchor_raters(
    spark, monkeypatch, second_hit_cells
):
    subjects = frame(spark, "subject long", [(user,) for user in range(12)])
    measures = [PEARSON]
    expected = overlaps.similarities(
        Profiles.of(second_hit_cells, "user"), measures, subjects, min_common=2
    )
    monkeypatch.setattr(overlaps, "POPULAR_ONE_IN", 4)
    monkeypatch.delattr(TileSums, "over")
    profiles = Profiles.of(second_hit_cells, "user", hot_degree=18)
    assert profiles.n_hot > profiles.n_popular == 1
    assert_same_rows(
        overlaps.similarities(profiles, measures, subjects, min_common=2), expected
    )


def test_top_n_aggregates_scores_within_user_partitions(
    spark, monkeypatch, configure, sparse_cells
):
    recommender = Recommender.fit(sparse_cells, "item", EUCLID_SQUARED)
    results = []
    expected = recommender.top(3).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(recommendation, "_FEW_OFFERS", 0)
    monkeypatch.setattr(recommendation, "SUMMED_ROWS", 10_000)
    stages = collect_stage_metrics(
        spark, lambda: results.append(recommender.top(3).toArrow())
    )
    assert (
        max(stage.shuffleWriteRecords() for stage in stages)
        < recommender.scores().count() / 3
    )
    assert max(stage.numTasks() for stage in stages) > 8
    assert_same_rows(*results, expected)


def test_sums_are_shuffled_only_for_users_with_long_lists(
    spark, configure, sparse_cells
):
    recommender = Recommender.fit(sparse_cells, "item", EUCLID_SQUARED)
    results = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sums_df = recommender.sums_off_lists(frame(spark, "source long", [(7,)]))
    stages = collect_stage_metrics(spark, lambda: results.append(sums_df.toArrow()))
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(results[0]) / 2


def test_string_ids_are_encoded_as_integers_and_restored_in_output(
    spark, monkeypatch, data_dir, sparse_cells
):
    string_id_df = sparse_cells.selectExpr(
        "concat('0', user) AS user", "concat('é ', item) AS item", "rating"
    )
    id_types = []
    write_csv(string_id_df, f"{data_dir}/csv")

    def spy_recommend(ratings_df: DataFrame, *args) -> DataFrame:
        id_types.extend(dict(ratings_df.dtypes)[column] for column in ("user", "item"))
        return recommendation.recommend(ratings_df, *args)

    monkeypatch.setattr(rating_files, "recommend", spy_recommend)
    actual = rating_files.recommend_from_rating_files(
        spark, f"{data_dir}/csv", n=3, users=["07", "012", "7"]
    )
    expected = recommendation.recommend(string_id_df, "item", EUCLID_SQUARED, 3).where(
        "user IN ('07', '012')"
    )
    expected = expected.selectExpr(
        "user AS user_name", "rank", "item AS item_name", "score"
    )
    assert_same_rows(actual.where("method = 'item_based'").drop("method"), expected)
    assert set(id_types) == {"bigint"}
