"""Tests for shuffling candidate lists to partitions of similar users when there are too many lists to broadcast."""

from dataclasses import replace

import pytest

from likemind.functions.similarity import EUCLID_SQUARED, PEARSON
from likemind.operators import recommendation
from likemind.operators.recommendation import Recommender
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_cells_df,
    make_clustered_cells,
    rows,
    collect_stage_metrics,
)


@pytest.fixture
def many_offers(monkeypatch):
    return lambda: monkeypatch.setattr(recommendation, "_FEW_OFFERS", 0)


def test_candidate_list_is_shuffled_once_per_user_partition(spark, many_offers):
    recommender = Recommender.fit(
        make_cells_df(spark, make_clustered_cells(12, 40)), "user", PEARSON.rounded()
    )
    results = []
    expected = recommender.top(3).toArrow()
    many_offers()
    top_df = recommender.top(3)
    stages = collect_stage_metrics(spark, lambda: results.append(top_df.toArrow()))
    # A list's users are shuffled once to group them by partition. Lists and seen items are not shuffled once per user.
    shuffle_records = sum(stage.shuffleWriteRecords() for stage in stages)
    n_sources = recommender.sources.count()
    assert shuffle_records < n_sources + 1.6 * recommender.seen.count()
    assert_same_rows(*results, expected)


@pytest.mark.parametrize(
    ("by", "measure", "long_list"),
    [("user", PEARSON, 100), ("item", EUCLID_SQUARED, 30)],
)
def test_partitioned_aggregation_matches_brute_force(
    spark, monkeypatch, many_offers, by, measure, long_list
):
    """A third of the users rated a popular item, and some have more candidate rows than fit in one partition."""
    cells = make_clustered_cells(3, 14) | {
        (user, -1): 1.0 + user % 4 for user in range(0, 42, 3)
    }
    cells = {(str(user), f"é{item}"): rating for (user, item), rating in cells.items()}
    many_offers()
    monkeypatch.setattr(recommendation, "SUMMED_ROWS", 80 if by == "user" else 215)
    recommender = replace(
        Recommender.fit(make_cells_df(spark, cells, "string"), by, measure.rounded()),
        long_list=long_list,
    )
    expected = brute_force.recommend(cells, by, measure.name, 3)
    assert rows(recommender.top(3)) == [
        pytest.approx(row, abs=2e-9) for row in expected
    ]


@pytest.mark.parametrize(("measure", "n"), [(EUCLID_SQUARED, 3), (PEARSON, 2)])
def test_popular_item_list_uses_partition_local_lookup(
    spark, monkeypatch, many_offers, measure, n
):
    """Each user rated at most one of two popular items, except for one user who rated both."""
    popular_item_ratings = {
        (user, -1 - user % 2): 1.0 + user * 7 % 5 for user in range(120) if user % 5
    } | {(1, -1): 2.0}
    cells = make_clustered_cells(3, 40) | popular_item_ratings
    lookup_counts = []
    original_with_longest = Recommender._with_longest

    def with_longest_spy(self, sums_df, *args):
        lookup_counts.append(sums_df.count())
        return original_with_longest(self, sums_df, *args)

    many_offers()
    monkeypatch.setattr(Recommender, "_with_longest", with_longest_spy)
    recommender = replace(
        Recommender.fit(make_cells_df(spark, cells), "item", measure.rounded()),
        long_list=60,
    )
    expected = [
        pytest.approx(row, abs=2e-9)
        for row in brute_force.recommend(cells, "item", measure.name, n)
    ]
    for max_lookup_rows in (10**6, 0):
        monkeypatch.setattr(recommendation, "_LOOKED_UP_OFFERS", max_lookup_rows)
        assert rows(recommender.top(n)) == expected
    assert lookup_counts[0] < lookup_counts[1] / 2
