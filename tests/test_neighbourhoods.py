"""Test similarities, predictions and recommendations against worked examples and a brute-force reference."""

from dataclasses import replace
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from likemind.functions.similarity import (
    COSINE,
    EUCLID_ALL,
    MEASURES,
    MSD,
    PEARSON,
    SPEARMAN,
    Measure,
    get_measure,
    make_udf_measure,
)
from likemind.operators import dense_neighbours, overlaps, tile_products
from likemind.operators.overlaps import (
    HOT_DEGREE,
    MAX_ANCHORS,
    Profiles,
    neighbours,
    similarities,
)
from likemind.operators.prediction import (
    predict,
    predict_from_item_table,
    predict_grid,
    predict_normalised,
)
from likemind.operators.recommendation import LONG_LIST, Recommender, recommend
from likemind.operators.similarity_store import SimilarityStore
from likemind.plans.movie_neighbours import (
    merge_rating_delivery,
    movie_similarity_refresh,
)
from likemind.plans.rating_files import recommend_from_rating_files
from tests import brute_force
from tests.brute_force import make_hot_item_cells
from tests.support import (
    assert_same_rows,
    make_cells_df,
    frame,
    rows,
    count_shuffled_rows,
    write_table,
)

# The textbook critics and films dataset, plus a new user with no films in common with Toby. None means unrated.
FILMS = ("lady", "snakes", "luck", "superman", "dupree", "night")
CRITICS = {
    "Rose": (2.5, 3.5, 3.0, 3.5, 2.5, 3.0),
    "Seymour": (3.0, 3.5, 1.5, 5.0, 3.5, 3.0),
    "Philips": (2.5, 3.0, None, 3.5, None, 4.0),
    "Puig": (None, 3.5, 3.0, 4.0, 2.5, 4.5),
    "LaSalle": (3.0, 4.0, 2.0, 3.0, 2.0, 3.0),
    "Matthews": (3.0, 4.0, None, 5.0, 3.5, 3.0),
    "Toby": (None, 4.5, None, 4.0, 1.0, None),
    "Newcomer": (3.0, None, 2.0, None, None, 1.0),
}
SKEWED_CELLS = brute_force.make_skewed_cells()
# At this degree threshold, the most-rated items and most active users in SKEWED_CELLS are hot keys.
LOW_DEGREE = 6


@pytest.fixture(scope="module")
def critics(spark):
    cells = {
        (critic, film): rating
        for critic, row in CRITICS.items()
        for film, rating in zip(FILMS, row)
        if rating
    }
    return make_cells_df(spark, cells, "string")


@pytest.fixture(scope="module")
def lopsided(spark):
    return make_cells_df(spark, SKEWED_CELLS)


@pytest.mark.parametrize(
    ("by", "measure", "expected"),
    [
        ("user", "pearson", {"night": 3.347790, "lady": 2.832550, "luck": 2.530981}),
        ("user", "cosine", {"night": 3.423869, "lady": 2.795965, "luck": 2.382318}),
        ("user", "euclid", {"night": 3.457129, "lady": 2.778584, "luck": 2.422482}),
        ("user", "euclid_all", {"lady": 2.861777, "night": 2.643044, "luck": 2.243719}),
        (
            "user",
            "euclid_squared_all",
            {"lady": 2.875590, "night": 2.402048, "luck": 2.215373},
        ),
        (
            "item",
            "euclid_squared",
            {"night": 3.182635, "luck": 2.598332, "lady": 2.473088},
        ),
        ("item", "pearson", {"lady": 3.610031, "night": 3.531395, "luck": 2.961000}),
    ],
)
def test_textbook_recommendations(spark, critics, by, measure, expected):
    actual = rows(
        recommend(
            critics,
            by,
            get_measure(measure),
            5,
            frame(spark, "user string", [("Toby",)]),
        )
    )
    assert [row[2] for row in actual] == list(expected)
    assert [row[3] for row in actual] == pytest.approx(
        list(expected.values()), abs=1e-6
    )


def test_textbook_recommendations_from_centred_ratings(critics):
    recommender = Recommender.mean_centred(critics, PEARSON)
    scores = dict(
        recommender.top(5).where("user = 'Toby'").select("item", "score").collect()
    )
    assert scores == pytest.approx(
        {"night": 3.293360, "lady": 2.862307, "luck": 2.576052}, abs=1e-6
    )


@pytest.mark.parametrize("hot_degree", [HOT_DEGREE, LOW_DEGREE])
@pytest.mark.parametrize(
    ("by", "name"),
    [("user", "pearson"), ("item", "pearson"), ("user", "msd"), ("item", "cosine")],
)
def test_similarities_match_brute_force(lopsided, by, name, hot_degree):
    ratings = brute_force.profiles(SKEWED_CELLS, by)
    scores = {
        (a, b): brute_force.similarity(name, ratings[a], ratings[b])
        for a, b in product(ratings, ratings)
        if a != b
    }
    actual = rows(
        neighbours(Profiles.of(lopsided, by, hot_degree=hot_degree), MEASURES[name])
    )
    expected = {
        pair: score for pair, score in sorted(scores.items()) if score is not None
    }
    assert [(a, b) for a, b, _, _ in actual] == list(expected)
    assert [score for *_, score in actual] == pytest.approx(
        list(expected.values()), abs=1e-8
    )
    assert all(
        n_common == len(ratings[a].keys() & ratings[b].keys())
        for a, b, n_common, _ in actual
    )


@pytest.mark.parametrize("hot_degree", [HOT_DEGREE, LOW_DEGREE])
@pytest.mark.parametrize(
    ("by", "names", "ks", "positive_only"),
    [
        ("user", ("pearson", "cosine", "msd", "euclid_all"), None, True),
        ("user", ("pearson", "cosine", "msd"), (1, 3), True),
        ("item", ("pearson",), None, False),
        ("item", ("euclid",), (2,), True),
    ],
)
def test_predictions_match_brute_force(
    spark, lopsided, by, names, ks, positive_only, hot_degree
):
    pairs = list(product([*range(0, 36, 5), 90, 99], [*range(3, 28, 4), 90, 99]))
    pairs_df = frame(spark, "user long, item long", pairs)
    measures = [MEASURES[name].rounded() for name in names]
    actual = rows(
        predict_grid(
            lopsided,
            pairs_df,
            by,
            measures,
            ks,
            positive_only=positive_only,
            hot_degree=hot_degree,
        )
    )
    assert len(actual) == len(pairs) * len(names) * len(ks or [0])
    for user, item, name, k, *result in actual:
        assert result == pytest.approx(
            brute_force.predict(
                SKEWED_CELLS, (user, item), by, name, k or None, positive_only
            )
        )


def test_normalised_predictions_are_independent_of_hot_key_threshold(spark, lopsided):
    pairs_df = frame(spark, "user long, item long", product(range(36), (3, 11, 12)))
    default_df, low_threshold_df = (
        predict_normalised(
            lopsided,
            pairs_df,
            "user",
            MSD.rounded(),
            4,
            (1, 5),
            z_scores=True,
            hot_degree=degree,
        )
        for degree in (HOT_DEGREE, LOW_DEGREE)
    )
    assert_same_rows(low_threshold_df, default_df)


@pytest.mark.parametrize("long_list", [LONG_LIST, 5])
@pytest.mark.parametrize(
    ("by", "name"), [("user", "pearson"), ("user", "msd"), ("item", "euclid_squared")]
)
def test_recommendations_match_brute_force(lopsided, by, name, long_list):
    recommender = Recommender.fit(
        lopsided, by, MEASURES[name].rounded(), hot_degree=min(long_list, HOT_DEGREE)
    )
    actual = rows(replace(recommender, long_list=long_list).top(3))
    assert actual == [
        pytest.approx(row, abs=2e-9)
        for row in brute_force.recommend(SKEWED_CELLS, by, name, 3)
    ]


def test_co_rating_self_join_skips_hot_item(spark):
    n_users = 3_000
    cells = {
        (user, item): 1.0 + (user + item) % 5
        for user in range(n_users)
        for item in (-1, user // 3)
    }
    joined_df = Profiles.of(make_cells_df(spark, cells), "user").co_ratings(
        skip_anchors=True
    )
    assert joined_df.count() == 3 * n_users


def test_centred_recommendations_are_independent_of_hot_key_threshold(lopsided):
    low_threshold_model = replace(
        Recommender.mean_centred(lopsided, MSD.rounded(), LOW_DEGREE), long_list=5
    )
    assert_same_rows(
        low_threshold_model.top(3),
        Recommender.mean_centred(lopsided, MSD.rounded()).top(3),
    )


def test_target_user_recommendations_with_hot_keys_match_brute_force(spark, lopsided):
    targets_df = frame(spark, "user long", [(0,), (5,), (17,), (90,)])
    actual = rows(
        Recommender.fit(lopsided, "user", COSINE.rounded(), targets_df, LOW_DEGREE).top(
            4
        )
    )
    expected = [
        row
        for row in brute_force.recommend(SKEWED_CELLS, "user", "cosine", 4)
        if row[0] in (0, 5, 17, 90)
    ]
    assert actual == [pytest.approx(row, abs=2e-9) for row in expected]


def test_undefined_similarities_are_null(spark):
    cells = {
        (1, 1): 10 / 3,
        (1, 2): 10 / 3,
        (1, 3): 10 / 3,
        (2, 1): 1.0,
        (2, 2): 2.0,
        (2, 3): 4.0,
        (3, 1): 0.0,
    }
    result_df = similarities(
        Profiles.of(make_cells_df(spark, cells), "user"), [PEARSON, COSINE]
    ).where("subject < other")
    assert rows(result_df) == [
        (1, 2, 3, None, pytest.approx(7 / 63**0.5)),
        (1, 3, 1, None, None),
        (2, 3, 1, None, None),
    ]


def test_correlation_is_undefined_for_long_constant_profile(spark):
    cells = {
        (user, item): (0.1, 2.531, user % 7)[item]
        for user in range(5_000)
        for item in range(3)
    }
    assert neighbours(
        Profiles.of(make_cells_df(spark, cells), "item"), PEARSON
    ).isEmpty()


def test_prediction_is_null_when_weights_sum_to_zero(spark):
    cells = {
        (1, 1): 1.0,
        (1, 2): 1.0,
        (1, 3): 5.0,
        (2, 1): 5.0,
        (2, 2): 5.0,
        (2, 3): 1.0,
        (3, 2): 4.0,
        (3, 3): 2.0,
    }
    pairs_df = frame(spark, "user long, item long", [(3, 1), (None, 1)])
    predictions_df = predict(
        make_cells_df(spark, cells), pairs_df, "item", PEARSON, positive_only=False
    )
    assert rows(predictions_df) == [(None, 1, None, 0), (3, 1, None, 2)]


def test_custom_measure_supports_sums_or_aggregate_function(critics):
    sum_measure = Measure("manhattan", {"gap": "abs(x - y)"}, "1 / (1 + gap)")
    aggregate_result_df = recommend(
        critics, "item", lambda x, y: 1 / (1 + F.sum(F.abs(x - y))), 2
    )
    assert_same_rows(aggregate_result_df, recommend(critics, "item", sum_measure, 2))


def test_invalid_settings_raise_value_error(critics):
    with pytest.raises(ValueError, match="unknown similarity measure"):
        get_measure("jaccard")
    with pytest.raises(ValueError, match="by 'user' or by 'item'"):
        Profiles.of(critics, "film")
    with pytest.raises(ValueError, match="disjoint"):
        predict(critics, critics, "user", EUCLID_ALL, k=3)


@pytest.mark.parametrize("name", ["pearson", "euclid"])
def test_incremental_similarities_match_full_rebuild(spark, output_dir, name):
    schema = "user long, item long, rating double"
    events = [(*pair, rating) for pair, rating in SKEWED_CELLS.items()]
    batches = [
        events[::2],
        events[1::2] + [(5, 3, 1.0), (5, 3, 2.0)],
        [(u, i, 5.0) for u, i, _ in events[::7]],
    ]
    store = SimilarityStore(spark, output_dir, MEASURES[name])
    for batch_id in (0, 1, 1, 2, 1):
        store.merge(frame(spark, schema, batches[batch_id]), batch_id)
    cells_df = (
        frame(spark, schema, sum(batches, []))
        .groupBy("user", "item")
        .agg(F.avg("rating").alias("rating"))
    )
    rebuilt_df = neighbours(Profiles.of(cells_df, "item"), MEASURES[name])
    assert_same_rows(store.similarities().dropna(), rebuilt_df.where("subject < other"))


def test_merges_rating_batches_from_data_dir(spark, data_dir, output_dir):
    for batch_id, ratings in enumerate(
        [[(1, 1, 1.0), (1, 2, 3.0)], [(2, 1, 4.0), (2, 2, 5.0), (2, 3, 45.0)]]
    ):
        write_table(data_dir, "movie_ratings", ratings)
        merged_df = merge_rating_delivery(
            spark, data_dir, output_dir, delivery=batch_id
        )
    assert rows(merged_df) == [(1, 2, 2, 1 / 6)]


def test_retry_completes_partial_merge(spark, output_dir, monkeypatch):
    schema = "user long, item long, rating double"
    store = SimilarityStore(spark, output_dir, MSD)
    store.merge(frame(spark, schema, [(1, 1, 1.0), (1, 2, 3.0)]), 0)
    batch_df = frame(spark, schema, [(1, 1, 3.0)])
    with monkeypatch.context() as patch:
        patch.setattr(store.cells, "upsert", lambda *_: None)
        store.merge(batch_df, 1)
    store.merge(batch_df, 1)
    assert rows(store.similarities()) == [(1, 2, 1, 0.5)]
    assert rows(store.cells.read()) == [(1, 1, 4.0, 2), (1, 2, 3.0, 1)]


def test_store_rejects_stale_or_reused_batch_id_and_measure_mismatch(spark, output_dir):
    first_df, other_df = (
        frame(spark, "user long, item long, rating double", [(1, 1, rating)])
        for rating in (1.0, 2.0)
    )
    SimilarityStore(spark, output_dir, MSD).merge(first_df, 3)
    for batch_id in (2, 3):
        with pytest.raises(ValueError, match="used up"):
            SimilarityStore(spark, output_dir, MSD).merge(other_df, batch_id)
    with pytest.raises(ValueError, match="another measure"):
        SimilarityStore(spark, output_dir, COSINE).merge(other_df, 4)


def test_refresh_with_changed_ratings_in_same_dir_matches_fresh_run(
    spark, data_dir, output_dir
):
    for rating, similarity, n_stores in ((3.0, 0.2, 1), (3.0, 0.2, 1), (2.0, 0.5, 2)):
        write_table(data_dir, "movie_ratings", [(1, 1, 1.0), (1, 2, rating)])
        assert rows(movie_similarity_refresh(spark, data_dir, output_dir)) == [
            (1, 2, 1, similarity, None)
        ]
        assert len(list(Path(output_dir).iterdir())) == n_stores


def test_rating_csv_with_string_ids_gives_textbook_scores(spark, data_dir):
    lines = [
        f"{critic},{film},{rating or ''},x"
        for critic, row in CRITICS.items()
        for film, rating in zip(FILMS, row)
    ]
    Path(data_dir, "critics.csv").write_text("\n".join(["who,what,stars,note", *lines]))
    actual = rows(recommend_from_rating_files(spark, data_dir, users=["Toby"]))
    assert [
        (method, film, round(score, 3)) for method, _, _, film, score in actual
    ] == [
        ("item_based", "night", 3.183),
        ("item_based", "luck", 2.598),
        ("item_based", "lady", 2.473),
        ("user_based", "night", 3.348),
        ("user_based", "lady", 2.833),
        ("user_based", "luck", 2.531),
    ]


def test_near_zero_positive_weight_gives_prediction(spark):
    cells_df = make_cells_df(spark, {(1, 1): 0.0, (1, 2): 50_000.0, (2, 1): 4.0})
    measure = MEASURES["euclid_squared"]
    pairs_df = frame(spark, "user long, item long", [(2, 2)])
    neighbours_df = neighbours(Profiles.of(cells_df, "item"), measure)
    assert rows(predict(cells_df, pairs_df, "item", measure, positive_only=False)) == [
        (2, 2, 4.0, 1)
    ]
    assert rows(
        predict_from_item_table(cells_df, neighbours_df, pairs_df, measure.is_signed)
    ) == [(2, 2, 4.0, 1)]
    assert rows(recommend(cells_df, "item", measure, 1)) == [(2, 1, 2, 4.0, 1)]


@pytest.mark.parametrize("ks", [None, (3,)])
def test_predictions_with_multiple_hot_items_match_brute_force(spark, ks):
    cells = make_hot_item_cells(60, 3)
    names = ["pearson", "msd", *([] if ks else ["euclid_all"])]
    cells_df = make_cells_df(spark, cells)
    pairs_df = frame(
        spark, "user long, item long", product(range(0, 60, 4), range(-3, 5))
    )
    assert (
        Profiles.of(
            cells_df, "user", hot_degree=LOW_DEGREE, max_anchors=MAX_ANCHORS
        ).n_anchors
        == 3
    )
    result_df = predict_grid(
        cells_df,
        pairs_df,
        "user",
        [MEASURES[name].rounded() for name in names],
        ks,
        hot_degree=LOW_DEGREE,
    )
    for user, item, name, k, *result in rows(result_df):
        assert result == pytest.approx(
            brute_force.predict(cells, (user, item), "user", name, k or None)
        )


@pytest.mark.parametrize(("name", "n_blockbusters"), [("pearson", 3), ("msd", 2)])
def test_recommendations_with_multiple_hot_items_match_brute_force(
    spark, name, n_blockbusters
):
    cells = make_hot_item_cells(60, n_blockbusters)
    recommender = Recommender.fit(
        make_cells_df(spark, cells),
        "user",
        MEASURES[name].rounded(),
        hot_degree=LOW_DEGREE,
    )
    expected = brute_force.recommend(cells, "user", name, 3)
    assert rows(replace(recommender, long_list=9).top(3)) == [
        pytest.approx(row, abs=2e-9) for row in expected
    ]


@pytest.mark.parametrize("n_blockbusters", [2, 3])
def test_shuffle_with_multiple_hot_items_scales_linearly_with_user_count(
    spark, configure, n_blockbusters
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_job(cells_df):
        if n_blockbusters == 3:
            return predict(
                cells_df,
                cells_df.select("user", "item"),
                "user",
                MSD.rounded(),
                5,
                hot_degree=100,
            ).collect()
        recommender = Recommender.fit(
            cells_df, "user", PEARSON.rounded(), hot_degree=100
        )
        return replace(recommender, long_list=100).top(3).collect()

    input_dfs = (
        make_cells_df(spark, make_hot_item_cells(n_users, n_blockbusters))
        for n_users in (1_500, 3_000)
    )
    n_shuffled_small, n_shuffled_large = (
        count_shuffled_rows(spark, partial(run_job, df)) for df in input_dfs
    )
    assert 1.2 < n_shuffled_large / n_shuffled_small < 2.3


@pytest.mark.parametrize("by", ["user", "item"])
def test_recommendations_including_disjoint_profiles_match_brute_force(lopsided, by):
    expected = brute_force.recommend(SKEWED_CELLS, by, "euclid_all", 3)
    assert rows(recommend(lopsided, by, EUCLID_ALL.rounded(), 3)) == [
        pytest.approx(row, abs=2e-9) for row in expected
    ]


def test_dense_knn_predictions_match_brute_force(spark, lopsided, monkeypatch):
    monkeypatch.setattr(
        dense_neighbours, "nearest", partial(dense_neighbours.nearest, tile_subjects=10)
    )
    pairs_df = frame(
        spark,
        "user long, item long",
        product([*range(0, 36, 3), 90, 99], [*range(3, 28, 4), 90, 99]),
    )
    measures = [
        MEASURES[name].rounded()
        for name in ("pearson", "cosine", "msd", "euclid", "euclid_squared")
    ]
    for user, item, name, k, *result in rows(
        predict_grid(lopsided, pairs_df, "user", measures, (1, 4), dense=True)
    ):
        assert result == pytest.approx(
            brute_force.predict(SKEWED_CELLS, (user, item), "user", name, k)
        )


@pytest.mark.parametrize("name", ["pearson", "euclid"])
def test_popular_items_are_aggregated_without_shuffling_every_co_rating(
    spark, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(8)
    rated_pairs = np.argwhere(rng.random((120, 50)) < 0.6).tolist()
    cells = {(user, item): float(rng.uniform(1, 5)) for user, item in rated_pairs}
    cells |= {
        (120, item): rating for (user, item), rating in cells.items() if user == 0
    }
    ratings = brute_force.profiles(cells, "user")
    actual = []
    profiles = Profiles.of(
        make_cells_df(spark, cells), "user", hot_degree=40, max_anchors=MAX_ANCHORS
    )
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(rows(neighbours(profiles, MEASURES[name].rounded()))),
    )
    expected = [
        brute_force.similarity(name, ratings[a], ratings[b])
        for a, b in product(ratings, ratings)
        if a != b
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=2e-9)
    assert profiles.n_popular == 50
    assert n_shuffled < 8 * len(cells) + len(actual) < sum(row[2] for row in actual) / 5


@pytest.mark.parametrize("dense_one_in", [0, 8, 10**6])
def test_popular_and_other_hot_keys_aggregate_correctly_in_sparse_and_dense_tiles(
    lopsided, monkeypatch, dense_one_in
):
    monkeypatch.setattr(tile_products, "_DENSE_ONE_IN", dense_one_in)
    monkeypatch.setattr(tile_products, "_PAIRS_PER_STEP", 7)
    monkeypatch.setattr(overlaps, "POPULAR_ONE_IN", 4)
    profiles = Profiles.of(lopsided, "user", hot_degree=4)
    measures = [PEARSON, COSINE, MSD]
    assert 1 < profiles.n_popular < profiles.n_hot
    assert_same_rows(
        similarities(profiles, measures),
        similarities(Profiles.of(lopsided, "user"), measures),
    )


def msd(x, y):
    return 1 / (1 + np.mean((x - y) ** 2))


def euclid_squared(x, y):
    return 1 / (1 + F.sum((x - y) ** 2))


@pytest.mark.parametrize(
    ("by", "measures", "ks", "positive_only"),
    [
        ("user", [SPEARMAN, make_udf_measure(msd), COSINE], (1, 3), True),
        ("item", [SPEARMAN, euclid_squared], None, False),
    ],
)
def test_predictions_with_mixed_measure_types_match_brute_force(
    spark, lopsided, by, measures, ks, positive_only
):
    pairs = list(product([*range(0, 36, 5), 90, None], [*range(3, 28, 4), 99]))
    pairs_df = frame(spark, "user long, item long", pairs)
    rounded = [get_measure(spec).rounded() for spec in measures]
    actual = rows(
        predict_grid(lopsided, pairs_df, by, rounded, ks, positive_only=positive_only)
    )
    assert len(actual) == len(pairs) * len(measures) * len(ks or [0])
    for user, item, name, k, *result in actual:
        assert result == pytest.approx(
            brute_force.predict(
                SKEWED_CELLS, (user, item), by, name, k or None, positive_only
            )
        )
