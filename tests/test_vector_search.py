"""Tests that compare vector search with brute-force scoring of all pairs."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from likemind.functions.geometry import Distance, DotProduct
from likemind.functions.scan import Shard, rounded
from likemind.operators import vector_index, vector_search
from likemind.operators.vector_index import SHARD_ROWS, IndexStore, VectorIndex, k_means
from likemind.operators.vector_search import count_ahead, nearest, nearest_in
from likemind.plans.saved_models import (
    approx_article_recommendations,
    approx_similar_articles,
    request_movie_lookups,
    saved_article_recommendations,
    saved_similar_articles,
)
from likemind.plans.screening_neighbours import approx_screening_neighbours
from likemind.plans.screenings import screening_standard_scaling
from tests.support import frame, rows, collect_stage_metrics, write_table

GEOMETRIES = [Distance(), DotProduct(), DotProduct(-1.0, 1.5)]


def brute_force_scores(geometry, queries, points):
    return np.array(
        [rounded(geometry.pair_scores(query[None], points)) for query in queries]
    )


def brute_force_top_k(scores, k, excluded):
    return [
        [
            point
            for point in np.argsort(-row, kind="stable")
            if (query, point) not in excluded
        ][:k]
        for query, row in enumerate(scores)
    ]


@pytest.fixture(scope="module")
def vectors():
    """Return queries, clustered points and excluded pairs. A third of the points are duplicates and some are zero."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 5))[rng.integers(12, size=600)] + rng.normal(
        0, 0.2, (600, 5)
    )
    points[::3], points[7::90] = points[0], 0
    queries = np.vstack([points[:25], rng.normal(size=(25, 5))])
    excluded = set(map(tuple, rng.integers(0, (50, 600), (3_000, 2)).tolist()))
    return (
        queries,
        points,
        excluded
        | {(0, point) for point in range(2, 600)}
        | {(1, point) for point in range(600)},
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.data(), st.sampled_from(GEOMETRIES), st.integers(1, 6), st.integers(1, 8))
def test_shard_top_k_matches_brute_force_with_ties(data, geometry, k, block_rows):
    discrete_values = st.sampled_from([-3.0, -1.0, -0.1, 0.0, 0.1, 0.3, 1.0, 2.0])
    points = data.draw(
        arrays(
            float, st.tuples(st.integers(1, 60), st.just(3)), elements=discrete_values
        )
    )
    queries = data.draw(arrays(float, (6, 3), elements=discrete_values))
    excluded = data.draw(
        st.sets(st.tuples(st.integers(0, 5), st.integers(0, len(points) - 1)))
    )
    excluded_indices = np.array(sorted(excluded), dtype=int).reshape(-1, 2).T
    actual = Shard(geometry, points, block_rows).top(
        queries, k, np.full(6, -np.inf), excluded_indices
    )
    assert [row[row >= 0].tolist() for row in actual] == brute_force_top_k(
        brute_force_scores(geometry, queries, points), k, excluded
    )


@pytest.mark.parametrize(
    ("shard_rows", "excluding"), [(SHARD_ROWS, True), (100, True), (100, False)]
)
@pytest.mark.parametrize("geometry", GEOMETRIES)
def test_search_is_exact_regardless_of_sharding(
    spark, vectors, geometry, shard_rows, excluding
):
    queries, points, excluded = vectors
    result_df = nearest(
        frame(spark, "query long, vector array<double>", enumerate(queries)),
        frame(
            spark,
            "point string, vector array<double>",
            [(f"é{n:03}", point) for n, point in enumerate(points)],
        ),
        geometry,
        4,
        (
            frame(
                spark,
                "query long, point string",
                [(q, f"é{p:03}") for q, p in excluded],
            )
            if excluding
            else None
        ),
        shard_rows,
    )
    scores = brute_force_scores(geometry, queries, points)
    assert rows(result_df) == [
        (query, rank, f"é{point:03}", pytest.approx(scores[query, point], abs=1e-9))
        for query, top_points in enumerate(
            brute_force_top_k(scores, 4, excluded if excluding else set())
        )
        for rank, point in enumerate(top_points, 1)
    ]


@pytest.mark.parametrize("shard_rows", [SHARD_ROWS, 100])
def test_count_ahead_matches_sorted_ranks(spark, vectors, shard_rows):
    queries, points, excluded = vectors
    scores = brute_force_scores(DotProduct(), queries, points)
    expected = sorted(
        (query, int(point), rank)
        for query, ranked_points in enumerate(brute_force_top_k(scores, 600, excluded))
        for rank, point in list(enumerate(ranked_points))[::97]
    )
    targets = [
        (query, point, queries[query], scores[query, point])
        for query, point, _ in expected
    ]
    counts_df = count_ahead(
        frame(
            spark, "query long, point long, vector array<double>, floor double", targets
        ),
        frame(spark, "point long, vector array<double>", enumerate(points)),
        DotProduct(),
        frame(spark, "query long, point long", excluded),
        shard_rows,
    )
    assert rows(counts_df) == expected


def test_approximate_search_across_regions_has_high_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 12))[rng.integers(60, size=3_000)] + rng.normal(
        0, 0.6, (3_000, 12)
    )
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    actual = rows(
        nearest(
            points_df.toDF("query", "vector"),
            points_df,
            Distance(),
            5,
            shard_rows=400,
            recall=0.95,
        )
    )
    ground_truth = np.argsort(-brute_force_scores(Distance(), points, points))[:, :5]
    assert len(actual) == 5 * len(points)
    assert (
        0.9
        < np.mean([point in ground_truth[query] for query, _, point, _ in actual])
        < 1
    )


def test_empty_queries_or_points_return_no_rows(spark):
    df = frame(spark, "id long, vector array<double>", [(1, [1.0])])
    for queries_df, points_df in ((df, df.limit(0)), (df.limit(0), df)):
        assert nearest(
            queries_df.toDF("query", "vector"),
            points_df.toDF("point", "vector"),
            Distance(),
            3,
        ).isEmpty()


def test_approximate_similar_articles_have_high_recall(spark, medium_dir):
    exact_pdf = saved_similar_articles(spark, medium_dir).toPandas()
    approx_pdf = approx_similar_articles(spark, medium_dir).toPandas()
    top_k_thresholds = approx_pdf.content_id.map(
        exact_pdf.groupby("content_id").similarity.min()
    )
    assert len(approx_pdf) == len(exact_pdf)
    assert (approx_pdf.similarity >= top_k_thresholds - 1e-6).mean() > 0.97


def test_approximate_neighbours_have_exact_distances_and_high_recall(spark, medium_dir):
    scaled_pdf = (
        screening_standard_scaling(spark, medium_dir)
        .toPandas()
        .set_index("screening_id")
    )
    train_features = np.stack(scaled_pdf[scaled_pdf.split_name == "train"].features)
    approx_pdf = (
        approx_screening_neighbours(spark, medium_dir)
        .toPandas()
        .sort_values(["screening_id", "rank"])
    )
    query_features, neighbour_features = (
        np.stack(scaled_pdf.features[approx_pdf[column]])
        for column in ("screening_id", "neighbour_id")
    )
    exact_distances = np.array(
        [
            np.sort(np.linalg.norm(train_features - row, axis=1))[:11]
            for row in query_features[::11]
        ]
    )
    distances = approx_pdf.distance.to_numpy().reshape(-1, 11)
    np.testing.assert_allclose(
        distances.ravel(),
        np.linalg.norm(query_features - neighbour_features, axis=1),
        atol=1e-7,
    )
    assert (distances <= exact_distances[:, -1:] + 1e-6).mean() > 0.97
    assert (
        approx_pdf.neighbour_outcome.tolist()
        == scaled_pdf.outcome[approx_pdf.neighbour_id].tolist()
    )


def test_approximate_recommendations_have_high_recall_regardless_of_parallelism(
    spark, medium_dir, monkeypatch
):
    exact_pdf = saved_article_recommendations(spark, medium_dir).toPandas()
    approx_rows = rows(approx_article_recommendations(spark, medium_dir))
    top_k_thresholds = exact_pdf.groupby("person_id").score.min().to_dict()
    assert len(approx_rows) == len(exact_pdf)
    assert (
        0.93
        < np.mean(
            [
                score >= top_k_thresholds[person_id] - 1e-6
                for person_id, _, _, score in approx_rows
            ]
        )
        < 1
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 7)
    assert rows(approx_article_recommendations(spark, medium_dir)) == approx_rows


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.sampled_from(GEOMETRIES),
    st.sampled_from([1e-5, 0.2, 1, 1e4]),
    st.integers(1, 16),
)
def test_partial_product_pruning_preserves_top_k_at_any_scale_or_rank(
    seed, geometry, scale, rank
):
    rng = np.random.default_rng(seed)
    points = (
        scale
        * rng.integers(-2, 3, (400, rank))
        @ rng.integers(-1, 2, (rank, 16)).astype(float)
    )
    queries = np.vstack([points[:4], np.zeros(16), rng.normal(size=(4, 16))])
    excluded = set(map(tuple, rng.integers(0, (9, 400), (300, 2)).tolist()))
    actual = Shard(geometry, points, 32).top(
        queries, 3, np.full(9, -np.inf), np.array(sorted(excluded)).T
    )
    assert actual.tolist() == brute_force_top_k(
        brute_force_scores(geometry, queries, points), 3, excluded
    )


def test_pruning_skips_most_full_dot_products_for_clustered_points():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 50)) * np.geomspace(1, 0.1, 50)
    queries, points = np.split(
        centroids[rng.integers(40, size=10_100)] + rng.normal(0, 0.3, (10_100, 50)),
        [100],
    )
    shard = Shard(DotProduct(), points)
    actual = shard.top(queries, 10, np.full(100, -np.inf))
    assert actual.tolist() == brute_force_top_k(
        brute_force_scores(DotProduct(), queries, points), 10, set()
    )
    assert shard.full_products < 0.1 * len(queries) * len(points)


def test_k_means_returns_cluster_means_regardless_of_partitioning(spark):
    points = np.repeat(np.eye(3) * 100, 200, axis=0) + np.random.default_rng(4).normal(
        size=(600, 3)
    )
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    single_partition_model, multi_partition_model = (
        k_means(points_df.repartition(n), 600, Distance(), 12) for n in (1, 5)
    )
    np.testing.assert_allclose(
        single_partition_model.centres, multi_partition_model.centres
    )
    assert (
        np.linalg.norm(
            points
            - single_partition_model.centres[single_partition_model.locate(points)],
            axis=1,
        ).mean()
        < 1.4
    )


def test_saved_index_lookup_prunes_regions_without_reclustering(
    spark, output_dir, monkeypatch
):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(30, 4))[rng.integers(30, size=3_000)] + rng.normal(
        0, 0.05, (3_000, 4)
    )
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    store = IndexStore(output_dir, "", 400)
    store.get("mine", points_df, Distance())
    monkeypatch.delattr(VectorIndex, "build")
    monkeypatch.setattr(vector_index, "k_means", None)
    index = store.get("mine", points_df, Distance())
    actual = []
    query_df = frame(spark, "query long, vector array<double>", [(0, points[7])])
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rows(nearest_in(index, query_df, 5)))
    )
    assert [row[2] for row in actual] == brute_force_top_k(
        brute_force_scores(Distance(), points[7:8], points), 5, set()
    )[0]
    assert "block" in index.points.columns
    assert sum(stage.inputRecords() for stage in stages) < len(points) / 4


def test_index_is_reused_until_model_changes(spark, data_dir, output_dir):
    def save_model(n_movies):
        rng = np.random.default_rng(6)
        entities = [(1, "user"), *((movie, "movie") for movie in range(n_movies))]
        write_table(
            data_dir,
            "saved_factors",
            [(*entity, 0.5, rng.normal(size=50)) for entity in entities],
        )

    def get_index_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(output_dir).rglob("*.parquet")
        }

    write_table(data_dir, "movie_ratings", [])
    save_model(3)
    run_lookup = partial(request_movie_lookups, spark, data_dir, output_dir, movies=[0])
    initial_rows = rows(run_lookup())
    initial_mtimes = get_index_mtimes()
    assert (rows(run_lookup()), get_index_mtimes()) == (initial_rows, initial_mtimes)
    save_model(4)
    assert (len(initial_rows), len(rows(run_lookup()))) == (4, 5)


def test_pruning_skips_nearly_all_full_dot_products_in_low_dimensions():
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(40, 20))
    queries, points = np.split(
        centroids[rng.integers(40, size=20_200)] + rng.normal(size=(20_200, 20)), [200]
    )
    scores = brute_force_scores(DotProduct(), queries, points)
    shard = Shard(DotProduct(), points)
    top_k_thresholds = np.sort(scores)[:, -10]
    assert shard.top(queries, 10, top_k_thresholds).tolist() == brute_force_top_k(
        scores, 10, set()
    )
    assert shard.full_products < 0.001 * scores.size


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.sampled_from(GEOMETRIES),
    st.sampled_from([1e-5, 0.2, 1, 1e4]),
    st.integers(1, 40),
)
def test_half_vector_pruning_in_high_dimensions_preserves_top_k_at_any_scale_or_rank(
    seed, geometry, scale, rank
):
    rng = np.random.default_rng(seed)
    points = (
        scale
        * rng.integers(-2, 3, (400, rank))
        @ rng.integers(-1, 2, (rank, 40)).astype(float)
    )
    queries = np.vstack([points[:4], np.zeros(40), rng.normal(size=(4, 40))])
    excluded = set(map(tuple, rng.integers(0, (9, 400), (300, 2)).tolist()))
    actual = Shard(geometry, points, 32).top(
        queries, 3, np.full(9, -np.inf), np.array(sorted(excluded)).T
    )
    assert actual.tolist() == brute_force_top_k(
        brute_force_scores(geometry, queries, points), 3, excluded
    )


@pytest.mark.parametrize("geometry", GEOMETRIES[1:])
def test_queries_probe_only_high_norm_layers(spark, monkeypatch, geometry):
    rng = np.random.default_rng(11)
    probe_counts = []
    original_route = vector_search._Index.route
    points = rng.normal(size=(2_000, 20)) * rng.lognormal(0, 0.6, (2_000, 1))
    queries = rng.normal(0, 0.02, (60, 20))
    points[:3], queries[0] = 0, 0
    scores = brute_force_scores(geometry, queries, points)
    excluded = {
        (query, int(point)) for query, point in enumerate(scores.argmax(axis=1))
    }

    def route_spy(*args, **kwargs):
        probes = original_route(*args, **kwargs)
        probe_counts.append(sum(probes.demand.values()))
        return probes

    monkeypatch.setattr(vector_search._Index, "route", route_spy)
    queries_df = frame(spark, "query long, vector array<double>", enumerate(queries))
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    actual = rows(
        nearest(
            queries_df,
            points_df,
            geometry,
            3,
            frame(spark, "query long, point long", excluded),
            500,
        )
    )
    assert [row[2] for row in actual] == np.ravel(
        brute_force_top_k(scores, 3, excluded)
    ).tolist()
    assert sum(probe_counts) < 2 * len(queries)


def track_query_fanout(monkeypatch, n_queries: int) -> list[float]:
    """Return a list that records the mean number of shards probed per query as each search pass runs."""
    fanouts = []
    original_visit = vector_search._Index.visit

    def visit_spy(index, probes, *args, **kwargs):
        fanouts.append(
            sum(index.shards[region] * n for region, n in probes.demand.items())
            / n_queries
        )
        return original_visit(index, probes, *args, **kwargs)

    monkeypatch.setattr(vector_search._Index, "visit", visit_spy)
    return fanouts


def test_exact_cosine_search_has_low_query_fanout(spark, monkeypatch):
    points = np.random.default_rng(12).normal(size=(1_200, 20))
    geometry = DotProduct(-1, 1)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    fanouts = track_query_fanout(monkeypatch, 50)
    actual = rows(
        nearest(
            points_df.where("point < 50").toDF("query", "vector"),
            points_df,
            geometry,
            5,
            shard_rows=300,
        )
    )
    assert [row[2] for row in actual] == np.ravel(
        brute_force_top_k(brute_force_scores(geometry, points[:50], points), 5, set())
    ).tolist()
    assert sum(fanouts) <= 2 * 1_200 / 300


def test_ranking_fanout_equals_minimum_shard_count(spark, monkeypatch):
    queries, points = np.split(np.random.default_rng(13).normal(size=(1_240, 20)), [40])
    scores = brute_force_scores(DotProduct(), queries, points)
    fanouts = track_query_fanout(monkeypatch, 40)
    targets = [
        (query, query, vector, scores[query, query])
        for query, vector in enumerate(queries)
    ]
    targets_df = frame(
        spark, "query long, point long, vector array<double>, floor double", targets
    )
    points_df = frame(spark, "point long, vector array<double>", enumerate(points))
    counts_df = count_ahead(targets_df, points_df, DotProduct(), shard_rows=300)
    assert rows(counts_df) == [
        (query, query, (query_scores > query_scores[query]).sum())
        for query, query_scores in enumerate(scores)
    ]
    assert fanouts == [1_200 / 300]
