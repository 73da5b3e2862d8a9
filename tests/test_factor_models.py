"""Tests for factor models: solvers against NumPy, fits on synthetic data, and jobs on sample tables."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from likemind.functions.ridge import Gram, Ridge
from likemind.operators import least_squares
from likemind.operators.factor_model import FactorModel, similar_items
from likemind.operators.factorization import (
    Settings,
    fit_biased,
    fit_implicit,
    fit_nonnegative,
    fit_with_implicit_feedback,
)
from likemind.operators.least_squares import AXES, BlockedCells, gram_matrix
from likemind.operators.rating_metrics import error_summary
from likemind.plans import articles, common, jokes, movie_factors, saved_models
from likemind.plans.movie_ratings import read_cells
from likemind.session import run_concurrently
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_cells_df,
    frame,
    rows,
    collect_stage_metrics,
    write_table,
)

FAST_SETTINGS = Settings(factors=4, iterations=4, penalty=0.05)
# Every user and item in the synthetic data exceeds this chunk size, so each is split across tasks.
CHUNKED_SETTINGS = replace(FAST_SETTINGS, chunk_cells=8)
FAST_IMPLICIT_SETTINGS = Settings(factors=20, iterations=6, flat_penalty=True)


@pytest.fixture(scope="module")
def planted(spark):
    """Return train and test splits of a noisy rank-2 rating matrix with biases and 64-bit IDs."""
    rng = np.random.default_rng(2)
    baselines = 3 + rng.normal(0, 0.3, (80, 1)) + rng.normal(0, 0.3, 40)
    true_ratings = baselines + rng.normal(size=(80, 2)) @ rng.normal(0, 0.5, (2, 40))
    ratings = np.clip(true_ratings + rng.normal(0, 0.1, true_ratings.shape), 1, 5)
    is_test = rng.random(true_ratings.shape) < 0.3
    return [
        make_cells_df(
            spark,
            {
                (int(u) << 40, -int(i)): ratings[u, i]
                for u, i in np.argwhere(is_test == test_flag)
            },
        )
        for test_flag in (False, True)
    ]


def matrix(pdf: pd.DataFrame, column: str = "factors") -> np.ndarray:
    return np.stack(pdf[column])


@pytest.mark.parametrize("chunk_cells", [1_000, 3])
def test_als_half_step_solves_normal_equations(spark, chunk_cells):
    cells = brute_force.make_skewed_cells()
    vectors = np.random.default_rng(3).normal(size=(91, 3))
    user_factors_df = frame(
        spark, "user long, factors array<double>", enumerate(vectors)
    )
    gram = gram_matrix(user_factors_df, 3)
    np.testing.assert_allclose(gram, vectors.T @ vectors)
    blocked = BlockedCells(
        make_cells_df(spark, cells).withColumn("rating", 1 + F.col("rating")),
        chunk_cells=chunk_cells,
    )
    item_factors = dict(
        blocked.solve("item", Ridge(3, 0.1, implicit=True), user_factors_df).collect()
    )
    for item, user_ratings in brute_force.profiles(cells, "item").items():
        v = vectors[list(user_ratings)]
        r = np.array(list(user_ratings.values()))
        expected = np.linalg.solve(
            gram + v.T @ (v * r[:, None]) + 0.1 * len(r) * np.eye(3), v.T @ (1 + r)
        )
        np.testing.assert_allclose(item_factors[item], expected)


@pytest.mark.parametrize(
    ("fit", "settings"),
    [
        (fit_biased, FAST_SETTINGS),
        (fit_biased, CHUNKED_SETTINGS),
        (fit_with_implicit_feedback, FAST_SETTINGS),
    ],
)
def test_biased_models_recover_synthetic_ratings(planted, fit, settings):
    train_df, test_df = planted
    metrics = error_summary(fit(train_df, (1, 5), settings).predict(test_df)).first()
    assert metrics.n_scored == metrics.n_total
    assert metrics.rmse < 0.45 * test_df.agg(F.stddev("rating")).first()[0]


@pytest.mark.parametrize("settings", [FAST_SETTINGS, CHUNKED_SETTINGS])
def test_nonnegative_factors_recover_synthetic_ratings(planted, settings):
    train_df, test_df = planted
    model = fit_nonnegative(train_df, settings)
    assert (
        min(
            matrix(factors_df.toPandas()).min()
            for factors_df in (model.users, model.items)
        )
        >= 0
    )
    assert (
        error_summary(model.predict(test_df)).first().rmse
        < 0.6 * test_df.agg(F.stddev("rating")).first()[0]
    )


@pytest.mark.parametrize("settings", [FAST_SETTINGS, CHUNKED_SETTINGS])
def test_implicit_models_recommend_unseen_items_within_user_cluster(spark, settings):
    clicks = {
        (u, i): 1.0
        for u in range(60)
        for i in range(45)
        if u % 3 == i % 3 and (u * 7 + i) % 5
    }
    seen_df = make_cells_df(spark, clicks)
    recommendations = rows(
        fit_implicit(seen_df, replace(settings, factors=3)).recommend(seen_df, 2)
    )
    assert len(recommendations) == 120
    assert all(
        user % 3 == item % 3 and (user, item) not in clicks
        for user, _, item, _ in recommendations
    )


@pytest.mark.parametrize(
    "fit",
    [partial(fit_with_implicit_feedback, scale=(1, 5)), fit_nonnegative, fit_implicit],
)
def test_factors_are_independent_of_chunking_and_gram_aggregation(
    spark, fit, monkeypatch
):
    cells_df = make_cells_df(spark, brute_force.make_skewed_cells())
    settings = replace(FAST_SETTINGS, iterations=3)
    unchunked = fit(cells_df, settings=settings)
    monkeypatch.setattr(least_squares, "_DIRECT_GRAM_BLOCKS", 1)
    chunked = fit(cells_df, settings=replace(settings, chunk_cells=8))
    assert_same_rows(chunked.users, unchunked.users)
    assert_same_rows(chunked.items, unchunked.items)


def test_nonnegative_solutions_satisfy_kkt_conditions():
    rng = np.random.default_rng(5)
    solver = Ridge(6, 0.01, flat_penalty=True, nonnegative=True)
    features = rng.normal(size=(500, 9, 6))
    ratings = rng.normal(size=(500, 9))
    vectors, error, _ = solver.solve(solver.sums(features, ratings, np.full(500, 9)))
    residuals = np.einsum("ecf,ef->ec", features, vectors) - ratings
    gradients = np.einsum("ecf,ec->ef", features, residuals) + 0.01 * vectors
    assert min(vectors.min(), gradients.min()) > -1e-9
    assert np.abs(vectors * gradients).max() < 1e-9
    assert error == pytest.approx((residuals**2).sum())


def test_conjugate_gradient_loss_matches_exact_solver(spark):
    rng = np.random.default_rng(7)
    strengths = rng.integers(1, 6, (150, 90)) * (rng.random((150, 90)) < 0.1)
    cells_df = make_cells_df(
        spark,
        {(int(u), int(i)): float(strengths[u, i]) for u, i in np.argwhere(strengths)},
    )

    def fit_and_compute_loss(steps):
        model = fit_implicit(
            cells_df,
            Settings(10, 20, tolerance=0, flat_penalty=True, gradient_steps=steps),
        )
        users, items = (
            np.array([vector for _, vector in rows(df)])
            for df in (model.users, model.items)
        )
        weighted_errors = (
            np.maximum(15 * strengths, 1) * ((strengths > 0) - users @ items.T) ** 2
        )
        return weighted_errors.sum() + 0.1 * (
            np.square(users).sum() + np.square(items).sum()
        )

    exact_loss, iterative_loss = run_concurrently(
        spark, fit_and_compute_loss, (0, Settings().gradient_steps)
    )
    assert iterative_loss != exact_loss
    assert iterative_loss == pytest.approx(exact_loss, rel=5e-3)


@pytest.mark.parametrize(
    "options", [{"bias_penalty": 3.0}, {"nonnegative": True}, {"implicit": True}]
)
def test_warm_start_never_increases_loss_and_reports_it_correctly(options):
    rng = np.random.default_rng(6)
    solver = Ridge(5, 0.1, relaxation=1.9, gradient_steps=1, **options)
    features = rng.normal(size=(200, 9, solver.unknowns))
    ratings = rng.uniform(1, 5, (200, 9))
    previous = rng.random((200, solver.unknowns))
    gram = Gram.of(np.cov(rng.normal(size=(5, 9))) * solver.implicit)

    def compute_loss(vectors):
        factors, biases = vectors[:, :5], vectors[:, 5:]
        scores = (
            np.matvec(features[:, :, :5], factors)
            + features[:, :, 5:].sum(2)
            + biases.sum(1, keepdims=True)
        )
        errors = (
            ratings * (1 - scores) ** 2 - scores**2
            if solver.implicit
            else (ratings - scores) ** 2
        )
        return (
            errors.sum(1)
            + np.vecdot(factors, factors @ gram.matrix + 0.9 * factors)
            + 3 * np.vecdot(biases, biases)
        )

    vectors, error, penalty = solver.fit(
        features, ratings, np.full(200, 9), gram, previous
    )
    assert (compute_loss(vectors) <= compute_loss(previous)).all()
    assert error + penalty == pytest.approx(compute_loss(vectors).sum())


def test_chunking_hot_item_adds_no_stages_or_output_records(spark):
    cells_df = make_cells_df(spark, brute_force.make_hot_item_cells(200, 1))
    solvers = dict.fromkeys(AXES, Ridge(3, 0.1))

    def count_stages_and_records(chunk_cells):
        stages = collect_stage_metrics(
            spark,
            partial(
                BlockedCells(cells_df, chunk_cells=chunk_cells).alternate, solvers, 3, 0
            ),
        )
        return len(stages), sum(stage.outputRecords() for stage in stages)

    assert 20 < cells_df.where("item = -1").count() <= 185
    assert count_stages_and_records(20) == count_stages_and_records(185)


def test_early_stopping_rmse_is_close_to_longer_training(planted):
    train_df, test_df = planted
    early_stop_rmse, long_run_rmse = (
        error_summary(
            fit_biased(train_df, (1, 5), Settings(4, penalty=0.05, **limits)).predict(
                test_df
            )
        )
        .first()
        .rmse
        for limits in ({}, {"iterations": 30, "tolerance": 0})
    )
    assert early_stop_rmse != long_run_rmse
    assert early_stop_rmse < 1.01 * long_run_rmse


def test_model_fitted_on_empty_input_predicts_scale_midpoint(planted):
    train_df, test_df = planted
    assert rows(
        fit_biased(train_df.limit(0), (1, 5), FAST_SETTINGS)
        .predict(test_df)
        .select("prediction")
        .distinct()
    ) == [(3.0,)]


def test_saved_model_round_trips_and_checks_provenance(spark, output_dir):
    users_df = frame(
        spark,
        "user string, bias double, factors array<double>",
        [("a", 0.5, [1.0, 2.0])],
    )
    items_df = frame(
        spark, "item long, bias double, factors array<double>", [(7, -0.25, [3.0, 0.5])]
    )
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, output_dir)
    FactorModel(users_df, items_df, 3.0, (1.0, 5.0)).save(output_dir, "monday")
    assert FactorModel.load_if_saved(spark, output_dir, "tuesday") is None
    pairs_df = frame(
        spark, "user string, item long", [("a", 7), ("a", 8), ("b", 7), (None, None)]
    )
    assert rows(FactorModel.load(spark, output_dir).score(pairs_df)) == [
        (None, None, False, False, 3.0, 3.0),
        ("a", 7, True, True, 7.25, 5.0),
        ("a", 8, True, False, 3.5, 3.5),
        ("b", 7, False, True, 2.75, 2.75),
    ]


def test_similar_items_ranks_self_first_for_tied_and_zero_vectors(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [0.0, 0.0]]
    items_df = frame(spark, "item long, factors array<double>", enumerate(vectors))
    actual = rows(similar_items(items_df, 2, itself_first=True).where("item >= 2"))
    assert actual == [(2, 1, 2, 1.0), (2, 2, 0, 1.0), (3, 1, 3, 1.0), (3, 2, 0, 0.0)]


@pytest.mark.parametrize(
    "job", [movie_factors.movie_factor_evaluation, jokes.joke_factor_evaluation]
)
def test_evaluation_jobs_beat_mean_baseline_on_test_set(
    spark, medium_dir, output_dir, job
):
    result = job(spark, medium_dir, output_dir, test_size=0.1).toPandas()
    test_rows = result[result.is_test]
    mae = (test_rows.prediction - test_rows.rating).abs().mean()
    assert len(test_rows) == -(-len(result) // 10)
    assert (
        mae
        < 0.8 * (result[~result.is_test].rating.mean() - test_rows.rating).abs().mean()
    )
    assert spark.read.parquet(f"{output_dir}/errors").where(
        "is_test"
    ).first().mae == pytest.approx(mae)


def test_held_out_ratings_do_not_leak_into_training(spark, data_dir):
    def evaluate(cells):
        write_table(
            data_dir,
            "movie_ratings",
            [(*pair, rating) for pair, rating in cells.items()],
        )
        return movie_factors.movie_factor_evaluation(
            spark, data_dir, factors=3, test_size=20
        )

    cells = brute_force.make_skewed_cells()
    original_df = evaluate(cells)
    perturbed = {
        (row.user_id, row.movie_id): row.rating % 5 + 1
        for row in original_df.where("is_test").collect()
    }
    assert_same_rows(
        evaluate(cells | perturbed).drop("rating"), original_df.drop("rating")
    )


def test_cross_validation_tests_every_cell_once(spark, small_dir):
    folds = movie_factors.movie_factor_cross_validation(spark, small_dir).toPandas()
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    assert (
        set(folds.n_train + folds.n_test)
        == {folds.n_test.sum()}
        == {read_cells(spark, small_dir).count()}
    )
    assert (folds.rmse / folds.baseline_rmse).between(0.4, 0.9).all()
    assert (folds.mae <= folds.rmse).all()


def test_movie_recommendations_match_top_unseen_items_from_saved_model(
    spark, tiny_dir, output_dir
):
    actual = movie_factors.movie_factor_recommendations(
        spark, tiny_dir, output_dir
    ).toPandas()
    model = FactorModel.load(spark, f"{output_dir}/model")
    users = model.users.toPandas()
    items = model.items.toPandas()
    scores = (
        model.mean
        + users.bias.to_numpy()[:, None]
        + items.bias.to_numpy()
        + matrix(users) @ matrix(items).T
    )
    pair_scores = (
        pd.DataFrame(scores.clip(1, 5).round(9), users.user, items.item)
        .stack()
        .rename("score")
    )
    unseen = pair_scores.drop(
        rows(read_cells(spark, tiny_dir).select("user", "item"))
    ).reset_index()
    expected = (
        unseen.sort_values(["user", "score", "item"], ascending=[True, False, True])
        .groupby("user")
        .head(10)
    )
    np.testing.assert_allclose(
        actual.sort_values(["user_id", "rank"]).drop(columns="rank"),
        expected,
        rtol=0,
        atol=1e-8,
    )


def test_exported_factor_tables_reconstruct_ratings(spark, tiny_dir):
    cells = read_cells(spark, tiny_dir).toPandas()

    def get_factor_tables(job):
        entities = (
            job(spark, tiny_dir)
            .toPandas()
            .set_index(["entity_kind", "entity_id"])
            .sort_index()
        )
        return (
            entities.loc["user"].loc[cells.user],
            entities.loc["movie"].loc[cells.item],
        )

    def nrmse(predictions):
        return np.sqrt(np.mean((predictions - cells.rating) ** 2)) / cells.rating.std(
            ddof=0
        )

    def predict(users, movies, user_vectors):
        baselines = (
            users.global_mean.to_numpy()
            + users.bias.to_numpy()
            + movies.bias.to_numpy()
        )
        return baselines + (user_vectors * matrix(movies)).sum(axis=1)

    users, movies = get_factor_tables(movie_factors.movie_factor_tables)
    assert (
        users.n_cells.tolist() == cells.groupby("user").user.transform("size").tolist()
    )
    assert nrmse(predict(users, movies, matrix(users))) < min(
        0.8, nrmse(predict(users, movies, 0))
    )

    users, movies = get_factor_tables(movie_factors.movie_implicit_feedback_factors)
    implicit_sums = (
        pd.DataFrame(matrix(movies, "implicit_factors"))
        .groupby(cells.user)
        .transform("sum")
        .to_numpy()
    )
    combined_factors = (
        matrix(users) + implicit_sums / np.sqrt(users.n_cells.to_numpy())[:, None]
    )
    assert users.implicit_factors.isna().all()
    assert nrmse(predict(users, movies, combined_factors)) < min(
        0.8, nrmse(predict(users, movies, matrix(users)))
    )

    users, movies = get_factor_tables(movie_factors.movie_nonnegative_factors)
    assert matrix(users).shape[1] == 15
    assert nrmse((matrix(users) * matrix(movies)).sum(axis=1)) < 0.85


def test_article_recommendations_reuse_saved_model(
    spark, small_dir, output_dir, monkeypatch
):
    run = partial(
        articles.article_implicit_recommendations,
        spark,
        small_dir,
        output_dir,
        settings=FAST_IMPLICIT_SETTINGS,
    )
    result_df = run()
    initial_rows = rows(result_df)
    pairs_df = articles.to_interaction_columns(result_df)
    assert pairs_df.join(
        articles.read_strengths(spark, small_dir), ["user", "item"]
    ).isEmpty()
    rescored_df = FactorModel.load(spark, f"{output_dir}/model").predict(pairs_df)
    assert rescored_df.where("abs(prediction - score) > 1e-8").isEmpty()
    assert (
        spark.read.parquet(f"{output_dir}/quarantine")
        .where("event_type = 'UNFOLLOW'")
        .count()
        > 0
    )

    def fail_on_refit(*_):
        raise InterruptedError

    monkeypatch.setattr(common, "fit_implicit", fail_on_refit)
    assert rows(run(persons=[initial_rows[0][0]])) == initial_rows[:10]
    with pytest.raises(InterruptedError):
        run(weights={"VIEW": 2})


def test_held_out_articles_rank_far_above_chance(spark, small_dir):
    ranks = articles.article_implicit_holdout_ranks(spark, small_dir).toPandas()
    assert ranks["rank"].between(1, ranks.n_candidates).all()
    assert ranks.percentile.mean() < 30


def test_similar_articles_share_readers(spark, small_dir):
    result = articles.article_implicit_similar_articles(
        spark, small_dir, settings=FAST_IMPLICIT_SETTINGS
    ).collect()
    readers = dict(
        articles.read_strengths(spark, small_dir)
        .groupBy("item")
        .agg(F.collect_set("user"))
        .collect()
    )
    assert all(
        (row.content_id == row.similar_id) == (row.rank == 1) and row.title is not None
        for row in result
    )
    shared_readers = [
        {*readers[row.content_id]} & {*readers[row.similar_id]}
        for row in result
        if row.rank > 1
    ]
    assert np.mean([bool(person_ids) for person_ids in shared_readers]) > 0.6


def test_default_article_recommendations_are_diverse_and_favour_popular_items(
    spark, small_dir
):
    recommendations = articles.article_implicit_recommendations(
        spark, small_dir
    ).toPandas()
    reader_counts = (
        articles.read_strengths(spark, small_dir).toPandas().item.value_counts()
    )
    assert recommendations.content_id.nunique() > 100
    assert recommendations.content_id.map(reader_counts).mean() > reader_counts.mean()


def test_validation_evaluates_each_model_on_every_split(spark, small_dir, output_dir):
    models = {
        kind: {"kind": kind, "iterations": 10}
        for kind in ("implicit_feedback", "nonnegative")
    }
    job = partial(
        movie_factors.movie_factor_model_validation, spark, small_dir, output_dir
    )
    metrics = job(models=models, test_size=0.2, folds=3).toPandas()
    folds = metrics[metrics.split_name != "holdout"].groupby("model_name")
    assert len(metrics) == 8
    assert set(folds.n_test.sum()) == {read_cells(spark, small_dir).count()}
    assert (metrics.rmse / metrics.baseline_rmse).between(0.4, 0.9).all()
    mean_rmse = dict(
        spark.read.parquet(f"{output_dir}/fold_means")
        .select("model_name", "rmse")
        .collect()
    )
    assert mean_rmse == pytest.approx(folds.rmse.mean().to_dict())


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_person_refresh_minimises_loss_and_preserves_other_rows(
    spark, request, tables, output_dir
):
    input_dir = request.getfixturevalue(tables)
    refreshed = saved_models.saved_person_refresh(
        spark, input_dir, output_dir
    ).collect()
    model = saved_models.read_article_model(spark, input_dir)
    items = model.items.toPandas()
    saved_person_ids = set(model.users.toPandas().user)
    strengths = (
        articles.read_strengths(spark, input_dir).join(model.items, "item").toPandas()
    )
    vectors = matrix(items).astype(float)
    assert sorted(row.person_id for row in refreshed) == sorted(set(strengths.user))
    for row in refreshed:
        ratings = (
            items.item.map(
                strengths[strengths.user == row.person_id].set_index("item").rating
            )
            .fillna(0)
            .to_numpy()
        )
        confidence = np.where(ratings > 0, 15 * ratings, 1)
        expected = np.linalg.solve(
            vectors.T * confidence @ vectors + 0.1 * np.eye(20),
            vectors.T @ (15 * ratings),
        )
        np.testing.assert_allclose(row.factors, expected, atol=1e-9)
        assert (row.n_articles, row.is_new) == (
            np.count_nonzero(ratings),
            row.person_id not in saved_person_ids,
        )
    before_df, after_df = map(
        spark.read.parquet,
        (f"{input_dir}/saved_factors.parquet", f"{output_dir}/saved_factors"),
    )
    changed_keys = rows(
        after_df.exceptAll(before_df.select(after_df.columns)).select(
            "entity_id", "entity_kind"
        )
    )
    assert changed_keys == sorted((row.person_id, "person") for row in refreshed)
    assert after_df.count() == before_df.count() + sum(row.is_new for row in refreshed)


@pytest.mark.parametrize(
    ("serve", "option"),
    [
        (saved_models.saved_movie_top_lists, "users"),
        (saved_models.saved_similar_articles, "articles"),
        (saved_models.saved_article_audiences, "articles"),
    ],
)
def test_serving_target_ids_matches_filtered_full_run(spark, tiny_dir, serve, option):
    all_rows = rows(serve(spark, tiny_dir))
    target_ids = [all_rows[0][0], all_rows[-1][0], all_rows[-1][0], 12_345]
    assert rows(serve(spark, tiny_dir, **{option: target_ids})) == [
        row for row in all_rows if row[0] in target_ids
    ]


def test_item_lookups_support_saved_model_with_string_ids_and_no_biases(
    spark, output_dir
):
    users_df = frame(
        spark,
        "user long, factors array<double>",
        [(1, [1.0, 0.0]), (2, [0.0, 9.0]), (3, [2.0, 2.0])],
    )
    items_df = frame(
        spark,
        "item string, factors array<double>",
        [("a", [3, 4]), ("b", [1, 0]), ("0", [0, 0])],
    )
    FactorModel(users_df, items_df).save(f"{output_dir}/model")
    frame(spark, "reader long, book string", [(2, "a")]).write.parquet(
        f"{output_dir}/seen"
    )
    result_df = saved_models.model_item_lookups(
        spark, f"{output_dir}/model", seen_dir=f"{output_dir}/seen", items=["a"]
    )
    assert [row[1:] for row in rows(result_df)] == [
        ("audience", 1, "3", 14.0),
        ("audience", 2, "1", 3.0),
        ("similar", 1, "a", 1.0),
        ("similar", 2, "b", 0.6),
    ]
