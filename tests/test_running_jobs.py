"""Tests for the CLI, job options, and the query plans that jobs produce."""

import re
import threading

import pytest

from likemind.cli import build_parser, discover_jobs, main
from likemind.operators.ratings import with_mean
from likemind.plans import (
    articles,
    movie_neighbours,
    movie_ratings,
    movie_requests,
    saved_models,
    scores,
)
from likemind.session import without_aqe
from tests.support import rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_job_runs_from_cli(spark, tiny_dir, output_dir, tmp_path):
    user = movie_ratings.read_cells(spark, tiny_dir).first().user
    options = [
        "--output-dir",
        output_dir,
        "--measure",
        "cosine",
        "--n",
        "2",
        "--users",
        f"[{user}]",
    ]
    main(
        [
            "movie_user_based_recommendations",
            tiny_dir,
            *options,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    output_rows = rows(spark.read.parquet(f"{output_dir}/recommendations"))
    assert [row[:2] for row in output_rows] == [(user, 1), (user, 2)]
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == output_rows


def test_json_model_settings_are_merged_with_defaults():
    options = [
        "--settings",
        '{"factors": 8}',
        "--weights",
        '{"VIEW": 2}',
        "--output-dir",
        "2024",
    ]
    args = build_parser().parse_args(
        ["article_implicit_recommendations", "data", *options]
    )
    assert (args.settings.factors, args.settings.iterations) == (8, 50)
    assert (args.weights, args.output_dir) == ({"VIEW": 2}, "2024")


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_later_run_reuses_saved_similarities(spark, tiny_dir, output_dir, monkeypatch):
    job = movie_neighbours.movie_item_based_recommendations
    first_run = rows(job(spark, tiny_dir, output_dir))
    monkeypatch.delattr(movie_neighbours, "neighbours")
    assert (
        rows(
            job(
                spark,
                tiny_dir,
                similarities_dir=f"{output_dir}/similarities",
                users=[first_run[0][0]],
            )
        )
        == first_run[:5]
    )


@pytest.mark.parametrize(
    "job",
    [
        movie_neighbours.movie_mean_centered_recommendations,
        movie_neighbours.movie_item_similarities,
        movie_requests.request_knn_basic,
        saved_models.saved_article_audiences,
        articles.article_event_type_counts,
        scores.scores_roc_curves,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(
    spark, tiny_dir, capsys, monkeypatch, job
):
    original_write = type(spark.range(0)).write

    def explain_and_write(df):
        df.explain("formatted")
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_write))
    plan = get_query_plan(job(spark, tiny_dir), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(movie_ratings.read_cells(spark, tiny_dir), capsys)
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "rated_at" not in plan
    assert "user_agent" not in get_query_plan(
        articles.read_strengths(spark, tiny_dir), capsys
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    result_df = with_mean(
        spark.range(30_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS user", "rand(1) AS rating"
        )
    )
    assert len(result_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_without_aqe_preserves_config_and_does_not_affect_other_queries(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "7"})
    digits_df = spark.range(100).selectExpr("id % 10 AS digit")
    non_adaptive_df, adaptive_df = (
        df.groupBy("digit").count() for df in (without_aqe(digits_df), digits_df)
    )
    assert sorted(non_adaptive_df.collect()) == sorted(adaptive_df.collect())
    assert (
        non_adaptive_df.rdd.getNumPartitions(),
        adaptive_df.rdd.getNumPartitions(),
    ) == (7, 1)
