"""Tests that streaming results match batch results regardless of input order, micro-batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from likemind.sources.upserts import UpsertTable
from likemind.streaming import jobs, jobs_sql
from likemind.streaming.runner import STATE_DEFAULTS
from tests.support import assert_same_rows, rows, run_sql, write_table


@pytest.mark.parametrize(
    ("table", "follow", "fixed_input", "statement"),
    [
        (
            "article_events",
            jobs.follow_article_strengths,
            "catalogue_dir",
            jobs_sql.ARTICLE_STRENGTHS,
        ),
        (
            "movie_ratings",
            jobs.follow_movie_rating_cells,
            None,
            jobs_sql.MOVIE_RATING_CELLS,
        ),
        (
            "rating_requests",
            jobs.follow_rating_requests,
            "ratings_dir",
            jobs_sql.REQUEST_SCORING,
        ),
        (
            "training_logs",
            jobs.follow_best_checkpoints,
            None,
            jobs_sql.BEST_CHECKPOINTS,
        ),
    ],
    ids=["strengths", "cells", "requests", "checkpoints"],
)
def test_out_of_order_stream_matches_batch_result(
    spark, tiny_dir, data_dir, output_dir, table, follow, fixed_input, statement
):
    source = pq.read_table(Path(tiny_dir, f"{table}.parquet"))
    options = {fixed_input: tiny_dir} if fixed_input else {}
    for file_index, row_indices in enumerate(
        np.array_split(np.random.default_rng(4).permutation(len(source)), 3)
    ):
        pq.write_table(
            source.take(row_indices), Path(data_dir, f"{file_index}.parquet")
        )
        if file_index > 0:
            follow(spark, data_dir, output_dir, files_per_batch=1, **options)
    assert_same_rows(
        follow(spark, data_dir, output_dir, **options), run_sql(tiny_dir, statement)
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


@pytest.mark.parametrize("after_writing", [False, True])
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, data_dir, output_dir, monkeypatch, after_writing
):
    original_upsert = UpsertTable.upsert

    def crash_in_second_batch(table, changes, version):
        if version == 0 or after_writing:
            original_upsert(table, changes, version)
        if version == 1:
            raise InterruptedError

    for i, rating in enumerate((1.0, 2.0, 4.5)):
        write_table(
            data_dir, "movie_ratings", [(1, 1, rating), (2, i, 3.0)], f"delivery{i}"
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", crash_in_second_batch)
        jobs.follow_movie_rating_cells(spark, data_dir, output_dir, files_per_batch=1)
    cells_df = jobs.follow_movie_rating_cells(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert rows(cells_df) == [
        (1, 1, 2.5, 3),
        (2, 0, 3.0, 1),
        (2, 1, 3.0, 1),
        (2, 2, 3.0, 1),
    ]


def test_redelivered_request_is_deduplicated(spark, tiny_dir, data_dir, output_dir):
    for file_name in ("first", "again"):
        write_table(data_dir, "rating_requests", [(1, None, 7)], file_name)
        jobs.follow_rating_requests(spark, data_dir, output_dir, ratings_dir=tiny_dir)
    assert spark.read.parquet(f"{output_dir}/answers").count() == 1


def test_unknown_events_are_quarantined_once_across_restarts(
    spark, tiny_dir, data_dir, output_dir
):
    for file_name, event_type in (("first", "UNFOLLOW"), ("second", None)):
        write_table(
            data_dir, "article_events", [(1, 1, event_type), (1, 1, "VIEW")], file_name
        )
        jobs.follow_article_strengths(
            spark, data_dir, output_dir, catalogue_dir=tiny_dir
        )
    assert rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("event_type")
    ) == [(None,), ("UNFOLLOW",)]
