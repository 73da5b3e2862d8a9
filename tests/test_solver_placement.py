"""Tests for how the ALS solver partitions users and items to reduce shuffle volume."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from likemind.operators import factorization, least_squares
from likemind.operators.communities import compute_community_ranges, with_partition_id
from likemind.operators.factorization import Settings
from likemind.operators.least_squares import AXES, BlockedCells
from tests.support import (
    assert_same_rows,
    make_cells_df,
    make_clustered_cells,
    collect_stage_metrics,
)


def test_community_partitioning_reduces_vector_shuffle(spark, monkeypatch):
    cells_df = make_cells_df(spark, make_clustered_cells(16, 20))
    solvers = dict.fromkeys(AXES, Settings().ridge(bias_penalty=3.0))
    fits, shuffle_ratios = [], []
    for community_threshold in (10**9, 0):
        monkeypatch.setattr(least_squares, "_COMMUNITY_CELLS", community_threshold)
        blocked_cells = BlockedCells(cells_df, chunk_cells=500)
        stages = collect_stage_metrics(
            spark,
            lambda blocked_cells=blocked_cells: fits.append(
                blocked_cells.alternate(solvers, 2, 0)
            ),
        )
        shuffle_ratios.append(
            max(stage.shuffleWriteBytes() for stage in stages) / (320 * 51 * 8)
        )
    # A half-step forwards no existing vectors. Hash partitioning sends each new one to nearly all three other blocks.
    assert shuffle_ratios[1] < 1 < 2.5 < shuffle_ratios[0]
    for hash_factors, community_factors in zip(*fits):
        assert_same_rows(hash_factors, community_factors)


def test_extra_iterations_do_not_reshuffle_cells_or_block_local_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(least_squares, "_COMMUNITY_CELLS", 0)
    blocked_cells = BlockedCells(
        make_cells_df(spark, make_clustered_cells(16, 20)), chunk_cells=500
    )
    solvers = dict.fromkeys(AXES, Settings().ridge(bias_penalty=3.0))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    n_cached = len(get_cached_rdds())
    shuffle_ratios = []
    for iterations in (1, 4):
        stages = collect_stage_metrics(
            spark, partial(blocked_cells.alternate, solvers, iterations, 0)
        )
        shuffle_ratios.append(
            sum(stage.shuffleWriteBytes() for stage in stages) / (320 * 51 * 8)
        )
    assert (shuffle_ratios[1] - shuffle_ratios[0]) / 6 < 1
    assert len(get_cached_rdds()) <= n_cached


def test_oversized_and_null_communities_are_partitioned_evenly(spark):
    members_df = spark.range(8_000).selectExpr(
        "id", "if(id < 2000, NULL, if(id < 6000, 0, id % 100)) AS community"
    )
    assigned_df = with_partition_id(
        members_df,
        "id",
        compute_community_ranges(members_df.withColumn("load", F.lit(1))),
        8,
        "part",
    )
    partition_sizes = dict(assigned_df.groupBy("part").count().collect())
    assert [
        partition_sizes[partition_id] for partition_id in range(8)
    ] == pytest.approx([1_000] * 8, rel=0.1)


def test_higher_rank_uses_smaller_blocks(spark, monkeypatch):
    cells_df = make_cells_df(spark, make_clustered_cells(4, 25))
    block_counts = []
    monkeypatch.setattr(least_squares, "_BLOCK_VALUES", 10_000)
    monkeypatch.setattr(
        BlockedCells, "alternate", lambda self, *_: block_counts.append(self.n_blocks)
    )
    for n_factors in (9, 49):
        settings = Settings(n_factors)
        factorization._run_als(
            cells_df, dict.fromkeys(AXES, settings.ridge(bias_penalty=3.0)), settings
        )
    assert block_counts == [1, 5]
