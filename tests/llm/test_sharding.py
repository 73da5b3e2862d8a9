"""Tests for vector bin packing: the placement rule, group co-location, contiguous slots and shard balance."""

from collections import Counter
from zlib import crc32

import numpy as np
from likemind.llm.sharding import assign_shards, place, shard_documents
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.support import frame, rows


def assert_contiguous_slots(assignments):
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )


def test_place_maximises_dot_product_with_residual_capacity():
    vectors = np.array([[0.0, 3], [5, 0], [0, 4], [2, 1]])
    residual = np.array([[6.0, 5], [5, 4]])
    assert place(vectors, residual).tolist() == [1, 0, 0, 1]
    assert residual.tolist() == [[1, 1], [3, 0]]


def test_lanes_balance_independent_measures_despite_oversized_group(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id div 2) AS key",
        "1 + id * id % 97 AS bytes",
        "nullif(id * 7 % 13, 0) AS shard",
    )
    options = {
        "group": "key",
        "importance": {"bytes": 1, "shard": 1},
        "order": "id",
        "largest_groups": 50,
    }
    input_df = df.withColumn("tokens", df.shard)
    result = assign_shards(input_df, 8, lane_groups=2_000, **options)
    assignments = result.toPandas().sort_values("id")
    assert len(assignments) == 30_000
    assert assignments.groupby("key", dropna=False).shard.nunique().max() == 1
    assert (assignments.slot == assignments.groupby("shard").cumcount()).all()
    other_shard_loads = (
        assignments[assignments.key.notna()].groupby("shard")[["bytes", "tokens"]].sum()
    )
    assert len(other_shard_loads) == 7
    assert (other_shard_loads.max() / other_shard_loads.min()).max() < 1.01
    assert rows(
        assign_shards(input_df.repartition(7), 8, lane_groups=2_000, **options)
    ) == rows(result)


def test_edge_case_rows_get_slots_and_duplicate_texts_share_a_shard(odd_docs, no_docs):
    result = shard_documents(odd_docs, 5, carry=["text"])
    expected = [
        (doc_id, len((text or "").encode()) + 16, len(split_words(text)), text)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(row[:4] for row in result.collect()) == Counter(expected)
    assignments = result.toPandas()
    assert assignments.groupby(assignments.text.fillna("")).shard.nunique().max() == 1
    assert set(assignments.shard) == set(range(5))
    assert_contiguous_slots(assignments)
    assert shard_documents(no_docs, 5).collect() == []


def test_single_lane_matches_serial_packing_and_multiple_lanes_stay_balanced(spark):
    vectors = np.random.default_rng(0).integers(1, 10**6, (4_000, 2))
    shares = vectors / vectors.sum(axis=0)
    residual = np.full((5, 2), 1 / 5)
    expected = {}
    for row_id in sorted(
        range(4_000), key=lambda row_id: -shares[row_id] @ shares[row_id]
    ):
        expected[row_id] = max(
            range(5), key=lambda shard: residual[shard] @ shares[row_id]
        )
        residual[expected[row_id]] -= shares[row_id]
    df = frame(
        spark,
        "id long, a long, b long",
        [(row_id, *vector) for row_id, vector in enumerate(vectors)],
    )
    one_lane, four_lanes = (
        assign_shards(
            df, 5, "id", {"a": 1, "b": 1}, "id", lane_groups, largest_groups=1
        ).toPandas()
        for lane_groups in (4_000, 1_000)
    )
    assert dict(zip(one_lane.id, one_lane.shard)) == expected
    loads = four_lanes.groupby("shard")[["a", "b"]].sum()
    assert (loads.max() / loads.min()).max() < 1.005


def test_passthrough_columns_may_reuse_internal_column_names(odd_docs):
    docs = odd_docs.withColumn("n_rows", odd_docs["row"])
    result = shard_documents(docs, 1, carry=["size", "n_rows", "slot", "group"])
    assert result.columns == [
        "doc_id",
        "size",
        "n_tokens",
        "n_rows",
        "group",
        "shard",
        "slot",
    ]
    assert rows(result.where("doc_id = 3").drop("slot")) == [
        (3, 19, 1, "mine", "mine", 0)
    ]
