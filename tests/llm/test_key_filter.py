"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import pytest

from likemind.llm.key_filter import KeyFilter
from tests.support import frame, rows, count_shuffled_rows


def test_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeyFilter.of(spark.range(0, 200_000, 10))
    unmatched_df, candidates_df = key_filter.split(spark.range(200_000))
    assert unmatched_df.where("id % 10 = 0").count() == 0
    assert 20_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 20_500
    assert count_shuffled_rows(spark, candidates_df.collect) == 0


@pytest.mark.parametrize(("max_blocks", "is_full"), [(20, False), (2, True)])
def test_respects_max_blocks_without_false_negatives(spark, max_blocks, is_full):
    key_filter = KeyFilter.of(spark.range(2_000), max_blocks)
    unmatched_df, candidates_df = key_filter.split(spark.range(4_000))
    assert (
        key_filter.blocks is None
        if is_full
        else key_filter.blocks.count() == max_blocks
    )
    assert candidates_df.where("id < 2000").count() == 2_000
    assert unmatched_df.isEmpty() == is_full


def test_handles_null_keys_duplicate_keys_and_empty_key_set(spark):
    keys_df = frame(
        spark,
        "a long, b string",
        [(None, None), (1, None), (None, ""), (1, "x"), (1, "x")],
    )
    assert list(map(rows, KeyFilter.of(keys_df).split(keys_df))) == [[], rows(keys_df)]
    assert list(map(rows, KeyFilter.of(keys_df.where("false")).split(keys_df))) == [
        rows(keys_df),
        [],
    ]
