"""Tests for filtering documents by per-row keep flags."""

import pytest
from pyspark.sql import functions as F

from likemind.llm.documents import BROADCAST_KEYS, filter_kept_rows, row_key
from tests.llm.corpus import make_high_entropy_docs, shuffle_write_ratio
from tests.support import frame, rows, count_shuffled_rows

KEEP_PREDICATE = "coalesce(length(text), 0) % 2 = 0 OR doc_id <=> 20"


def make_keep_flags(docs):
    return docs.select(row_key(), F.expr(KEEP_PREDICATE).alias("kept"))


@pytest.mark.parametrize("broadcast_keys", [0, BROADCAST_KEYS])
def test_filters_edge_case_rows_with_and_without_broadcast(
    odd_docs, configure, broadcast_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filtered_df = filter_kept_rows(odd_docs, make_keep_flags(odd_docs), broadcast_keys)
    assert rows(filtered_df) == rows(odd_docs.where(KEEP_PREDICATE).distinct())


def test_avoids_shuffle_when_rows_are_unique(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = filter_kept_rows(docs, make_keep_flags(docs))
    assert count_shuffled_rows(spark, filtered_df.collect) == 0
    assert rows(filtered_df) == [(doc_id, str(doc_id)) for doc_id in range(10, 100)]


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_duplicate_key_tie_break_is_independent_of_input_order(spark, sources):
    docs = frame(
        spark,
        "doc_id long, text string, source string",
        [(1, "same", source) for source in sources],
    )
    assert rows(filter_kept_rows(docs, make_keep_flags(docs))) == [(1, "same", "a")]


def test_shuffles_only_dropped_or_duplicate_texts_without_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_docs = make_high_entropy_docs(spark)
    docs = base_docs.union(base_docs.where("doc_id < 10"))
    filtered_df = filter_kept_rows(
        docs,
        docs.select(row_key(), F.expr("doc_id % 40 > 0 AS kept")),
        broadcast_keys=0,
    )
    assert shuffle_write_ratio(spark, filtered_df.collect) < 0.05
    assert rows(filtered_df) == rows(base_docs.where("doc_id % 40 > 0"))
