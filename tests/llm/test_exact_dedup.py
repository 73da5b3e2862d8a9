"""Tests comparing extendible-hash deduplication with a direct group-by on the text."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from likemind.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    build_hash_directory,
)
from likemind.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    fold,
    make_high_entropy_docs,
    nulls_first,
    shuffle_write_ratio,
)


def grouped(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in docs:
        ids_by_text[fold(text)].append(doc_id)
    return {text: (ids, max(ids, key=nulls_first)) for text, ids in ids_by_text.items()}


def test_directory_doubles_only_as_needed_to_split_overflowing_buckets():
    directory = build_hash_directory(
        np.array([1, 1, 1, 1, 4, 4, 25, 3]), capacity=10
    ).to_pydict()
    assert directory["local_depth"] == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory["first_page"] == [0, 0, 0, 0, 1, 1, 2, 5]
    assert directory["n_pages"] == [1, 1, 1, 1, 1, 1, 3, 1]
    assert build_hash_directory(np.array([3, 3, 2, 2, 1, 1, 1, 1]), capacity=10)[
        "local_depth"
    ].to_pylist() == [1, 1]


@pytest.mark.parametrize(
    "index", [{}, {"bucket_bytes": 30_000}, {"bucket_bytes": 30_000, "hash_bits": 1}]
)
def test_edge_case_groups_are_unaffected_by_bucket_splits_and_hash_collisions(
    odd_docs, index
):
    expected = Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, (ids, keep_id) in grouped(EDGE_CASE_ROWS).items()
        for doc_id in ids
    )
    assert (
        Counter(row[:5] for row in find_duplicate_groups(odd_docs, **index).collect())
        == expected
    )


def test_heavily_duplicated_text_is_split_across_overflow_pages(spark, output_dir):
    docs = spark.range(0, 6_000, 1, 12).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'Same', string(id)) AS text"
    )
    groups = find_duplicate_groups(docs, output_dir, bucket_bytes=40_000)
    assert groups.where("group_size > 1").groupBy(
        "keep_id", "group_size"
    ).count().collect() == [(5_997, 2_000, 2_000)]
    assert groups.where("kept").count() == 4_001
    max_members = (
        spark.read.parquet(f"{output_dir}/buckets")
        .selectExpr("max(size(members))")
        .first()[0]
    )
    assert max_members < 1_500
    assert (
        spark.read.parquet(f"{output_dir}/directory").where("n_pages > 1").count() == 1
    )


def test_texts_with_unique_hashes_are_not_shuffled(spark):
    docs = make_high_entropy_docs(spark)
    dropped_rows = []
    assert (
        shuffle_write_ratio(
            spark,
            lambda: dropped_rows.extend(
                find_duplicate_groups(docs).where("NOT kept").collect()
            ),
        )
        < 0.1
    )
    assert sorted(row[:3] for row in dropped_rows) == [
        (doc_id, doc_id + 1, 2) for doc_id in range(0, 4_000, 40)
    ]


def test_deduplication_keeps_one_complete_row_per_group(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    actual = Counter(
        (fold(row.text), row.doc_id, row.row_key) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (text, keep_id, "mine")
        for text, (_, keep_id) in grouped(EDGE_CASE_ROWS).items()
    )
    assert drop_exact_duplicates(no_docs).collect() == []
