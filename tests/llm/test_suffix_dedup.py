"""Tests for exact substring deduplication against brute-force sliding-window counts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from likemind.llm import string_merge, suffix_dedup
from likemind.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_high_entropy_docs,
    generate_text,
    shuffle_write_ratio,
)
from tests.support import frame, rows


def brute_force_dedup(docs, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    window_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(result, docs, length):
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result.collect()
    )
    assert actual == Counter(brute_force_dedup(docs, length))


def table(spark, docs):
    return frame(spark, "doc_id long, text string", docs).repartition(3)


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=8).map(sorted),
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    input_lcps = [
        length for run in runs for length in string_merge.common_prefix_lengths(run)
    ]
    input_strings = [string for run in runs for string in run]
    decoded = string_merge.decode(
        input_lcps,
        [string[length:] for string, length in zip(input_strings, input_lcps)],
    )
    order, merged_lcps = string_merge.merge(
        decoded, input_lcps, [0, *accumulate(map(len, runs))]
    )
    assert [decoded[index] for index in order] == sorted(input_strings)
    assert merged_lcps == [
        len(commonprefix(pair)) for pair in pairwise([b"", *sorted(input_strings)])
    ]


def test_merge_skips_known_common_prefix_bytes(monkeypatch):
    rng = random.Random(0)
    runs = [
        sorted(b"x" * 200 + bytes(rng.choices(b"ab", k=30)) for _ in range(50))
        for _ in range(7)
    ]
    input_lcps = [
        length for run in runs for length in string_merge.common_prefix_lengths(run)
    ]
    comparison_counts = []

    def spy_common_prefix(left, right, known_length):
        comparison_counts.append(
            len(commonprefix([left[known_length:], right[known_length:]]))
        )
        return known_length + comparison_counts[-1]

    monkeypatch.setattr(string_merge, "common_prefix", spy_common_prefix)
    _, merged_lcps = string_merge.merge(sum(runs, []), input_lcps, range(0, 351, 50))
    assert sum(comparison_counts) == sum(merged_lcps) - sum(input_lcps)


def test_repeats_require_400_bytes_and_do_not_span_document_boundaries(spark):
    passage = generate_text(1, 200).replace("é", "e")
    boundary_docs = [
        (5, passage[500:700]),
        (6, passage[700:900]),
        (7, passage[500:900]),
    ]
    docs = [
        (1, f"<{passage[:400]}>"),
        (2, f"[[{passage[:400]}]"),
        (3, f"({passage[:399]})"),
        (4, "z" * 401),
        *boundary_docs,
    ]
    result = remove_repeats(table(spark, docs))
    spans = {
        row.doc_id: list(map(tuple, row.spans)) for row in result.collect() if row.spans
    }
    assert spans == {1: [(1, 401)], 2: [(2, 402)], 4: [(0, 401)]}


@pytest.mark.parametrize(
    ("length", "range_suffixes"), [(400, 65_536), (400, 40), (60, 100), (12, 2_000)]
)
def test_overlapping_duplicate_and_periodic_texts_match_brute_force(
    spark, length, range_suffixes
):
    rng = random.Random(length)
    source = generate_text(2, 600)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * length)] + generate_text(
            rng.random(), rng.randrange(20)
        )

    docs = [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for doc_id in range(60)
    ]
    docs += [
        (100, docs[7][1]),
        (101, "aé" * 500 + generate_text(3, 90)),
        (102, "".join(rng.choices("ab", k=3_000))),
    ]
    assert_matches_brute_force(
        remove_repeats(table(spark, docs), length, range_suffixes), docs, length
    )


def test_frequent_passage_is_split_across_range_partitions_and_matches_brute_force(
    spark, monkeypatch
):
    rng = random.Random(4)
    long_passage = generate_text(4, 85)
    short_passage = generate_text(5, 45)

    def generate_padding():
        return "".join(rng.choices("ab", [15, 1], k=rng.randrange(150)))

    docs = [
        (
            doc_id,
            generate_padding()
            + (long_passage if doc_id % 2 else short_passage)
            + generate_padding(),
        )
        for doc_id in range(600)
    ]
    original_splitters = suffix_dedup._splitters
    group_split_counts = {}

    def spy_splitters(passages, sort):
        splitters = original_splitters(passages, sort)
        group_split_counts[sort.reach] = sum(
            len(splitter) > 1 for splitter in splitters
        )
        return splitters

    monkeypatch.setattr(suffix_dedup, "_splitters", spy_splitters)
    assert_matches_brute_force(
        remove_repeats(table(spark, docs), range_suffixes=40), docs, 400
    )
    assert group_split_counts[369] > 10 and 23 in group_split_counts


def test_remove_repeats_matches_brute_force_on_edge_cases(odd_docs, no_docs):
    assert_matches_brute_force(remove_repeats(odd_docs), EDGE_CASE_ROWS, 400)
    assert remove_repeats(no_docs).collect() == []


def test_million_identical_bytes_are_removed_as_one_span(spark):
    [row] = remove_repeats(table(spark, [(1, "a" + " " * 1_000_000 + "b")])).collect()
    assert (list(map(tuple, row.spans)), row.kept) == ([(1, 1_000_001)], b"ab")


def test_only_texts_with_spans_are_shuffled_when_broadcast_is_disabled(
    spark, odd_docs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = remove_repeats(make_high_entropy_docs(spark), broadcast_spans=0)
    actual = []
    assert shuffle_write_ratio(spark, lambda: actual.extend(result.collect())) < 0.1
    assert sorted((row.doc_id, len(row.kept)) for row in actual) == [
        (n, 2_560 * (n % 40 > 1)) for n in range(4_000)
    ]
    assert rows(remove_repeats(odd_docs, broadcast_spans=0)) == rows(
        remove_repeats(odd_docs)
    )
