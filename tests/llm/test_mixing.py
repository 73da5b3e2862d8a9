"""Tests for source mixing: target sizes against an iterative reference, and sampled copy counts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from likemind.llm.documents import word_count
from likemind.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_sampling_rates,
    with_copy_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.support import rows


def redistribute_capped_weights(sizes, weights, budget=1.0):
    targets, capped_sources = {}, set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = (
            sum(
                weight
                for source, weight in weights.items()
                if source not in capped_sources
            )
            or 1
        )
        for source, size in sizes.items():
            targets[source] = (
                3 * size
                if source in capped_sources
                else remaining_budget * weights.get(source, 0) / uncapped_weight
            )
        sources_over_cap = {
            source for source, size in sizes.items() if targets[source] > 3 * size
        }
        if not sources_over_cap:
            return targets
        capped_sources |= sources_over_cap


def round_robin_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build 60,000 skewed rows: half have a NULL source, and the other sources shrink roughly geometrically."""
    source_expr = "if(id % 2 = 0, NULL, string(int(log2(id))))"
    return spark.range(60_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "1 + id % 7 AS size"
    )


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig(),
        MixConfig({"a": 1, None: 5, "b": 0.5}, budget=0.1),
        MixConfig(budget=4),
    ],
)
def test_edge_case_targets_match_iterative_redistribution(odd_docs, mix):
    sizes = Counter()
    for _, text, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    weights = (
        mix.weights if isinstance(mix.weights, dict) else round_robin_weights(sizes)
    )
    actual = compute_sampling_rates(odd_docs, word_count(), mix).collect()
    assert {row.source: row.source_size for row in actual} == dict(sizes)
    assert {row.source: row.target for row in actual} == pytest.approx(
        redistribute_capped_weights(sizes, weights, mix.budget)
    )


def test_copy_counts_use_stochastic_rounding_with_and_without_broadcast(lopsided):
    rates = compute_sampling_rates(lopsided, F.col("size"))
    sampled_pdf = (
        with_copy_counts(lopsided, rates)
        .select("row.*", "rate", "target", "copies")
        .toPandas()
    )
    assert (sampled_pdf.copies - sampled_pdf.rate).abs().max() < 1
    assert sampled_pdf.copies.max() == 3
    for _, source_pdf in sampled_pdf.groupby("source", dropna=False):
        max_stddev = 0.5 * (source_pdf["size"] ** 2).sum() ** 0.5
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum()
                - source_pdf.target.iloc[0]
            )
            < 4 * max_stddev
        )

    salted_df = with_copy_counts(
        lopsided.repartition(7), rates, broadcast_sources=6
    ).select("row.doc_id", "copies")
    assert rows(salted_df) == sorted(zip(sampled_pdf.doc_id, sampled_pdf.copies))
    assert rows(
        with_copy_counts(lopsided, rates, seed=1).select("row.doc_id", "copies")
    ) != rows(salted_df)


def test_mixing_preserves_row_contents(odd_docs, no_docs):
    output_counts = Counter(mix_sources(odd_docs).collect())
    input_counts = Counter(odd_docs.collect())
    assert all(
        1 <= copies <= 3 * input_counts[row] for row, copies in output_counts.items()
    )
    assert all(
        output_counts[row] == 3
        for row in input_counts
        if row.source in (None, "b", "é")
    )
    assert mix_sources(no_docs).collect() == []
