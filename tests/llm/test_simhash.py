"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from likemind.llm import simhash as operator
from likemind.llm.components import UnionFind, connected_components
from likemind.llm.simhash import (
    drop_near_duplicates,
    choose_guard_count,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import EDGE_CASE_ROWS, fold, nulls_first, split_words
from tests.support import frame


def reference_simhash(text):
    words = split_words(fold(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {frozenset(component) for component in components.values()}


def pairs_within_hamming_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def expected_groups(docs):
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    hashes = {doc_hash for _, doc_hash in doc_hashes}
    group_by_hash = {
        doc_hash: group
        for group in partition(hashes, pairs_within_hamming_distance(hashes, 4))
        for doc_hash in group
    }
    return Counter(
        (
            doc_id,
            doc_hash,
            min(
                (
                    other_id
                    for other_id, other_hash in doc_hashes
                    if other_hash in group_by_hash[doc_hash]
                ),
                key=nulls_first,
            ),
        )
        for doc_id, doc_hash in doc_hashes
    )


@pytest.mark.parametrize(
    ("distance", "block_size", "guards"),
    [(4, 768, None), (4, 5, 1), (4, 768, 2), (3, 20, 0), (1, 768, 0), (7, 30, 0)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, block_size, guards
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    neighbours = [
        flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(1, 6)) for _ in range(300)
    ]
    fingerprints = {value - 2**63 for value in centres + neighbours + dense_cluster}
    edges = find_spanning_edges(
        frame(spark, "fingerprint long", zip(fingerprints)),
        distance,
        block_size,
        guards,
    ).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )
    assert len(edges) < 4 * len(fingerprints)


def test_candidate_verification_skips_already_connected_fingerprints(monkeypatch):
    rng = random.Random(0)
    original_close_pairs = operator._close_pairs
    comparison_counts = []

    def spy_close_pairs(values, left, right, distance):
        comparison_counts.append(len(left) * len(right))
        return original_close_pairs(values, left, right, distance)

    # A dense cluster, outliers that are isolated or attached by a single edge, and a distant second cluster.
    cluster_specs = [(0, 3, 2_500), (0, 6, 80), (0, 8, 40), (2**62 - 1, 2, 60)]
    masks = (
        centre ^ sum(1 << bit for bit in rng.sample(range(62), n))
        for centre, n, k in cluster_specs
        for _ in range(k)
    )
    fingerprints = sorted(set(masks))
    rng.shuffle(fingerprints)
    block_pairs = list(
        combinations_with_replacement(
            [fingerprints[start::24] for start in range(24)], 2
        )
    )
    rng.shuffle(block_pairs)
    monkeypatch.setattr(operator, "_close_pairs", spy_close_pairs)
    batches = operator._verify_candidates(
        [pa.record_batch(list(zip(*block_pairs)), ["left", "right"])], 4
    )
    edges = [edge for batch in batches for edge in zip(*batch.to_pydict().values())]
    assert partition(fingerprints, edges) == partition(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )
    assert (
        sum(comparison_counts)
        < sum(len(left) * len(right) for left, right in block_pairs) / 3
    )


def test_union_find_maps_each_node_to_its_component_minimum():
    union_find = UnionFind(300)
    edges = np.random.default_rng(0).integers(300, size=(2, 200))
    for batch in np.array_split(edges, [0, 1, 50, 120], axis=1):
        union_find.unite(batch)
    expected_roots = {
        node: min(component)
        for component in partition(range(300), edges.T.tolist())
        for node in component
    }
    assert dict(enumerate(union_find.roots(np.arange(300)).tolist())) == expected_roots


def test_guard_count_increases_with_corpus_size():
    assert [
        choose_guard_count(count, 4) for count in (0, 10**8, 10**10, 10**11)
    ] == [0, 0, 1, 2]


def test_connected_components_handles_chain_and_star_graphs_in_small_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 300)]
        + [(1_000, 1_000), (2_000, 2_001)]
    )
    roots = connected_components(
        frame(spark, "a long, b long", edges), task_edges=100
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in roots) == sorted(nodes)
    assert len({root for _, root in roots}) == 4
    assert partition(nodes, roots) == partition(nodes, edges)


def test_near_duplicate_groups_match_brute_force_on_edge_cases(odd_docs):
    actual = find_near_duplicate_groups(odd_docs).collect()
    expected = expected_groups(EDGE_CASE_ROWS)
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    assert {row.doc_id: row.component_id for row in actual}.items() >= {
        23: 22,
        24: 0,
        2: 0,
    }.items()


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [
        doc_id
        for doc_id, _, component_id in expected_groups(EDGE_CASE_ROWS)
        if doc_id == component_id
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )
    assert drop_near_duplicates(no_docs).collect() == []
