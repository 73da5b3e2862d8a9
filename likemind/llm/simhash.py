"""Group near-duplicates by SimHash (Charikar 2002), using single-wildcard variants to find similar fingerprints.

When split into d // 2 + 1 segments, two fingerprints within Hamming distance d have a segment that differs in
at most one bit. Replacing that bit with a wildcard makes the two segments equal, so an equi-join on these
variants finds every matching pair. Candidates are then verified against the full Hamming distance.

The join operates on blocks: groups of up to roughly ``block_size`` fingerprints that share a segment value.
This splits a large cluster of near-duplicates into many small tasks. Each task skips pairs it has already
connected and emits only the edges needed to preserve connectivity.

A segment has only about 21 bits, so random collisions are common in a very large corpus. In that case the join
key is extended: the bits outside the segment are split into d + g pieces, of which g must be equal in a matching
pair, and one hash table is built for each combination of g *guard* pieces. This never changes which pairs match.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.llm.arrays import (
    Words,
    lengths_to_offsets,
    flat_lists,
    offsets_to_parent_indices,
    ranges,
    slices,
)
from likemind.llm.components import (
    EDGES_PER_TASK,
    UnionFind,
    connected_components,
    coalesce_arrays,
    find_component_roots,
)
from likemind.llm.documents import ROW_KEY, filter_kept_rows, row_key, sanitize_text
from likemind.llm.lookups import salted_lookup
from likemind.session import spread
from likemind.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 768
_SEED = 42
_CHANCE_MEMBERS = 64
# Up to this many pairs, a brute-force comparison is cheaper than checking which are already connected.
_FEW_PAIRS = 8_192
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class _HashTableSpec(NamedTuple):
    """A join key defined by ``mask``, where any bit in ``[low, high)`` may be the wildcard."""

    low: int
    high: int
    mask: int


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(row_key, fingerprint)`` per row, setting each bit that is set in over half of its shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are space-joined, hashed with
    XXH64 (seed 42), and weighted by frequency. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": fingerprints}
            )

    return docs.select(row_key(), sanitize_text()).mapInArrow(
        fingerprint_batches, f"row_key {ROW_KEY}, fingerprint bigint"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    guards: int | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and should be materialized. ``guards`` sets the number of
    guard pieces per join key; by default it is chosen to keep random collisions rare.
    """
    table_specs = _build_table_specs(
        max_distance,
        (
            choose_guard_count(fingerprints.count(), max_distance)
            if guards is None
            else guards
        ),
    )
    blocks = _build_blocks(fingerprints, table_specs, block_size)
    members = blocks.select("block", "members")
    block_pairs = (
        _find_candidate_block_pairs(blocks, max_distance)
        .join(members.toDF("left_block", "left"), "left_block")
        .join(members.toDF("right_block", "right"), "right_block")
    )
    partitioned_pairs = spread(block_pairs, "left_block", "right_block").select(
        "left", "right"
    )
    return partitioned_pairs.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    ).distinct()


def choose_guard_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the minimum number of guard pieces, capped at three, that keeps blocks small for random fingerprints."""
    required_bits = math.log2(max(1, n_fingerprints) / _CHANCE_MEMBERS)
    min_key_bits = (
        min(spec.mask.bit_count() for spec in _build_table_specs(max_distance, guards))
        for guards in range(3)
    )
    return next(
        (guards for guards, bits in enumerate(min_key_bits) if bits >= required_bits), 3
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept, row_key)`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. ``kept`` is true for that row
    and its exact duplicates. Texts with no words are matched like any other text.
    """
    doc_fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("row_key").alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_rows = materialize(
        with_roots.groupBy("root").agg(
            F.min("first").alias("keeper"), F.count("*").alias("n_values")
        )
    )
    canonical_lookup = salted_lookup(
        with_roots.drop("first"), canonical_rows, "root", "n_values", "fingerprint"
    ).drop("root", "n_values")
    return salted_lookup(
        doc_fingerprints,
        materialize(canonical_lookup),
        "fingerprint",
        "n_rows",
        "number",
    ).select(
        "row_key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("keeper")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    return filter_kept_rows(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.first)
    word_offsets = words.bounds()
    data = words.data.tobytes()
    n_shingles = np.minimum(n_words, np.maximum(1, n_words - shingle_words + 1))
    start_words = ranges(words.first[:-1], n_shingles)
    end_words = start_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    spans = zip(
        word_offsets[start_words].tolist(), (word_offsets[end_words] - 1).tolist()
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.array([digest(data[start:end], _SEED) for start, end in spans], "<u8"),
        n_shingles,
    )


def _majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bin_offsets = 256 * offsets_to_parent_indices(lengths_to_offsets(n_shingles))
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(n_shingles)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_table_specs(max_distance: int, guards: int) -> list[_HashTableSpec]:
    table_specs = []
    for segment in np.array_split(np.arange(64), max_distance // 2 + 1):
        pieces = np.array_split(
            np.setdiff1d(np.arange(64), segment), max(1, max_distance + guards)
        )
        for guard_pieces in combinations(pieces, guards):
            mask = sum(
                1 << bit for bit in np.concatenate([segment, *guard_pieces]).tolist()
            )
            table_specs.append(
                _HashTableSpec(int(segment[0]), int(segment[-1]) + 1, mask)
            )
    return table_specs


def _build_blocks(
    fingerprints: DataFrame, table_specs: list[_HashTableSpec], block_size: int
) -> DataFrame:
    """Group fingerprints into blocks, each with its ``members`` and their bitwise AND (``all``) and OR (``any``)."""
    keys = [
        F.struct(
            F.lit(table_id).alias("table"),
            F.lit(low).alias("low"),
            F.lit(high).alias("high"),
            F.col("fingerprint")
            .bitwiseAND(int(np.uint64(mask).view(np.int64)))
            .alias("value"),
        )
        for table_id, (low, high, mask) in enumerate(table_specs)
    ]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    hot_keys = materialize(
        keyed.groupBy("table", "value").count().where(F.col("count") > block_size)
    )
    salt = hash_bucket(
        F.ceil(F.coalesce("count", F.lit(1)) / block_size), "fingerprint"
    )
    return materialize(
        keyed.join(hot_keys, ["table", "value"], "left")
        .groupBy("table", "low", "high", "value", salt.alias("tile"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("all"),
            F.bit_or("fingerprint").alias("any"),
        )
        .withColumn("block", F.monotonically_increasing_id())
    )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return unique block pairs whose values differ by at most one bit, pruning pairs that cannot contain a match.

    A variant is the value with one segment bit cleared. Blocks with a 0 in that position join to blocks with
    a 1. Blocks with equal values join on an extra variant whose wildcard is just outside the segment.
    """
    variants = blocks.selectExpr(
        "*", "explode(sequence(low, high)) AS wildcard"
    ).selectExpr(
        "*",
        "if(wildcard = high, value, value & ~shiftleft(1L, wildcard)) AS variant",
        "wildcard = high AS is_exact",
    )
    join_keys = ["table", "wildcard", "variant"]
    left, right = (
        variants.where(condition).select(
            *join_keys, F.struct("block", "all", "any", "is_exact").alias(side)
        )
        for side, condition in (
            ("a", "variant = value"),
            ("b", "variant != value OR is_exact"),
        )
    )
    return (
        left.join(right, join_keys)
        .where(F.expr("bit_count((a.all & ~b.any) | (b.all & ~a.any))") <= max_distance)
        .where(
            "NOT a.is_exact OR a.block < b.block OR a.block = b.block AND a.all != a.any"
        )
        .selectExpr("a.block AS left_block", "b.block AS right_block")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = (
        edges
        for batch in batches
        for edges in _iter_spanning_edges(batch, max_distance)
    )
    for edges in coalesce_arrays(edge_arrays, EDGES_PER_TASK):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _iter_spanning_edges(
    block_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges that preserve the connectivity of all matching fingerprints in each block pair.

    In a dense cluster, earlier rows quickly merge most members of both blocks into one component. Further edges
    within that component are redundant, so its members are compared only with members outside it.
    """
    (left_values, left_offsets), (right_values, right_offsets) = map(
        flat_lists, block_pairs.columns
    )
    encoded = pa.array(np.concatenate([left_values, right_values])).dictionary_encode()
    values, left_nodes, right_nodes = encoded.dictionary.to_numpy(), *np.split(
        encoded.indices.to_numpy(), [len(left_values)]
    )
    union_find = UnionFind(len(values))
    for left, right in zip(
        np.split(left_nodes, left_offsets[1:-1]),
        np.split(right_nodes, right_offsets[1:-1]),
    ):
        if len(left) * len(right) <= _FEW_PAIRS:
            yield values[_close_pairs(values, left, right, max_distance)]
            continue
        left_roots = union_find.roots(left)
        right_roots = union_find.roots(right)
        roots, sizes = np.unique_counts(np.concatenate([left_roots, right_roots]))
        largest = roots[sizes.argmax()]
        candidates = (left[left_roots != largest], right), (
            left[left_roots == largest],
            right[right_roots != largest],
        )
        edges = np.hstack(
            [_close_pairs(values, *sides, max_distance) for sides in candidates]
        )
        union_find.unite(edges)
        yield values[edges]


def _close_pairs(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of left and right indices into ``values`` for pairs within ``max_distance``."""
    distances = np.bitwise_count(
        (values[left][:, None] ^ values[right]).view(np.uint64)
    )
    rows, columns = np.nonzero(distances <= max_distance)
    return np.array([left[rows], right[columns]])
