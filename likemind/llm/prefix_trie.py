"""Prefix trie over conversations, used to measure the token savings from prefix caching or tree packing.

The trie is built by van Emde Boas recursion. A forest is represented as *segments*: sequences of turns attached to
a parent node. Segments are split at half the forest's height, and each split node is identified by a hash of its
prefix. The upper halves form the upper trie and the lower halves form the lower forests. These are independent, so
they share one DataFrame and are bisected together until every segment is a single turn, i.e. a node.
Identical segments are merged at every step with map-side aggregation, so a widely shared prefix does not become a
hot key. Finally, the totals of the lower forests are propagated to the tries above them.

Depth d requires about 2 log d shuffles, at 40 bytes per turn. Texts are read once and never shuffled.
A conversation too long for one row is split into pages, and its first splits use the sequence of page digests.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.llm.lookups import salted_lookup
from likemind.operators.ordering import with_position
from likemind.storage import materialize, release

ROOT = bytes(32)
# A page holds 2 ** PAGE_LEVEL turns.
PAGE_LEVEL = 16

_DIGEST_BYTES = 32
_TURN_BYTES = _DIGEST_BYTES + 8
_ROWS_PER_BATCH = 10_000
_SEGMENT_COLUMNS = ["cuts", "depth", "turns", "node"]
_MEMBER_COLUMNS = ["conv_id", "n_convs", "n_ends"]
_SUBTREE_TOTAL_COLUMNS = ["leaves_below", "saved_below"]


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct conversation prefix. A node's members are the conversations with that prefix.

    Attributes:
        nodes: The 32-byte IDs ``node`` and ``parent``; ``depth``; ``conv_id``, the minimum member ID; ``n_convs``,
            the member count; ``n_ends``, the number of members ending here; ``n_children``; ``tokens``, the size of
            the last turn; and ``n_leaves`` and ``saved_tokens`` (tokens saved by prefix sharing), both totalled
            over the subtree including the node itself.
        ends: ``(conv_id, node)``, the terminal node of each conversation.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: Column | None = None,
        page_level: int = PAGE_LEVEL,
    ) -> "PrefixTrie":
        """Build the trie from ``(conv_id, turn, role, text)`` rows; other columns are ignored.

        Turns are compared by role and text, treating NULL as empty. They are ordered by ``turn`` (NULLs first),
        then by role and text digest; duplicate rows count as separate turns. Rows with a NULL ``conv_id`` form one
        conversation, which is a node's minimum member only if it is the sole member. ``conv_ids`` may list
        conversations without turns, which end at the root. With no conversations, the trie has no root.
        ``tokens`` computes a turn's size from its role and text, and defaults to the text's UTF-8 byte length.
        ``page_level`` affects only the node IDs in the result.
        """
        encoded = materialize(
            _encode_turns(
                turns, conv_ids, F.octet_length("text") if tokens is None else tokens
            )
        )
        turn_counts = (
            encoded.groupBy("conv_id").agg(F.count("turn")).toDF("long_id", "n_turns")
        )
        long_ids = materialize(turn_counts.where(F.col("n_turns") >= 1 << page_level))
        is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
        has_long = not long_ids.isEmpty()
        sequences, levels = _build_sequences(
            encoded.join(long_ids, is_long, "left_anti") if has_long else encoded
        )
        level = n_levels = max(levels, default=1)
        forest = None
        ends = sequences.select(
            "conv_id", _terminal_node_id(F.lit(ROOT), level).alias("node")
        )
        if has_long:
            forest, long_ends, n_levels = _split_into_pages(
                encoded.join(long_ids, is_long, "left_semi"), page_level
            )
            level, ends = page_level, ends.union(long_ends)
        edges = _bisect_segments(sequences, levels, level, forest)
        n_tokens = (
            F.conv(F.hex(F.substring("turns", _DIGEST_BYTES + 1, 8)), 16, -10)
            .cast("long")
            .alias("tokens")
        )
        nodes = edges.select(
            "node",
            "cuts",
            (F.col("depth") + 1).alias("depth"),
            n_tokens,
            *_MEMBER_COLUMNS,
        )
        return cls(
            _propagate_subtree_totals(
                materialize(
                    _with_subtree_totals(_build_root_node(ends).unionByName(nodes))
                ),
                n_levels,
            ),
            ends,
        )

    def with_parents(self) -> DataFrame:
        """Return the nodes with ``parent_conv_id``, the parent's minimum member ID (NULL for the root)."""
        parents = self.nodes.where("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id", "n_children AS n_siblings"
        )
        children = salted_lookup(
            self.nodes.where("depth > 0"), parents, "parent", "n_siblings", "node"
        )
        return children.drop("n_siblings").unionByName(
            self.nodes.where("depth = 0"), allowMissingColumns=True
        )

    def end_digests(self) -> DataFrame:
        """Return ``(node, ends_sha256)`` for each terminal node.

        The digest is the SHA-256 of the ascending, comma-separated IDs of the conversations ending at the node.
        For heavily duplicated conversations, IDs are sorted and serialized across several tasks. Only the
        sequential hashing step reads all of them, as a stream. A NULL ID is serialized as an empty string.
        """
        sorted_ends = self.ends.repartitionByRange(
            "node", "conv_id"
        ).sortWithinPartitions("node", "conv_id")
        chunks = sorted_ends.select("node", "conv_id").mapInArrow(
            _concat_ids, "node binary, first bigint, ids string"
        )
        sorted_chunks = chunks.repartition("node").sortWithinPartitions(
            "node", "first", "ids"
        )
        return sorted_chunks.select("node", "ids").mapInArrow(
            _hash_ids, "node binary, ends_sha256 string"
        )


def _encode_turns(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return ``(conv_id, turn)``, with ``turn`` a sortable struct whose ``code`` is the digest then token count."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    code = F.concat(digest, F.lpad(F.hex(F.zeroifnull(tokens).cast("long")), 16, "0"))
    encoded = turns.select(
        conv_id, F.struct("turn", role.alias("role"), code.alias("code")).alias("turn")
    )
    return (
        encoded
        if conv_ids is None
        else encoded.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    )


def _concat_turns(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list("turn")).alias("list"))
    return grouped.selectExpr(
        *keys, "size(list) AS n_turns", "unhex(array_join(list.code, '')) AS turns"
    )


def _build_sequences(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return ``(conv_id, n_turns, turns)`` rows and the distinct bit lengths of ``n_turns``."""
    sequences = materialize(_concat_turns(df, "conv_id"))
    return sequences, [
        level
        for [level] in sequences.select(F.length(F.bin("n_turns"))).distinct().collect()
    ]


def _split_into_pages(
    df: DataFrame, page_level: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split long conversations into pages; return a page-high forest, the terminal nodes and the trie's level count."""
    numbered = with_position(
        materialize(df.dropna(subset="turn")), ["turn"], ["conv_id"]
    )
    paged = _concat_turns(
        numbered.withColumn("page", F.shiftright("position", page_level)),
        "conv_id",
        "page",
    )
    pages = materialize(
        paged.withColumn("code", F.rpad(F.sha2("turns", 256), 2 * _TURN_BYTES, "0"))
    )
    page_sequences, levels = _build_sequences(
        pages.select("conv_id", F.struct("page", "code").alias("turn"))
    )
    is_full = F.col("n_turns") == 1 << page_level
    forest = (
        _bisect_segments(page_sequences, levels, max(levels))
        .withColumnRenamed("turns", "code")
        .join(
            pages.select(
                F.unhex("code").alias("code"), "n_turns", "turns"
            ).dropDuplicates(["code"]),
            "code",
        )
        .withColumns(
            {
                "depth": F.shiftleft("depth", page_level),
                "node": F.when(is_full, F.col("node")),
            }
        )
        .select(*_SEGMENT_COLUMNS, *_MEMBER_COLUMNS)
    )
    partial_pages = pages.where(~is_full).selectExpr(
        "conv_id AS rest_id", "n_turns AS n_rest", "turns AS rest"
    )
    ends = (
        page_sequences.join(
            partial_pages, F.col("conv_id").eqNullSafe(F.col("rest_id")), "left"
        )
        .withColumn("n_turns", F.expr("n_turns - nvl2(rest, 1, 0)"))
        .select(
            "conv_id",
            _terminal_node_id(F.lit(ROOT), max(levels)),
            F.zeroifnull("n_rest"),
            "rest",
        )
        .toDF("conv_id", "top", "n_turns", "turns")
        .select("conv_id", _terminal_node_id(F.col("top"), page_level))
    )
    return forest, materialize(ends.toDF("conv_id", "node")), page_level + max(levels)


def _bisect_segments(
    sequences: DataFrame, levels: list[int], level: int, forest: DataFrame | None = None
) -> DataFrame:
    """Recursively bisect a ``forest`` of height ``2 ** level``, and any shorter sequences, into single turns.

    A segment's parent is the last entry in ``cuts``, located at ``depth``; earlier entries are the roots of the
    enclosing forests. ``node`` is the ID of the segment's last node, set only for full-height segments. Each
    sequence is added at the first level that splits it, so a few long conversations do not force extra shuffles
    of all the short ones.
    """
    if level == 0:
        return forest
    if forest is None or level in levels:
        initial_columns = F.array(F.lit(ROOT)), *map(
            F.expr, ["0L", "turns", "binary(NULL)", "conv_id", "1L", "1L"]
        )
        new_segments = sequences.where(
            F.col("n_turns").between(1 << level - 1, (1 << level) - 1)
        )
        new_segments = new_segments.select(*initial_columns).toDF(
            *_SEGMENT_COLUMNS, *_MEMBER_COLUMNS
        )
        forest = new_segments if forest is None else forest.unionByName(new_segments)

    half = 1 << level - 1
    n_turns = F.length("turns") / _TURN_BYTES
    upper_turns = _slice_turns(0, half)
    lower_turns = _slice_turns(half, half)

    def select_by_half(upper: Column | str, lower: Column | str) -> Column:
        upper, lower = (
            F.col(column) if isinstance(column, str) else column
            for column in (upper, lower)
        )
        return F.when(F.col("is_lower"), lower).otherwise(upper)

    halves = (
        forest.withColumn(
            "cut", F.when(n_turns >= half, _name(F.element_at("cuts", -1), upper_turns))
        )
        .withColumn(
            "is_lower",
            F.explode(
                F.when(n_turns > half, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(
            select_by_half("cuts", F.array_append("cuts", F.col("cut"))).alias("cuts"),
            select_by_half("depth", F.col("depth") + half).alias("depth"),
            select_by_half(upper_turns, lower_turns).alias("turns"),
            select_by_half("cut", "node").alias("node"),
            "conv_id",
            "n_convs",
            select_by_half(
                F.when(n_turns > half, 0).otherwise(F.col("n_ends")), "n_ends"
            ).alias("n_ends"),
        )
    )
    merged = halves.groupBy(*_SEGMENT_COLUMNS).agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_ends")
    )
    return _bisect_segments(
        sequences, levels, level - 1, merged.toDF(*_SEGMENT_COLUMNS, *_MEMBER_COLUMNS)
    )


def _build_root_node(ends: DataFrame) -> DataFrame:
    root_columns = (
        F.lit(ROOT),
        F.array().cast("array<binary>"),
        F.lit(0).cast("long"),
        F.lit(0).cast("long"),
    )
    stats = ends.agg(
        F.min("conv_id"), F.count("*"), F.count_if(F.col("node") == ROOT)
    ).toDF(*_MEMBER_COLUMNS)
    return (
        stats.where("n_convs > 0")
        .select(*root_columns, *_MEMBER_COLUMNS)
        .toDF("node", "cuts", "depth", "tokens", *_MEMBER_COLUMNS)
    )


def _with_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add each node's child count and the totals of the lower forest split off at that node."""
    node_stats = materialize(
        nodes.selectExpr(
            "*",
            "bigint(n_convs = n_ends) AS n_leaves",
            "(n_convs - 1) * tokens AS saved_tokens",
        )
    )
    forest_totals = (
        node_stats.select("*", F.posexplode("cuts").alias("place", "root"))
        .groupBy("root")
        .agg(
            F.count_if(F.col("place") == F.size("cuts") - 1),
            F.sum("n_leaves"),
            F.sum("saved_tokens"),
        )
        .toDF("node", "n_children", *_SUBTREE_TOTAL_COLUMNS)
    )
    return node_stats.join(forest_totals, "node", "left").fillna(
        0, ["n_children", *_SUBTREE_TOTAL_COLUMNS]
    )


def _propagate_subtree_totals(nodes: DataFrame, n_levels: int) -> DataFrame:
    """Roll up subtree totals level by level, from the first split to the last.

    The forest below a first split extends to the leaves. The forest below a later split ends at earlier split
    nodes, whose descendant totals are added to it. Each of those nodes belongs to one such forest per later level.
    """
    completed_levels = []
    for level in reversed(range(n_levels)):
        level_df = nodes.where(F.col("depth") % (2 << level) == 1 << level)
        if completed_levels:
            descendant_totals = (
                reduce(DataFrame.unionByName, completed_levels)
                .where("n_children > 0")
                .groupBy(F.element_at("cuts", -1 - level).alias("node"))
                .agg(
                    *(
                        F.sum(name).alias(f"more_{name}")
                        for name in _SUBTREE_TOTAL_COLUMNS
                    )
                )
            )
            totals = {
                name: F.col(name) + F.zeroifnull(f"more_{name}")
                for name in _SUBTREE_TOTAL_COLUMNS
            }
            level_df = (
                level_df.join(descendant_totals, "node", "left")
                .withColumns(totals)
                .select(*nodes.columns)
            )
        completed_levels.append(
            materialize(
                level_df if level else level_df.unionByName(nodes.where("depth = 0"))
            )
        )
    release(nodes)
    return reduce(DataFrame.unionByName, completed_levels).selectExpr(
        "node",
        "try_element_at(cuts, -1) AS parent",
        "depth",
        *_MEMBER_COLUMNS,
        "n_children",
        "tokens",
        "n_leaves + leaves_below AS n_leaves",
        "saved_tokens + saved_below AS saved_tokens",
    )


def _terminal_node_id(start_id: Column, n_levels: int) -> Column:
    """Compute the ID that bisection assigns to a sequence's last node, hashing once per set bit of its length."""

    def descend(node_id: Column, half: Column) -> Column:
        remaining = F.col("n_turns") % (2 * half)
        return F.when(
            remaining >= half,
            _name(node_id, _slice_turns(F.col("n_turns") - remaining, half)),
        ).otherwise(node_id)

    return F.aggregate(
        F.lit([1 << level for level in reversed(range(n_levels))]), start_id, descend
    )


def _name(ancestor_id: Column, turns: Column) -> Column:
    return F.unhex(F.sha2(F.concat(ancestor_id, turns), 256))


def _slice_turns(start: int | Column, n: int | Column) -> Column:
    return F.substring("turns", start * _TURN_BYTES + 1, n * _TURN_BYTES)


def _group_by_node(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, Iterator]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (
        (node, map(itemgetter(1), group))
        for node, group in groupby(rows, itemgetter(0))
    )


def _to_batches(
    rows: Iterable[tuple], **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=pa.schema(types))
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _concat_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = ((node, list(ids)) for node, ids in _group_by_node([batch]))
        rows = (
            (node, ids[0], ",".join("" if id_ is None else str(id_) for id_ in ids))
            for node, ids in groups
        )
        yield from _to_batches(
            rows, node=pa.binary(), first=pa.int64(), ids=pa.string()
        )


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[str]) -> str:
        hasher = hashlib.sha256(next(chunks).encode())
        for chunk in chunks:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    rows = ((node, hash_chunks(chunks)) for node, chunks in _group_by_node(batches))
    return _to_batches(rows, node=pa.binary(), ends_sha256=pa.string())
