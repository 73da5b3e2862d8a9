"""Exact text deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket that exceeds
its byte capacity is split on the next bit, and the directory doubles when a local depth exceeds the global
depth. Each bucket is thus a key range processed by one task. The task chains texts with the same hash and
compares their bytes, so a collision never merges different texts. A text with a unique hash needs no
comparison, so only its digest is shuffled.

Splitting cannot fix skew caused by a single heavily duplicated text. Such a bucket gets overflow pages, each
processed by its own task, and only the distinct texts of each page are merged afterwards.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.llm.arrays import lengths_to_offsets, changes, list_array, slices
from likemind.llm.documents import ROW_KEY, filter_kept_rows, row_key, sanitize_text
from likemind.llm.key_filter import KeyFilter
from likemind.sources.output import Output
from likemind.storage import materialize, release

BUCKET_BYTES = 32 << 20
# The directory is built on the driver and broadcast, so it is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 20
_EXTRA_DEPTH = 3
_MEMBER_BYTES = 64
_SLICE_BYTES = 8 << 20
_MEMBERS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}))
_SIZES_SCHEMA = "hash bigint, copies bigint, bytes int"
_ENTRIES_SCHEMA = f"hash bigint, digest binary, text binary, members array<{ROW_KEY}>"
_LINKS_SCHEMA = f"page int, hash bigint, link int, text_sha256 string, overflow_text binary, members array<{ROW_KEY}>"
_LINK_TYPE = pa.struct(
    {
        "page": pa.int32(),
        "hash": pa.int64(),
        "link": pa.int32(),
        "text_sha256": pa.string(),
        "overflow_text": pa.binary(),
        "members": _MEMBERS_TYPE,
    }
)


def find_duplicate_groups(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_bits: int = 64,
) -> DataFrame:
    """Group identical texts and return ``(doc_id, keep_id, group_size, kept, text_sha256, row_key)`` for every row.

    Texts are compared bytewise after ASCII lowercasing, and NULL and empty texts form one group. The row with
    the largest ``doc_id`` in each group is kept; duplicates of that same row are all marked ``kept``. The index is
    written to ``index_dir`` as the ``directory`` and ``buckets`` tables, or to scratch tables by default.
    ``bucket_bytes`` and ``hash_bits`` affect the index layout but never the result.
    """
    spark = docs.sparkSession
    write_table = (
        Output(spark, index_dir).table
        if index_dir
        else lambda _, table: materialize(table)
    )
    hashed = docs.select(sanitize_text()).mapInArrow(
        lambda batches: _compute_entry_sizes(batches, hash_bits), _SIZES_SCHEMA
    )
    sizes = materialize(
        hashed.groupBy("hash").agg(
            F.sum("copies").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    duplicate_filter = KeyFilter.of(sizes.where("copies > 1").select("hash"))
    slots = build_hash_directory(
        *_compute_key_range_sizes(duplicate_filter.mark(sizes), bucket_bytes)
    )
    release(sizes)
    directory = write_table("directory", spark.createDataFrame(slots))
    n_pages = slots["first_page"][-1].as_py() + slots["n_pages"][-1].as_py()

    page = F.col("first_page") + hash_bucket(F.col("n_pages"), "members")
    entries = docs.select(row_key(), sanitize_text()).mapInArrow(
        lambda batches: _entries(batches, hash_bits), _ENTRIES_SCHEMA
    )
    payload = (
        "digest",
        F.when(F.col("may_match"), F.col("text")).otherwise(F.lit(b"")).alias("text"),
        "members",
    )
    partitioned = (
        duplicate_filter.mark(entries)
        .withColumn("slot", _hash_prefix(len(slots).bit_length() - 1))
        .join(F.broadcast(directory), "slot")
        .select(
            page.cast("int").alias("page"),
            "hash",
            (F.col("n_pages") > 1).alias("overflows"),
            *payload,
        )
        .repartitionById(n_pages, "page")
        .sortWithinPartitions("hash")
    )
    links = write_table(
        "buckets", partitioned.mapInArrow(_build_hash_chains, _LINKS_SCHEMA)
    )
    return (
        _merge_overflow(links)
        .select(
            F.explode("members").alias("row_key"), "keeper", "group_size", "text_sha256"
        )
        .select(
            "row_key.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row_key") == F.col("keeper")).alias("kept"),
            "text_sha256",
            "row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per group from :func:`find_duplicate_groups`, with all its columns."""
    return filter_kept_rows(docs, find_duplicate_groups(docs))


def build_hash_directory(range_sizes: np.ndarray, capacity: int) -> pa.Table:
    """Split buckets until each fits within ``capacity``, given the byte sizes of 2 ** n equal-width key ranges.

    Returns ``(slot, local_depth, first_page, n_pages)``; slots that point to the same bucket share its pages.
    """
    max_depth = len(range_sizes).bit_length() - 1
    offsets = lengths_to_offsets(range_sizes)
    global_depth = 0
    local_depth = np.zeros(1, np.int64)
    while True:
        prefix = np.arange(len(local_depth)) >> global_depth - local_depth
        unused_bits = max_depth - local_depth
        load = offsets[prefix + 1 << unused_bits] - offsets[prefix << unused_bits]
        needs_split = (load > capacity) & (local_depth < max_depth)
        if not needs_split.any():
            break
        local_depth = local_depth + needs_split
        if local_depth.max() > global_depth:
            global_depth = global_depth + 1
            local_depth = np.repeat(local_depth, 2)
    n_pages = np.maximum(1, -(-load // capacity))
    first_page = np.cumsum(n_pages * changes(prefix << unused_bits)) - n_pages
    return pa.table(
        {
            "slot": np.arange(len(load)),
            "local_depth": local_depth,
            "first_page": first_page,
            "n_pages": n_pages,
        }
    )


def _deduplicate_batch(
    batch: pa.RecordBatch, hash_bits: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercased texts, their hashes, and each row's index into them."""
    encoded = pc.ascii_lower(batch["text"]).cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(text.as_buffer()) for text in encoded.dictionary),
        np.uint64,
    )
    return (
        encoded.dictionary,
        (hashes << 64 - hash_bits).view(np.int64),
        encoded.indices.to_numpy(),
    )


def _compute_entry_sizes(
    batches: Iterable[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, row count and text size in bytes of each entry that :func:`_entries` will produce."""
    for batch in slices(batches, _SLICE_BYTES):
        texts, hashes, indices = _deduplicate_batch(batch, hash_bits)
        yield pa.record_batch(
            {
                "hash": hashes,
                "copies": np.bincount(indices),
                "bytes": pc.binary_length(texts),
            }
        )


def _entries(
    batches: Iterable[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one index entry per distinct text in each slice, combining duplicates before the shuffle."""
    for batch in slices(batches, _SLICE_BYTES):
        texts, hashes, indices = _deduplicate_batch(batch, hash_bits)
        members = batch["row_key"].take(np.argsort(indices, kind="stable"))
        yield pa.record_batch(
            {
                "hash": hashes,
                "digest": [hashlib.sha256(text.as_buffer()).digest() for text in texts],
                "text": texts,
                "members": list_array(
                    members, lengths_to_offsets(np.bincount(indices))
                ),
            }
        )


def _hash_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _compute_key_range_sizes(
    sizes: DataFrame, bucket_bytes: int
) -> tuple[np.ndarray, int]:
    """Return byte sizes of key ranges a few times narrower than a bucket, and a capacity compatible with MAX_DEPTH."""
    sum_bytes = F.expr(
        f"sum(if(may_match, bytes, 0) + {_MEMBER_BYTES} * copies) AS bytes"
    )
    histogram = materialize(
        sizes.groupBy(_hash_prefix(MAX_DEPTH).alias("range")).agg(sum_bytes)
    )
    total_bytes = histogram.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(bucket_bytes, total_bytes >> MAX_DEPTH - 1)
    depth = min(
        MAX_DEPTH, math.ceil(total_bytes / capacity).bit_length() + _EXTRA_DEPTH
    )
    range_ids, totals = (
        histogram.groupBy(F.shiftright("range", MAX_DEPTH - depth))
        .sum("bytes")
        .toArrow()
        .columns
    )
    range_sizes = np.zeros(1 << depth, np.int64)
    range_sizes[range_ids.to_numpy()] = totals.to_numpy()
    return range_sizes, capacity


def _build_hash_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a partition's collision chains. Entries arrive sorted by hash, so only one chain is held at a time."""

    def iter_links() -> Iterator[tuple]:
        entries = (
            entry
            for batch in slices(batches)
            for entry in zip(*batch.to_pydict().values())
        )
        for (page, key, has_overflow), colliding in groupby(
            entries, lambda entry: entry[:3]
        ):
            texts, digests, members = [], [], []
            for *_, digest, text, row_keys in colliding:
                if text in texts:
                    members[texts.index(text)] += row_keys
                else:
                    texts.append(text)
                    digests.append(digest)
                    members.append(row_keys)
            for link, (text, digest, row_keys) in enumerate(
                zip(texts, digests, members)
            ):
                yield page, key, link, digest.hex(), (
                    text if has_overflow else None
                ), row_keys

    for rows in batched(iter_links(), 2048):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _LINK_TYPE))


def _merge_overflow(links: DataFrame) -> DataFrame:
    """Add each link's ``keeper`` and ``group_size``, aggregated across overflow pages. Member lists remain per page."""
    page_stats = links.withColumns(
        {"keeper": F.array_max("members"), "group_size": F.size("members").cast("long")}
    )
    overflow = page_stats.where(F.isnotnull("overflow_text"))
    join_keys = ["page", "hash", "link"]
    text_window = Window.partitionBy("hash", "overflow_text")
    merged = overflow.select(
        *join_keys,
        F.max("keeper").over(text_window).alias("keeper"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    non_overflow = page_stats.where(F.isnull("overflow_text")).drop("overflow_text")
    return non_overflow.unionByName(
        overflow.select(*join_keys, "text_sha256", "members").join(merged, join_keys)
    )
