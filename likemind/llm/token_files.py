"""Write training files: token ids packed into fixed-length rows with best-fit decreasing, stored as NumPy arrays.

Documents are hash-partitioned into shards of bounded size. One task tokenises and packs each shard and
writes three ``.npy`` files that a trainer can memory-map:

- ``ids``: a matrix of shape (rows, sequence length), padded with the end id, stored as 16-bit if the ids fit;
- ``cu_seqlens``: cumulative segment lengths over the flattened matrix, in the format that variable-length
  attention kernels expect; a row's padding is a separate segment;
- ``position_resets``: one bit per position (``numpy.packbits`` along rows), set at the start of each document piece.

The accompanying ``segments`` Parquet table locates each piece. It is committed only after all files are written.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    changes,
    flatten_to_bytes,
    list_array,
    ranges,
)
from likemind.llm.documents import doc_id, row_key, sanitize_text
from likemind.llm.tokenization import Encoder, EncodingConfig
from likemind.session import spread
from likemind.storage import materialize, qualified

SHARD_BYTES = 32 << 20
_SEGMENTS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, shard int, row int, offset int"
_ROWS_PER_BATCH = 1024
_TURNS_PER_SHARD = 8


class CapacityTree:
    """Segment tree over remaining capacities that finds the best-fit row for a piece in logarithmic time.

    Leaf c stores c if some row has exactly c free positions. Each internal node stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        """Register a row with ``free_space`` unused positions."""
        self.rows[free_space].append(row)
        self._update(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the row with the least free space that fits ``length``. Return ``(row, free_space)``, or None."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._update(free_space)
        return row, free_space

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.rows[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return each one's row and offset. Equal-length pieces are placed in input order."""
    rows, offsets = np.zeros((2, len(lengths)), np.int32)
    tree, n_rows = CapacityTree(capacity), 0
    for piece_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, free_space = tree.take(lengths[piece_idx]) or (n_rows, capacity)
        rows[piece_idx], offsets[piece_idx], n_rows = (
            row,
            capacity - free_space,
            max(n_rows, row + 1),
        )
        if free_space > lengths[piece_idx]:
            tree.add(row, free_space - lengths[piece_idx])
    return rows, offsets


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig = EncodingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write token files in shards of about ``shard_bytes`` of text each and return the ``segments`` table.

    The table has one ``(doc_id, piece, start, length, shard, row, offset)`` row per piece. Documents are split as in
    :func:`~likemind.llm.tokenization.tokenize_into_pieces`, so no token is dropped. The output does not depend on
    input row order, so task retries are idempotent. ``folder`` must be on a file system that PyArrow can access
    from the executors. Empty input produces no shards. A rerun overwrites the table and the shards it writes.
    Higher-numbered shards from an earlier, larger run are not deleted, so read only those listed in ``segments``.
    """
    spark = docs.sparkSession
    folder_uri = _arrow_uri(spark, folder)
    vocabulary = spark.sparkContext.broadcast(encoding.read_vocabulary())
    sharded, n_shards = _hash_into_shards(
        docs.select(doc_id(), sanitize_text(), row_key()), shard_bytes
    )

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _write_shard(
            folder_uri, key[0].as_py(), Encoder(vocabulary.value, encoding), batches
        ).to_batches()

    segments = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, _SEGMENTS_SCHEMA)
    )
    segments.write.parquet(f"{folder}/segments", "overwrite")
    return read_segments(spark, folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``segments`` table written by :func:`write_token_files`."""
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files into a DataFrame with one row per sequence.

    Columns: ``shard``, ``row``, the sequence's ``doc_ids`` and ``pieces``, ``n_tokens`` excluding padding,
    ``input_ids`` as little-endian unsigned integers of ``id_bytes`` bytes each, and ``cu_seqlens`` and
    ``position_resets`` relative to the start of the row.
    """
    folder_uri = _arrow_uri(spark, folder)
    segments = read_segments(spark, folder)
    n_shards = (segments.agg(F.max("shard")).first()[0] or 0) + 1

    def attach_token_data(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(maxsize=1)(load_shard)
        for batch in batches:
            shards = batch["shard"].to_numpy()
            starts = np.flatnonzero(
                changes(shards) | (np.arange(len(batch)) % _ROWS_PER_BATCH == 0)
            )
            for start, stop in pairwise([*starts, len(batch)]):
                yield _with_content(
                    batch[start:stop], **load_cached(folder_uri, shards[start])
                )

    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece")))
    sequences = (
        segments.repartitionById(n_shards, "shard")
        .groupBy("shard", "row")
        .agg(
            pieces["doc_id"].alias("doc_ids"),
            pieces["piece"].alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
    )
    token_schema = "input_ids binary, id_bytes int, cu_seqlens array<int>, position_resets array<int>"
    return sequences.mapInArrow(
        attach_token_data, f"{sequences.schema.toNullable().toDDL()}, {token_schema}"
    )


def load_shard(folder: str, shard: int) -> dict[str, np.ndarray]:
    """Load a shard's three arrays, keyed by name."""
    filesystem, path = FileSystem.from_uri(folder)
    arrays = {}
    for name in ("ids", "cu_seqlens", "position_resets"):
        with filesystem.open_input_file(_shard_file_path(path, shard, name)) as source:
            arrays[name] = np.load(source)
    return arrays


def _hash_into_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return hash-sharded ``(doc_id, text, shard)`` rows and the shard count, salting hot keys to avoid skew."""
    row_bytes = F.octet_length("text") + 64
    key_stats = materialize(
        docs.groupBy("row_key").agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
    )
    is_hot_key = (F.col("copies") > 1) & (
        F.col("bytes") > shard_bytes / _TURNS_PER_SHARD
    )
    total_bytes, n_hot_keys = key_stats.agg(
        F.sum("bytes"), F.count_if(is_hot_key)
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    sharded = docs.withColumn("shard", hash_bucket(n_shards, "row_key"))
    if not n_hot_keys:
        return sharded.drop("row_key"), n_shards
    n_salts = F.least(
        "copies", F.ceil(F.col("bytes") * _TURNS_PER_SHARD / shard_bytes)
    ).alias("turns")
    hot_keys = key_stats.where(is_hot_key).select("row_key", "copies", n_salts)
    salted = (
        sharded.join(hot_keys, "row_key")
        .dropDuplicates(["row_key"])
        .withColumn("turn", explode_buckets(F.col("turns")))
    )
    replicated = spread(salted, "row_key", "turn").selectExpr(
        "*", "explode(sequence(turn + 1, copies, turns))"
    )
    rebalanced = replicated.withColumn(
        "shard", (F.col("shard") + F.col("turn")) % n_shards
    ).select(*sharded.columns)
    return (
        sharded.join(hot_keys, "row_key", "left_anti")
        .unionByName(rebalanced)
        .drop("row_key"),
        n_shards,
    )


def _write_shard(
    folder: str, shard: int, encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> pa.Table:
    seq_len = encoder.encoding.sequence_length
    end_id = encoder.encoding.end_id
    id_dtype = "<u2" if max(len(encoder.token_bytes) - 1, end_id) < 1 << 16 else "<u4"
    metadata_batches, token_ids = [], []
    for batch in encoder.pieces(batches):
        data, byte_offsets = flatten_to_bytes(batch["ids"])
        token_ids += np.split(
            data.view("<u4").astype(id_dtype), byte_offsets[1:-1] // 4
        )
        metadata_batches.append(batch.drop_columns("ids"))
    pieces = pa.Table.from_batches(metadata_batches)

    # Row order after a shuffle is nondeterministic, so sort the pieces to make packing reproducible.
    sort_keys = zip(
        pieces["doc_id"].fill_null(-(1 << 63)).to_numpy(),
        pieces["start"].to_numpy(),
        map(bytes, token_ids),
    )
    order = sorted(range(len(pieces)), key=list(sort_keys).__getitem__)
    pieces = pieces.take(order)
    lengths = pieces["length"].to_numpy()
    rows, offsets = best_fit_decreasing(lengths.tolist(), seq_len)

    ids = np.full((rows.max() + 1, seq_len), end_id, id_dtype)
    for piece_idx, row, offset, length in zip(order, rows, offsets, lengths):
        ids[row, offset : offset + length] = token_ids[piece_idx]
    reset_mask = np.zeros(ids.shape, bool)
    reset_mask[rows, offsets] = True
    starts = rows.astype(np.int64) * seq_len + offsets
    cu_seqlens = np.unique(np.concatenate([starts, starts + lengths, [ids.size]]))
    _save_arrays_atomically(
        folder,
        shard,
        ids=ids,
        cu_seqlens=cu_seqlens,
        position_resets=np.packbits(reset_mask, axis=1),
    )
    location_columns = {
        "shard": np.full(len(rows), shard, np.int32),
        "row": rows,
        "offset": offsets,
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | location_columns)


def _with_content(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    cu_seqlens: np.ndarray,
    position_resets: np.ndarray,
) -> pa.RecordBatch:
    rows = batch["row"].to_numpy().astype(np.int64)
    seq_len = ids.shape[1]
    first_idx, last_idx = np.searchsorted(
        cu_seqlens, [rows * seq_len, (rows + 1) * seq_len]
    )
    counts = last_idx - first_idx + 1
    row_cu_seqlens = cu_seqlens[ranges(first_idx, counts)] - np.repeat(
        rows * seq_len, counts
    )
    reset_rows, reset_columns = np.nonzero(np.unpackbits(position_resets[rows], axis=1))
    row_boundaries = np.arange(len(rows) + 1)
    token_columns = {
        "input_ids": binary_array(ids[rows], row_boundaries * ids[0].nbytes),
        "id_bytes": np.full(len(rows), ids.itemsize, np.int32),
        "cu_seqlens": list_array(
            row_cu_seqlens.astype(np.int32), lengths_to_offsets(counts)
        ),
        "position_resets": list_array(
            reset_columns.astype(np.int32), np.searchsorted(reset_rows, row_boundaries)
        ),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | token_columns)


def _save_arrays_atomically(folder: str, shard: int, **arrays: np.ndarray) -> None:
    """Write each array to a temp file and rename it, so a failed or duplicate task cannot publish a partial file."""
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    for name, array in arrays.items():
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink:
            np.save(sink, array)
        filesystem.move(temp_path, _shard_file_path(path, shard, name))


def _shard_file_path(path: str, shard: int, name: str) -> str:
    return f"{path}/shard-{shard:07d}.{name}.npy"


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", qualified(spark, folder))
