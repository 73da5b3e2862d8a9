"""Vectorised text processing inside a task, using a flat NumPy array of values plus segment ``offsets``."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply :func:`slices` to a single text column."""
    return (batch["text"] for batch in slices([pa.record_batch({"text": texts})]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct 32-bit values in ascending order, and the group offsets."""
    pairs = group_ids << 32 | values
    pairs.sort()
    pairs = pairs[changes(pairs)]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(n_groups + 1) << 32)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain NULLs."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data; the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets; the inverse of :func:`list_array`."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space. Text t has the words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on runs of ASCII ``separators``."""
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(
            data.tobytes().translate(
                bytes.maketrans(separators, b" " * len(separators))
            ),
            np.uint8,
        )
        in_word = data != SPACE
        ends_word = np.roll(in_word, 1) & ~in_word
        return cls(
            data[in_word | ends_word],
            np.searchsorted(np.flatnonzero(ends_word), offsets),
        )

    def bounds(self) -> np.ndarray:
        """Return the word offsets into ``data``."""
        return np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each distinct word, and every word's index into those hashes."""
        encoded = binary_array(self.data, self.bounds()).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab)),
            encoded.indices.to_numpy(),
        )
