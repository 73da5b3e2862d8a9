"""Tokenise documents with a byte-level BPE file and split them into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from likemind.llm.arrays import (
    SPACE,
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    offsets_to_parent_indices,
    ranges,
    slices,
    sums,
)
from likemind.llm.documents import doc_id, sanitize_text

CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# On words much longer than this, tiktoken takes quadratic time or overflows the stack.
_LONG_WORD_BYTES = 1_000
# The byte-level BPE pre-tokenisation pattern, and the bytes that vocabulary files store without remapping.
_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve ``name`` against ``$TOKENIZER_DIR``, leaving absolute paths unchanged."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class EncodingConfig:
    """Tokenisation settings: the ``tokenizers`` file, the end-of-document token id and the sequence length."""

    tokenizer_file: str = "byte_bpe_50k.json"
    end_id: int = 2
    sequence_length: int = 1024

    def read_vocabulary(self) -> dict:
        """Load the vocabulary for an :class:`Encoder`. Callers broadcast it, so executors do not need the file."""
        definition = resolve_vocabulary_path(self.tokenizer_file).read_text(
            encoding="utf-8"
        )
        parsed = json.loads(definition)
        pre_tokenizer = parsed["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            parsed["normalizer"]
            or not is_byte_level
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{self.tokenizer_file} is not a byte-level BPE that keeps texts as they are"
            )
        vocab = parsed["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in parsed["added_tokens"]
        }
        merge_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in parsed["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                f"{self.tokenizer_file} does not number its tokens in the order of their merges"
            )

        byte_decoder = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): vocab[token]
            for token in vocab.keys() - added_tokens
        }
        lengths = {rank: len(token) for token, rank in ranks.items()}
        lengths |= {
            token_id: len(token.encode()) for token, token_id in added_tokens.items()
        }
        token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
        )
        return {
            "definition": definition,
            "ranks": ranks,
            "added": list(added_tokens),
            "token_bytes": token_bytes,
        }


def tokenize_into_pieces(
    docs: DataFrame, encoding: EncodingConfig = EncodingConfig()
) -> DataFrame:
    """Tokenise each document and split it into ``(doc_id, piece, start, length, ids)`` rows, without a shuffle.

    Only documents that exceed the sequence length are split. The first piece holds the remainder and all others
    are full length. ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned
    32-bit integers. An empty text produces a single piece containing only the end id.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(encoding.read_vocabulary())
    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        lambda batches: Encoder(vocabulary.value, encoding).pieces(batches),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Caching BPE encoder that produces the same ids as the ``tokenizers`` library at a fraction of the cost.

    Each distinct word is encoded with ``tiktoken``, which applies the same merges faster, and then cached. Falls back
    to ``tokenizers`` for very long words, added tokens and characters the two libraries might classify differently.
    """

    def __init__(self, vocabulary: dict, encoding: EncodingConfig):
        self.vocabulary = vocabulary
        self.encoding = encoding
        self.token_bytes = vocabulary["token_bytes"]
        self.merger = tiktoken.Encoding(
            "words",
            pat_str=_SPLIT,
            mergeable_ranks=vocabulary["ranks"],
            special_tokens={},
        )
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The ``tokenizers`` fallback, loaded lazily on first use."""
        tokenizer = Tokenizer.from_str(self.vocabulary["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of ``(doc_id, text)`` to the output rows of :func:`tokenize_into_pieces`."""
        seq_len = self.encoding.sequence_length
        for batch in slices(batches, 6 << 20):
            ids, offsets = self.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], self.encoding.end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // seq_len)
            doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            piece_idx = ranges(0, n_pieces)
            ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * seq_len
            lengths = np.minimum(ends, seq_len)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        ids, ids.itemsize * lengths_to_offsets(lengths)
                    ),
                }
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_to_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        cache_indices = self._entries(binary_array(data, split_points))
        starts = self.id_bounds[cache_indices]
        lengths = np.diff(self.id_bounds)[cache_indices]
        return (
            self.ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        if len(self.words) > CACHED_WORDS or len(self.ids) > 8 * CACHED_WORDS:
            self._forget()
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = dict_encoded.dictionary
        self._learn(self.words[n_cached:])
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in concatenated chunks, recovering word boundaries from token byte lengths."""
        data, offsets = flatten_to_bytes(words)
        is_chunk_boundary = ~_find_safe_split_points(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            binary_array(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist()
        )
        # New Unicode versions add characters only from U+0800 up, which take three or more bytes in UTF-8.
        has_high_codepoint = sums(data >= 0xE0, offsets[is_chunk_boundary])
        has_long_word = sums(
            np.diff(offsets) > _LONG_WORD_BYTES, np.flatnonzero(is_chunk_boundary)
        )
        ids = np.concatenate(
            [
                self.ids[:0],
                *map(self._encode_run, chunks, has_high_codepoint | has_long_word),
            ]
        )
        id_ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), offsets[1:]
        )
        self.id_bounds = np.concatenate([self.id_bounds, len(self.ids) + id_ends])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_run(self, text: str, needs_fallback: bool) -> np.ndarray:
        if needs_fallback or any(token in text for token in self.vocabulary["added"]):
            return np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            )
        return self.merger.encode_to_numpy(text)

    def _forget(self) -> None:
        self.words, self.ids, self.id_bounds = (
            pa.array([], pa.binary()),
            np.empty(0, "<u4"),
            np.zeros(1, np.int64),
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries at which pre-tokenisation is guaranteed to split.

    These lie before any space or line feed that follows visible ASCII or a character from U+00C0 to U+07FF.
    """
    is_visible_char_end = (data > SPACE) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible_char_end[:-1] & (
        (data[1:] == SPACE) | (data[1:] == ord("\n"))
    )
    return is_split_point
