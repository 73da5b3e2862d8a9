"""Tests for tokenisation, both packers and token files against the reference tokenizer and naive best-fit packing."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from likemind.llm import tokenization
from likemind.llm.packing import pack_documents, pack_pieces, plan_slots
from likemind.llm.token_files import (
    best_fit_decreasing,
    load_shard,
    read_sequences,
    write_token_files,
)
from likemind.llm.tokenization import Encoder, EncodingConfig
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text
from tests.support import frame

SHORT_ENCODING = EncodingConfig(sequence_length=100)
FRAGMENTS = [*" \n\t\r\x1c'sA1.é漢🙂 \u0085 　", "'ll", "  ", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(EncodingConfig().read_vocabulary(), EncodingConfig())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def chunk_documents(tokenizer, docs, max_length):
    """Return a Counter of ``(doc_id, piece, start, ids)`` chunks, with each document's partial chunk first."""
    chunks = Counter()
    for doc_id, text, *_ in docs:
        token_ids = [*encode_text(tokenizer, text), 2]
        ends = range(
            len(token_ids) % max_length or max_length, len(token_ids) + 1, max_length
        )
        for chunk_index, end in enumerate(ends):
            chunks[
                doc_id,
                chunk_index,
                max(0, end - max_length),
                tuple(token_ids[max(0, end - max_length) : end]),
            ] += 1
    return chunks


def reference_best_fit(lengths, capacity):
    """Pack with naive best-fit decreasing and return the sorted sequence lengths."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence, offset, length)`` placements, asserting no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("character", " \n7x")
def test_long_character_run_matches_reference_tokenizer(encoder, tokenizer, character):
    text = f"before {character * 2_000_000} after"
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(tokenizer, text)


def test_word_cache_resets_when_full(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHED_WORDS", 50)
    for text in [*EDGE_CASE_TEXTS[1:], generate_text(1, 300), generate_text(2, 300)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )
    assert len(encoder.words) <= 300


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        EncodingConfig("word_bpe_49k.json").read_vocabulary()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_both_packers_match_reference_best_fit(case):
    capacity, lengths = case
    expected = reference_best_fit(lengths, capacity)
    assert (
        get_sequence_lengths(zip(*best_fit_decreasing(lengths, capacity), lengths))
        == expected
    )
    slots = [
        (run, slot)
        for run in plan_slots(Counter(lengths), capacity)
        for slot in range(run.n_slots)
    ]
    ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((run.length, run.first_rank + slot) for run, slot in slots) == sorted(
        ranks
    )
    placements = [(run, *divmod(slot, run.per_sequence)) for run, slot in slots]
    assert (
        get_sequence_lengths(
            (r.first_sequence + i, r.first_offset + j * r.length, r.length)
            for r, i, j in placements
        )
        == expected
    )


def test_slot_plan_stays_compact_for_trillions_of_chunks():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    runs = plan_slots(histogram, 1024)
    assert len(runs) < 10_000
    assert sum(run.n_slots for run in runs) == sum(histogram.values())


def test_packing_preserves_all_tokens_of_edge_case_rows(odd_docs, tokenizer):
    packed_rows = pack_documents(odd_docs, SHORT_ENCODING).collect()
    actual = Counter(
        (row.doc_id, row.piece, row.start, tuple(np.frombuffer(row.ids, "<u4")))
        for row in packed_rows
    )
    assert actual == chunk_documents(tokenizer, EDGE_CASE_ROWS, 100)
    assert all(
        row.ids_crc32 == crc32(row.ids) and 4 * row.length == len(row.ids)
        for row in packed_rows
    )
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert sequence_lengths == reference_best_fit(
        [row.length for row in packed_rows], 100
    )
    assert {row.sequence_id for row in packed_rows} == set(range(len(sequence_lengths)))


def test_rejects_chunk_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(frame(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8)


def test_token_files_round_trip_regardless_of_input_partitioning(
    spark, odd_docs, tokenizer, tmp_path
):
    output_path = str(tmp_path / "first run")
    segments = write_token_files(
        odd_docs, output_path, SHORT_ENCODING, shard_bytes=80_000
    ).collect()
    shards = {
        shard: load_shard(output_path, shard)
        for shard in {row.shard for row in segments}
    }
    assert len(shards) > 1

    def get_token_ids(row):
        return tuple(
            shards[row.shard]["ids"][row.row, row.offset : row.offset + row.length]
        )

    assert Counter(
        (*row[:3], get_token_ids(row)) for row in segments
    ) == chunk_documents(tokenizer, EDGE_CASE_ROWS, 100)
    for shard, arrays in shards.items():
        shard_segments = [row for row in segments if row.shard == shard]
        starts = sorted(100 * row.row + row.offset for row in shard_segments)
        ends = {100 * row.row + row.offset + row.length for row in shard_segments}
        assert arrays["ids"].dtype == np.uint16
        assert arrays["cu_seqlens"].tolist() == sorted(
            {*starts, *ends, arrays["ids"].size}
        )
        assert (
            np.flatnonzero(
                np.unpackbits(arrays["position_resets"], axis=1, count=100)
            ).tolist()
            == starts
        )
        assert get_sequence_lengths(
            (r.row, r.offset, r.length) for r in shard_segments
        ) == reference_best_fit([r.length for r in shard_segments], 100)

    write_token_files(
        odd_docs.repartition(5),
        str(tmp_path / "again"),
        SHORT_ENCODING,
        shard_bytes=80_000,
    )
    for file in Path(output_path).glob("*.npy"):
        assert file.read_bytes() == (tmp_path / "again" / file.name).read_bytes()


def test_duplicate_rows_are_sharded_evenly_and_rerun_overwrites_shards(
    spark, output_dir
):
    docs = frame(spark, "doc_id long, text string", [(7, "the same row again")] * 1_000)
    rows_per_shard = Counter(
        row.shard
        for row in write_token_files(
            docs, output_dir, SHORT_ENCODING, shard_bytes=21_000
        ).collect()
    )
    assert (sum(rows_per_shard.values()), len(rows_per_shard)) == (1_000, 4)
    assert max(rows_per_shard.values()) < 300
    write_token_files(docs.limit(1), output_dir, SHORT_ENCODING)
    assert [row.doc_ids for row in read_sequences(spark, output_dir).collect()] == [[7]]


def test_empty_input_produces_no_sequences(spark, no_docs, output_dir):
    assert pack_documents(no_docs).collect() == []
    assert write_token_files(no_docs, output_dir).collect() == []
    assert read_sequences(spark, output_dir).collect() == []
