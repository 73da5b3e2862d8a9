"""Exact substring deduplication using a distributed merge sort of suffixes.

A *window* is a substring of ``length`` bytes within one text. It is a duplicate if it also occurs anywhere else.

Not every suffix needs sorting. Each window selects a content-defined *anchor* (a minimizer): among its first
``reach`` positions, the one with the lowest eight-byte hash. Equal windows select the same position, and adjacent
windows usually do too. Only suffixes starting at anchors are sorted. Each is truncated at the end of its last
window and carries its left context, back to the start of its first window.

1. Sampled splitters divide the sort order into range partitions small enough for one task.
2. Tasks deduplicate their suffixes, sort them into runs, and shuffle the front-coded runs by range.
3. Each range merges its runs with a loser tree, which also yields the longest common prefix (LCP) array.
4. Two windows are equal if they match both from the anchor onward and in their left context.

Suffixes that share a window have a common prefix and land in the same range, unless a passage is so frequent that
a splitter falls among its suffixes. Windows that may have been separated this way are sorted again with a shorter
reach, which puts more of each window in the sort key. At a reach of 1 a suffix equals its window and the sort ends.
Matches are always compared bytewise, so the result is exact and independent of the sample and the partition size.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likemind.llm import string_merge
from likemind.llm.arrays import lengths_to_offsets, changes, slices
from likemind.llm.documents import doc_id
from likemind.llm.key_filter import KeyFilter
from likemind.operators.ordering import with_position
from likemind.session import parallelism
from likemind.storage import materialize, release, scratch_scope

LENGTH = 400
RANGE_SUFFIXES = 65_536
MAX_RANGES = 1 << 20
BROADCAST_SPANS = 500_000

_HASHED_BYTES = 8
# Minimum bytes from an anchor to the end of its windows in the first pass. Random matches this long are rare.
_FIRST_CORE = 32
_REACH_DIVISOR = 16
_SAMPLE_PER_RANGE = 64
_PLACES = np.arange(1 << 17, dtype=np.uint64)
_WINDOWS_PER_STEP = 1 << 15
_OWNER = ["owner_id", "owner_hash"]
_HEADER = np.dtype(
    [
        *((name, "i8") for name in _OWNER),
        *((name, "i4") for name in ("at", "before", "shared", "tail")),
    ]
)
_RUNS = "range int, headers binary, body binary"
_PASSAGES = "owner_id bigint, owner_hash bigint, start bigint, stop bigint, text binary"

# (suffix bytes, left context, owner_id, owner_hash, byte offset in the source document)
Suffix = tuple[bytes, bytes, int, int, int]


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    range_suffixes: int = RANGE_SUFFIXES,
    broadcast_spans: int = BROADCAST_SPANS,
) -> DataFrame:
    """Remove duplicate windows from each text's UTF-8 bytes and return ``(doc_id, n_bytes, spans, kept)``.

    All occurrences are removed, including overlapping ones and those within one text. Windows never cross texts.
    ``spans`` lists the maximal removed intervals as ascending ``(start, stop)``. ``kept`` is binary because a span
    may split a character. NULL text is treated as empty, texts shorter than ``length`` are unchanged, and repeated
    rows count as duplicates. ``range_suffixes`` limits the suffixes held per task. Spans are broadcast if there are
    at most ``broadcast_spans``; otherwise a Bloom filter selects the texts to include in a shuffle join.
    """
    if not _HASHED_BYTES <= length <= len(_PLACES) - _WINDOWS_PER_STEP:
        raise ValueError(
            f"windows have {_HASHED_BYTES} to {len(_PLACES) - _WINDOWS_PER_STEP} bytes, not {length}"
        )
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_key = F.zeroifnull(doc_id()).alias("owner_id"), F.xxhash64(text).alias(
        "owner_hash"
    )
    texts = docs.select(doc_id(), *doc_key, text.alias("text"))

    passages = texts.select(*_OWNER, F.lit(0).alias("start"), "text")
    reach = length - _FIRST_CORE + 1
    results = []
    while not results or not passages.isEmpty():
        results.append(
            materialize(
                _find_repeats(passages, _Sort(length, max(1, reach), range_suffixes))
            )
        )
        passages = results[-1].where("text IS NOT NULL").drop("stop")
        reach = reach // _REACH_DIVISOR
    spans = materialize(
        _merge_overlapping_spans(reduce(DataFrame.union, results).where("text IS NULL"))
    )
    release(*results)
    return (
        _with_spans(texts, spans, broadcast_spans)
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _bytes_outside_spans().alias("kept"),
        )
    )


def _with_spans(texts: DataFrame, spans: DataFrame, broadcast_spans: int) -> DataFrame:
    """Left join ``spans`` onto each text (NULL if it has none), avoiding a shuffle for almost all unmatched texts."""
    [n_spans] = spans.agg(F.zeroifnull(F.sum(F.size("spans")))).first()
    if n_spans <= broadcast_spans:
        return texts.join(F.broadcast(spans), _OWNER, "left")
    unmatched, candidates = KeyFilter.of(spans.select(*_OWNER)).split(texts)
    return candidates.join(spans, _OWNER, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _find_repeats(passages: DataFrame, sort: "_Sort") -> DataFrame:
    """Run one sort pass, returning duplicate spans (NULL ``text``) and the passages that need another pass."""
    with scratch_scope():
        splitters = passages.sparkSession.sparkContext.broadcast(
            _splitters(passages, sort)
        )
    runs = passages.mapInArrow(
        lambda batches: sort.runs(batches, splitters.value), _RUNS
    )
    by_range = runs.repartitionById(len(splitters.value) + 1, "range").groupBy("range")
    return by_range.applyInArrow(
        lambda partition: sort.merge(partition, splitters.value), _PASSAGES
    )


def _splitters(passages: DataFrame, sort: "_Sort") -> list[tuple]:
    """Sample fewer than ``MAX_RANGES`` boundary suffixes, each truncated to its core unless that core fills a range."""
    n_windows = F.length("text") - sort.length + 1
    eligible = passages.where(n_windows > 0)
    n_passages, total_windows = eligible.agg(
        F.count("*"), F.zeroifnull(F.sum(n_windows))
    ).first()
    estimated_suffixes = n_passages + 2 * (total_windows - n_passages) // (
        sort.reach + 1
    )
    min_ranges = min(
        parallelism(passages.sparkSession),
        estimated_suffixes // (4 * _SAMPLE_PER_RANGE),
    )
    n_ranges = min(
        MAX_RANGES, max(min_ranges, -(-estimated_suffixes // sort.range_suffixes))
    )
    if n_ranges <= 1:
        return []

    # Sample excerpts at a fixed stride so every window is equally likely, regardless of text length.
    width = 8 * sort.reach
    stride = width * max(1, estimated_suffixes // (_SAMPLE_PER_RANGE * n_ranges))
    first_offset = F.pmod(F.xxhash64(*_OWNER, "start"), F.lit(stride)) - width + 1
    start = F.greatest("at", F.lit(0))
    excerpt = F.substring(
        "text", start + 1, F.col("at") - start + width + sort.length - 1
    )
    sample = (
        eligible.where(first_offset < n_windows)
        .withColumn(
            "at", F.explode(F.sequence(first_offset, n_windows - 1, F.lit(stride)))
        )
        .select(*_OWNER, (F.col("start") + start).alias("start"), excerpt.alias("text"))
        .mapInArrow(
            sort.listed,
            "suffix binary, before binary, owner_id bigint, owner_hash bigint, at bigint",
        )
    )
    ranked = with_position(materialize(sample), sample.columns)
    quantiles = ranked.where(
        f"position > 0 AND position * {n_ranges} % group_size < {n_ranges}"
    )
    boundaries = sorted(
        zip(*quantiles.select(*sample.columns).toArrow().to_pydict().values())
    )
    splitters = []
    for core, group in groupby(boundaries, lambda suffix: suffix[0][: sort.core]):
        splitters += [(core,), *(list(group)[1:] if sort.reach > 1 else [])]
    return splitters


@dataclass(frozen=True)
class _Sort:
    """Parameters and executor-side logic for one pass of the suffix sort."""

    length: int
    reach: int
    range_suffixes: int

    @property
    def core(self) -> int:
        """The minimum LCP length of two suffixes that share a window."""
        return self.length - self.reach + 1

    def _suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Suffix]:
        for batch in slices(batches):
            for owner_id, owner_hash, offset, text in zip(*batch.to_pydict().values()):
                for start, anchor, stop in _anchors(text, self.length, self.reach):
                    yield text[anchor:stop], text[
                        start:anchor
                    ], owner_id, owner_hash, offset + anchor

    def listed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row per suffix."""
        for batch in slices(batches, self.range_suffixes):
            yield pa.record_batch(
                list(zip(*self._suffixes([batch]))), ["suffix", "before", *_OWNER, "at"]
            )

    def runs(
        self, batches: Iterable[pa.RecordBatch], splitters: list[tuple]
    ) -> Iterator[pa.RecordBatch]:
        """Yield sorted runs partitioned by range. Duplicate suffixes within a run are resolved map-side."""
        seen, duplicates, spans = {}, set(), []
        for suffix in self._suffixes(batches):
            if (first := seen.setdefault(suffix[:2], suffix)) is not suffix:
                duplicates.add(first)
                _add_span(spans, suffix)
            if len(seen) + len(spans) >= self.range_suffixes:
                yield _encode_run(seen.values(), duplicates, spans, splitters)
                seen, duplicates, spans = {}, set(), []
        if seen:
            yield _encode_run(seen.values(), duplicates, spans, splitters)

    def merge(self, partition: pa.Table, splitters: list[tuple]) -> pa.Table:
        """Merge the runs of one range partition and return its output rows for :func:`_find_repeats`."""
        resolved = _decode_headers(partition.filter(partition["body"].is_null()))
        runs = partition.drop_null()
        headers = _decode_headers(runs)
        body = b"".join(
            map(zstandard.ZstdDecompressor().decompress, runs["body"].to_pylist())
        )
        offsets = lengths_to_offsets(headers["before"] + headers["tail"])
        tail_offsets = offsets[:-1] + headers["before"]
        run_lcps = headers["shared"].tolist()
        strings = string_merge.decode(
            run_lcps,
            (body[a:b] for a, b in zip(tail_offsets.tolist(), offsets[1:].tolist())),
        )
        run_offsets = lengths_to_offsets(
            [len(part) // _HEADER.itemsize for part in runs["headers"].to_pylist()]
        )
        order, lcps = (
            np.array(part, int)
            for part in string_merge.merge(strings, run_lcps, run_offsets.tolist())
        )

        splitter_lcps = _splitter_prefix_lengths(
            strings, order, lcps, splitters, partition["range"][0].as_py()
        )
        is_candidate = (
            np.maximum.reduce([lcps, np.roll(lcps, -1), splitter_lcps]) >= self.core
        )
        candidates = order[is_candidate]
        after = [strings[i] for i in candidates]
        before = [body[offsets[i] : tail_offsets[i]] for i in candidates]
        duplicates, unresolved = self._match_windows(
            after, before, lcps[is_candidate], splitter_lcps[is_candidate]
        )

        def extents_to_table(extents: _Extents, with_text: bool) -> pa.Table:
            indices = np.flatnonzero(extents.after)
            left = extents.before[indices]
            right = extents.after[indices]
            selected = headers[candidates[indices]]
            texts = (
                before[i][len(before[i]) - a :] + after[i][:b]
                for i, a, b in zip(indices, left, right)
            )
            return _build_passage_table(
                selected,
                selected["at"] - left,
                selected["at"] + right,
                texts if with_text else None,
            )

        map_side_spans = _build_passage_table(
            resolved, resolved["at"], resolved["at"] + resolved["tail"], None
        )
        return pa.concat_tables(
            [
                map_side_spans,
                extents_to_table(duplicates, False),
                extents_to_table(unresolved, True),
            ]
        )

    def _match_windows(
        self,
        after: list[bytes],
        before: list[bytes],
        lcps: np.ndarray,
        splitter_lcps: np.ndarray,
    ) -> tuple["_Extents", "_Extents"]:
        """Return the extents of duplicate windows and of windows that may have a duplicate in another range.

        Suffixes must be sorted. ``lcps`` holds each one's LCP with its predecessor, ``splitter_lcps`` with a splitter.
        """
        n = len(after)
        reversed_contexts = [text[::-1] for text in before]
        context_order = sorted(range(n), key=reversed_contexts.__getitem__)
        context_lcps = np.array(
            string_merge.common_prefix_lengths(
                [reversed_contexts[i] for i in context_order]
            )
        )
        context_ranks = np.argsort(context_order)
        n_after, n_before = (
            np.fromiter(map(len, side), int, n) for side in (after, before)
        )
        duplicates, unresolved = _Extents(n), _Extents(n)
        for left in range(self.reach):
            right = self.length - left
            indices = np.flatnonzero((n_before >= left) & (n_after >= right))
            window_ids = (
                np.cumsum(lcps < right)[indices] * (n + 1)
                + np.cumsum(context_lcps < left)[context_ranks[indices]]
            )
            window_order = np.argsort(window_ids)
            indices = indices[window_order]
            is_first = changes(window_ids[window_order])
            duplicates.cover(indices[~(is_first & np.roll(is_first, -1))], left, right)
            unresolved.cover(
                indices[is_first & (splitter_lcps[indices] >= right)], left, right
            )
        return duplicates, unresolved


class _Extents:
    """The number of bytes that each suffix's marked windows cover ``before`` and ``after`` their shared anchor."""

    def __init__(self, n: int):
        self.before, self.after = np.zeros((2, n), int)

    def cover(self, indices: np.ndarray, before: int, after: int) -> None:
        self.before[indices] = np.maximum(self.before[indices], before)
        self.after[indices] = np.maximum(self.after[indices], after)


def _anchors(text: bytes, length: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, anchor, stop)`` byte offsets for each group of consecutive windows that share an anchor."""
    n_windows = len(text) - length + 1
    for offset in range(0, n_windows, _WINDOWS_PER_STEP):
        n_positions = min(_WINDOWS_PER_STEP, n_windows - offset) + reach - 1
        # Pack the position into the low bits, so the minimum carries its position and hash ties resolve leftmost.
        min_keys = (
            np.ndarray(n_positions, "<u8", text, offset, (1,)) * 0x9E3779B97F4A7C15
            >> 17
            << 17
            | _PLACES[:n_positions]
        )
        width = 1
        while step := min(width, reach - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        starts = np.flatnonzero(changes(min_keys))
        for (start, stop), key in zip(
            pairwise([*starts.tolist(), len(min_keys)]), min_keys[starts].tolist()
        ):
            yield offset + start, offset + key % len(
                _PLACES
            ), offset + stop + length - 1


def _add_span(spans: list[list[int]], suffix: Suffix) -> None:
    """Record all windows of a suffix as duplicates, extending the last span if they start within it or at its end."""
    after, before, *doc_key, anchor = suffix
    start = anchor - len(before)
    stop = anchor + len(after)
    if spans and spans[-1][:2] == doc_key and spans[-1][2] <= start <= spans[-1][3]:
        spans[-1][3] = max(spans[-1][3], stop)
    else:
        spans.append([*doc_key, start, stop])


def _encode_run(
    suffixes: Iterable[Suffix],
    duplicates: set[Suffix],
    spans: list[list[int]],
    splitters: list[tuple],
) -> pa.RecordBatch:
    """Encode a run as one row per range. Rows of resolved spans have a NULL body and can go to any range."""
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = []
    for range_id, group in groupby(
        sorted(suffixes), lambda suffix: bisect_left(splitters, suffix)
    ):
        chunk = list(group)
        headers, body = [], []
        for (after, before, *location), lcp in zip(
            chunk, string_merge.common_prefix_lengths([suffix[0] for suffix in chunk])
        ):
            headers.append((*location, len(before), lcp, len(after) - lcp))
            body += before, after[lcp:]
        rows.append(
            (range_id, np.array(headers, _HEADER).tobytes(), compress(b"".join(body)))
        )
    for suffix in sorted(duplicates, key=lambda suffix: suffix[2:]):
        _add_span(spans, suffix)
    resolved = np.array(
        [(*doc_key, start, 0, 0, stop - start) for *doc_key, start, stop in spans],
        _HEADER,
    )
    for chunk in (
        resolved[offset : offset + 256] for offset in range(0, len(resolved), 256)
    ):
        rows.append(
            (hash(chunk[0].item()) % (len(splitters) + 1), chunk.tobytes(), None)
        )
    schema = pa.schema(
        {"range": pa.int32(), "headers": pa.binary(), "body": pa.binary()}
    )
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _decode_headers(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["headers"].to_pylist()), _HEADER)


def _splitter_prefix_lengths(
    strings: Sequence[bytes],
    order: np.ndarray,
    lcps: np.ndarray,
    splitters: list[tuple],
    number: int,
) -> np.ndarray:
    """Return an upper bound on each merged suffix's LCP with other ranges, ignoring LCPs shorter than the core."""
    splitter_lcps = np.zeros(len(order), int)
    if len(order) and number > 0 and len(lower := splitters[number - 1]) > 1:
        splitter_lcps = np.minimum.accumulate(
            [string_merge.common_prefix(lower[0], strings[order[0]]), *lcps[1:]]
        )
    if len(order) and number < len(splitters) and len(upper := splitters[number]) > 1:
        reversed_lcps = [
            string_merge.common_prefix(upper[0], strings[order[-1]]),
            *lcps[:0:-1],
        ]
        splitter_lcps = np.maximum(
            splitter_lcps, np.minimum.accumulate(reversed_lcps)[::-1]
        )
    return splitter_lcps


def _build_passage_table(
    headers: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    texts: Iterable[bytes] | None,
) -> pa.Table:
    text = (
        pa.nulls(len(headers), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    span_columns = {
        "start": starts.astype(np.int64),
        "stop": stops.astype(np.int64),
        "text": text,
    }
    return pa.table({name: headers[name].copy() for name in _OWNER} | span_columns)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` and collect them into one sorted array per document."""
    window_spec = Window.partitionBy(*_OWNER).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new", F.col("start") > prev_max_stop)
        .withColumn("number", F.count_if("is_new").over(window_spec))
        .groupBy(*_OWNER, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*_OWNER)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _bytes_outside_spans() -> Column:
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.length("text").cast("long"))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring("text", start + 1, stop - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
