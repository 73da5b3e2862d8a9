"""Split multiline CSV files into records, using multiple tasks per file.

A task that starts mid-file cannot know whether it is inside a quoted field. For each chunk of lines, it therefore
computes the final quote state for both possible initial states, and the offset at which a continued record would
end. A running parity over this metadata resolves each chunk's actual initial state. Continuation lines are then
regrouped with the record they belong to, producing pieces that contain only complete records.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likemind.session import spread
from likemind.storage import materialize

_CHUNK_KEY_COLUMNS = ["file", "split", "number"]
_CHUNK_SCHEMA = "file long, split long, number long, text binary, opens boolean, stays boolean, head long"


def read_records(
    spark: SparkSession, path: str, separator: str = ",", header: bool = True
) -> DataFrame:
    """Read non-empty CSV records into a binary ``record`` column, without line terminators.

    If ``header`` is true, each file's header is skipped. A quote opens a quoted field only at the start of a field,
    and is escaped inside one by doubling. Records may end in LF, CR or CRLF, but files are split across tasks only
    at LF.
    """
    parser = _QuoteAwareParser(separator)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    chunks = materialize(lines.mapInArrow(parser.chunks, _CHUNK_SCHEMA))
    head_and_tail = F.array(
        F.expr("struct(piece_before AS piece, substring(text, 1, cut) AS text)"),
        F.expr("struct(piece_before + 1 AS piece, substring(text, cut + 1) AS text)"),
    )
    fragments = (
        chunks.join(_find_record_boundaries(chunks), _CHUNK_KEY_COLUMNS)
        .select(*_CHUNK_KEY_COLUMNS, F.inline(head_and_tail))
        .where("length(text) > 0")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.struct("split", "number", F.col("text").cast("string").alias("text"))
        )
    )
    pieces = (
        spread(fragments, "file", "piece")
        .groupBy("file", "piece")
        .agg(F.array_join(sorted_fragments.text, "").alias("text"))
    )
    parser_input = pieces.select(
        F.col("text").cast("binary"),
        (F.lit(header) & (F.col("piece") == 1)).alias("has_header"),
    )
    return parser_input.mapInArrow(parser.records, "record binary")


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute how many leading bytes (``cut``) of each chunk belong to the previous piece (``piece_before``).

    Pieces are numbered from 1. A chunk either preserves its initial quote state, toggles it, or ends in the same
    state regardless of how it starts, which resets the parity.
    """
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parity_offset = F.last(
        F.expr("if(opens = stays, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    return (
        chunks.drop("text")
        .withColumn(
            "flips", F.count_if(F.expr("opens AND NOT stays")).over(preceding_window)
        )
        .withColumn(
            "cut",
            F.when(
                (F.zeroifnull(parity_offset) + F.col("flips")) % 2 == 1, F.col("head")
            ).otherwise(0),
        )
        .select(
            *_CHUNK_KEY_COLUMNS,
            F.count("cut").over(preceding_window).alias("piece_before"),
            F.expr("nvl(cut, 2147483646) AS cut"),
        )
    )


@dataclass(frozen=True)
class _QuoteAwareParser:
    """Executor-side parser that tracks quote state to find CSV record boundaries in Arrow batches."""

    separator: str

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group lines into chunks and yield each chunk with its quote state metadata.

        ``opens`` and ``stays`` indicate whether the chunk ends inside quotes when it starts outside or inside them,
        respectively. ``head`` is the end offset of the first record when starting inside quotes, or NULL if none ends.
        """
        chunk_ids = count()
        for batch in batches:
            files, splits = batch["file"].to_numpy(), batch["split"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(files) | np.diff(splits)) + 1, len(batch)]
            ):
                text = b"\n".join(
                    [*batch["line"][start:stop].to_numpy(zero_copy_only=False), b""]
                )
                ends_if_unquoted, ends_if_quoted = (
                    self._record_ends(text, in_quotes) for in_quotes in (False, True)
                )
                end_states = (
                    len(text) not in ends_if_unquoted,
                    len(text) not in ends_if_quoted,
                )
                row = [
                    [value]
                    for value in (
                        files[start],
                        splits[start],
                        next(chunk_ids),
                        text,
                        *end_states,
                    )
                ]
                first_record_end = pa.array(
                    ends_if_quoted[:1].tolist() or [None], pa.int64()
                )
                yield pa.record_batch(
                    [*row, first_record_end],
                    [*_CHUNK_KEY_COLUMNS, "text", "opens", "stays", "head"],
                )

    def records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split pieces that start outside quotes into records. An unclosed quote extends to the end of the file."""
        for batch in batches:
            for text, has_header in zip(*batch.to_pydict().values()):
                offsets = [0, *self._record_ends(text, False).tolist(), len(text)]
                records = [
                    text[start : stop - 1]
                    for start, stop in pairwise(offsets)
                    if stop - start > 1
                ]
                yield pa.record_batch(
                    {"record": pa.array(records[has_header:], pa.binary())}
                )

    def _record_ends(self, text: bytes, starts_in_quotes: bool) -> np.ndarray:
        """Return the byte offset after each line terminator that is outside quotes."""
        data = np.frombuffer(text, np.uint8)
        line_ends = np.flatnonzero((data == ord("\n")) | (data == ord("\r"))) + 1
        buffers = [None, pa.py_buffer(np.append(0, line_ends)), pa.py_buffer(text)]
        lines = pa.Array.from_buffers(pa.large_binary(), len(line_ends), buffers)
        delimiter = re.escape(self.separator)
        quoted_text = '(?:[^"]|"")*'
        rest_of_field = f'(?:[^"{delimiter}][^{delimiter}]*)?{delimiter}'
        opening_prefix = f'(?:(?:"{quoted_text}")?{rest_of_field})*"'
        patterns = (
            f"^{opening_prefix}{quoted_text}$",
            f'^(?:{quoted_text}"{rest_of_field}{opening_prefix})?{quoted_text}$',
        )
        opens_quote, stays_quoted = (
            np.array(pc.match_substring_regex(lines, pattern)) for pattern in patterns
        )
        toggle_counts = np.cumsum(opens_quote & ~stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(line_ends)), -1)
        )
        return line_ends[
            (
                np.where(
                    last_reset < 0,
                    starts_in_quotes,
                    opens_quote[last_reset] + toggle_counts[last_reset],
                )
                + toggle_counts
            )
            % 2
            == 0
        ]
