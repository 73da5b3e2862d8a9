"""Best-fit-decreasing sequence packing for a whole corpus, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal free space. Planning therefore operates on
counts rather than individual pieces (Krell et al. 2021), and the plan size depends only on the sequence length.
Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.llm.documents import unwrap
from likemind.llm.tokenization import EncodingConfig, tokenize_into_pieces
from likemind.operators.ordering import with_position
from likemind.storage import materialize

BROADCAST_RUNS = 1_000_000


class SlotRun(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` equal-length pieces, starting at the same offset."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Allocate slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    The best-fitting sequence remains the best fit until it has no room for another piece of the current length, so
    it takes as many as fit, and a whole range of equivalent sequences is filled in one step.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    runs = []
    # Sorted (free space, first sequence, sequence count) tuples, starting with enough empty sequences for any packing.
    open_ranges = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            free_space, first_sequence, available = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    placed,
                    used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += used * per_sequence
            if used < available:
                insort(
                    open_ranges, (free_space, first_sequence + used, available - used)
                )
            if free_space > per_sequence * length:
                insort(
                    open_ranges,
                    (free_space - per_sequence * length, first_sequence, used),
                )
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0, in ``(doc_id, piece, length, ...)`` rows.

    Equal-length pieces are ranked by ``doc_id`` and ``piece``; duplicate rows each get a slot. Raises ``ValueError``
    if a length is NULL or not between 1 and ``capacity``. The other columns are shuffled only once.
    """
    spark = pieces.sparkSession
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    keys = indexed.select("row.length", "row.doc_id", "row.piece", "number")
    runs = plan_slots(dict(keys.groupBy("length").count().collect()), capacity)
    schema = pa.schema(dict.fromkeys(SlotRun._fields, pa.int64()))
    plan = spark.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in runs], schema)
    )

    slot = F.col("position") - F.col("first_rank")
    assignments = (
        with_position(keys, ["doc_id", "piece", "number"], by=["length"])
        .join(F.broadcast(plan) if len(runs) <= BROADCAST_RUNS else plan, "length")
        .where((slot >= 0) & (slot < F.col("n_slots")))
        .select(
            "number",
            (
                F.col("first_sequence")
                + F.call_function("div", slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    return unwrap(
        indexed.join(assignments, "number"),
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def pack_documents(
    docs: DataFrame, encoding: EncodingConfig = EncodingConfig(), keep_ids: bool = True
) -> DataFrame:
    """Tokenize documents with :func:`~likemind.llm.tokenization.tokenize_into_pieces` and pack them into sequences.

    Adds ``ids_crc32``, ``sequence_id`` and ``offset`` to each piece. If ``keep_ids`` is False, only the layout is
    returned, and the token ids are neither materialized nor shuffled.
    """
    pieces = tokenize_into_pieces(docs, encoding).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = pack_pieces(
        pieces if keep_ids else pieces.drop("ids"), encoding.sequence_length
    )
    layout_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    return packed.select(*layout_cols, *(["ids"] if keep_ids else []))
