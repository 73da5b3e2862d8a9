"""Executor-side logic of :mod:`likemind.operators.least_squares` for one block of users or items.

Blocks exchange *messages*: rows that hold a matrix of ``values`` for one ``block``. An entity's *partners* are the
entities on the other side that it shares a rating with. A task buffers partner vectors into one matrix as they arrive
and emits its own vectors in chunks, so its memory usage depends only on the ratings in its block.
"""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from likemind.functions.ridge import Gram, Ridge

MESSAGE_SCHEMA = "kind tinyint, block int, key long, values binary, objective double, former_objective double"
# Message kinds. The first three are persistent block state; the others are used only by the next half-step.
USERS, ITEMS, CELLS, PARTNERS, SUMS, GRAM, KEPT_PARTNERS = range(7)
VECTOR_KINDS = {"user": USERS, "item": ITEMS}
# (destination block id, message fields)
KeyedMessage = tuple[int, tuple]

_MESSAGE_FIELDS = [field.split()[0] for field in MESSAGE_SCHEMA.split(", ")]
_MESSAGE_TYPES = (
    pa.int8(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
    pa.float64(),
    pa.float64(),
)
_BATCH_CELLS = 16_384
# Target batch size. Small messages are combined for speed; larger output is split into chunks of about this size.
_COMBINED_BYTES = 4_000_000
# Threshold on GC-tracked objects. A worker's loaded modules exceed it, while a single task stays well below it.
_MODULE_OBJECTS = 30_000


class Cells(NamedTuple):
    """Ratings stored contiguously by entity. ``places`` holds each rating's row index in the partner vector matrix."""

    counts: np.ndarray
    places: np.ndarray
    ratings: np.ndarray

    def batches(self, partner_vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch entities by similar rating count, yielding indices, padded partner vectors and ratings, and counts."""
        order = np.argsort(self.counts, kind="stable")
        offsets = np.cumsum(self.counts) - self.counts
        lengths = self.counts[order]
        partner_idx = np.append(self.places, -1)
        ratings = np.append(self.ratings, 0)
        start = np.searchsorted(lengths, 1)
        while start < len(order):
            max_length = lengths[start] * 3 // 2 + 2
            max_batch_size = max(
                1, _BATCH_CELLS // max(max_length, partner_vectors.shape[1])
            )
            batch = order[
                start : min(
                    start + max_batch_size,
                    np.searchsorted(lengths, max_length, "right"),
                )
            ]
            positions = np.arange(self.counts[batch[-1]])
            cell_idx = np.where(
                positions < self.counts[batch, None],
                offsets[batch, None] + positions,
                -1,
            )
            padded = partner_vectors.take(partner_idx[cell_idx], axis=0)
            padded[cell_idx < 0] = 0
            yield batch, padded, ratings[cell_idx], self.counts[batch]
            start += len(batch)


class Block(NamedTuple):
    """A block's ``entities`` in ascending order, the ratings used to solve them, and their vector routing table.

    Attributes:
        own: The ratings of all non-skewed entities. Their ``n_partners`` partners are ordered by block, then id.
        route_blocks: Destination blocks on the other side, ascending and aligned with the ``route_entities`` they need.
        giants: Skewed entities on the other side that share ratings with this block, located in ``giant_blocks``.
        of_giants: The ratings of those skewed entities, with this block's entities as the partners.
    """

    entities: np.ndarray
    draws: np.ndarray
    n_partners: int
    route_blocks: np.ndarray
    route_entities: np.ndarray
    giants: np.ndarray
    giant_blocks: np.ndarray
    own: Cells
    of_giants: Cells

    @classmethod
    def read(cls, received: pa.Table) -> "Block":
        """Deserialize a block from the message produced by :func:`pack_block`."""
        [payload] = _filter_batch(received, received["kind"].to_numpy() == CELLS)[
            "values"
        ]
        *arrays, local_cells, skewed_cells = pickle.loads(payload.as_buffer())
        return cls(*arrays, Cells(*local_cells), Cells(*skewed_cells))


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's ratings into one message, keyed by the number of vectors it sends to other blocks.

    For ratings between a skewed entity and non-skewed partners, only one row per route is required.
    """
    rows = rows.sort_by([("number", "ascending"), ("partner", "ascending")])
    cells = {name: rows[name].to_numpy() for name in rows.column_names}
    entities, entity_starts, entity_idx, _ = np.unique_all(cells["number"])
    is_local = ~cells["is_giant"]
    has_skewed_partner = cells["to_giant"]

    _, partner_first_rows, partner_idx, _ = np.unique_all(cells["partner"][is_local])
    partner_ranks = np.argsort(
        np.argsort(cells["to"][is_local][partner_first_rows], kind="stable")
    ).astype(np.int32)
    local_cells = (
        np.bincount(entity_idx[is_local], minlength=len(entities)),
        partner_ranks[partner_idx],
        cells["rating"][is_local],
    )
    routes = np.unique(
        (cells["to"].astype(np.int64) * len(entities) + entity_idx)[~has_skewed_partner]
    )
    skewed_rows = np.flatnonzero(has_skewed_partner)[
        np.argsort(cells["partner"][has_skewed_partner], kind="stable")
    ]
    skewed_ids, skewed_starts, _, counts = np.unique_all(cells["partner"][skewed_rows])
    fields = (
        *(entities, cells["draw"][entity_starts], len(partner_ranks)),
        *np.int32(np.divmod(routes, len(entities))),
        *(
            skewed_ids,
            cells["to"][skewed_rows[skewed_starts]],
            local_cells,
            (counts, entity_idx[skewed_rows], cells["rating"][skewed_rows]),
        ),
    )
    n_sent = np.count_nonzero(routes // len(entities) != cells["block"][0])
    return messages(
        CELLS,
        cells["block"][:1],
        n_sent,
        np.frombuffer(pickle.dumps(fields), np.uint8)[None],
    )


class Inbox(NamedTuple):
    """A block's incoming messages: concatenated vectors in ``partners``, and a table of all ``other`` messages.

    ``arrivals`` holds the key and end byte offset of each partner message, in arrival order.
    """

    other: pa.Table
    partners: bytearray
    arrivals: list[tuple[int, int]]

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> "Inbox | None":
        """Consume batches one at a time without retaining them. Return ``None`` if there are no batches."""
        other, partners, offsets = [], bytearray(), []
        for batch in batches:
            is_partner = batch["kind"].to_numpy() == PARTNERS
            other.append(batch.filter(~is_partner))
            for row in np.flatnonzero(is_partner):
                partners += memoryview(batch["values"][row].as_buffer())
                offsets.append((batch["key"][row].as_py(), len(partners)))
        return cls(pa.Table.from_batches(other), partners, offsets) if other else None

    def add_kept_partners(self, block_id: int, kind: int) -> None:
        """Append the partners passed by reference, resolving them from the block's local vectors of this ``kind``."""
        for n_local in self.other["key"].to_numpy()[
            self.other["kind"].to_numpy() == KEPT_PARTNERS
        ]:
            [indices] = matrix_of(self.other, KEPT_PARTNERS).astype(int)
            self.partners.extend(matrix_of(self.other, kind, n_local)[indices].data)
            self.arrivals.append((block_id, len(self.partners)))

    def batches(self, block: Block) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield :meth:`Cells.batches` for the block's own ratings, then release the partner buffer."""
        keys, end_offsets = np.transpose(self.arrivals)
        n_rows = (
            np.diff(end_offsets, prepend=0) * block.n_partners // len(self.partners)
        )
        cells = block.own._replace(
            places=np.argsort(np.repeat(keys, n_rows), kind="stable")[block.own.places]
        )
        yield from cells.batches(
            np.frombuffer(self.partners, float).reshape(block.n_partners, -1)
        )
        self.partners.clear()


class HalfStep(NamedTuple):
    """One ALS half-step: solve a block's vectors with ``rule``, if set, and emit the inputs for ``next_rule``.

    Attributes:
        gram: The partners' Gram matrix, unless the other side's blocks send partial Gram matrices.
        gram_blocks: The number of blocks this side sends its partial Gram matrices to.
        by_reference: Whether to send indices instead of vectors to the block with the same id, which already has them.
    """

    axis: str
    rule: Ridge | None
    next_rule: Ridge | None
    gram: np.ndarray | None
    gram_blocks: int
    by_reference: bool = False

    def run(self, inbox: Inbox) -> Iterator[pa.Table]:
        """Yield a block's updated vectors and its outgoing messages.

        The vectors are keyed by iteration and carry their share of the current and previous iteration's objective.
        """
        received = inbox.other
        kinds = received["kind"].to_numpy()
        keys = received["key"].to_numpy()
        if CELLS not in kinds:
            return
        block_id = received["block"][0].as_py()
        block = Block.read(received)
        kind = VECTOR_KINDS[self.axis]
        vectors = matrix_of(received, kind, len(block.entities))
        if self.rule:
            iteration = keys[kinds == kind].max(initial=0) + 1
            previous_objective = received["objective"].to_numpy()[kinds == kind].sum()
            inbox.add_kept_partners(block_id, USERS + ITEMS - kind)
            vectors, objective = self._solve(
                block, inbox, vectors if iteration > 1 else None
            )
            yield messages(
                kind,
                [block_id],
                iteration,
                vectors.reshape(1, -1),
                (objective, previous_objective),
            )
        if self.next_rule:
            yield from self._serve(block, block_id, vectors)

    def _solve(
        self, block: Block, inbox: Inbox, previous_vectors: np.ndarray | None
    ) -> tuple[np.ndarray, float]:
        solver = self.rule
        received = inbox.other
        gram = None
        results = []
        if solver.implicit:
            matrix = (
                matrix_of(received, GRAM).sum(axis=0)
                if self.gram is None
                else self.gram
            )
            gram = Gram.of(matrix.reshape(solver.factors, solver.factors))

        def get_previous_vectors(rows: np.ndarray) -> np.ndarray | None:
            return None if previous_vectors is None else previous_vectors[rows]

        if block.n_partners:
            for rows, *cells in inbox.batches(block):
                results.append(
                    (rows, *solver.fit(*cells, gram, get_previous_vectors(rows)))
                )
        if len(skewed_rows := np.flatnonzero(block.own.counts == 0)):
            keys = np.sort(
                received["key"].to_numpy()[received["kind"].to_numpy() == SUMS]
            )
            sums = np.add.reduceat(
                matrix_of(received, SUMS),
                np.searchsorted(keys, block.entities[skewed_rows]),
            )
            results.append(
                (
                    skewed_rows,
                    *solver.solve(sums, gram, get_previous_vectors(skewed_rows)),
                )
            )
        rows, vectors, errors, penalties = zip(*results)
        # Users are solved last in each iteration, so only their error counts towards the objective.
        objective = sum(penalties) + (sum(errors) if self.axis == "user" else 0.0)
        return np.vstack(vectors)[np.argsort(np.concatenate(rows))], objective

    def _serve(
        self, block: Block, block_id: int, vectors: np.ndarray
    ) -> Iterator[pa.Table]:
        is_reference = (block.route_blocks == block_id) & self.by_reference
        if is_reference.any():
            yield messages(
                KEPT_PARTNERS,
                [block_id],
                len(vectors),
                block.route_entities[None, is_reference].astype(float),
            )
        route_blocks = block.route_blocks[~is_reference]
        route_entities = block.route_entities[~is_reference]
        block_starts = np.flatnonzero(np.diff(route_blocks, prepend=-1))
        split_points = block_starts[1:][
            np.diff(block_starts * vectors[0].nbytes // _COMBINED_BYTES) > 0
        ]
        for blocks, entities in zip(
            np.split(route_blocks, split_points), np.split(route_entities, split_points)
        ):
            yield messages(PARTNERS, blocks, block_id, vectors[entities])
        for rows, *cells in block.of_giants.batches(vectors):
            yield messages(
                SUMS,
                block.giant_blocks[rows],
                block.giants[rows],
                self.next_rule.sums(*cells),
            )
        if self.gram_blocks:
            partial_gram = np.tile((vectors.T @ vectors).ravel(), (self.gram_blocks, 1))
            yield messages(GRAM, np.arange(self.gram_blocks), block_id, partial_gram)


def messages(
    kind: int, blocks, keys: np.ndarray | int, values: np.ndarray, objectives=(0.0, 0.0)
) -> pa.Table:
    """Build a message table from ``values``, combining consecutive rows with the same block and key."""
    blocks = np.asarray(blocks, np.int32)
    keys = np.broadcast_to(np.int64(keys), len(values))
    starts = np.flatnonzero(np.diff(blocks, prepend=-1) | np.diff(keys, prepend=-1))
    offsets = (
        np.append(starts, len(values)) * values.shape[1] * values.itemsize
    ).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())],
    )
    columns = (
        np.full(len(starts), kind, np.int8),
        blocks[starts],
        keys[starts],
        payloads,
    )
    return pa.table(
        [*columns, *(np.full(len(starts), objective) for objective in objectives)],
        _MESSAGE_FIELDS,
    )


def matrix_of(
    received: pa.Table, kind: int, n_rows: int | None = None
) -> np.ndarray | None:
    """Concatenate the values of all ``kind`` messages into a matrix in key order, by default one row per message."""
    keys = received["key"].to_numpy()
    values = received["values"]
    selected = [
        (keys[row], values[row].as_buffer())
        for row in np.flatnonzero(received["kind"].to_numpy() == kind)
    ]
    if not selected:
        return None
    # Only SUMS messages have duplicate keys. Break ties by bytes so their total is independent of arrival order.
    selected.sort(
        key=lambda message: (
            message[0],
            message[1].to_pybytes() if kind == SUMS else b"",
        )
    )
    return np.concatenate(
        [np.frombuffer(buffer, float) for _, buffer in selected]
    ).reshape(n_rows or len(selected), -1)


def per_block(
    action: Callable[[pa.Table], pa.Table], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``action`` to all messages in a partition. Each partition holds the messages for one block."""
    if received := list(batches):
        yield from _rebatch([action(pa.Table.from_batches(received))])


def per_half_step(
    step: HalfStep, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a half-step on a partition's messages, without holding all input or output batches in memory at once."""
    if inbox := Inbox.of(batches):
        yield from _rebatch(step.run(inbox))


def per_addressed(
    step: HalfStep, received: Iterable[KeyedMessage]
) -> Iterator[KeyedMessage]:
    """Run :func:`per_half_step` with individual keyed messages as input and output."""
    for batch in per_half_step(step, _as_batches(received)):
        yield from zip(batch["block"].to_pylist(), zip(*batch.to_pydict().values()))


def _as_batches(received: Iterable[KeyedMessage]) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*pending), _MESSAGE_TYPES)), _MESSAGE_FIELDS
        )

    pending, n_bytes = [], 0
    for _, message in received:
        pending.append(message)
        n_bytes += len(message[_MESSAGE_FIELDS.index("values")])
        if n_bytes > _COMBINED_BYTES:
            yield build_batch()
            pending, n_bytes = [], 0
    if pending:
        yield build_batch()


def _rebatch(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for table in tables:
        if pending and n_bytes + table.nbytes > _COMBINED_BYTES:
            yield from pa.concat_tables(pending).combine_chunks().to_batches()
            pending, n_bytes = [], 0
        pending.append(table)
        n_bytes += table.nbytes
    if pending:
        yield from pa.concat_tables(pending).combine_chunks().to_batches()
    _freeze_loaded_modules()


def _freeze_loaded_modules() -> None:
    """Exclude already loaded objects from garbage collection, once per worker.

    Spark's worker runs a full collection after every task, which blocks the next half-step. Traversing all NumPy,
    Arrow and pandas objects takes longer than solving a small block.
    """
    if len(gc.get_objects()) > _MODULE_OBJECTS:
        gc.collect()
        gc.freeze()


def _filter_batch(received: pa.Table, mask: np.ndarray) -> pa.Table:
    return pa.table(received.filter(mask).columns, received.column_names)
