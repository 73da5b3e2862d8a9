"""Count tokens under a unigram model, scoring each shared pre-token prefix only once.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a trie of its
distinct pre-tokens, computes one Viterbi forward score per node, and stores token counts at the terminal
nodes. A text's token count is the sum of the counts of its pre-tokens.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from likemind.llm.arrays import binary_array, changes, flatten_to_bytes, slices, sums
from likemind.llm.documents import doc_id, sanitize_text
from likemind.llm.tokenization import resolve_vocabulary_path

SPACE_MARK = "▁"
# Costs are negative log probabilities in integer millionths, so ties do not depend on summation order.
COST_UNIT = 1e-6
_BYTE_PENALTY = 10.0
_DEAD, _ROOT = 0, 1
_NO_PIECE_COST = 1 << 61
# Vectorization pays off only while a trie level has more than this many pre-tokens.
_FEW_PRE_TOKENS = 4


def read_pieces(model_file: str = "piece_bpe_32k.model") -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log probabilities.

    Unigram models store these directly. BPE models store only ranks, which are converted using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(resolve_vocabulary_path(model_file)))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == np.round(scores)).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return {
        piece.replace(SPACE_MARK, " "): score
        for piece, score in zip(model.id_to_piece(ids), scores.tolist())
    }


def piece_costs(pieces: Mapping[str, float]) -> dict[bytes, int]:
    """Return the cost of each piece, adding byte fallbacks costlier than any piece so every text can be segmented."""
    fallback = min(pieces.values(), default=0.0) - _BYTE_PENALTY
    scores = {bytes([byte]): fallback for byte in range(256)} | {
        key.encode(): value for key, value in pieces.items()
    }
    return {piece: round(-score / COST_UNIT) for piece, score in scores.items()}


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``(doc_id, n_pre_tokens, n_tokens, log_probability)`` for each row's best segmentation into ``pieces``.

    As in SentencePiece, a space is prepended to the text. Ties in probability go to the segmentation with the
    longer last piece. Empty texts have no tokens. Text is split into pre-tokens between bytes that are never
    adjacent in any piece, so the result is the same as segmenting the whole text. No shuffle is required.
    """
    vocabulary = _Vocabulary.of(piece_costs(pieces))

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transitions = vocabulary.transitions()
        for batch in slices(batches, 4 << 20):
            pre_tokens, offsets = vocabulary.pre_tokens(batch["text"])
            costs, counts = _terminal_scores(
                pre_tokens.dictionary, transitions, vocabulary.costs
            )
            pre_token_ids = pre_tokens.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": np.diff(offsets),
                    "n_tokens": sums(counts[pre_token_ids], offsets),
                    "log_probability": -sums(costs[pre_token_ids], offsets) * COST_UNIT,
                }
            )

    text = F.concat(
        F.lit(" "), F.replace(sanitize_text(), F.lit(SPACE_MARK), F.lit(" "))
    )
    normalized_docs = docs.select(
        doc_id(), F.when(F.col("text") != "", text).otherwise("").alias("text")
    )
    return normalized_docs.mapInArrow(
        count_batch_tokens,
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double",
    )


@dataclass(frozen=True)
class _Vocabulary:
    """An automaton with one state per piece prefix, storing the cost of the piece that ends at each state."""

    edges: np.ndarray
    costs: np.ndarray
    is_cut: np.ndarray

    @classmethod
    def of(cls, costs: Mapping[bytes, int]) -> "_Vocabulary":
        prefixes = sorted(
            {piece[:length] for piece in costs for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
        edges = np.array(
            [
                (states[prefix[:-1]], prefix[-1], states[prefix])
                for prefix in prefixes[1:]
            ],
            np.int32,
        )
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False
        return cls(
            edges,
            np.array(
                [
                    _NO_PIECE_COST,
                    *(costs.get(prefix, _NO_PIECE_COST) for prefix in prefixes),
                ]
            ),
            is_boundary,
        )

    def transitions(self) -> np.ndarray:
        table = np.full(
            (len(self.costs), 256), _DEAD, np.min_scalar_type(len(self.costs))
        )
        table[self.edges[:, 0], self.edges[:, 1]] = self.edges[:, 2]
        return table

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )


def _terminal_scores(
    pre_tokens: pa.Array, transitions: np.ndarray, state_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the cost and token count of each distinct pre-token by building and scoring a trie level by level.

    Sorting makes pre-tokens with a common prefix adjacent, so a new node starts wherever the parent or the
    next byte changes. Each node has one column per ancestor at which a piece may have started, holding the
    automaton state reached from that ancestor along with the ancestor's forward cost and count.
    """
    data, offsets = flatten_to_bytes(pre_tokens)
    terminal_costs, terminal_counts = np.zeros((2, len(pre_tokens)), np.int64)
    active_ids = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    cursor = offsets[active_ids]
    end = offsets[active_ids + 1]
    node_ids = np.zeros(len(active_ids), np.int64)
    states = np.full((1, 1), _ROOT)
    costs = np.zeros((1, 1), np.int64)
    counts = np.zeros((1, 1), np.int32)
    while len(active_ids) > _FEW_PRE_TOKENS:
        byte = data[cursor]
        is_new = changes(node_ids << 8 | byte)
        parents = node_ids[is_new]
        node_ids = np.cumsum(is_new) - 1
        states = transitions[states[parents], byte[is_new, None]]
        costs = costs[parents]
        counts = counts[parents]

        candidate_costs = costs + state_costs[states]
        best = np.arange(len(parents)), candidate_costs.argmin(axis=1)
        forward_costs = candidate_costs[best]
        forward_counts = counts[best] + 1

        is_live = (states != _DEAD).any(axis=0)
        states = np.column_stack(
            [states[:, is_live], np.full(len(parents), _ROOT, states.dtype)]
        )
        costs = np.column_stack([costs[:, is_live], forward_costs])
        counts = np.column_stack([counts[:, is_live], forward_counts])

        has_next = cursor + 1 < end
        terminal_costs[active_ids[~has_next]] = forward_costs[node_ids[~has_next]]
        terminal_counts[active_ids[~has_next]] = forward_counts[node_ids[~has_next]]
        active_ids = active_ids[has_next]
        node_ids = node_ids[has_next]
        cursor = cursor[has_next] + 1
        end = end[has_next]

    for pre_token_id, node_id, start, stop in zip(active_ids, node_ids, cursor, end):
        paths = list(
            zip(
                states[node_id].tolist(),
                costs[node_id].tolist(),
                counts[node_id].tolist(),
            )
        )
        terminal_score = _score_branch(
            paths, data[start:stop], transitions, state_costs
        )
        terminal_costs[pre_token_id], terminal_counts[pre_token_id] = terminal_score
    return terminal_costs, terminal_counts


def _score_branch(
    paths: list[tuple],
    suffix: np.ndarray,
    transitions: np.ndarray,
    state_costs: np.ndarray,
) -> tuple[int, int]:
    """Apply the Viterbi recurrence along one trie branch, starting from a node's ``(state, cost, count)`` columns."""
    for byte in suffix.tobytes():
        paths = [
            (next_state, cost, count)
            for state, cost, count in paths
            if (next_state := transitions.item(state, byte))
        ]
        candidates = (
            (cost + state_costs.item(state), count + 1) for state, cost, count in paths
        )
        paths.append((_ROOT, *min(candidates, key=itemgetter(0))))
    return paths[-1][1:]
