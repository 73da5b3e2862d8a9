"""Text quality classifier using a support vector machine on naive Bayes features (NBSVM; Wang and Manning 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count ratio between
high- and low-quality texts, the vector is L2-normalized, and a linear model with hinge loss is fitted by
dual coordinate descent (Hsieh et al. 2008).
"""

import logging
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.llm.arrays import (
    Words,
    changes,
    distinct_per_group,
    flat_lists,
    list_array,
    offsets_to_parent_indices,
    ranges,
    slices,
    sums,
    iter_text_slices,
)
from likemind.llm.documents import doc_id, sanitize_text
from likemind.storage import materialize, materialize_with_count, release

log = logging.getLogger(__name__)

THRESHOLD = 0.3
BROADCAST_LABELS = 2_000_000
# Maps a margin of +1 to a score of 0.95, and a margin of -1 to 0.05.
_SCORE_SLOPE = 3.0
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of up to ``words`` words and of up to ``shapes`` word shapes, hashed into ``2 ** bits`` buckets.

    The shape of ``Hello,`` is ``Aa,``. It also encodes the word's consecutive repeat count, capped at ``repeats``.
    """

    words: int = 2
    shapes: int = 4
    repeats: int = 16
    bits: int = 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices as a flat array, along with the per-text offsets."""
        words = Words.of(texts)
        text_ids = offsets_to_parent_indices(words.first)
        word_hashes = np.take(*words.hashed())
        char_classes = np.frombuffer(words.data.tobytes().translate(_SHAPES), np.uint8)
        is_alnum = (
            (char_classes == ord("a"))
            | (char_classes == ord("A"))
            | (char_classes == ord("0"))
        )
        shapes = Words(char_classes[changes(char_classes) | ~is_alnum], words.first)
        run_lengths = np.diff(
            np.flatnonzero(changes(word_hashes) | changes(text_ids)),
            append=len(text_ids),
        )
        shape_hashes = ~np.take(*shapes.hashed()) + np.minimum(
            ranges(0, run_lengths), self.repeats
        ).view(np.uint64)
        ngrams = [
            *self._grams(word_hashes, text_ids, self.words),
            *self._grams(shape_hashes, text_ids, self.shapes),
        ]
        return distinct_per_group(*map(np.concatenate, zip(*ngrams)), len(texts))

    def _grams(
        self, hashes: np.ndarray, text_ids: np.ndarray, max_n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ngram_hashes = np.zeros_like(hashes)
        for offset in range(max_n):
            ngram_hashes = ngram_hashes[: len(hashes[offset:])]
            ngram_hashes = (
                ngram_hashes ^ ngram_hashes >> 29 ^ hashes[offset:]
            ) * _GOLDEN_RATIO
            is_same_text = text_ids[: len(ngram_hashes)] == text_ids[offset:]
            yield text_ids[offset:][is_same_text], (
                ngram_hashes[is_same_text] >> 64 - self.bits
            ).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling limits for training the quality model.

    Log-count ratios use all labelled rows, with ``smoothing`` added to each count. The solver runs on the driver,
    on a seeded sample of whole texts limited to ``max_rows`` rows and ``max_bytes`` of text (the first text is
    always included). It stops once no projected gradient exceeds ``tolerance``, or warns after ``max_epochs``.
    """

    features: HashedNgramFeatures = HashedNgramFeatures()
    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 1000
    max_rows: int = 10_000
    max_bytes: int = 48 << 20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM model with per-feature log-count ``ratios`` and ``weights``, and a ``bias`` term."""

    features: HashedNgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a sigmoid of each text's margin. Scores rank texts but are not calibrated probabilities."""
        indices, offsets = self.features.of(texts)
        values = self.ratios[indices]
        margins = (
            sums(values * self.weights[indices], offsets)
            * _inverse_norms(values, offsets)
            + self.bias
        )
        return (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document text alone.

    Labels that are not 0 or 1, have no ID, or conflict with each other are ignored. With no labelled documents,
    every text scores 0.5; with only one class, every text is assigned to that class.
    """
    valid_labels, n_labels = materialize_with_count(
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("mean"))
        .where(F.col("mean").isin(0, 1))
        .select("doc_id", (F.col("mean") == 1).alias("is_good"))
    )
    valid_labels = (
        F.broadcast(valid_labels) if n_labels <= BROADCAST_LABELS else valid_labels
    )
    labelled = docs.select(doc_id(), "text").join(valid_labels, "doc_id")
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")
    examples = materialize(
        labelled.select(
            sample_key,
            "is_good",
            sanitize_text(),
            F.octet_length(sanitize_text()).alias("bytes"),
        )
    )
    ratios = _log_count_ratios(examples, config)
    sample = _sample_examples(examples, config)
    release(examples)
    return QualityModel(
        config.features, ratios, *fit_linear_svm(*sample, ratios, config)
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1], without a shuffle. Empty texts are scored by the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in iter_text_slices(texts)])
        )

    return docs.withColumn("score", score(sanitize_text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input columns."""
    scored = with_quality_score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= threshold).select("row.*")


def fit_linear_svm(
    indices: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Uses shrinking: rows whose dual variable stays at a bound are skipped until the active set converges,
    then all rows are checked again.
    """
    rows = np.split(indices, offsets[1:-1])[: len(targets)]
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(config.seed)
    active = range(len(rows))
    for _ in range(config.max_epochs):
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            values = ratios[rows[i]] / (norms[i] or 1.0)
            gradient = targets[i] * ((weights[rows[i]] * values).sum() + bias) - 1
            dual = min(
                max(duals[i] - gradient / (1 + bool(norms[i])), 0.0), config.cost
            )
            if dual != duals[i]:
                step = (dual - duals[i]) * targets[i]
                weights[rows[i]] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                updated.append(i)
        if max_gradient <= config.tolerance and len(active) == len(rows):
            break
        active = updated if max_gradient > config.tolerance else range(len(rows))
    else:
        log.warning(
            "the quality model has not converged after %d epochs", config.max_epochs
        )
    return weights, float(bias)


def _inverse_norms(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    norms = np.sqrt(sums(values**2, offsets))
    return 1 / np.where(norms > 0, norms, 1)


def _log_count_ratios(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio. Features absent from the labelled texts get 0."""
    features = config.features
    n_features = 1 << config.features.bits

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_features, np.int64)
        for batch in slices(batches):
            indices, offsets = features.of(batch["text"])
            is_good = np.repeat(
                batch["is_good"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            np.add.at(counts, n_features * is_good + indices, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = examples.select("is_good", "text").mapInArrow(
        count_features, "cell bigint, count bigint"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((2, n_features))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    is_seen = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, is_seen] + config.smoothing
    ratios = np.zeros(n_features)
    if counts.any(axis=1).all():
        ratios[is_seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
            neg_counts / neg_counts.sum()
        )
    return ratios


def _sample_examples(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, offsets and +1/-1 targets for the deduplicated rows with the lowest ``draw`` hashes."""
    features = config.features
    candidates = (
        examples.select("draw", "bytes")
        .distinct()
        .orderBy("draw")
        .limit(config.max_rows)
        .toArrow()
    )
    n_samples = max(
        1,
        np.count_nonzero(np.cumsum(candidates["bytes"].to_numpy()) <= config.max_bytes),
    )
    max_sample_key = candidates["draw"][n_samples - 1].as_py() if len(candidates) else 0

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            indices, offsets = features.of(batch["text"])
            yield batch.drop_columns("text").append_column(
                "present", list_array(indices.astype(np.int32), offsets)
            )

    sampled_df = examples.where(F.col("draw") <= max_sample_key).select(
        "draw", "is_good", "text"
    )
    features_df = sampled_df.mapInArrow(
        extract_features, "draw bigint, is_good boolean, present array<int>"
    )
    sample = features_df.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    return *flat_lists(sample["present"]), np.where(
        sample["is_good"].to_numpy(), 1.0, -1.0
    )
