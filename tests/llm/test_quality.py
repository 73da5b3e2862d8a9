"""Tests for the quality classifier: solver optimality and scores on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from likemind.llm import quality
from likemind.llm.arrays import lengths_to_offsets
from likemind.llm.quality import (
    HashedNgramFeatures,
    TrainingConfig,
    drop_low_quality,
    fit_linear_svm,
    fit_quality_model,
    with_quality_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, SCHEMA, generate_text
from tests.support import frame, rows

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(HashedNgramFeatures(bits=14))


def make_corrupted_text(seed):
    """Generate a deliberately corrupted synthetic text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 60).split())


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (100 + n, generate_text(n, 60) if n % 3 else make_corrupted_text(n))
        for n in range(90)
    ]
    return frame(spark, SCHEMA, docs), frame(
        spark, LABEL_SCHEMA, [(100 + n, int(n % 3 > 0)) for n in range(90)]
    )


def test_features_are_distinct_ngrams_within_document_boundaries():
    texts = [*EDGE_CASE_TEXTS[1:], "a b a b", "a b a b a b"]
    feature_ids, offsets = HashedNgramFeatures(shapes=0, bits=30).of(pa.array(texts))
    assert np.diff(offsets).tolist()[:5] + np.diff(offsets).tolist()[-2:] == [
        0,
        0,
        1,
        1,
        3,
        4,
        4,
    ]
    feature_ids, offsets = HashedNgramFeatures().of(pa.array(texts))
    unbatched_features = [
        HashedNgramFeatures().of(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(feature_ids, offsets[1:-1])
    ] == unbatched_features


def test_dual_descent_minimises_the_hinge_objective():
    rng = np.random.default_rng(0)
    indicators = rng.random((60, 12)) < 0.3
    ratios = rng.normal(size=12)
    y_train = np.where(indicators @ ratios + rng.normal(0, 0.7, 60) > 0, 1.0, -1.0)
    config = TrainingConfig(cost=2.0, tolerance=1e-7, max_epochs=100_000)
    solution = np.append(
        *fit_linear_svm(
            indicators.nonzero()[1],
            lengths_to_offsets(indicators.sum(1)),
            y_train,
            ratios,
            config,
        )
    )
    scaled = indicators * ratios
    x_train = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300),
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 2.0 * np.maximum(0, 1 - y_train * (x_train @ weights)).sum()
        )

    assert (
        min(
            objective(solution + perturbation)
            for perturbation in rng.normal(0, 1e-3, (2_000, 13))
        )
        > objective(solution) - 1e-6
    )


def test_log_count_ratios_use_all_labelled_rows_regardless_of_max_rows(examples):
    docs, labels = examples
    model = fit_quality_model(
        docs, labels, TrainingConfig(SMALL_TRAINING_CONFIG.features, max_rows=10)
    )
    counts = np.zeros((2, 1 << 14))
    for row in docs.join(labels, "doc_id").collect():
        counts[
            row.quality, SMALL_TRAINING_CONFIG.features.of(pa.array([row.text]))[0]
        ] += 1
    neg_counts, pos_counts = counts[:, counts.any(axis=0)] + 1
    np.testing.assert_allclose(
        model.ratios[counts.any(axis=0)],
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())),
    )
    assert 0 < np.count_nonzero(model.weights) < np.count_nonzero(model.ratios) / 3


def test_scores_match_dense_reference_classifier(spark, examples):
    docs, labels = examples
    labelled_rows = docs.join(labels, "doc_id").collect()
    test_texts = [
        make_corrupted_text(500),
        generate_text(501, 80),
        make_corrupted_text(502) + generate_text(503, 60),
        "",
    ]
    indicators = np.zeros((len(labelled_rows) + len(test_texts), 1 << 14))
    for row, text in zip(
        indicators, [*(example.text for example in labelled_rows), *test_texts]
    ):
        row[SMALL_TRAINING_CONFIG.features.of(pa.array([text]))[0]] = 1
    y_train = np.array([2.0 * example.quality - 1 for example in labelled_rows])
    indicators = indicators[:, indicators[: len(y_train)].any(axis=0)]
    pos_counts, neg_counts = (
        indicators[: len(y_train)][y_train == label].sum(axis=0) + 1
        for label in (1, -1)
    )
    scaled = indicators * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    normalised = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300
    )
    x_train, x_test = np.split(
        np.column_stack([normalised, np.ones(len(normalised))]), [len(y_train)]
    )

    signed_features = y_train[:, None] * x_train
    duals = np.zeros(len(y_train))
    kernel = signed_features @ signed_features.T
    step_size = 1 / np.linalg.eigvalsh(kernel)[-1]
    for _ in range(50_000):
        duals = np.clip(
            duals - step_size * (kernel @ duals - 1), 0, SMALL_TRAINING_CONFIG.cost
        )

    model = fit_quality_model(
        docs,
        labels,
        TrainingConfig(
            SMALL_TRAINING_CONFIG.features, tolerance=1e-7, max_epochs=100_000
        ),
    )
    actual = (
        with_quality_score(frame(spark, SCHEMA, enumerate(test_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.score for row in actual],
        1 / (1 + np.exp(-3 * x_test @ (duals @ signed_features))),
        atol=1e-5,
    )


def test_model_is_unaffected_by_partitioning_broadcast_and_invalid_labels(
    spark, examples, monkeypatch
):
    docs, labels = examples
    baseline_model = fit_quality_model(docs, labels, SMALL_TRAINING_CONFIG)
    monkeypatch.setattr(quality, "BROADCAST_LABELS", 0)
    invalid_labels = frame(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (101, 1), (999, 0)],
    )
    extra_docs = frame(
        spark, SCHEMA, [(None, "no id"), (1, "one"), (2, "two"), (3, "three")]
    )
    refit_model = fit_quality_model(
        docs.union(extra_docs).repartition(5),
        labels.union(invalid_labels),
        SMALL_TRAINING_CONFIG,
    )
    np.testing.assert_array_equal(refit_model.weights, baseline_model.weights)


def test_drops_low_quality_docs_and_preserves_input_columns(spark, examples, odd_docs):
    docs = odd_docs.unionByName(examples[0], allowMissingColumns=True)
    labels = examples[1].union(frame(spark, LABEL_SCHEMA, [(0, 1), (20, 1), (25, 1)]))
    model = fit_quality_model(docs, labels, SMALL_TRAINING_CONFIG)
    scores = [row.score for row in with_quality_score(odd_docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < score < 1 for score in scores)

    test_docs = frame(
        spark, SCHEMA, [(500, make_corrupted_text(500)), (501, generate_text(501, 80))]
    )
    filtered_df = drop_low_quality(
        odd_docs.unionByName(test_docs, allowMissingColumns=True), model
    )
    assert filtered_df.columns == odd_docs.columns
    assert rows(
        filtered_df.where("doc_id IN (20, 25, 500, 501)").select("doc_id", "score")
    ) == [
        (20, "mine"),
        (20, "mine"),
        (25, "mine"),
        (501, None),
    ]


@pytest.mark.parametrize(
    ("condition", "low", "high"),
    [("false", 0.5, 0.5), ("quality = 1", 0.9, 1), ("quality = 0", 0, 0.1)],
)
def test_scores_are_constant_with_fewer_than_two_classes(
    examples, no_docs, condition, low, high
):
    docs, labels = examples
    model = fit_quality_model(docs, labels.where(condition), SMALL_TRAINING_CONFIG)
    [score] = set(model.scores(pa.array(["", "some text", make_corrupted_text(1)])))
    assert low <= score <= high
    assert with_quality_score(no_docs, model).collect() == []
