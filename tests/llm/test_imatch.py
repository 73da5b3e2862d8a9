"""Tests comparing I-Match lexicons and fingerprints with a set-based reference implementation."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from likemind.llm.imatch import (
    SUBSET_FRACTIONS,
    build_lexicon,
    distinct_texts,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, generate_text
from tests.support import frame, rows

IDF_RANGE = (1.0, 2.8)
CORPUS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(300)]


def extract_terms(text):
    return frozenset(re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def select_signature_terms(text, lexicon_terms):
    known_terms = extract_terms(text) & lexicon_terms
    oov_terms = extract_terms(text) - lexicon_terms
    sorted_oov_terms = sorted(
        oov_terms,
        key=lambda term: int.from_bytes(
            xxhash.xxh64_digest(f"{term} ".encode()), signed=True
        ),
    )
    return known_terms.union(
        sorted_oov_terms[: max(0, len(oov_terms) - len(known_terms))]
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(frame(spark, SCHEMA, CORPUS), (2.0, 5.5))


def test_first_signature_identifies_terms_selected_by_idf_range(odd_docs):
    texts = {text or "" for _, text, _ in EDGE_CASE_ROWS}
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(texts) / count) <= IDF_RANGE[1]
    }
    actual_lexicon = build_lexicon(odd_docs, IDF_RANGE)
    assert [
        row[0] for row in rows(actual_lexicon.terms.select("n_documents"))
    ] == sorted(doc_freqs[term] for term in lexicon_terms)

    fingerprinted_rows = with_fingerprint(odd_docs, actual_lexicon).collect()
    pairs = {
        (select_signature_terms(row.text, lexicon_terms), row.fingerprint[0])
        for row in fingerprinted_rows
    }
    assert len(fingerprinted_rows) == len(EDGE_CASE_ROWS)
    assert (
        len(pairs)
        == len({terms for terms, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert {
        tuple(row.fingerprint)
        for row in fingerprinted_rows
        if not extract_terms(row.text)
    } == {(0,) * len(SUBSET_FRACTIONS)}


def test_signatures_match_reference_hashes_of_term_subsets(odd_docs):
    def mix64(value):
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier
        return value

    full_lexicon = build_lexicon(odd_docs, (0.0, 99.0))
    for row in with_fingerprint(odd_docs, full_lexicon, seed=7).collect():
        digests = (
            xxhash.xxh64_digest(f"{term} ".encode()) for term in extract_terms(row.text)
        )
        term_hashes = sorted(int.from_bytes(digest, signed=True) for digest in digests)
        for subset_id, (fraction, signature) in enumerate(
            zip(SUBSET_FRACTIONS, row.fingerprint, strict=True), 1
        ):
            multiplier = mix64(subset_id + (7 << 32)) | 1
            subset = [
                term_hash
                for term_hash in term_hashes
                if term_hash * multiplier % 2**64 < fraction * 2**64
            ]
            assert (
                sum(
                    mix64(term_hash + position * multiplier)
                    for position, term_hash in enumerate(subset, 1)
                )
                - signature
            ) % 2**64 == 0


def test_fingerprints_match_with_and_without_lexicon_broadcast(odd_docs):
    joined_df, broadcast_df = (
        with_fingerprint(odd_docs, build_lexicon(odd_docs, IDF_RANGE, limit))
        for limit in (0, 9_999)
    )
    assert rows(joined_df.select(odd_docs.columns)) == rows(broadcast_df)


@pytest.mark.parametrize("broadcast_keys", [0, 9_999])
def test_distinct_texts_removes_duplicates(odd_docs, broadcast_keys):
    assert rows(distinct_texts(odd_docs, broadcast_keys)) == sorted(
        {(text or "",) for _, text, _ in EDGE_CASE_ROWS}
    )


def test_duplicates_do_not_change_lexicon(spark, lexicon):
    docs_with_duplicates = frame(spark, SCHEMA, CORPUS + CORPUS[:1] * 150).repartition(
        4
    )
    assert rows(build_lexicon(docs_with_duplicates, (2.0, 5.5)).terms) == rows(
        lexicon.terms
    )


@pytest.mark.parametrize("broadcast_terms", [0, 99_999])
@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact copies", "near copies"])
def test_heavily_duplicated_text_remains_similar_to_single_word_edits(
    spark, ending, broadcast_terms
):
    text = generate_text(1_000, 250)
    duplicates = [(1_000 + i, text + ending.format(i)) for i in range(len(CORPUS) // 2)]
    skewed_lexicon = build_lexicon(
        frame(spark, SCHEMA, CORPUS + duplicates), broadcast_terms=broadcast_terms
    )
    words = text.split()
    edits = [
        " ".join([*words[:i], word, *words[i + 1 :]])
        for i, word in enumerate(CORPUS[0][1].split()[:50])
    ]
    pairs = frame(spark, "text string, other string", [(text, edit) for edit in edits])
    fingerprinted_df = with_fingerprint(
        with_fingerprint(pairs, skewed_lexicon), skewed_lexicon, "other", "other"
    )
    similarities = np.array(
        rows(fingerprinted_df.select(fingerprint_similarity("fingerprint", "other")))
    )
    assert similarities.min() > 0.6
    assert similarities.mean() > 0.8


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    def replace_words(doc_id, n_words):
        return " ".join(
            CORPUS[doc_id][1].split()[n_words:]
            + CORPUS[doc_id + 1][1].split()[:n_words]
        )

    cases = [
        (n, CORPUS[doc_id][1], replace_words(doc_id, n))
        for n in (0, 4, 100, 200)
        for doc_id in range(50)
    ]
    pairs = frame(spark, "n_words int, text string, other string", cases)
    fingerprinted_df = with_fingerprint(
        with_fingerprint(pairs, lexicon), lexicon, "other", "other"
    )
    similarities = rows(
        fingerprinted_df.select(
            "n_words", fingerprint_similarity("fingerprint", "other")
        )
    )
    identical, near_duplicate, half_replaced, unrelated = (
        np.array(similarities)[:, 1].reshape(4, -1).mean(axis=1)
    )
    assert identical == 1
    assert near_duplicate > 0.6 > half_replaced > 0.08 > 0.02 > unrelated


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    text = CORPUS[0][1]
    variants = [
        text,
        " ".join(reversed(text.split())).upper(),
        f"{text}, {text}! ka lo neverseenbefore",
    ]
    fingerprinted_df = with_fingerprint(
        frame(spark, SCHEMA, enumerate(variants)), lexicon
    )
    assert fingerprinted_df.select("fingerprint").distinct().count() == 1


def test_handles_empty_input_and_texts_without_terms(spark, no_docs):
    empty_lexicon = build_lexicon(no_docs)
    assert with_fingerprint(no_docs, empty_lexicon).collect() == []
    fingerprinted_df = with_fingerprint(
        frame(spark, SCHEMA, [(1, None)]), empty_lexicon
    )
    assert rows(
        fingerprinted_df.select(fingerprint_similarity("fingerprint", "fingerprint"))
    ) == [(1.0,)]
