"""I-Match fingerprints (Chowdhury et al. 2002) over randomised lexicons (Kolcz et al. 2004).

Very common terms are uninformative and very rare ones are often noise, so the lexicon contains only terms in
a middle IDF band. A signature is a hash of a text's sorted, distinct lexicon terms. Changing a single term
changes that hash, so a fingerprint holds one signature for each of several random subsets of the lexicon.
Large subsets detect small edits, while small subsets still match after heavy edits.

Out-of-band terms serve as a secondary lexicon for texts that consist mostly of them. This happens in large
clusters of near-duplicates, which inflate the document frequency of their own terms.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED, splitmix64_mix
from likemind.llm.arrays import (
    Words,
    lengths_to_offsets,
    distinct_per_group,
    flat_lists,
    list_array,
    offsets_to_parent_indices,
    ranges,
    slices,
    sums,
    iter_text_slices,
)
from likemind.llm.documents import BROADCAST_KEYS, unwrap, sanitize_text
from likemind.llm.lookups import salted_lookup
from likemind.storage import materialize, materialize_with_count

# Fraction of the lexicon sampled into each subset. The first signature is standard I-Match.
SUBSET_FRACTIONS = (
    1.0,
    *[3 / 4] * 3,
    *[1 / 4] * 4,
    *[1 / 16] * 8,
    *[1 / 64] * 24,
    *[1 / 256] * 24,
)
# Natural-log IDF bounds: document frequencies between 1 in 20 and 1 in 3,000.
IDF_BAND = (3.0, 8.0)
BROADCAST_TERMS = 4_000_000
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Lexicon:
    """The ``terms`` within the IDF band, as ``(term, n_documents, idf)``.

    ``broadcast`` holds the sorted terms, or is None if there are too many to broadcast.
    """

    terms: DataFrame
    broadcast: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    broadcast_terms: int = BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ``ln(texts / texts containing the term)``, is in ``idf_band`` (inclusive).

    Texts are deduplicated across the whole table first, so duplicates do not affect the lexicon.
    A term is a lowercased run of letters, digits and non-ASCII characters, identified by its 64-bit hash. The
    lexicon size is at most ``exp(idf_band[1])`` times the mean number of distinct terms per text, regardless
    of corpus size.
    """
    texts = distinct_texts(docs)
    counts = texts.mapInArrow(_count_terms, "term bigint, n_documents bigint")
    terms, n_terms = materialize_with_count(
        counts.groupBy("term")
        .agg(F.sum("n_documents").alias("n_documents"))
        .withColumn("idf", F.log(texts.count() / F.col("n_documents")))
        .where(F.col("idf").between(*idf_band))
    )
    if n_terms > broadcast_terms:
        return Lexicon(terms, None)
    sorted_terms = np.sort(terms.select("term").toArrow()["term"].to_numpy())
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(sorted_terms))


def distinct_texts(docs: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Deduplicate ``text``. If the duplicate hashes are few enough to broadcast, only their texts are shuffled."""
    texts = docs.select(sanitize_text())
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    dup_hashes, n_dup_hashes = materialize_with_count(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    if n_dup_hashes > broadcast_keys:
        return texts.distinct()
    unique, candidates = (
        hashed.join(F.broadcast(dup_hashes), "hash", how).select("text")
        for how in ("anti", "semi")
    )
    return unique.union(candidates.distinct())


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add or replace ``output_col`` with one 64-bit signature of ``text_col`` per lexicon subset in ``fractions``.

    A signature is 0 if the text has no terms in that subset. If most of a text's terms are out of band, they are
    included too, dropping one (by descending hash) per in-band term, so that adding or removing a word changes
    at most two signature terms. NULL and empty texts get all-zero fingerprints.

    A lexicon too large to broadcast falls back to a join that salts frequent terms and gives the same result.
    """
    if lexicon.broadcast is None:
        return _fingerprint_by_join(df, lexicon, text_col, output_col, fractions, seed)
    lexicon_terms = lexicon.broadcast

    @F.arrow_udf("array<bigint>")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        parts = (
            _flag_lexicon_terms(*_distinct_terms(part), lexicon_terms.value)
            for part in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                _compute_signatures(*_select_signature_terms(*part), fractions, seed)
                for part in parts
            ]
        )

    return df.withColumn(output_col, compute_fingerprint(sanitize_text(text_col)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring pairs where both are 0, or 1 if neither text has terms."""
    matches = F.array_compact(
        F.zip_with(left, right, lambda a, b: F.when((a != 0) | (b != 0), a == b))
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches)),
        F.lit(1.0),
    )


def compare_versions(
    df: DataFrame, lexicon: Lexicon, versions: Sequence[str]
) -> DataFrame:
    """Compute the similarity of each row's ``text`` to its other ``versions``, such as a revision or a later crawl.

    Version v is read from the column ``v_text``. Adds or replaces ``fingerprint`` and, for each version,
    ``v_fingerprint`` and the :func:`fingerprint_similarity` score ``near_v``. NULL texts are treated as empty.
    """
    df = with_fingerprint(df, lexicon)
    for version in versions:
        df = with_fingerprint(df, lexicon, f"{version}_text", f"{version}_fingerprint")
    return df.withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated hexadecimal signatures."""
    return F.lower(F.array_join(F.transform(fingerprint, F.hex), "-"))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of all texts, each text's ascending indices into it, and the per-text offsets."""
    words = Words.of(pc.utf8_lower(texts), _SEPARATORS)
    hashes, occurrences = words.hashed()
    vocabulary, ranks = np.unique(hashes.view(np.int64), return_inverse=True)
    return vocabulary, *distinct_per_group(
        offsets_to_parent_indices(words.first), ranks[occurrences], len(texts)
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4 << 20):
        vocabulary, indices, _ = _distinct_terms(batch["text"])
        yield pa.record_batch({"term": vocabulary, "n_documents": np.bincount(indices)})


def _flag_lexicon_terms(
    vocabulary: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
    lexicon_terms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    in_band = np.searchsorted(lexicon_terms, vocabulary, "right") > np.searchsorted(
        lexicon_terms, vocabulary
    )
    return vocabulary[indices], offsets, in_band[indices]


def _select_signature_terms(
    terms: np.ndarray, offsets: np.ndarray, in_band: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's in-band terms plus its first ``max(0, n_out_of_band - n_in_band)`` out-of-band terms."""
    out_of_band = np.flatnonzero(~in_band)
    out_of_band_offsets = np.searchsorted(out_of_band, offsets)
    n_extra = np.maximum(0, 2 * np.diff(out_of_band_offsets) - np.diff(offsets))
    is_selected = in_band.copy()
    is_selected[out_of_band[ranges(out_of_band_offsets[:-1], n_extra)]] = True
    return terms[is_selected], lengths_to_offsets(is_selected)[offsets]


def _compute_signatures(
    terms: np.ndarray, offsets: np.ndarray, fractions: Sequence[float], seed: int
) -> pa.Array:
    """Hash each text's sorted terms within every subset. Each subset is sampled using a random odd multiplier."""
    terms = terms.view(np.uint64)
    multipliers = (
        splitmix64_mix(
            np.arange(1, len(fractions) + 1, dtype=np.uint64) + (seed << 32) % (1 << 64)
        )
        | 1
    )
    signatures = np.empty((len(offsets) - 1, len(fractions)), np.uint64)
    for subset, (multiplier, fraction) in enumerate(zip(multipliers, fractions)):
        sampled = np.flatnonzero(terms * multiplier <= int(fraction * 2**64) - 1)
        sampled_offsets = np.searchsorted(sampled, offsets)
        positions = ranges(1, np.diff(sampled_offsets)).view(np.uint64)
        signatures[:, subset] = sums(
            splitmix64_mix(terms[sampled] + positions * multiplier), sampled_offsets
        )
    return list_array(
        signatures.view(np.int64).ravel(), np.arange(len(offsets)) * len(fractions)
    )


def _fingerprint_by_join(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str,
    output_col: str,
    fractions: Sequence[float],
    seed: int,
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        parts = map(_distinct_terms, iter_text_slices(texts))
        return pa.concat_arrays(
            [
                list_array(vocabulary[indices], offsets)
                for vocabulary, indices, offsets in parts
            ]
        )

    @F.arrow_udf("array<bigint>")
    def compute_fingerprint(terms: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        flat_terms, offsets = flat_lists(terms)
        in_band = np.isin(flat_terms, pc.list_flatten(lexicon_terms).to_numpy())
        return _compute_signatures(
            *_select_signature_terms(flat_terms, offsets, in_band), fractions, seed
        )

    rows = materialize(
        df.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("row"),
            extract_terms(sanitize_text(text_col)).alias("terms"),
        )
    )
    row_terms = rows.select("number", F.explode("terms").alias("term"))
    # Salt by row counts, not lexicon counts: a heavily duplicated text turns even its rarest terms into hot keys.
    term_counts = materialize(
        row_terms.groupBy("term")
        .count()
        .join(lexicon.terms.selectExpr("term", "true AS in_band"), "term", "left")
    )
    in_band_terms = (
        salted_lookup(row_terms, term_counts, "term", "count", "number")
        .where("in_band")
        .groupBy("number")
        .agg(F.collect_list("term").alias("known"))
    )
    return unwrap(
        rows.join(in_band_terms, "number", "left"),
        {output_col: compute_fingerprint("terms", "known")},
    )
