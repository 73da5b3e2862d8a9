"""Detect credentials using regex patterns and Zstandard compressibility.

An identifier such as ``refreshTokenProvider`` consists of substrings found in nearby code or in any list of common
identifiers, so it compresses to a few bytes with a dictionary built from both. A real key does not benefit from
the dictionary. Strings that appear in a sensitive context and remain incompressible are reported as ``novel``.
Candidates that could be ordinary text must also be incompressible with dictionaries of code and prose vocabulary.
Those dictionaries are built only once, so they are checked first.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from likemind.llm.common_words import COMMON_WORDS
from likemind.llm.documents import doc_id, sanitize_text
from likemind.llm.tokenization import resolve_vocabulary_path

# Secret kinds that are always reported, as (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# A sensitive context is a credential keyword, the username part of a URL, or a known vendor key prefix.
_CONTEXT_KEYWORDS = (
    "(?i:password|passwd|passphrase|pwd|secret|token|apikey|key|authorization|auth|bearer|credential|signature"
    "|session|cookie|salt)"
)
_URL_USER = r"://[A-Za-z0-9_.%-]{1,32}:"
_KEY_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|hf_|npm_|AIza|ASIA|eyJ"

# Words commonly used in identifiers and placeholders.
IDENTIFIERS = (
    "access account address admin algorithm api application auth authentication authorization aws base64 bearer "
    "bucket buffer builder cache callback certificate change changeme client config configuration connection "
    "content context controller cookie create credential current data database decode decrypt default delete "
    "development digest dummy encode encrypt endpoint environ environment error example exception expire factory "
    "field file filter format generate getenv handler hash header here host http identifier index insert internal "
    "invalid json key length list load local login manager message method name number oauth object option "
    "parameter password path placeholder prefix private process production property provider public random read "
    "redacted refresh replace request required reset response sample secret security server service session "
    "setting sha256 signature signing storage store string test timeout token type update user username validate "
    "value variable verify version write your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz qwertyuiop"
).split()

_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in PATTERNS.values()),
        _CONTEXT_KEYWORDS,
        _URL_USER,
        _KEY_PREFIXES,
    ]
)
_CONTEXT_REGEX = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])){_CONTEXT_KEYWORDS}s?(?![a-z])|{_URL_USER}$",
    re.ASCII,
)
# Long strings with mixed case or letters and digits skip the common-word filter, as passphrases use common words.
_PASSPHRASE = re.compile("(?=.{16}).*?(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z])")
# Sliding window size for the common-word filter, so that a word preceding a key cannot mask the key.
_STRETCH = 12
# Minimum match lengths. Shorter matches occur in keys by chance, and more often with a larger vocabulary.
_WORD_MATCH, _PROSE_MATCH = 5, 7
# Zstandard stores very short inputs uncompressed, even if they have matches. Padding forces compression.
_PADDING = bytes(32)
_SPAN_FIELDS = (
    "kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint"
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        dict(
            kind=pa.string(),
            start=pa.int64(),
            end=pa.int64(),
            novelty=pa.float64(),
            match_start=pa.int64(),
        )
    )
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for detecting incompressible strings in a sensitive context.

    A candidate needs at least ``min_length`` characters and a context match within the preceding ``cue_distance``
    characters. It is compressed with a dictionary of the ``identifiers`` plus ``surroundings`` characters from
    either side. The compressed size must be at least ``min_bytes_per_char`` per character, which excludes filler,
    and at least ``min_unexplained`` times the size without a dictionary.
    ``words_file`` is an optional ``tokenizers`` file whose whole-word tokens serve as the prose vocabulary.
    """

    min_length: int = 8
    cue_distance: int = 36
    surroundings: int = 512
    min_bytes_per_char: float = 0.48
    min_unexplained: float = 0.88
    identifiers: tuple[str, ...] = tuple(IDENTIFIERS)
    words_file: str | None = "word_bpe_49k.json"

    def read_words(self) -> str:
        """Load the longer words from ``words_file``. They ship with the tasks, so executors do not need the file."""
        if self.words_file is None:
            return ""
        tokens = json.loads(
            resolve_vocabulary_path(self.words_file).read_text(encoding="utf-8")
        )["model"]["vocab"]
        return " ".join(
            sorted(re.findall(rf"\b([a-z]{{{_PROSE_MATCH},}})</w>", " ".join(tokens)))
        )


def scan_secrets(
    docs: DataFrame, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, a list of ``(kind, start, end, novelty, match_start)``.

    A span covers the secret value, not the name it is assigned to. Offsets are zero-based code points with ``end``
    exclusive. ``match_start`` is the start of the full match, which for an assignment includes the name.
    Spans are sorted by start, then in :data:`KINDS` order, and spans of different kinds may overlap. ``novelty``
    is a novel span's marginal compressed bytes per character. Empty texts have no spans. No shuffle is required.
    """
    prose_words = novelty.read_words()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(novelty, prose_words)
        for batch in batches:
            prefilter_hits = pc.match_substring_regex(
                batch["text"], _PREFILTER_PATTERN
            ).to_pylist()
            spans = [
                scanner.spans(text.as_py()) if hit else []
                for text, hit in zip(batch["text"], prefilter_hits)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        scan_partition, f"doc_id bigint, spans array<struct<{_SPAN_FIELDS}>>"
    )


class _Scanner:
    def __init__(self, novelty: NoveltyConfig, prose_words: str):
        self.novelty = novelty
        self.candidates = re.compile(
            rf"[\w+/][\w+/.~!#$%^&*-]{{{novelty.min_length - 2},}}[\w+/-]=*", re.ASCII
        )
        case_variants = (
            f"{word.title()}_{word}_{word.upper()}_-{word}-"
            for word in novelty.identifiers
        )
        self.identifiers = "".join(case_variants).encode()
        self.unprimed = _make_short_match_compressor(b"")
        self.unprimed_thorough = _make_high_level_compressor(b"")
        self.empty_frame = len(self.unprimed_thorough.compress(b""))
        vocab_compressors = (
            _make_short_match_compressor(
                _encode_case_variants(" ".join(COMMON_WORDS)) + self.identifiers
            ),
            _make_short_match_compressor(
                _encode_case_variants(prose_words), _PROSE_MATCH
            ),
        )
        self.is_common = lru_cache(1 << 16)(
            lambda window: any(self.explains(c, window) for c in vocab_compressors)
        )

    def spans(self, text: str) -> list[tuple[str, int, int, float | None, int]]:
        findings = []
        is_reported = np.zeros(len(text), bool)
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                if end - start >= min_length:
                    findings.append((kind, start, end, None, match.start()))
                    is_reported[start:end] = True
        findings += [
            span
            for span in self.novel_spans(text)
            if not is_reported[span[1] : span[2]].all()
        ]
        return sorted(findings, key=lambda span: (span[1], KINDS.index(span[0])))

    def novel_spans(self, text: str) -> Iterator[tuple[str, int, int, float, int]]:
        continuation_start = None
        for match in self.candidates.finditer(text):
            (start, end), candidate = match.span(), match[0]
            if not (start == continuation_start or self.is_announced(text, match)):
                continue
            if not _PASSPHRASE.match(candidate) and self.is_wording(text, start, end):
                continue
            compressors = (
                _make_high_level_compressor(self.primer(text, start, end)),
                self.unprimed_thorough,
            )
            size, base_size = (
                len(c.compress(candidate.encode())) - self.empty_frame
                for c in compressors
            )
            if size >= max(
                self.novelty.min_bytes_per_char * len(candidate),
                self.novelty.min_unexplained * base_size,
            ):
                yield NOVEL, start, end, size / len(candidate), start
                # A key may span multiple lines, and continuation lines have no context keyword of their own.
                continuation_start = (
                    end + 2
                    if text.startswith("\r\n", end)
                    else end + text.startswith("\n", end)
                )

    def is_announced(self, text: str, candidate: re.Match) -> bool:
        start = candidate.start()
        context_match = _CONTEXT_REGEX.search(
            text, max(0, start - self.novelty.cue_distance), start
        )
        return bool(context_match or re.match(_KEY_PREFIXES, candidate[0]))

    def is_wording(self, text: str, start: int, end: int) -> bool:
        """Return whether every window of the candidate is compressible using common words or the surrounding text."""
        window_size = min(_STRETCH, end - start)
        windows = (
            text[offset : offset + window_size]
            for offset in range(start, end - window_size + 1)
        )
        if not (
            uncommon := [window for window in windows if not self.is_common(window)]
        ):
            return True
        context_compressor = _make_short_match_compressor(self.primer(text, start, end))
        return all(self.explains(context_compressor, window) for window in uncommon)

    def explains(self, compressor: zstandard.ZstdCompressor, window: str) -> bool:
        padded = _PADDING + window.encode() + _PADDING
        bytes_saved = len(self.unprimed.compress(padded)) - len(
            compressor.compress(padded)
        )
        return len(window) - bytes_saved < self.novelty.min_unexplained * len(window)

    def primer(self, text: str, start: int, end: int) -> bytes:
        """Build compression dictionary content from the identifiers and the text around the candidate.

        Other occurrences of the candidate are removed from that text, since they would make it compressible.
        """
        candidate = text[start:end]
        context_size = self.novelty.surroundings
        before = text[max(0, start - context_size - len(candidate)) : start].replace(
            candidate, ""
        )[-context_size:]
        after = text[end : end + context_size + len(candidate)].replace(candidate, "")[
            :context_size
        ]
        return self.identifiers + (after + before).encode()


def _encode_case_variants(words: str) -> bytes:
    return (words.upper() + words.title() + words).encode()


def _make_high_level_compressor(dict_data: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=16, dict_data=_make_compression_dict(dict_data), write_content_size=False
    )


def _make_short_match_compressor(
    dict_data: bytes, min_match: int = _WORD_MATCH
) -> zstandard.ZstdCompressor:
    """Create a compressor that accepts word-length matches, which high compression levels skip."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=min_match,
        search_log=6,
        window_log=20,
        hash_log=20,
        chain_log=20,
    )
    return zstandard.ZstdCompressor(
        compression_params=parameters, dict_data=_make_compression_dict(dict_data)
    )


def _make_compression_dict(dict_data: bytes) -> zstandard.ZstdCompressionDict | None:
    return (
        zstandard.ZstdCompressionDict(dict_data, zstandard.DICT_TYPE_RAWCONTENT)
        if dict_data
        else None
    )
