"""Credential detection and redaction using known patterns and entropy.

Matches of known patterns are always reported. In addition, every run of characters from one class
is a candidate. A candidate is a secret if the Shannon entropy of any sliding window reaches the
class's threshold and no allowlist entry matches. Sliding windows catch keys whose entropy would
otherwise be diluted by a long low-entropy prefix.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from wickwork.llm.texts import map_texts

Span = tuple[str, int, int, float | None]

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "entropy": pa.float64(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_CONTEXT_CHARS = 24


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: a ``regex`` match whose ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``characters`` where any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        """The regex matching candidate runs of at least ``window`` characters."""
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest. About 95% of a class's random windows reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=20, min_bits=3.0),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.5),
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_-", window=20, min_bits=3.75),
)

# Allowlist of high-entropy values that are not secrets.
ALLOWED_VALUES = (
    # Words and numbers, including those joined into identifiers, slugs and paths.
    r"^(?:(?:(?:[A-Z]{0,5}[a-z]{2,}+)++[A-Z]{0,5}\d{0,4}|[A-Z]++\d{0,4}|[a-z]?\d*+)"
    r"(?:[-_/+]++|$))++$",
    r"(?i)(?:^|[-_/])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?:$|[-_/])",
    r"(?i)example|placeholder|changeme|redacted|dummy|x{6}",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^sha(?:1|256|384|512)-",
)
# Immediately preceding text that identifies a candidate as a digest or embedded data.
ALLOWED_CONTEXTS = (
    r"(?i)\b(?:md5|sha-?\d+|checksum|commit|digest|etag|isbn)(?:sum)?\W{1,4}$",
    r";base64,$",
)


@dataclass(frozen=True)
class Scanner:
    """A configurable secret scanner. Patterns in ``forms`` must be valid in both Python and RE2."""

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_values: tuple[str, ...] = ALLOWED_VALUES
    allowed_contexts: tuple[str, ...] = ALLOWED_CONTEXTS

    def spans(self, text_col: Column | str = "text") -> Column:
        """Return a column of each text's secret spans, sorted by ``start``, then pattern and class order.

        Each span has ``kind``, ``start``, ``end`` (zero-based code point offsets, end exclusive)
        and ``entropy``, which is null for pattern matches. High-entropy runs inside an already
        detected secret are omitted. A null or empty text has no spans.
        """

        def scan_chunk(texts: pa.LargeStringArray) -> pa.Array:
            return pa.array(
                [self.find(text) if text else [] for text in self._sift(texts)],
                _SPANS_TYPE,
            )

        return map_texts(text_col, scan_chunk, _SPANS_TYPE)

    def redacted(
        self, text_col: Column | str = "text", mark: str = "[SECRET]"
    ) -> Column:
        """Replace each contiguous range of secrets with one ``mark``; return null if there are none."""

        def redact_chunk(texts: pa.LargeStringArray) -> pa.Array:
            redacted_texts = [
                text and self._redact(text, mark) for text in self._sift(texts)
            ]
            return pa.array(redacted_texts, pa.string())

        return map_texts(text_col, redact_chunk, pa.string())

    def find(self, text: str) -> list[Span]:
        """Return the secret spans in a single text, as described in `spans`."""
        spans = [
            (pattern.kind, *match.span(), None)
            for pattern in self.forms
            for match in re.finditer(pattern.regex, text, re.ASCII)
            if len(match[pattern.group]) >= pattern.min_length
        ]
        runs = list(self._random_runs(text))
        covered = bytearray(len(text))
        for _, start, end, _ in spans + [
            run for run in runs if self._is_allowed(text, run)
        ]:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end, entropy in runs:
            if 0 in covered[start:end]:
                spans.append((kind, start, end, entropy))
                covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: span[1])

    def _sift(self, texts: pa.LargeStringArray) -> list[str | None]:
        """Prefilter texts, replacing those with no pattern match or candidate (most) with None."""
        combined_regex = "|".join(
            f"(?:{detector.regex})" for detector in self.forms + self.classes
        )
        return pc.if_else(
            pc.match_substring_regex(texts, combined_regex), texts, None
        ).to_pylist()

    def _random_runs(self, text: str) -> Iterator[Span]:
        for char_class in self.classes:
            for match in re.finditer(char_class.regex, text):
                if (
                    entropy := peak_entropy(match[0], char_class.window)
                ) >= char_class.min_bits:
                    yield char_class.kind, *match.span(), entropy

    def _is_allowed(self, text: str, span: Span) -> bool:
        _, start, end, _ = span
        value = text[start:end]
        context = text[max(0, start - _CONTEXT_CHARS) : start]
        return any(re.search(pattern, value) for pattern in self.allowed_values) or any(
            re.search(pattern, context) for pattern in self.allowed_contexts
        )

    def _redact(self, text: str, mark: str) -> str | None:
        parts, last_end = [], 0
        for _, start, end, _ in self.find(text):
            if start > last_end or not parts:
                parts += text[last_end:start], mark
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:] if parts else None


def peak_entropy(candidate: str, window: int) -> float:
    """Return the maximum sliding-window entropy in bits per character, or 0 if no window fits.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Each step changes only two counts, so the sum is updated incrementally and runtime is linear.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = Counter()
    total = 0.0
    min_total = terms[window]
    for i, incoming in enumerate(candidate):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if i >= window - 1:
            min_total = min(min_total, total)
            outgoing = candidate[i - window + 1]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1
    return round((terms[window] - min_total) / window, 9)


def scan_secrets(documents: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including duplicates, without a shuffle."""
    return documents.select("doc_id", scanner.spans("text").alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    scanner: Scanner = Scanner(),
    mark: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. A null text stays null.

    If ``length_column`` is given, it is set to the new character count wherever the text changes.
    """
    redacted = scanner.redacted("text", mark)
    updates = {"text": coalesce(redacted, "text")}
    if length_column:
        updates[length_column] = coalesce(length(redacted), length_column)
    return documents.withColumns(updates)
