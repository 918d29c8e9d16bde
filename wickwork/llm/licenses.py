"""Detect license statements in documents using a prioritized list of signatures.

A single linear keyword scan filters out most documents. For the rest, only signatures whose keyword
is present are evaluated. A match contained in a higher-priority (earlier) signature's match is
suppressed, so "CC BY-NC-SA" is not also reported as "CC BY-NC". Partial overlaps keep both matches.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm.license_rules import SIGNATURES, Signature
from wickwork.llm.texts import map_texts, normalize_texts, to_utf8_bytes

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "confidence": pa.float64(),
        "is_pinned": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document for license statements.

    Returns one row per input row, including duplicates, with ``doc_id``, ``n_words``, ``matches``,
    ``labels`` and ``score``. ``matches`` is ordered by position in the text, and each match has
    ``label``, ``first_word`` (zero-based), ``n_words``, ``confidence`` and ``is_pinned``.
    ``labels`` holds the sorted, distinct match labels, and ``score`` is the highest confidence.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or
    empty text has no matches and scores 0. For identical spans, the earlier signature takes
    precedence. Other columns are ignored, and no shuffle is required.
    """
    scan = map_texts("text", _Matcher(signatures).scan, _SCAN_RESULT_TYPE)
    return documents.select("doc_id", scan.alias("scan")).selectExpr(
        "doc_id",
        "scan.*",
        "sort_array(array_distinct(scan.matches.label)) AS labels",
        "coalesce(array_max(scan.matches.confidence), 0) AS score",
    )


class _Matcher:
    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = tuple(signatures)
        self._by_keyword = defaultdict(list)
        for priority, signature in enumerate(signatures):
            self._by_keyword[signature.keyword].append(priority)
        self._any_keyword = (
            f"(?:^| )(?:{'|'.join(self._by_keyword).replace(' ', ' +')})"
        )

    def scan(self, texts: pa.LargeStringArray) -> pa.Array:
        texts = normalize_texts(texts)
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, self._any_keyword), texts, None
        )
        candidates = prefiltered.cast(pa.large_binary()).to_pylist()
        matches = [
            list(self._resolve(self._find(text))) if text else [] for text in candidates
        ]
        columns = [_count_words(texts), pa.array(matches, pa.list_(_MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, _SCAN_RESULT_TYPE.names)

    def _find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, priority, end)`` for each match, with positions as word offsets."""
        padded_text = b" " + b" ".join(text.split()) + b" "
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for keyword, priorities in self._by_keyword.items():
            if f" {keyword}".encode() in padded_text:
                for priority in priorities:
                    regex = f" (?:{self._signatures[priority].regex})(?= )".encode()
                    for match in re.finditer(regex, padded_text):
                        start, end = space_offsets.searchsorted(match.span()).tolist()
                        yield start, priority, end

    def _resolve(self, matches: Iterator[tuple[int, int, int]]) -> Iterator[tuple]:
        """Use a sweep line to drop unpinned matches contained in a higher-priority match."""
        active = []
        for start, priority, end in sorted(matches):
            active = [(rank, stop) for rank, stop in active if stop > start]
            label, _, _, confidence, is_pinned = self._signatures[priority]
            if is_pinned or not any(
                rank < priority and stop >= end for rank, stop in active
            ):
                active.append((priority, end))
                yield label, start, end - start, confidence, is_pinned


def _count_words(texts: pa.LargeStringArray) -> np.ndarray:
    offsets, data = to_utf8_bytes(texts)
    is_boundary = np.append(True, data == ord(" "))
    is_boundary[offsets] = True
    return np.diff(
        np.flatnonzero(is_boundary[:-1] & (data != ord(" "))).searchsorted(offsets)
    )
