"""Vectorized text utilities for Python workers: chunking, word splitting and n-gram hashing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to `chunks` of a text column in an Arrow UDF, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(chunk).cast(return_type) for chunk in chunks(texts)]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))(text_col)


def chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield size-bounded chunks in order. Nulls become empty; an oversized text gets its own chunk."""
    filled = pc.fill_null(texts, "") if texts.null_count else texts
    offsets, data = to_utf8_bytes(filled.cast(pa.large_string()))
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        # Avoid a plain slice: Arrow's if_else corrupts string arrays with a nonzero buffer offset.
        bounds = offsets[start : stop + 1]
        yield from_utf8_bytes(bounds - bounds[0], data[bounds[0] : bounds[-1]])
        start = stop
    # Python workers are reused across tasks, so release memory that the co-located JVM may need.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets (each start, plus the final end) and the concatenated UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8_bytes(
    offsets: np.ndarray, data: np.ndarray | bytes
) -> pa.LargeStringArray:
    """Build a string array from offsets and UTF-8 bytes. Inverse of `to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def normalize_texts(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces."""
    offsets, data = to_utf8_bytes(texts)
    return from_utf8_bytes(offsets, data.tobytes().translate(_NORMALIZATION_TABLE))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return rehash(hashes, seed) if seed else hashes


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seed-dependent bijective mixing function to unsigned 64-bit integers."""
    mixed = (hashes + np.uint64(seed)) * np.uint64(_ODD_MULTIPLIER)
    return (mixed ^ (mixed >> 32)) * np.uint64(_ODD_MULTIPLIER)


class Words(NamedTuple):
    """A chunk's words, flattened and dictionary-encoded so each distinct word is processed once."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    """The vocabulary index of each word."""
    rows: np.ndarray
    """The row index of the text containing each word."""
    counts: np.ndarray
    """The word count of each text."""

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.rows] - np.arange(len(self.rows))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def ngrams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Combine word hashes into an n-gram hash starting at each word, truncated at its text's end."""
        ngram_hashes = hashes.copy()
        remaining = self.remaining()
        for offset in range(1, n):
            weighted = hashes[offset:] * np.uint64(
                pow(_ODD_MULTIPLIER, offset, 1 << 64)
            )
            ngram_hashes[:-offset] += weighted * (remaining[:-offset] > offset)
        return ngram_hashes


def split_words(texts: pa.LargeStringArray) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    counts = np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
    return Words(encoded.dictionary, codes[is_word].astype(np.int64), rows, counts)
