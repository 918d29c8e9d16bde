"""Executor-side logic for the Jaccard similarity join: shingling and block-wise set comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from wickwork.batches import flatten
from wickwork.llm.texts import (
    hash_strings,
    map_texts,
    lengths_to_offsets,
    rehash,
    split_words,
)

LINKED_SCHEMA = "set_id BIGINT, root BIGINT, n_links BIGINT"

_TOKENS_TYPE = pa.list_(pa.int64())
_SET_SUMMARY_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "probe": _TOKENS_TYPE,
        "max_private": pa.int64(),
    }
)
_FULL_SET_TYPE = pa.struct(
    {"tokens": _TOKENS_TYPE, "n_prefix": pa.int32(), "n_early": pa.int32()}
)
_TOKENS_PER_CHUNK = 2048
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Similarity:
    """Links sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``threshold``.

    A *token* is a shingle's 64-bit hash. Under any global token ordering, linked sets share a token
    within their first `prefix` tokens. A candidate pair must pass this prefix filter under
    ``n_orders`` orderings.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and both counts at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens a set must share with another to be linked."""
        numerator, denominator = self.ratio
        return -(-size * numerator // denominator)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared token with any linked set."""
        return size - self.least_overlap(size) + 1

    def early(self, size: np.ndarray) -> np.ndarray:
        """Return the shorter `prefix` length that suffices for the smaller set of a pair."""
        numerator, denominator = self.ratio
        return size + (-2 * numerator * size) // (numerator + denominator) + 1

    def sets(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Return each text's sorted unique tokens. Words too few for a full shingle form one shingle."""
        words = split_words(texts)
        hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
        is_start = (
            words.remaining()
            >= np.minimum(words.counts, self.shingle_words)[words.rows]
        )
        tokens = words.ngrams(hashes, self.shingle_words)[is_start].view(np.int64)
        offsets = lengths_to_offsets(words.total(is_start)).tolist()
        return [_sorted_unique(tokens[start:stop]) for start, stop in pairwise(offsets)]

    def outline(self, text_col: str) -> Column:
        """Summarize each set as its ``digest``, ``size`` and ``probe`` (an extended prefix in hash order).

        Extending both prefixes by k - 1 tokens guarantees that linked sets share k tokens in them.
        A set therefore has no links if more than ``max_private`` of its probe tokens appear in no
        other probe.
        """

        def summarize_sets(texts: pa.LargeStringArray) -> pa.Array:
            sets = self.sets(texts)
            sizes = np.array([len(tokens) for tokens in sets])
            min_overlap = self.least_overlap(sizes)
            lengths = np.minimum(sizes, sizes - min_overlap + _ceil_tenth(sizes))
            digests = [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets]
            probes = [
                tokens[:length] for tokens, length in zip(sets, lengths, strict=True)
            ]
            columns = [
                digests,
                sizes,
                pa.array(probes, _TOKENS_TYPE),
                lengths - _ceil_tenth(min_overlap),
            ]
            return pa.StructArray.from_arrays(columns, _SET_SUMMARY_TYPE.names)

        return map_texts(text_col, summarize_sets, _SET_SUMMARY_TYPE)

    def whole_set(self, text_col: str) -> Column:
        """Return all ``tokens`` of each text, along with its `prefix` and `early` prefix lengths."""

        def build_full_sets(texts: pa.LargeStringArray) -> pa.Array:
            sets = self.sets(texts)
            sizes = np.array([len(tokens) for tokens in sets])
            columns = [
                pa.array(sets, _TOKENS_TYPE),
                self.prefix(sizes),
                self.early(sizes),
            ]
            return pa.StructArray.from_arrays(columns, _FULL_SET_TYPE.names)

        return map_texts(text_col, build_full_sets, _FULL_SET_TYPE)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Link similar sets within a single block or between two blocks.

        Each set lists its ``shared`` tokens, rarest first. Pairs stay local to the task: each linked
        set is returned once, with the smallest set id in its connected component and its link count.
        """
        tile = tile.sort_by("set_id")
        set_ids = tile["set_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        sizes = tile["size"].to_numpy()
        blocks = tile["block"].to_numpy()
        rows, tokens = flatten(tile["shared"])

        left, right = self.candidates(rows, tokens, sizes, blocks)
        overlap = _count_shared_tokens(rows, tokens, left, right)
        numerator, denominator = self.ratio
        is_linked = denominator * overlap >= numerator * (
            sizes[left] + sizes[right] - overlap
        )
        left, right = left[is_linked], right[is_linked]

        n_links = np.zeros(len(sizes), np.int64)
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = set_ids[_label_connected_components(len(sizes), left, right)]
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def link_to_anchor(self, tile: pa.Table) -> pa.Table:
        """Run `link_tile` on one block, keeping only ``is_resident`` sets connected to its ``anchor``."""
        linked = self.link_tile(tile)
        anchor = tile["anchor"][0]
        anchor_root = linked.filter(pc.field("set_id") == anchor)["root"]
        resident_ids = tile.filter(tile["is_resident"])["set_id"]
        component = linked.filter(np.isin(linked["root"], anchor_root))
        component = component.filter(np.isin(component["set_id"], resident_ids))
        return component.set_column(1, "root", pa.repeat(anchor, len(component)))

    def candidates(
        self,
        rows: np.ndarray,
        tokens: np.ndarray,
        sizes: np.ndarray,
        blocks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tile's pairs that pass the size filter and every ordering's prefix filter."""
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        min_overlap = self.least_overlap(sizes)
        is_candidate = (min_overlap[left, None] <= sizes[right]) & (
            sizes[left, None] >= min_overlap[right]
        )
        if blocks.min() == blocks.max():
            is_candidate = np.triu(is_candidate, 1)

        # Every ordering starts with the tokens unique to one set, which are not listed. The first
        # ordering sorts the rest by frequency, and each later one by a different hash permutation.
        rank_from_end = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
        in_prefix = rank_from_end >= min_overlap[rows]
        for ordering in range(self.n_orders):
            if not is_candidate.any():
                break
            if ordering:
                tokens = tokens[
                    np.lexsort((rehash(tokens.view(np.uint64), ordering), rows))
                ]
            prefixes_overlap = np.zeros_like(is_candidate)
            for chunk in _iter_incidence_chunks(
                rows[in_prefix], tokens[in_prefix], len(sizes)
            ):
                incidence = chunk.astype(np.float32)
                prefixes_overlap |= incidence[left] @ incidence[right].T > 0
            is_candidate &= prefixes_overlap
        left_indices, right_indices = np.nonzero(is_candidate)
        return left[left_indices], right[right_indices]


def _ceil_tenth(size: np.ndarray) -> np.ndarray:
    return -(-size // 10)


def _sorted_unique(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    is_first = np.ones(len(sorted_tokens), bool)
    is_first[1:] = sorted_tokens[1:] != sorted_tokens[:-1]
    return sorted_tokens[is_first]


def _iter_incidence_chunks(
    rows: np.ndarray, tokens: np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the row-by-token incidence matrix of repeated tokens, in chunks of bounded width."""
    order = np.argsort(tokens)
    is_repeat = np.diff(tokens[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    repeated = np.flatnonzero(equals_prev | equals_next)
    rows = rows[order[repeated]]
    columns = np.cumsum(~equals_prev[repeated]) - 1
    for first_col in range(0, columns.max(initial=-1) + 1, _TOKENS_PER_CHUNK):
        start, stop = np.searchsorted(
            columns, [first_col, first_col + _TOKENS_PER_CHUNK]
        )
        chunk = np.zeros(
            (n_rows, (columns[stop - 1] - first_col) // 64 * 64 + 64), bool
        )
        chunk[rows[start:stop], columns[start:stop] - first_col] = True
        yield chunk


def _count_shared_tokens(
    rows: np.ndarray, tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each (``left``, ``right``) pair of rows."""
    overlap = np.zeros(len(left), np.int64)
    for chunk in (
        _iter_incidence_chunks(rows, tokens, rows[-1] + 1) if len(left) else ()
    ):
        bitsets = np.packbits(chunk, axis=1).view(np.uint64)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            popcounts = np.bitwise_count(bitsets[left[batch]] & bitsets[right[batch]])
            overlap[batch] += popcounts.sum(axis=1, dtype=np.int64)
    return overlap


def _label_connected_components(
    n_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    labels = np.arange(n_rows)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
