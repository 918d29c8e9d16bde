"""Pack tokenized documents into fixed-length sequences with little padding.

Implements shortest-pack-first histogram packing from Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021). Planning uses only the length histogram, so the plan size does
not scale with the number of pieces. Each piece is then assigned a position based on its rank among
pieces of the same length.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, when

from wickwork.llm.texts import chunks, lengths_to_offsets
from wickwork.llm.tokenizing import (
    CACHE_BYTES,
    ID_TYPE,
    Encoder,
    ids_to_binary,
    broadcast_encoder,
)
from wickwork.sources.workspace import materialize_to_parquet

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "first_sequence",
    "first_offset",
    "per_pack",
)
_MAX_BUCKETS = 1 << 16
_MIN_BUCKET_PIECES = 32


class Pattern(NamedTuple):
    """A group of packs with the same contents: ``(length, count)`` pairs, longest first."""

    used: int
    contents: tuple[tuple[int, int], ...]
    n_packs: int

    def adding(self, length: int, n_packs: int) -> "Pattern":
        """Return the pattern for ``n_packs`` of these packs after adding one piece to each."""
        *head, (last_length, count) = self.contents
        tail = (
            [(length, count + 1)]
            if last_length == length
            else [(last_length, count), (length, 1)]
        )
        return Pattern(self.used + length, (*head, *tail), n_packs)


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). Null or empty text produces only the end token. Duplicate
    rows produce duplicate pieces, null document IDs are preserved, and other columns are ignored.

    ``cache_bytes`` trades memory for speed: each worker needs about three times that amount.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, cache_bytes)
    tokenize = partial(
        _tokenize_and_split_batches, encoder=encoder, capacity=capacity, end_id=end_id
    )
    return documents.selectExpr("CAST(doc_id AS BIGINT)", "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and other columns are passed through. Ties on all three
    required columns are broken arbitrarily; otherwise the result is independent of partitioning.
    Empty input returns no rows.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Each length adds at most three patterns, each with at most sqrt(2 * capacity) distinct lengths.
    placements = pieces.sparkSession.createDataFrame(
        _places(plan_packs(histogram, capacity))
    )
    joined = _rank_within_length(pieces, histogram).join(
        broadcast(placements), "length"
    )
    candidates = joined.withColumn("nth", expr("rank - first_rank"))
    return candidates.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "piece.*",
        "first_sequence + nth DIV per_pack AS sequence_id",
        "first_offset + nth % per_pack * length AS offset",
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's ``ids``, padded to ``capacity``, and its attention mask metadata."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    padding = np.array(pad_id, ID_TYPE).tobytes().hex()
    concat_ids_sql = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad({concat_ids_sql}, {capacity * ID_TYPE.itemsize}, X'{padding}') AS ids",
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns by adding each piece, longest first, to the shortest pack.

    A piece that does not fit starts a new pack. Identical packs are updated in a single step.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.n_packs)
            heapq.heappush(patterns, shortest.adding(length, n_assigned))
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            remaining -= n_assigned
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for per_pack, n_packs in (capacity // length, n_full_packs), (remainder, 1):
            if per_pack and n_packs:
                heapq.heappush(
                    patterns, Pattern(per_pack * length, ((length, per_pack),), n_packs)
                )
    return sorted(patterns, reverse=True)


def _places(patterns: Iterable[Pattern]) -> pa.Table:
    """Build the placement table, assigning a range of ranks to each length in each pattern."""
    rows, next_rank, sequence_id = [], {}, 0
    for _, contents, n_packs in patterns:
        offset = 0
        for length, per_pack in contents:
            rank = next_rank.get(length, 0)
            rows.append(
                (length, rank, per_pack * n_packs, sequence_id, offset, per_pack)
            )
            next_rank[length] = rank + per_pack * n_packs
            offset += per_pack * length
        sequence_id += n_packs
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), _PLACEMENT_COLUMNS)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and zero-based ``rank`` within that length.

    Full-length pieces alone may make up half the rows, so each length is salted into evenly sized
    buckets to avoid skew.
    """
    per_bucket = max(_MIN_BUCKET_PIECES, -(-sum(histogram.values()) // _MAX_BUCKETS))
    lengths = range(max(histogram, default=0) + 1)
    n_buckets = ", ".join(
        str(histogram.get(length, 0) // per_bucket + 1) for length in lengths
    )
    bucketed = pieces.selectExpr(
        "struct(*) AS piece",
        "length",
        f"pmod(xxhash64(doc_id, start), array({n_buckets})[length]) AS bucket",
    )
    sizes = bucketed.groupBy("length", "bucket").count()
    offset_sql = (
        "sum(count) OVER (PARTITION BY length ORDER BY bucket) - count AS before"
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start"
    )
    # The broadcast is bounded: at most `_MAX_BUCKETS` buckets, plus one per length.
    return (
        bucketed.withColumn("number", row_number().over(bucket_window))
        .join(
            broadcast(sizes.selectExpr("length", "bucket", offset_sql)),
            ["length", "bucket"],
        )
        .selectExpr("piece", "length", "before + number - 1 AS rank")
    )


def _tokenize_and_split_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in chunks(batch["text"], encoder().chunk_bytes):
            ids, doc_tokens = encoder().encode(texts, end_id)
            n_pieces = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(texts)), n_pieces)
            starts = (
                np.arange(len(rows)) - lengths_to_offsets(n_pieces)[rows]
            ) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "ids": ids_to_binary(ids, lengths),
                }
            )
            doc_ids = doc_ids[len(texts) :]
