from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import documents, listed, generate_text
from wickwork.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
    plan_packs,
)


def get_validated_sequence_lengths(rows: list) -> list[int]:
    """Return token counts per sequence, asserting that sequence ids and pieces are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = plan_packs(Counter(lengths), 24)
    assert sorted(
        used for used, _, n_packs in patterns for _ in range(n_packs)
    ) == sorted(pack_sizes)
    packed_lengths = [
        [length] * count * n
        for _, contents, n in patterns
        for length, count in contents
    ]
    assert sorted(sum(packed_lengths, [])) == sorted(lengths)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    patterns = plan_packs(
        {length: 10**12 // (length + 300) for length in range(1, 1025)}, 1024
    )
    assert len(patterns) <= 3 * 1024
    n_packs = sum(pattern.n_packs for pattern in patterns)
    assert sum(used * n for used, _, n in patterns) > 0.99 * 1024 * n_packs


def test_packs_every_token_exactly_once_with_many_duplicates(spark, tokenizer):
    texts = [generate_text(i % 97, i) for i in range(600)] + ["a short copy"] * 300
    packed = assign_pieces_to_sequences(
        tokenize_and_split(documents(spark, texts), capacity=64), capacity=64
    )
    rows = packed.orderBy("doc_id", "start").collect()
    assert (
        max(get_validated_sequence_lengths(rows)) <= 64
        and np.mean(get_validated_sequence_lengths(rows)) > 0.98 * 64
    )

    assembled = assemble_sequences(packed, capacity=64, pad_id=70_000).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for row in assembled:
        assert sequences[row.sequence_id][sum(row.lengths) :] == [70_000] * (
            64 - row.n_tokens
        )
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ]
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(text).ids + [0] for text in texts
    ]
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)

    repacked = assign_pieces_to_sequences(
        packed.repartition(7).selectExpr("*", "1 AS rank", "2 AS piece"), 64
    )
    assert listed(repacked.filter("rank + piece = 3").drop("rank", "piece")) == listed(
        packed
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id INT, start INT, length INT"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(pieces, capacity=8)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    rows = assign_pieces_to_sequences(tokenize_and_split(odd)).collect()
    assert max(get_validated_sequence_lengths(rows)) == 1024
    first_pieces = [row for row in rows if row.start == 0]
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        [1, 2, 3, 4, 5, 5, 5, -7, None]
    )
    assert sum(get_validated_sequence_lengths(rows)) == sum(
        row.doc_tokens for row in first_pieces
    )
    assert {bytes(row.ids) for row in rows if row.doc_id in (1, 2)} == {bytes(4)}
    assert listed(assign_pieces_to_sequences(tokenize_and_split(nothing))) == []
