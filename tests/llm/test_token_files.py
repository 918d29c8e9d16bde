import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import documents, listed, make_edge_case_rows, generate_text
from wickwork.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wickwork.llm.token_files import read_token_files, write_token_files
from wickwork.llm.tokenizing import Encoder

TEXT_FRAGMENTS = [
    "the",
    "'s",
    "'",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    ".",
    ",",
    "é",
    "7",
]
TEXT = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3),
    max_size=20,
)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str(), max_bytes=2000)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT.map("".join), min_size=1, max_size=6))
def test_cached_word_encoding_matches_full_text_encoding(
    forgetful_encoder, tokenizer, texts
):
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [9] for text in texts
    ]
    ids, lengths = forgetful_encoder.encode(
        pa.array(texts, pa.large_string()), end_id=9
    )
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(tokens) for tokens in expected],
    )


def test_encoder_supports_other_tokenizer_types():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    ids, _ = Encoder(tokenizer_json).encode(
        pa.array(["Two  Words.", ""], pa.large_string()), 0
    )
    assert ids.tolist() == [*expected, 0, 0]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.integers(0, MAX_ID), min_size=1, max_size=40),
    st.integers(1, 3000),
    st.data(),
)
def test_blocks_round_trip(alphabet, n_ids, data):
    rng = np.random.default_rng(data.draw(st.integers(0, 99)))
    ids = np.resize(rng.choice(alphabet, data.draw(st.integers(1, n_ids))), n_ids)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(0)
    order1_cycle = rng.permutation(1000)
    # Every id here has many successors, but nearly every pair of ids has only one.
    order2_cycle = rng.integers(0, 200, 3000)
    streams = [rng.integers(0, 50_000, 300_000), rng.geometric(0.5, 300_000)]
    streams += [np.tile(order1_cycle, 300), np.tile(order2_cycle, 100)]
    for ids, max_bits_per_token in zip(streams, [16.5, 2.3, 0.8, 2.0], strict=True):
        block = encode_block(ids)
        assert 8 * len(block) / len(ids) < max_bits_per_token
        assert np.array_equal(decode_block(block), ids)


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(60))
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    body = block[8:12] + b"\0\0\0\0" + block[16:]
    id_mismatch_block = block[:4] + zlib.crc32(body).to_bytes(4, "little") + body
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b"", id_mismatch_block]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="from 0 to"):
        encode_block(np.array([MAX_ID + 1]))


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    texts = [generate_text(i % 40, i) for i in range(400)]
    write_token_files(documents(spark, texts), str(tmp_path), block_ids=2000)

    expected = [tokenizer.encode(text).ids + [0] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    rows = read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [
        (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ] == [(offset, len(ids), ids) for offset, ids in zip(offsets, expected)]
    shards = [row.shard for row in spark.read.parquet(f"{tmp_path}/blocks").collect()]
    assert len(shards) > 2 * len(set(shards)) > 2
    subset_df = read_token_files(spark, str(tmp_path), between=(95, 130))
    assert subset_df.orderBy("doc_id").collect() == rows[95:131]


def test_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, tokenizer, odd, nothing
):
    write_token_files(odd, f"{tmp_path}/odd")
    rows = read_token_files(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, -7, 1, 2, 3, 4, 5, 5, 5]
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in rows) == sorted(
        tokenizer.encode(row[1] or "").ids + [0] for row in make_edge_case_rows()
    )
    write_token_files(nothing, f"{tmp_path}/nothing")
    assert listed(read_token_files(spark, f"{tmp_path}/nothing")) == []
