"""Store a tokenized corpus as compressed files, sorted by ascending ``doc_id``.

::

    <folder>/blocks/   one row per block of whole documents, compressed by `range_coder`
    <folder>/shards/   global token offset of each shard; written last, as a completion marker

Parquet is used only as a container, so that Spark commits the files safely on any file system and a
range of documents can be read without decoding the other blocks.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from wickwork.llm.range_coder import decode_block, encode_block
from wickwork.llm.texts import chunks, lengths_to_offsets
from wickwork.llm.tokenizing import ID_TYPE, Encoder, ids_to_binary, broadcast_encoder

_BLOCK_SCHEMA = """block_start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>,
            code BINARY"""
_STORED_BLOCK_SCHEMA = (
    f"{_BLOCK_SCHEMA}, shard INT, first_doc_id BIGINT, last_doc_id BIGINT"
)
_SHARD_SCHEMA = "shard INT, shard_start BIGINT"
# Rows are large and already compressed. Small row groups bound writer and reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_ids: int = 1_500_000,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new folder.

    A block is flushed once it reaches ``block_ids`` tokens. Documents are never split, so a very
    long one produces a larger block. Each shuffle partition becomes one shard. Empty or null text
    is encoded as just ``end_id``. Null ``doc_id`` values sort first, and rows with a duplicate
    ``doc_id`` are all kept, ordered by text hash. Empty input produces files that read back as
    empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    sort_keys = "doc_id", xxhash64("text")
    partitioned = documents.selectExpr(
        "CAST(doc_id AS BIGINT)", "text"
    ).repartitionByRange(*sort_keys)
    encoder = broadcast_encoder(spark, tokenizer_path)
    encode = partial(_encode_shard, encoder=encoder, end_id=end_id, block_ids=block_ids)
    blocks = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, _BLOCK_SCHEMA
    )
    blocks.selectExpr(
        "*",
        "spark_partition_id() AS shard",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
    ).write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")

    shard_sizes = (
        _read_blocks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_offsets = shard_sizes.selectExpr(
        "shard", "sum(n_ids) OVER (ORDER BY shard) - n_ids AS shard_start"
    )
    shard_offsets.write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents, or only those whose ``doc_id`` is in the inclusive range ``between``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    blocks = _read_blocks(spark, folder)
    doc_filter = lit(True)
    if between:
        min_id, max_id = between
        blocks = blocks.filter(
            (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
        )
        doc_filter = col("doc_id").between(min_id, max_id)
    with_offsets = blocks.join(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"), "shard"
    )
    encoded = with_offsets.selectExpr(
        "shard_start + block_start AS start", "doc_ids", "lengths", "code"
    )
    decoded = encoded.mapInArrow(
        _decode_batches, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
    return decoded.filter(doc_filter)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _encode_shard(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    lengths = np.zeros(0, np.int64)
    ids = np.zeros(0, ID_TYPE)
    block_start = 0
    for batch in batches:
        doc_ids += batch["doc_id"].to_pylist()
        for texts in chunks(batch["text"], encoder().chunk_bytes):
            new_ids, new_lengths = encoder().encode(texts, end_id)
            ids = np.append(ids, new_ids)
            lengths = np.append(lengths, new_lengths)
            while len(ids) >= block_ids:
                offsets = lengths_to_offsets(lengths)
                n_docs = np.searchsorted(offsets, block_ids)
                n_ids = offsets[n_docs]
                yield _build_block_batch(
                    block_start, doc_ids[:n_docs], lengths[:n_docs], ids[:n_ids]
                )
                doc_ids = doc_ids[n_docs:]
                lengths = lengths[n_docs:]
                ids = ids[n_ids:]
                block_start += n_ids
    if doc_ids:
        yield _build_block_batch(block_start, doc_ids, lengths, ids)


def _build_block_batch(
    block_start: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block_start": [block_start],
            "n_ids": [len(ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [lengths],
            "code": [encode_block(ids)],
        }
    )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns, strict=True):
            n_tokens = lengths.values.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "ids": ids_to_binary(decode_block(payload.as_py()), n_tokens),
                }
            )
