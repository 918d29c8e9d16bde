"""Encode texts as token ids in Spark tasks, using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wickwork.llm.texts import (
    from_utf8_bytes,
    hash_strings,
    lengths_to_offsets,
    to_utf8_bytes,
)
from wickwork.sources.location import HadoopPath

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 56 << 20

_WORDS_PER_RUN = 64
_RUNS_PER_CALL = 16


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level vocabulary in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


class Encoder:
    """Caching encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    A byte-level tokenizer never merges a non-whitespace character with following whitespace, or a
    letter with a full stop or comma. Texts can therefore be split into words at those boundaries,
    and each distinct word tokenized only once. Words and their ids are cached up to ``max_bytes``.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str, max_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._ends_visibly = _build_non_whitespace_suffix_table()
        self._max_bytes = max_bytes
        self._slot_bits = (max_bytes // 16).bit_length()
        # Larger chunks have a higher proportion of duplicate words.
        self.chunk_bytes = max_bytes // 18
        self._forget()

    def encode(
        self, texts: pa.LargeStringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the count per text."""
        encode = (
            self._encode_whole if self._token_bytes is None else self._encode_by_word
        )
        ids, offsets = encode(texts)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _encode_whole(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_by_word(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets, data = to_utf8_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = from_utf8_bytes(boundaries, data).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, 0 through ``len(data)``, that no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        next_bytes = data[2:]
        whitespace = np.flatnonzero(
            (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
        )
        is_boundary[2:][whitespace] = self._ends_visibly[
            data[whitespace], data[1:][whitespace]
        ]
        punctuation = np.flatnonzero(
            (next_bytes == ord(".")) | (next_bytes == ord(","))
        )
        prev_bytes = data[1:][punctuation]
        is_boundary[2:][punctuation] = (prev_bytes >= ord("a")) & (
            prev_bytes <= ord("z")
        )
        return is_boundary

    def _ids_of(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # A slot points to the latest word that hashed to it, so compare strings to confirm a hit.
        slots = (hash_strings(words) >> (64 - self._slot_bits)).view(np.int64)
        indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        if len(misses := np.flatnonzero(is_miss)):
            indices[misses] = self._places[slots[misses]] = len(
                self._words
            ) + np.arange(len(misses))
            self._learn(words.take(misses))
        return self._ids.take(indices)

    def _learn(self, words: pa.LargeStringArray) -> None:
        # The tokenizer is faster on continuous text, so keep words concatenated where it is safe.
        word_offsets, data = to_utf8_bytes(words)
        is_run_boundary = ~self._safe_cuts(data)[word_offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = from_utf8_bytes(word_offsets[is_run_boundary], data).to_numpy(
            zero_copy_only=False
        )
        encoded = map(self._encode_runs, batched(runs, _RUNS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._ids = _concat_arrays(
            self._ids, pa.LargeListArray.from_arrays(offsets, ids)
        )
        self._words = _concat_arrays(self._words, words)

    def _encode_runs(self, runs: tuple[str, ...]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([list(runs)], **options)[0].ids

    def _forget(self) -> None:
        self._places = np.zeros(1 << self._slot_bits, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.large_list(pa.uint32()))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, cache_bytes: int = CACHE_BYTES
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get an `Encoder`.

    Executors do not need access to the tokenizer file.
    """
    definition = (
        HadoopPath(spark, tokenizer_path or default_tokenizer_path())
        .read_bytes()
        .decode()
    )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse their copy of a broadcast across tasks, which preserves the word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], cache_bytes
            )
        return broadcast.value["encoder"]

    return get_encoder


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` by ``lengths`` and pack each sequence as little-endian uint32 bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def _concat_arrays(existing: pa.Array, new: pa.Array) -> pa.Array:
    # Arrow's default memory pool would delay releasing the memory of each replaced array.
    return pa.concat_arrays([existing, new], pa.system_memory_pool())


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _build_non_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 suffixes that rule out trailing whitespace."""
    is_non_whitespace = np.ones((256, 256), bool)
    is_non_whitespace[:, : ord(" ") + 1] = False
    for space in filter(str.isspace, map(chr, range(0x80, 0x10000))):
        is_non_whitespace[tuple(space.encode()[-2:])] = False
    return is_non_whitespace
