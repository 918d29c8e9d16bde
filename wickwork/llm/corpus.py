"""Corpus table schemas and readers, and helpers for filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third evaluation split. False for null ids."""
    return expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``doc_id`` and the ``name`` column as ``label`` for the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out()).select("doc_id", col(name).alias("label"))


def text_key() -> Column:
    """Return a hash of ``text`` to distinguish documents with null or duplicate ids."""
    return xxhash64("text").alias("text_key")


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents matching ``keys`` on ``doc_id`` and ``text_key``. Reads ``keys`` twice."""
    return _join_on_keys(documents, keys, "left_semi")


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents with no match in ``keys``, the complement of `semi_join_documents`."""
    return _join_on_keys(documents, keys, "left_anti")


def _join_on_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select("doc_id", "text_key")
    # Without the hint, Spark would shuffle all the text before finding that the key set is small.
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    join_condition = expr(
        "document.doc_id <=> listed.doc_id AND xxhash64(document.text) = listed.text_key"
    )
    return documents.alias("document").join(keys.alias("listed"), join_condition, how)
