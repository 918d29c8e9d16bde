"""Turn raw documents into packed training sequences using the ``wickwork.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained documents
with all input columns preserved, regardless of their names. In every stage, null text is treated
as empty, text is never truncated, rows with null or duplicate ids are processed like any other,
and empty input produces empty output.

Unless the session already configures an Arrow batch size, the stages set one suited to long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wickwork.llm.corpus import read_corpus_table, training_labels
from wickwork.llm.decontamination import decontaminate
from wickwork.llm.jaccard_join import drop_near_duplicates
from wickwork.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from wickwork.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_classifier,
)
from wickwork.llm.secret_scan import redact_secrets
from wickwork.sources.workspace import materialize_to_parquet

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on labelled documents; keep all without labels."""
    _limit_arrow_batch_size(spark)
    model = train_quality_classifier(docs, training_labels(spark, sf_dir, "quality"))
    return filter_by_quality_score(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard on five-word shingles, keeping one lowest-id row per group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets are unchanged."""
    _limit_arrow_batch_size(spark)
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning each piece's token ids, checksum and sequence position."""
    _limit_arrow_batch_size(spark)
    # Keep the cache small: the join has filled the executor heaps, leaving Python little memory.
    pieces = tokenize_and_split(docs, cache_bytes=12 << 20)
    return assign_pieces_to_sequences(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", reject_junk),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    # A batch of 10,000 texts takes tens of MB, and the JVM and Python each hold two copies per
    # task. At 2 MB, buffers are still allocated from the JVM's pool and reused.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")
