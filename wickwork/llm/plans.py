"""Predefined pipelines that run each operator on a directory of corpus tables with typical settings.

Where part of a result can be expressed in SQL, a DuckDB reference query for those columns follows.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr

from wickwork.llm.corpus import held_out, read_corpus_table, training_labels
from wickwork.llm.decontamination import build_contamination_report
from wickwork.llm.html_extraction import extract_pages
from wickwork.llm.jaccard_join import find_similarity_groups
from wickwork.llm.licenses import scan_licenses
from wickwork.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from wickwork.llm.quality_classifier import train_quality_classifier
from wickwork.llm.quality_rules import evaluate_quality
from wickwork.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from wickwork.llm.shingles import Similarity
from wickwork.llm.token_files import read_token_files, write_token_files
from wickwork.llm.toxicity import train_toxicity_model
from wickwork.sources.workspace import create_scratch_folder

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover only the three common names."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", expr("filter(matches, m -> m.is_pinned)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


COMMON_LICENSE_NAMES_SQL = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
        FROM documents),
    found AS (
        SELECT doc_id, len(w) AS n_words, list_filter(
            list_transform(list_zip(w, w[2:], w[3:]), lambda run, i: struct_pack(
                place := i - 1,
                name := CASE WHEN run[1] = 'mit' AND run[2] = 'license' THEN 'mit'
                             WHEN run[1] = 'apache' AND run[2] = 'license' THEN 'apache'
                             WHEN run[1] = 'general' AND run[2] = 'public' AND run[3] = 'license'
                             THEN 'gpl' END)),
            lambda hit: hit.name IS NOT NULL) AS hits
        FROM split)
    SELECT doc_id, n_words, len(hits) AS n_base,
           hits[1].place AS first_word, hits[-1].place AS last_word,
           coalesce(array_to_string(
               list_sort(list_distinct(list_transform(hits, lambda hit: hit.name))), ','), ''
           ) AS base_labels
    FROM found"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_pages(read_corpus_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document overlaps."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = build_contamination_report(_read_documents(spark, data_dir), benchmark)
    return report.withColumn("item_ids", array_join("item_ids", ","))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, with counts and a digest of known-pattern matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(secrets, s -> s.kind = '{pattern.kind}')) AS BIGINT) AS n_{pattern.kind}"
            for pattern in SECRET_PATTERNS
        ),
        f"sha2({format_spans('filter(secrets, s -> s.entropy IS NULL)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


KNOWN_SECRET_COUNTS_SQL = f"""
    SELECT doc_id,
           len(list_filter(regexp_extract_all({_LOWER_TEXT},
               '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
               lambda found: len(found) >= 6)) AS n_assign,
           len(list_filter(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+'),
               lambda found: len(found) >= 20)) AS n_access,
           len(list_filter(regexp_extract_all(coalesce(text, ''), '[0-9a-f]+'),
               lambda found: len(found) >= 24)) AS n_hex
    FROM documents"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of held-out documents are never used."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity_model(documents, training_labels(spark, data_dir, "toxic"))
    return _predict_labels(documents, model.score("text"), threshold=0.7)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.85 Jaccard threshold."""
    groups = find_similarity_groups(
        _read_documents(spark, data_dir), Similarity(4, 0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality. Labels of held-out documents are never used."""
    documents = _read_documents(spark, data_dir)
    model = train_quality_classifier(
        documents, training_labels(spark, data_dir, "quality")
    )
    return _predict_labels(documents, model.score("text"), threshold=0.5)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(_read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
