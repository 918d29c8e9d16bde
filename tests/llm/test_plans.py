"""Test the predefined plans and the pipeline on the sample corpus and on synthetic cases."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_tables
from tests.llm.made_up import replace_words, documents, listed, generate_text
from tests.llm.test_jaccard_join import compute_groups_brute_force
from tests.llm.test_packing import get_validated_sequence_lengths
from wickwork.llm import plans
from wickwork.llm.corpus import SCHEMAS, read_corpus_table
from wickwork.llm.shingles import Similarity
from wickwork.sources.workspace import materialize_to_parquet


@pytest.fixture(scope="module")
def sample_texts(sample_dir) -> list[str]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.license_scan, plans.COMMON_LICENSE_NAMES_SQL),
        (plans.secret_spans, plans.KNOWN_SECRET_COUNTS_SQL),
    ],
    ids=["licences", "secrets"],
)
def test_plans_match_reference_sql(spark, sample_dir, setting, plan, statement):
    # Use the larger sample and the default batch size so tasks split each batch into many chunks.
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_tables(
        plan(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_digest_covers_only_known_secret_pattern_spans(spark, sample_dir):
    for row in plans.secret_spans(spark, sample_dir).collect():
        known_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy")
        )
        assert row.base_sha256 == hashlib.sha256(known_spans.encode()).hexdigest()


def test_similar_documents_match_brute_force(spark, sample_dir, sample_texts):
    rows = plans.similar_documents(spark, sample_dir).orderBy("doc_id").collect()
    assert list(map(tuple, rows)) == compute_groups_brute_force(
        sample_texts, Similarity(4, 0.85)
    )


@pytest.mark.parametrize(
    ("plan", "label", "accuracy"),
    [(plans.quality_scores, "quality", 0.97), (plans.toxicity_scores, "toxic", 0.92)],
)
def test_held_out_accuracy(spark, sample_dir, plan, label, accuracy):
    labels = read_corpus_table(spark, sample_dir, "labels")
    labelled = plan(spark, sample_dir).join(labels, "doc_id")
    accuracy_df = labelled.filter("held_out").selectExpr(
        f"avg(CAST(predicted = {label} AS INT))"
    )
    assert accuracy_df.first()[0] >= accuracy


def test_token_files_and_packed_sequences_contain_same_tokens(
    spark, sample_dir, sample_texts, tokenizer
):
    index = plans.token_file_index(spark, sample_dir).orderBy("doc_id").collect()
    expected = [
        np.array([*encoding.ids, 0], "<u4")
        for encoding in tokenizer.encode_batch(sample_texts)
    ]
    assert [row[2:] for row in index] == [
        (len(ids), zlib.crc32(ids)) for ids in expected
    ]
    pieces = plans.packed_pieces(spark, sample_dir).collect()
    lengths = get_validated_sequence_lengths(pieces)
    assert (
        sum(lengths)
        == index[-1].start + index[-1].n_tokens
        > 0.98 * 1024 * len(lengths)
    )
    unsplit_docs = [row for row in pieces if row.length == row.doc_tokens]
    assert unsplit_docs and all(
        row.ids_crc32 == index[row.doc_id].ids_crc32 for row in unsplit_docs
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write 40 clean docs, plus low-quality ones, duplicates, a benchmark leak and a fake secret."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(150, i) for i in range(40)]
    texts += [generate_text(90, i).replace(" ", "$$$ ") for i in range(40, 60)]
    texts += [
        texts[0],
        replace_words(texts[1], [70]),
        f"{generate_text(90, 62)} {generate_text(20, 'item')}",
    ]
    texts += [f"{generate_text(90, 63)} password=not4real1"]
    documents(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(60)]
    for name, rows in {
        "labels": labels,
        "benchmark": [(0, generate_text(20, "item"))],
    }.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, planted_dir, tokenizer):
    pieces = corpus_pipeline.run(spark, planted_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in pieces] == [*range(40), 63]
    texts = [
        tokenizer.decode(memoryview(row.ids).cast("I").tolist()[:-1]) for row in pieces
    ]
    assert texts == [generate_text(150, i) for i in range(40)] + [
        f"{generate_text(90, 63)} [SECRET]"
    ]
    assert max(get_validated_sequence_lengths(pieces)) <= 1024


def test_stages_handle_edge_cases_and_empty_input(spark, planted_dir, odd, nothing):
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for input_docs in odd, nothing:
        docs = input_docs
        for name, stage in filter_stages:
            docs = materialize_to_parquet(stage(spark, docs, planted_dir), name)
            assert docs.dtypes == input_docs.dtypes
        assert listed(docs) == listed(input_docs.distinct())
        assert (
            pack(spark, docs, planted_dir).filter("start = 0").count() == docs.count()
        )
