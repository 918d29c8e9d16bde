import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import listed, get_executed_plan
from wickwork.llm import corpus
from wickwork.llm.texts import chunks, hash_strings, split_words

TEXTS = st.lists(st.text("ab é\n\t\x0b\x1c\xa0", max_size=20), min_size=1, max_size=8)


@given(st.lists(st.none() | st.text(max_size=30), max_size=20), st.integers(1, 40))
def test_chunks_preserve_all_texts_without_splitting_them(texts, max_bytes):
    batches = [
        batch.to_pylist() for batch in chunks(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == [text or "" for text in texts]
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= max_bytes
        for batch in batches
    )


@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    words = split_words(pa.array(texts, pa.large_string()))
    expected_words = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected_words]
    ngrams = [
        tuple(doc_words[i : i + n])
        for doc_words in expected_words
        for i in range(len(doc_words))
    ]
    hashes = words.ngrams(hash_strings(words.vocabulary)[words.codes], n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_document_joins_return_same_rows_when_keys_exceed_broadcast_limit(
    odd, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    expected_df = odd.filter(
        "doc_id IS NULL OR text IS NULL OR doc_id = 5 AND n_chars < 420"
    )
    keys_df = expected_df.select("doc_id", corpus.text_key())
    assert "Broadcast" in get_executed_plan(corpus.semi_join_documents(odd, keys_df))
    assert listed(corpus.semi_join_documents(odd, keys_df)) == listed(expected_df)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 1)
    assert "Broadcast" not in get_executed_plan(
        corpus.semi_join_documents(odd, keys_df)
    )
    assert listed(corpus.semi_join_documents(odd, keys_df)) == listed(expected_df)
    assert listed(corpus.anti_join_documents(odd, keys_df)) == listed(
        odd.exceptAll(expected_df)
    )
