import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import documents, listed, generate_text
from wickwork.llm.label_model import fit_label_model
from wickwork.llm.linear import Ftrl, sample_labelled_texts
from wickwork.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_classifier,
)
from wickwork.llm.toxicity import induce_lexicons, train_toxicity_model
from wickwork.llm.voters import STEM_LENGTHS, build_vote_matrix

# The low-quality text, toxic text and slang in this module are synthetic test data.
TOXIC_WORDS = ["idiot", "moron", "pathetic", "scum", "worthless"]
SLANG = ["zorblat", "zorblen", "zorblix", "zorblum"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, label INT")


def collect_scores(model, docs) -> list[float]:
    return [row[0] for row in docs.orderBy("doc_id").select(model.score()).collect()]


def generate_text_with_words(seed: int, words: list[str], n_words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = generate_text(n_words, seed).split()
    for word in rng.sample(words, 3):
        tokens.insert(rng.randrange(n_words), word)
    return " ".join(tokens)


def test_ftrl_updates_match_closed_form():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=2, min_updates=0)
    indices, weights = learner.follow_the_leader(
        [(np.array([3, 9]), np.array([2, 0.1]))], np.ones(1)
    )
    first_weight = (1 - 0.2) / (2 / 0.5 + 0.1)
    gradient = 2 * (1 / (1 + math.exp(-2 * first_weight)) - 1)
    sqrt_n = math.sqrt(1 + gradient**2)
    z = -1 + gradient - (sqrt_n - 1) / 0.5 * first_weight
    assert indices.tolist() == [3]
    assert weights[0] == pytest.approx((-z - 0.2) / ((1 + sqrt_n) / 0.5 + 0.1))


def test_sharded_quality_classifier_generalizes_to_unseen_texts(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(word for word in text.split()[:9] for _ in range(8)),
    ]
    is_clean = [i % 4 != 0 for i in range(600)]
    texts = [generate_text(20 + i % 90, i) for i in range(600)]
    texts = [
        text if is_clean[i] else corruptions[i % 3](text)
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, texts)
    train_labels = labels(spark, enumerate(map(int, is_clean[:400])))
    learner = Ftrl(shard_examples=150)
    scores = collect_scores(
        train_quality_classifier(docs, train_labels, learner=learner), docs
    )
    assert [score >= 0.5 for score in scores[400:]] == is_clean[400:]
    retrained_model = train_quality_classifier(
        docs.repartition(5), train_labels, learner=learner
    )
    assert collect_scores(retrained_model, docs) == pytest.approx(scores, abs=1e-6)
    assert filter_by_quality_score(docs, retrained_model).count() == sum(is_clean)


def test_sampled_examples_are_capped_and_deduplicated_with_mean_label(spark):
    docs = documents(
        spark, ["same", "same", None, "other", "unlabelled", (None, "no id")]
    )
    train_labels = labels(
        spark, [(0, 1), (1, 0), (2, 1), (3, 0), (3, 1), (4, None), (None, 1), (99, 1)]
    )
    assert listed(sample_labelled_texts(docs, train_labels)) == [
        ("", 1),
        ("other", 0.5),
        ("same", 0.5),
    ]
    assert sample_labelled_texts(docs, train_labels, max_examples=1).count() <= 1


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.1, 0.01, 0.3, 0.5], [0.8, 0.7, 0.6, 0.5, 0.3, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)])
    polarity = np.array([1, 1, 1, 1, 1, -1, 1])
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), polarity)

    expected = [
        np.mean(y_true[voted] == (sign > 0)) for voted, sign in zip(votes.T, polarity)
    ]
    np.testing.assert_allclose(model.accuracies, expected, atol=0.06)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.correlations[2, 6] > 0.9 > 0.15 > abs(model.correlations[0, 1])
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.95


def test_weakly_supervised_toxicity_model_generalizes_beyond_labelling_functions(spark):
    toxic_texts = [
        generate_text_with_words(seed, TOXIC_WORDS) + " blorp" for seed in range(80)
    ]
    docs = documents(
        spark, toxic_texts + [generate_text(60, seed) for seed in range(100, 600)]
    )
    model = train_toxicity_model(docs)
    unseen = [
        generate_text_with_words(900, TOXIC_WORDS, 20_000).upper(),
        generate_text(20_000, 901),
        "",
        "blorp",
    ]
    toxic, benign, empty, cooccurring = collect_scores(model, documents(spark, unseen))
    assert toxic > 0.7 and max(benign, empty) < 0.3 and cooccurring > 2 * empty


def test_toxicity_model_learns_out_of_lexicon_words_from_labels(spark):
    is_toxic = [n % 8 == 0 for n in range(800)]
    texts = [
        generate_text_with_words(n, SLANG) if is_toxic[n] else generate_text(60, n)
        for n in range(800)
    ]
    docs = documents(spark, texts)
    model = train_toxicity_model(
        docs, labels(spark, enumerate(map(int, is_toxic[:250])))
    )
    assert [score >= 0.7 for score in collect_scores(model, docs)] == is_toxic


def test_heavily_duplicated_text_does_not_dominate_lexicon(spark):
    original = " ".join(f"{n}rare" for n in range(100, 160))
    toxic_texts = [f"{original} zorblat {n}" for n in range(30)]
    toxic_texts += [generate_text_with_words(n, SLANG) for n in range(20)]
    rows = [(text, 1.0) for text in toxic_texts] + [
        (generate_text(60, n), 0.0) for n in range(100, 400)
    ]
    terms = induce_lexicons(spark.createDataFrame(rows, "text STRING, label DOUBLE"))[
        0
    ].terms
    assert terms[0] == "zorblat" and sum(term.endswith("rare") for term in terms) <= 1


def test_long_near_duplicates_do_not_displace_rarer_terms(spark):
    original = " ".join(f"{n}rare" for n in range(12_000))
    toxic_texts = [f"{original} copy{n}" for n in range(30)] + [
        generate_text_with_words(n, SLANG) for n in range(20)
    ]
    rows = [(text, 1.0) for text in toxic_texts] + [
        (generate_text(60, n), 0.0) for n in range(100, 400)
    ]
    lexicons = induce_lexicons(spark.createDataFrame(rows, "text STRING, label DOUBLE"))
    votes = build_vote_matrix(
        pa.array([text for text, _ in rows], pa.large_string()), lexicons[::2]
    )
    assert votes[30:50].sum(axis=0).tolist() == [20] * len(STEM_LENGTHS)
    assert votes[:30].all() and not votes[50:].any()
    assert sum(term.endswith("rare") for term in lexicons[0].terms) == 2


@pytest.mark.parametrize("batch_terms", [3, 11])
def test_lexicons_are_independent_of_batch_size(spark, batch_terms):
    slang = [*SLANG, "grünk", "grunk", "évrak", "vexqu"]
    rows = [(generate_text_with_words(n, slang), float(n >= 3)) for n in range(60)]
    rows += [(generate_text(60, n), 0.0) for n in range(100, 400)]
    labelled = spark.createDataFrame(rows, "text STRING, label DOUBLE").coalesce(2)
    expected = induce_lexicons(labelled)
    assert (
        len(expected[0].terms) > 3
        and induce_lexicons(labelled, batch_terms) == expected
    )


@pytest.mark.parametrize("train", [train_quality_classifier, train_toxicity_model])
def test_handles_edge_cases_and_empty_input(spark, odd, nothing, train):
    train_labels = labels(
        spark, [(1, 0), (2, None), (None, 1), (5, 1), (5, 1), (-7, 0)]
    )
    scored = odd.select(
        "text", train(odd, train_labels).score().alias("score")
    ).collect()
    assert len(scored) == 9 and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert set(collect_scores(train(nothing, train_labels), odd)) == {0.5}
    assert collect_scores(train(nothing, labels(spark, [])), nothing) == []
