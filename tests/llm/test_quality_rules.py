import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import documents, listed, generate_text
from wickwork.llm.quality_rules import (
    RELATIVE_ERROR,
    Rule,
    compute_adaptive_limits,
    evaluate_quality,
    compute_text_metrics,
    merge_sketches,
    build_metric_sketches,
    split_by_quality,
)


def counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(map(str.isupper, words)),
        sum(not any(map(str.isalpha, word)) for word in words),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é🙂 ",
        "#<| ",
        "7",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "\x0b",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments, k=n_fragments)) for n_fragments in range(300)
    ]
    metric_rows = (
        compute_text_metrics(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [tuple(row)[4:] for row in metric_rows] == [counts(text) for text in texts]


def test_sketches_merge_losslessly_and_approximate_quartiles(spark):
    lengths = [50 + i**2 // 100 for i in range(300)]
    metrics_df = compute_text_metrics(
        documents(spark, [generate_text(n, n) for n in lengths])
    )
    rules = [Rule("length", "n_words", min_spread=0, spreads=0, two_sided=True)]
    sketches = [
        build_metric_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"), rules)
        for parity in (0, 1)
    ]
    merged_df = merge_sketches(*sketches)
    assert listed(merged_df) == listed(build_metric_sketches(metrics_df, rules))
    exact_quartiles = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    limits = compute_adaptive_limits(merged_df, rules).first().limits["length"]
    assert list(limits) == pytest.approx(exact_quartiles, rel=RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_quality_limits_apply_per_language_and_source(spark, setting, broadcast_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    text_generators = {
        ("en", "news"): lambda seed: generate_text(100, seed),
        ("en", "code"): lambda seed: generate_text(100, seed).replace(" ", "& ", 40),
        ("de", None): lambda seed: generate_text(100, seed).replace(" ", "ungsheit "),
    }
    rows = [
        (None, make_text(seed), *group_key)
        for group_key, make_text in text_generators.items()
        for seed in range(1600 if group_key[1] == "news" else 400)
    ]
    outliers = [
        (1, text_generators["en", "code"](0), "en", "news"),
        (2, text_generators["de", None](0), "en", "news"),
        (3, generate_text(100, 0), "de", None),
        (4, text_generators["en", "code"](0), "en", "tiny"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows + outliers)).filter("NOT kept")
    assert listed(rejected_df.select("doc_id", "failed_rules")) == [
        (1, ["symbols"]),
        (2, ["word_length"]),
        (3, ["word_length"]),
        (4, ["symbols"]),
    ]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    accepted_df, rejected_df = split_by_quality(odd)
    assert listed(accepted_df) == listed(odd.filter("n_chars > 100"))
    assert sorted(row.doc_id for row in rejected_df.collect()) == [-7, 1, 2, 3]
    assert listed(evaluate_quality(nothing)) == []
