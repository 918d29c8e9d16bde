import random
import re
from itertools import combinations

import pytest

from tests.llm.made_up import (
    replace_words,
    documents,
    listed,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from wickwork.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    build_contamination_report,
    decontaminate,
)


def benchmark(spark, rows):
    return documents(spark, rows, clashing=True).withColumnRenamed("doc_id", "item_id")


def overlaps(text: str, item: str) -> bool:
    """Check for benchmark overlap by brute force, testing every window of every alignment."""
    doc_words, item_words = (re.findall(r"[^\W_]+", s.lower()) for s in (text, item))
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == w
            for i, w in enumerate(item_words)
        ]
        if len(item_words) >= 7 and any(
            sum(matches[start : start + 13]) >= min(11, len(item_words))
            for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_overlaps_match_brute_force(spark, setting, broadcast_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(1)
    items = [generate_text(n, n) for n in (3, 6, 7, 9, 11, 12, 13, 20, 40)]
    texts = []
    for doc_id in range(250):
        words = rng.choice(items).split()[rng.choice([0, 0, 1, 5]) :]
        positions = [i for i in range(len(words)) if rng.random() < doc_id % 4 / 10]
        context = [generate_text(rng.choice([0, 9]), (doc_id, side)) for side in "ab"]
        texts.append(f" {replace_words(' '.join(words), positions)} ".join(context))
    expected = [
        [n for n, item in enumerate(items) if overlaps(text, item)] for text in texts
    ]
    assert 40 < sum(map(bool, expected)) < 200
    report = build_contamination_report(
        documents(spark, texts), benchmark(spark, items)
    )
    assert [row.item_ids for row in report.orderBy("doc_id").collect()] == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(report)
    )


def test_overlap_allows_two_mismatched_words_but_not_three(spark):
    item = generate_text(13, "item")
    texts = [
        replace_words(item, positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    matches = find_benchmark_overlaps(documents(spark, texts), benchmark(spark, [item]))
    assert sorted((row.doc_id, row.n_equal) for row in matches.collect()) == [
        (doc_id, 11) for doc_id in range(78)
    ]


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = "é" + generate_text(20, "item")
    text = f"{generate_text(5, 1)}.\n{item.upper().replace(' ', '!! ')} {generate_text(5, 2)}"
    (match,) = find_benchmark_overlaps(
        documents(spark, [text]), benchmark(spark, [item])
    ).collect()
    assert (match.first_word, match.last_word, match.item_first_word) == (5, 24, 0)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("######",))
    with pytest.raises(ValueError, match="consists"):
        OverlapRule(masks=(".###",))


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    texts = [row[1] for row in make_edge_case_rows()]
    rows = [
        (0, None),
        (1, ""),
        (None, texts[3][-200:]),
        *[(3, texts[4])] * 2,
        (4, texts[7]),
    ]
    items = benchmark(spark, rows)
    report = build_contamination_report(odd, items)
    assert report.count() == 9
    assert listed(report.where("contaminated").drop("contaminated")) == [
        (4, 1, [None]),
        (5, 1, [3]),
        (5, 1, [3]),
        (None, 1, [4]),
    ]
    clean_docs = decontaminate(odd, items)
    assert clean_docs.columns == odd.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [-7, 1, 2, 3, 5]
    assert decontaminate(odd, benchmark(spark, [])).count() == 9
    assert listed(build_contamination_report(nothing, items)) == []
