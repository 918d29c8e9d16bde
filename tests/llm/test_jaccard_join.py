import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import replace_words, documents, listed, generate_text
from wickwork.llm import jaccard_join
from wickwork.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from wickwork.llm.shingles import Similarity


def compute_groups_brute_force(texts: list[str], similarity: Similarity) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` rows by comparing all pairs."""
    n = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in tokenized
    ]
    groups, n_links = list(range(len(texts))), [0] * len(texts)
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        n_shared = len(left_set & right_set)
        if n_shared and n_shared >= threshold * (
            len(left_set) + len(right_set) - n_shared
        ):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_group, max_group = sorted((groups[left_id], groups[right_id]))
            groups = [min_group if group == max_group else group for group in groups]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), groups, n_links, strict=True)
    )


def make_overlapping_texts() -> list[str]:
    """Generate exact and near duplicates, a similarity chain, shared passages and short texts."""
    rng = random.Random(3)
    original = generate_text(120, "crowd")
    passage = generate_text(60, "passage")
    chain = generate_text(200, "chain").split()
    texts = [original] * 5 + [
        original.upper().replace(" ", "\t\n"),
        "É a",
        "é a",
        "a",
        "A",
        "",
    ]
    texts += [
        replace_words(original, rng.sample(range(120), n % 4), n % 30)
        for n in range(120)
    ]
    texts += [f"{generate_text(n % 25, n)} {passage}" for n in range(60)]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 5)]
    texts += [" ".join(chain[:n]) for n in range(18, 46)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    texts += [
        " ".join(rng.sample("cdefghijklmn", rng.randint(2, 9))) for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [
        (Similarity(4, 0.85), 512),
        (Similarity(), 7),
        (Similarity(1, 0.5, n_orders=5), 16),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, block_sets):
    texts = make_overlapping_texts()
    groups = find_similarity_groups(
        documents(spark, texts), similarity, block_sets
    ).orderBy("doc_id")
    rows = groups.collect()
    assert [tuple(row)[:4] for row in rows] == compute_groups_brute_force(
        texts, similarity
    )
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize(
    ("similarity", "block_sets"), [(Similarity(), 7), (Similarity(1, 0.7), 3)]
)
def test_deduplication_matches_brute_force(spark, similarity, block_sets):
    texts = make_overlapping_texts()
    deduplicated = drop_near_duplicates(documents(spark, texts), similarity, block_sets)
    expected_ids = {
        (group,) for _, _, group, _ in compute_groups_brute_force(texts, similarity)
    }
    assert sorted(map(tuple, deduplicated.select("doc_id").collect())) == sorted(
        expected_ids
    )


def test_drops_near_duplicates_without_comparing_all_blocks(spark, monkeypatch):
    original = generate_text(300, "crowd")
    visit_counts = []
    real_link = jaccard_join._link

    def link_spy(ranked, visits, similarity):
        visit_counts.append(visits.count())
        return real_link(ranked, visits, similarity)

    monkeypatch.setattr(jaccard_join, "_link", link_spy)
    near_duplicates = [replace_words(original, [i % 300], i) for i in range(600)]
    # The first text is too dissimilar to match the original, but is linked to it via the bridge.
    bridge = replace_words(original, range(10, 60, 10), "far")
    texts = [
        replace_words(bridge, range(100, 150, 10), "far"),
        bridge,
        *near_duplicates,
    ]
    deduplicated = drop_near_duplicates(documents(spark, texts), block_sets=10)
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    # Counting every link would require comparing each text against about 60 blocks.
    assert visit_counts[0] < 3 * len(texts)


def test_each_additional_ordering_prunes_candidates():
    rng = np.random.default_rng(0)
    tokens = np.concatenate([np.sort(rng.permutation(200)[:30]) for _ in range(100)])
    tile = np.repeat(np.arange(100), 30), tokens, np.full(100, 30), np.zeros(100)
    n_candidates = [len(Similarity(n_orders=n).candidates(*tile)[0]) for n in (1, 2, 3)]
    assert 4950 > n_candidates[0] > n_candidates[1] > n_candidates[2]


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    null_id_doc = documents(
        spark, [(None, generate_text(70, "same id"))], clashing=True
    )
    groups = (
        find_similarity_groups(odd.union(null_id_doc))
        .drop("text_key")
        .filter("n_shingles < 100")
    )
    assert listed(groups) == [
        (-7, 1, -7, 0, True),
        (1, 0, 1, 0, True),
        (2, 0, 2, 0, True),
        (3, 0, 3, 0, True),
        (5, 56, 5, 1, True),
        (5, 56, 5, 1, True),
        (5, 66, 5, 1, True),
        (None, 66, 5, 1, False),
        (None, 76, None, 0, True),
    ]
    long_near_duplicate = documents(
        spark,
        [(9, replace_words(generate_text(400_000, "long"), [0, 9]))],
        clashing=True,
    )
    deduplicated = drop_near_duplicates(
        odd.union(null_id_doc).union(long_near_duplicate)
    )
    assert listed(deduplicated) == listed(odd.distinct())
    assert listed(drop_near_duplicates(nothing)) == []
