"""Score toxicity using weak supervision.

1. Voters (lexicon and regex labelling functions) vote on every document. Some are hand-written;
   others are induced from a small labelled set, to cover languages and slang the former miss.
2. A `label_model` estimates voter accuracies and correlations from the votes on the whole corpus,
   and converts each document's votes into a probabilistic label.
3. A linear classifier is trained on those labels. It alone produces the final scores, so they
   generalise to words that no voter covers but that co-occur with covered ones.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, xxhash64

from wickwork.llm.label_model import LabelModel, fit_label_model
from wickwork.llm.linear import (
    MAX_EXAMPLES,
    Features,
    Ftrl,
    LinearModel,
    count_hashes,
    sample_labelled_texts,
)
from wickwork.llm.texts import Words, chunks, hash_strings, map_texts
from wickwork.llm.voters import (
    HAND_WRITTEN_VOTERS,
    STEM_LENGTHS,
    Lexicon,
    Voter,
    build_vote_matrix,
    tokenize,
    stem_words,
)
from wickwork.sources.workspace import cached

# The label model is fitted on at most 2 ** MAX_VOTERS vote patterns, regardless of corpus size.
MAX_VOTERS = 22

_LEARNER = Ftrl(
    alpha=0.3, beta=1.0, l1=1.0, l2=1.0, shard_examples=5000, evidence_only=True
)
_BATCH_TERMS = 10_000
_MIN_PRECISION = 0.85
_TERMS_PER_TEXT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model, and the classifier trained on its labels."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: LinearModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is treated as empty."""
        return self.classifier.score(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = HAND_WRITTEN_VOTERS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on document texts and optional ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    Votes are counted over all rows, including duplicates. ``max_examples`` caps both the labelled
    ids used and the distinct texts the classifier is trained on. Null ids and labels are skipped,
    and conflicting labels are averaged. If there are no documents, every text scores 0.5.
    """
    texts = documents.selectExpr("coalesce(text, '') AS text")
    if labels is None:
        labels = documents.selectExpr("doc_id", "0 AS label").limit(0)
    with cached(sample_labelled_texts(documents, labels, max_examples)) as labelled:
        voters = (*voters, *induce_lexicons(labelled))
        label_model = _fit_vote_model(texts, labelled, voters)

    def compute_posterior(chunk: pa.LargeStringArray) -> pa.Array:
        return pa.array(label_model.posterior(build_vote_matrix(chunk, voters)))

    soft_label = map_texts("text", compute_posterior, pa.float64())
    with cached(
        _sample_distinct_texts(texts, max_examples).withColumn("label", soft_label)
    ) as examples:
        return ToxicityModel(
            voters, label_model, _LEARNER.fit(examples, words_and_stems)
        )


def induce_lexicons(
    labelled: DataFrame, batch_terms: int = _BATCH_TERMS
) -> list[Lexicon]:
    """Build lexicon voters from the words and stems that predict toxicity in the labelled texts.

    Terms are counted in Spark, then selected by greedy set cover. A term is credited only for toxic
    texts not yet covered, so a heavily duplicated text cannot contribute all of its words.

    All terms are considered. The top ``batch_terms`` are collected and selected from for as long as
    they outrank the rest, which Spark then recounts. The result is independent of the batch size.
    """
    if batch_terms < 1:
        raise ValueError("batch_terms must be at least 1")
    n_texts, n_toxic = labelled.selectExpr("count(*)", "count_if(label > 0.5)").first()
    if n_toxic in (0, n_texts):
        return []
    # Require enough toxic matches that they would occur by chance less than once in 2,000 times.
    min_support = max(2, math.ceil(math.log(2000) / math.log(n_texts / n_toxic)))
    toxic, clean = col("toxic"), col("clean")
    is_eligible = (toxic >= min_support) & (toxic >= _MIN_PRECISION * (toxic + clean))
    toxic_texts = labelled.filter("label > 0.5")
    picked = [[] for _ in STEM_LENGTHS]
    with cached(
        _count_candidate_terms(labelled, picked).filter(is_eligible)
    ) as candidates:
        remaining = candidates
        while (
            batch := remaining.orderBy(clean - toxic, "term")
            .limit(batch_terms)
            .toArrow()
        ):
            is_last = len(batch) < batch_terms
            picked = _select_terms_from_batch(
                toxic_texts, batch, picked, min_support, is_last
            )
            if is_last:
                break
            recounted = _count_candidate_terms(toxic_texts, picked).drop("clean")
            remaining = recounted.join(
                candidates.drop("toxic"), ["view", "term"]
            ).filter(is_eligible)

    lexicons = []
    for stem, terms in zip(STEM_LENGTHS, picked, strict=True):
        if terms:
            name = f"induced stems of {stem}" if stem else "induced words"
            lexicons += [
                Lexicon(name, terms, stem),
                Lexicon(f"{name}, twice", terms, stem, 2),
            ]
    return lexicons


def words_and_stems(texts: pa.LargeStringArray) -> Features:
    """Extract hashed word and stem features from each text.

    Features are not length-normalized, so an insult has the same weight in a text of any length.
    """
    words = tokenize(texts)
    rows, codes = _distinct_pairs(words.rows, words.codes)
    hashes = [
        hash_strings(stem_words(words.vocabulary, stem), seed=view)[codes]
        for view, stem in enumerate(STEM_LENGTHS)
    ]
    rows, slots, counts = count_hashes(
        np.tile(rows, len(STEM_LENGTHS)), np.concatenate(hashes)
    )
    return Features(rows, slots, np.minimum(counts, 2))


def _fit_vote_model(
    texts: DataFrame, labelled: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, induced ones included"
        )
    voter_bits = 1 << np.arange(len(voters))

    def encode_votes(chunk: pa.LargeStringArray) -> pa.Array:
        return pa.array(build_vote_matrix(chunk, voters) @ voter_bits)

    pattern_counts = (
        texts.unionByName(labelled, allowMissingColumns=True)
        .select(map_texts("text", encode_votes, pa.int64()).alias("pattern"), "label")
        .groupBy("pattern", isnotnull("label").alias("is_known"))
        .agg(count("*"), avg("label"))
        .toArrow()
        .sort_by([("pattern", "ascending"), ("is_known", "ascending")])
    )
    patterns, is_labelled, counts, mean_labels = (
        column.to_numpy() for column in pattern_counts.columns
    )
    # Give the labelled set the same total weight as the corpus, so a large corpus cannot dominate.
    labelled_weight = counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
    weights = counts * np.where(is_labelled, labelled_weight, 1)
    polarity = np.array([voter.polarity for voter in voters])
    return fit_label_model(
        patterns[:, None] & voter_bits > 0, weights, polarity, mean_labels
    )


def _sample_distinct_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes. Only the sampled texts are shuffled."""
    smallest_hashes = (
        texts.selectExpr("xxhash64(text) AS key")
        .distinct()
        .orderBy("key")
        .limit(sample_size)
    )
    return texts.filter(
        xxhash64("text") <= lit(smallest_hashes.agg(F.max("key")).first()[0])
    ).distinct()


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_terms(
    words: Words, stem: int | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the text and term indices of each distinct occurrence."""
    terms = stem_words(words.vocabulary, stem).dictionary_encode()
    return terms.dictionary, *_distinct_pairs(
        words.rows, terms.indices.to_numpy()[words.codes]
    )


def _count_candidate_terms(labelled: DataFrame, picked: list[list[str]]) -> DataFrame:
    """Count the uncovered toxic texts and the clean texts that contain each unselected term."""
    count_partition = partial(_count_terms, picked=picked)
    return (
        labelled.mapInArrow(
            count_partition, "view BIGINT, term STRING, toxic BIGINT, clean BIGINT"
        )
        .filter("toxic + clean > 0")
        .groupBy("view", "term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], picked: list[list[str]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["label"].to_numpy() > 0.5
        for texts in chunks(batch["text"]):
            words = tokenize(texts)
            for view, stem in enumerate(STEM_LENGTHS):
                terms, rows, codes = _extract_terms(words, stem)
                in_lexicon = pc.is_in(terms, pa.array(picked[view], terms.type))
                is_picked = in_lexicon.to_numpy(zero_copy_only=False)[codes]
                is_uncovered = (
                    np.bincount(rows[is_picked], minlength=len(texts)) < _TERMS_PER_TEXT
                )
                adds_coverage = is_toxic[rows] & is_uncovered[rows] & ~is_picked
                yield pa.record_batch(
                    {
                        "view": np.full(len(terms), view),
                        "term": terms.cast(pa.string()),
                        "toxic": np.bincount(
                            codes[adds_coverage], minlength=len(terms)
                        ),
                        "clean": np.bincount(
                            codes[~is_toxic[rows]], minlength=len(terms)
                        ),
                    }
                )
            is_toxic = is_toxic[len(texts) :]


def _select_terms_from_batch(
    toxic_texts: DataFrame,
    batch: pa.Table,
    picked: list[list[str]],
    min_support: int,
    is_last: bool,
) -> list[list[str]]:
    """Extend each view's selection with terms of a sorted batch that no later term can outrank."""
    batch_rows = batch.to_pylist()
    picked_rows = [
        {"view": view, "term": term}
        for view, terms in enumerate(picked)
        for term in terms
    ]
    candidates = pa.Table.from_pylist(
        batch_rows + picked_rows, batch.select(["view", "term"]).schema
    )
    find_matches = partial(_find_candidates, candidates=candidates)
    matches = toxic_texts.select(
        map_texts("text", find_matches, pa.list_(pa.int64()))
    ).collect()
    postings = defaultdict(list)
    for text_index, (term_indices,) in enumerate(matches):
        for term_index in term_indices:
            postings[term_index].append(text_index)

    terms_needed = np.full((len(STEM_LENGTHS), len(matches)), _TERMS_PER_TEXT)
    for term_index, row in enumerate(picked_rows, len(batch_rows)):
        terms_needed[row["view"], postings[term_index]] -= 1
    candidates_by_view = [[] for _ in STEM_LENGTHS]
    for term_index, row in enumerate(batch_rows):
        candidates_by_view[row["view"]].append(
            (row["term"], row["clean"], np.array(postings[term_index]))
        )
    # Losses never decrease, so the batch's last row is a lower bound for every term outside it.
    last_row = batch_rows[-1]
    bound = math.inf if is_last else last_row["clean"] - last_row["toxic"], last_row[
        "term"
    ]
    return [
        terms
        + _greedy_set_cover(
            candidates_by_view[view], terms_needed[view], min_support, bound
        )
        for view, terms in enumerate(picked)
    ]


def _find_candidates(texts: pa.LargeStringArray, candidates: pa.Table) -> pa.Array:
    """Return the indices of the candidate terms that each text contains."""
    words = tokenize(texts)
    matches = [[] for _ in range(len(texts))]
    for view, stem in enumerate(STEM_LENGTHS):
        terms, rows, codes = _extract_terms(words, stem)
        view_terms = pc.if_else(
            pc.equal(candidates["view"], view), candidates["term"], None
        )
        indices = (
            pc.index_in(terms, view_terms.combine_chunks())
            .fill_null(-1)
            .to_numpy()[codes]
        )
        for row, index in zip(
            rows[indices >= 0], indices[indices >= 0].tolist(), strict=True
        ):
            matches[row].append(index)
    return pa.array(matches, pa.list_(pa.int64()))


def _greedy_set_cover(
    candidates: list[tuple[str, int, np.ndarray]],
    terms_needed: np.ndarray,
    min_support: int,
    bound: tuple[float, str],
) -> list[str]:
    """Greedily select terms from (term, clean text count, toxic text indices) candidates.

    ``terms_needed`` holds the number of terms each toxic text still needs to be covered, and is
    decremented in place. Selection stops when the best remaining (loss, term) exceeds ``bound``.
    """
    heap = sorted(
        (n_clean - len(texts), term, n_clean, texts)
        for term, n_clean, texts in candidates
    )
    picked = []
    while heap and heap[0][:2] <= bound:
        loss, term, n_clean, texts = heapq.heappop(heap)
        n_uncovered = np.count_nonzero(terms_needed[texts] > 0)
        if n_uncovered < max(min_support, _MIN_PRECISION * (n_uncovered + n_clean)):
            continue
        if n_clean - n_uncovered > loss:
            heapq.heappush(heap, (n_clean - n_uncovered, term, n_clean, texts))
        else:
            picked.append(term)
            terms_needed[texts] -= 1
    return picked
