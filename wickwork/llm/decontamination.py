"""Detect benchmark passages in training documents using spaced seeds and only built-in functions.

A *seed* is a hash of the words selected by a mask, whose gaps allow mismatches. Document seeds are
joined to benchmark seeds, and each candidate match is verified against its context. Words are
lowercased runs of letters, marks and digits, so case, punctuation and layout are ignored.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from wickwork.llm.corpus import text_key, anti_join_documents
from wickwork.sources.workspace import materialize_to_parquet

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOOM_INDEX_BITS = 21
_BLOOM_INDEX_EXPR = f"shiftrightunsigned(seed, {64 - _BLOOM_INDEX_BITS})"
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, CAST((seed >> {shift}) & 63 AS INT))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if they differ in at most ``substitutions`` of ``window`` aligned words.

    Positions past the end of either text are mismatches. An item too short to meet the threshold
    must match in full, and one shorter than every mask is ignored. In ``masks``, ``#`` is a hashed
    word and ``.`` is a wildcard. Together, the masks must detect every possible overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####.##", "###.#..##")

    def __post_init__(self) -> None:
        if any(
            set(mask) - set("#.") or mask[:1] + mask[-1:] != "##" for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of '#' and '.', and starts and ends with '#'"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def places(self) -> list[list[int]]:
        """The offsets of the hashed words in each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def surroundings(self) -> range:
        """The word offsets, from a seed's start, spanned by all windows that can contain it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    Returns ``doc_id``, ``text_key``, ``item_id``, the zero-based word span of the verified seeds
    (``first_word``, ``last_word`` and ``item_first_word``), and ``n_equal``, the highest match
    count in any window. Duplicate rows in either table count once. Null and empty texts never
    match, null ids are treated like any other id, and other columns are ignored.

    Documents are scanned once and never shuffled. Their seeds are prefiltered with a Bloom filter
    of the benchmark seeds (at most two million blocks), so only the few remaining candidates are
    shuffled when the benchmark is too large to broadcast.
    """
    benchmark_seeds = _generate_seeds(
        benchmark.select("item_id", _words()), rule
    ).select(
        "item_id",
        "seed",
        col("at").alias("item_at"),
        _get_context_words(rule).alias("item_words"),
        least(size("words"), lit(rule.window - rule.substitutions)).alias("needed"),
    )
    bloom_filter = benchmark_seeds.groupBy(expr(f"{_BLOOM_INDEX_EXPR} AS cell")).agg(
        expr(f"bit_or({_BLOOM_MASK_EXPR}) AS bits")
    )
    might_contain = expr(
        f"cell = {_BLOOM_INDEX_EXPR} AND ({_BLOOM_MASK_EXPR}) & ~bits = 0"
    )
    candidates = (
        _generate_seeds(documents.select("doc_id", text_key(), _words()), rule)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .select(
            "doc_id",
            "text_key",
            "seed",
            "at",
            _get_context_words(rule).alias("own_words"),
        )
        .join(benchmark_seeds, "seed")
    )
    return (
        candidates.withColumn("n_equal", _max_window_matches(rule))
        .filter("n_equal >= needed")
        .groupBy("doc_id", "text_key", "item_id", expr("at - item_at AS shift"))
        .agg(
            F.min("at").alias("first_word"),
            (F.max("at") + min(map(len, rule.masks)) - 1).alias("last_word"),
            F.min("item_at").alias("item_first_word"),
            F.max("n_equal").alias("n_equal"),
        )
        .drop("shift")
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and sorted ``item_ids`` per input row."""
    # Wrap the id in a struct so that collect_set keeps nulls.
    item_ids = expr("sort_array(collect_set(struct(item_id))).item_id AS item_ids")
    join_key = struct("doc_id", "text_key").alias("key")
    matches = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .groupBy(join_key)
        .agg(item_ids)
    )
    document_keys = documents.select("doc_id", text_key()).select(join_key)
    # Rebalancing makes the join reshuffle this side, so Spark can split skew from duplicate rows.
    return document_keys.join(matches.hint("rebalance"), "key", "left").selectExpr(
        "key.doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "CAST(coalesce(array_size(item_ids), 0) AS BIGINT) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item. An empty benchmark drops nothing."""
    overlaps = find_benchmark_overlaps(documents, benchmark, rule)
    return anti_join_documents(
        documents,
        materialize_to_parquet(overlaps.select("doc_id", "text_key"), "overlaps"),
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")


def _generate_seeds(tokenized: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one ``seed`` row per mask and word position ``at`` where the mask fits."""
    seed_exprs = []
    for mask_index, offsets in enumerate(rule.places):
        hash_args = ", ".join(f"words[at + {offset}]" for offset in offsets)
        seed_exprs.append(
            f"if(at + {offsets[-1]} < size(words), xxhash64({mask_index}, {hash_args}), NULL)"
        )
    return (
        tokenized.withColumn("at", expr("explode(sequence(0, array_size(words)))"))
        .withColumn("seed", expr(f"explode(array({', '.join(seed_exprs)}))"))
        .filter("seed IS NOT NULL")
    )


def _get_context_words(rule: OverlapRule) -> Column:
    return expr(
        f"array({', '.join(f'get(words, at + {offset})' for offset in rule.surroundings)})"
    )


def _max_window_matches(rule: OverlapRule) -> Column:
    match_flags = "zip_with(own_words, item_words, (own, other) -> own = other)"
    window_starts = f"sequence(1, {len(rule.surroundings) - rule.window + 1})"
    match_count = f"size(filter(slice(equal, start, {rule.window}), same -> same))"
    max_matches = f"array_max(transform({window_starts}, start -> {match_count}))"
    # The outer transform binds the comparison to a lambda variable so it is evaluated only once.
    return expr(f"transform(array({match_flags}), equal -> {max_matches})[0]")
