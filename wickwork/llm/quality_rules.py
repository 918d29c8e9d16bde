"""Quality rules with adaptive limits per language and source.

German words are longer than English ones, and a programming site has more symbols than a newspaper,
so no fixed threshold suits every group. Instead, each metric is summarized in a quantile sketch per
language and source, and a document fails if it is an outlier within its own group.

The sketch counts values in buckets of geometrically growing width (Masson et al., "DDSketch",
2019). It is an ordinary table, so sketches from multiple crawls can be merged losslessly, in any
order, by summing counts. Quantile estimates are accurate to within `RELATIVE_ERROR`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from wickwork.llm.corpus import semi_join_documents, text_key, anti_join_documents
from wickwork.llm.texts import Words, map_texts, split_words, to_utf8_bytes
from wickwork.sources.workspace import materialize_to_parquet

RELATIVE_ERROR = 0.01
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_BUCKET_EXPR = f"CAST(ceil(ln(greatest(value, 1e-9)) / {math.log(_BUCKET_GROWTH_FACTOR)}) AS INT) AS bucket"
_SYMBOLS = b"#*$%&|<>"
_COUNT_NAMES = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_upper_words n_bare_words"
)
_COUNTS_TYPE = pa.struct(dict.fromkeys(_COUNT_NAMES.split(), pa.int64()))


@dataclass(frozen=True)
class Rule:
    """An outlier rule on a non-negative SQL expression over the `compute_text_metrics` counts.

    The limits lie ``spreads`` times the interquartile range (IQR) beyond the quartiles. The IQR is
    floored at ``min_spread`` because most texts may share the same value, such as zero symbols.
    """

    name: str
    measure: str
    min_spread: float
    spreads: float = 3.0
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", min_spread=0.5, two_sided=True),
    Rule("symbols", "n_symbols / n_words", min_spread=0.02),
    Rule("repeated_lines", "n_dup_lines / n_words", min_spread=0.01),
    Rule("repeated_phrases", "n_repeat_words / n_words", min_spread=0.12),
    Rule("capitals", "n_upper_words / n_words", min_spread=0.05),
    Rule("words_without_letters", "n_bare_words / n_words", min_spread=0.05),
)


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``lang``, ``source``, counts and ``base_failed`` per row.

    Words are split on ASCII whitespace; a null text has none. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a repeated
    trigram), ``n_upper_words`` (uppercase words) and ``n_bare_words`` (words with no letters).
    Regardless of group, ``base_failed`` is true if a text has under 50 words or over half of them
    are in repeated trigrams.
    """
    counts = map_texts("text", _compute_text_counts, _COUNTS_TYPE).alias("counts")
    metrics = documents.select("doc_id", text_key(), "lang", "source", counts)
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        metrics.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", expr(failed_sql))
    )


def build_metric_sketches(
    metrics: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count texts by ``lang``, ``source``, ``rule`` and ``bucket``, excluding ``base_failed`` rows."""
    stack_args = ", ".join(
        f"'{rule.name}', CAST({rule.measure} AS DOUBLE)" for rule in rules
    )
    return (
        metrics.filter("NOT base_failed")
        .selectExpr(
            "lang", "source", f"stack({len(rules)}, {stack_args}) AS (rule, value)"
        )
        .groupBy("lang", "source", "rule", expr(_BUCKET_EXPR))
        .count()
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    buckets = reduce(DataFrame.unionByName, sketches).groupBy(
        "lang", "source", "rule", "bucket"
    )
    return buckets.agg(F.sum("count").alias("count"))


def compute_adaptive_limits(
    sketch: DataFrame, rules: Sequence[Rule] = RULES, prior_weight: int = 30
) -> DataFrame:
    """Compute a ``limits`` map from rule name to ``low`` and ``high`` per ``lang`` and ``source``.

    Each source's quartiles are shrunk towards its language's quartiles, which are weighted as
    ``prior_weight`` documents. This keeps a very small source from determining its own limits.
    """
    by_source = _estimate_quartiles(sketch, "lang", "source", "rule").alias("own")
    by_lang = (
        _estimate_quartiles(sketch, "lang", "rule").hint("rebalance").alias("wide")
    )
    smoothed = by_source.join(
        by_lang, expr("own.lang <=> wide.lang AND own.rule = wide.rule")
    ).selectExpr(
        "own.lang",
        "own.source",
        "own.rule",
        *(
            f"wide.{q} + (own.{q} - wide.{q}) * own.n / (own.n + {prior_weight}) AS {q}"
            for q in ("q1", "q3")
        ),
    )
    cases = " ".join(f"WHEN '{rule.name}' THEN {_limits_sql(rule)}" for rule in rules)
    limits_expr = (
        f"map_from_entries(collect_list(struct(rule, CASE rule {cases} END))) AS limits"
    )
    return smoothed.groupBy("lang", "source").agg(expr(limits_expr))


def apply_limits(
    metrics: DataFrame, limits: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Limits are inclusive; groups without limits fail no rules."""
    # Rebalancing forces the join to reshuffle this side, which lets Spark split a skewed source.
    limits = limits.selectExpr("struct(lang, source) AS origin", "limits").hint(
        "rebalance"
    )
    failure_cases = ", ".join(f"""CASE WHEN base_failed THEN NULL
                 WHEN ({rule.measure}) NOT BETWEEN limits['{rule.name}'].low
                                               AND limits['{rule.name}'].high
                 THEN '{rule.name}' END""" for rule in rules)
    return (
        metrics.withColumn("origin", struct("lang", "source"))
        .join(limits, "origin", "left")
        .withColumn("failed_rules", expr(f"array_compact(array({failure_cases}))"))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("origin", "limits")
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Check each row's `compute_text_metrics` against limits derived from the same documents.

    Texts are read once, in full, and never shuffled. A null language or source forms its own group.
    Duplicate rows are counted and evaluated individually, and other columns are ignored.
    """
    metrics = materialize_to_parquet(compute_text_metrics(documents), "measures")
    return apply_limits(
        metrics,
        compute_adaptive_limits(build_metric_sketches(metrics, rules), rules),
        rules,
    )


def split_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (accepted, rejected) using `evaluate_quality`, preserving all columns."""
    rejected = materialize_to_parquet(
        evaluate_quality(documents, rules).filter("NOT kept"), "rejected"
    )
    return anti_join_documents(documents, rejected), semi_join_documents(
        documents, rejected
    )


def _estimate_quartiles(sketch: DataFrame, *keys: str) -> DataFrame:
    # Each window partition holds one sketch, which has at most a few thousand buckets.
    partition_by = f"PARTITION BY {', '.join(keys)}"
    merged = sketch.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    cumulative = merged.selectExpr(
        "*",
        f"sum(count) OVER ({partition_by} ORDER BY bucket) / sum(count) OVER ({partition_by}) AS share",
        f"2 * power({_BUCKET_GROWTH_FACTOR}, bucket) / {1 + _BUCKET_GROWTH_FACTOR} AS value",
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        expr("min(value) FILTER (WHERE share >= 0.25) AS q1"),
        expr("min(value) FILTER (WHERE share >= 0.75) AS q3"),
    )


def _limits_sql(rule: Rule) -> str:
    margin = f"{rule.spreads} * greatest(q3 - q1, {rule.min_spread})"
    return f"struct({f'q1 - {margin}' if rule.two_sided else '0D'} AS low, q3 + {margin} AS high)"


def _compute_text_counts(texts: pa.LargeStringArray) -> pa.Array:
    words = split_words(texts)
    offsets, data = to_utf8_bytes(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    is_symbol = reduce(np.logical_or, (data == symbol for symbol in _SYMBOLS))
    columns = [
        words.counts,
        sum_per_text(pc.utf8_length(words.vocabulary)),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets)),
        _count_duplicate_lines(texts),
        words.total(_in_repeated_trigram(words)),
        sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        sum_per_text(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))),
    ]
    return pa.StructArray.from_arrays(columns, _COUNTS_TYPE.names)


def _count_duplicate_lines(texts: pa.LargeStringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = pc.list_parent_indices(lines).to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keys = np.sort((rows << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in their text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    vocab_size = len(words.vocabulary)
    # A chunk is a single text or at most a few megabytes, so these keys fit in 63 bits.
    bigrams = (
        words.rows[starts] * vocab_size + words.codes[starts]
    ) * vocab_size + words.codes[starts + 1]
    _, bigrams, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    starts = starts[counts[bigrams] > 1]
    bigrams = bigrams[counts[bigrams] > 1]
    trigrams = bigrams * vocab_size + words.codes[starts + 2]
    _, trigrams, counts = np.unique(trigrams, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[counts[trigrams] > 1, None] + np.arange(3)] = True
    return is_repeated
