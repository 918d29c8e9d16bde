"""Pairwise correlations of hourly returns, computed with block matrix multiplication.

A self-join on the hour would shuffle one row per symbol pair per hour. Instead, symbols are
range-partitioned into blocks by when they started trading, and each task multiplies the return
matrices of two blocks. A symbol is replicated only to blocks whose time range contains enough of
its returns, so the cost scales with the number of pairs whose histories overlap. No intermediate
per-pair rows are created.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    transform,
)

from wickwork.batches import flatten
from wickwork.functions.clock import HOUR_MS
from wickwork.operators.components import connected_components
from wickwork.operators.returns import build_return_vectors
from wickwork.sources.workspace import materialize

SYMBOLS_PER_BLOCK = 512
# Caps the size of a block's matrix, so long histories get fewer symbols per block.
_ENTRIES_PER_BLOCK = 2_000_000
# A variance below this fraction of its sum of squares has lost precision to catastrophic
# cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4
_PAIR_SCHEMA = "one STRING, other STRING, n_hours BIGINT, correlation DOUBLE"


def correlations(
    returns: DataFrame, min_hours: int = 10, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over the hours where both have a return.

    Pairs that overlap for fewer than ``min_hours`` are omitted. The correlation is null if either
    series is constant.
    """
    return _correlate(
        materialize(build_return_vectors(returns)), min_hours, None, symbols_per_block
    )


def find_correlated_groups(
    returns: DataFrame, threshold: float = 0.7, min_hours: int = 20
) -> DataFrame:
    """Group symbols into connected components, using correlations above ``threshold`` as edges.

    Each group is identified by its minimum symbol. Weakly correlated pairs are filtered out inside
    the tasks that compute them.
    """
    vectors = materialize(build_return_vectors(returns))
    edges = _correlate(vectors, min_hours, threshold, SYMBOLS_PER_BLOCK)
    components = connected_components(edges, "symbol_a", "symbol_b").withColumnRenamed(
        "node", "symbol"
    )
    members = vectors.join(components, "symbol", "left").selectExpr(
        "symbol", "coalesce(component, symbol) AS group_symbol"
    )
    group_sizes = members.groupBy("group_symbol").agg(expr("count(*) AS group_size"))
    return members.join(group_sizes, "group_symbol").selectExpr(
        "symbol", "group_symbol", "group_size"
    )


def with_partner_blocks(
    vectors: DataFrame, min_hours: int, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Assign each symbol a ``block`` and emit one row per ``partner`` block with enough overlap."""
    eligible = vectors.where(f"size(returns) >= {min_hours}")
    history_hours = f"(array_max(hours) - hours[0]) DIV {1000 * HOUR_MS} + 1"
    n_symbols, max_history_hours = eligible.selectExpr(
        "count(*)", f"nvl(max({history_hours}), 1)"
    ).first()
    block_size = min(
        symbols_per_block, math.ceil(_ENTRIES_PER_BLOCK / max_history_hours)
    )
    n_blocks = max(math.ceil(n_symbols / block_size), 1)

    # Add a salt of under one hour so block boundaries can split symbols with the same start time.
    salted_start = expr(f"hours[0] + pmod(xxhash64(symbol), {1000 * HOUR_MS})")
    probabilities = [i / n_blocks for i in range(n_blocks)]
    boundaries = eligible.select(salted_start.alias("began")).approxQuantile(
        "began", probabilities, 0.1 / n_blocks
    )
    lower_boundaries = F.filter(
        lit(boundaries).cast("array<double>"), lambda boundary: boundary <= salted_start
    )
    blocked_vectors = eligible.withColumn("block", size(lower_boundaries))
    block_spans = blocked_vectors.groupBy("block").agg(
        expr("min(hours[0])"), F.max(array_max("hours"))
    )
    partner_spans = F.filter(
        lit([list(span) for span in block_spans.collect()]).cast(
            "array<array<bigint>>"
        ),
        lambda span: size(F.filter("hours", lambda h: h.between(span[1], span[2])))
        >= min_hours,
    )
    return blocked_vectors.withColumn(
        "partner", explode(transform(partner_spans, lambda span: span[0]))
    )


def _correlate(
    vectors: DataFrame, min_hours: int, threshold: float | None, symbols_per_block: int
) -> DataFrame:
    def correlate_tile(tile: pa.Table) -> pa.Table:
        x_indices, y_indices, n_hours, correlation = _correlate_tile(tile, min_hours)
        selection = slice(None) if threshold is None else correlation > threshold
        return pa.table(
            {
                "one": tile["symbol"].take(x_indices[selection]),
                "other": tile["symbol"].take(y_indices[selection]),
                "n_hours": n_hours[selection].astype(np.int64),
                "correlation": pa.array(correlation[selection], from_pandas=True),
            }
        )

    return (
        with_partner_blocks(vectors, min_hours, symbols_per_block)
        .withColumn("row_block", least("block", "partner"))
        .withColumn("col_block", greatest("block", "partner"))
        .groupBy("row_block", "col_block")
        .applyInArrow(correlate_tile, _PAIR_SCHEMA)
        .selectExpr(
            "least(one, other) AS symbol_a",
            "greatest(one, other) AS symbol_b",
            "n_hours",
            "correlation",
        )
    )


def _correlate_tile(tile: pa.Table, min_hours: int) -> tuple[np.ndarray, ...]:
    """Return each pair's row indices, overlapping hour count and correlation (NaN if undefined)."""
    symbol_indices, hours = flatten(tile["hours"])
    distinct_hours, hour_indices = np.unique(hours, return_inverse=True)
    returns = np.full((tile.num_rows, len(distinct_hours)), np.nan)
    returns[symbol_indices, hour_indices] = flatten(tile["returns"])[1]
    observed = np.isfinite(returns).astype(float)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))

    block_ids = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    col_block = tile["col_block"][0].as_py()
    rows = np.flatnonzero(block_ids == row_block)
    cols = np.flatnonzero(block_ids == col_block)
    pair_mask = observed[rows] @ observed[cols].T >= min_hours
    if row_block == col_block:
        pair_mask = np.triu(pair_mask, 1)
    x_indices, y_indices = (
        indices[pos]
        for indices, pos in zip((rows, cols), np.nonzero(pair_mask), strict=True)
    )

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[rows] @ y[cols].T)[pair_mask]

    n = pairwise_dot(observed, observed)
    sum_x = pairwise_dot(centred, observed)
    sum_y = pairwise_dot(observed, centred)
    sum_xx = pairwise_dot(centred**2, observed)
    sum_yy = pairwise_dot(observed, centred**2)
    ss_x = sum_xx - sum_x**2 / n
    ss_y = sum_yy - sum_y**2 / n
    ss_xy = pairwise_dot(centred, centred) - sum_x * sum_y / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = ss_xy / np.sqrt(ss_x * ss_y)
    is_unstable = (ss_x < _CANCELLATION_THRESHOLD * sum_xx) | (
        ss_y < _CANCELLATION_THRESHOLD * sum_yy
    )
    for pair in np.flatnonzero(is_unstable):
        correlation[pair] = _two_pass_correlation(
            returns[x_indices[pair]], returns[y_indices[pair]]
        )
    return x_indices, y_indices, n, np.clip(correlation, -1, 1)


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_finite = np.isfinite(x + y)
    x, y = x[both_finite], y[both_finite]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
