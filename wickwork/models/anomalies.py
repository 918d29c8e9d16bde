"""Detect anomalous candles by their distance from each symbol's baseline.

The score is a robust Mahalanobis distance over four features. Unlike per-feature thresholds, it
also detects unusual combinations, such as a wide price range with no volume.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last

from wickwork.batches import to_matrix
from wickwork.functions.clock import FIVE_MINUTES_MS
from wickwork.operators.candles import symbol_window, build_time_candles, total_volume
from wickwork.operators.trades import SIDE, TRADED_VOLUME, filter_priced
from wickwork.sources.workspace import materialize

FEATURES = ("price_range", "volume", "order_flow", "open_interest_change")

_TRIMMING_PASSES = 3
_INLIER_FRACTION = 0.975
# Added to the correlation matrix diagonal, so that nearly collinear features do not inflate scores.
_SHRINKAGE = 0.05
_MIN_SPREAD = 0.05


def compute_candle_features(
    trades: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Compute each candle's price range, volume, order flow imbalance and open interest change."""
    candles = build_time_candles(
        filter_priced(trades),
        width_ms,
        total_volume(),
        expr(f"sum({SIDE} * {TRADED_VOLUME}) AS net_bought"),
        expr(
            "max(nvl2(open_pos, struct(moment, deal_id, open_pos), NULL)).open_pos AS positions"
        ),
    )
    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    prev_open_interest = last("positions", ignorenulls=True).over(preceding_window)
    return candles.withColumn("positions_before", prev_open_interest).selectExpr(
        "symbol",
        "candle_start",
        "DOUBLE(high - low) AS price_range",
        "volume",
        "coalesce(try_divide(net_bought, volume), 0) AS order_flow",
        "coalesce(BIGINT(positions) - positions_before, 0) AS open_interest_change",
    )


def score_candles(
    features: DataFrame, threshold: float = 5.0, prior_candles: int = 10
) -> DataFrame:
    """Add ``score``, ``is_unusual`` and ``main_cause``, the feature with the largest deviation.

    Every candle is scored. Market-wide statistics act as a prior with the weight of
    ``prior_candles`` candles, so they dominate for illiquid symbols and barely affect liquid ones.
    A task holds one symbol's candles in memory; their number is bounded by the time span.
    """
    # Compress the long tails of the unbounded features.
    scaled_exprs = (
        _asinh_scale_sql(FEATURES[0]),
        "log1p(volume)",
        "order_flow",
        _asinh_scale_sql(FEATURES[3]),
    )
    points = materialize(
        features.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")
    )
    moment_exprs = (
        f"{agg}(point[{i}])" for agg in ("avg", "var_pop") for i in range(len(FEATURES))
    )
    market_prior = (
        np.array(points.selectExpr(*moment_exprs).first(), float)
        .reshape(2, -1)
        .round(9)
    )

    def score_symbol(candles: pa.Table) -> pa.Table:
        candles = candles.sort_by("candle_start")
        scores, z_scores = _robust_distances(
            to_matrix(candles["point"]), *market_prior, prior_candles
        )
        causes = pa.array(FEATURES).take(np.abs(z_scores).argmax(axis=1))
        scored = candles.drop_columns("point").append_column("score", pa.array(scores))
        return scored.append_column("main_cause", causes)

    schema = f"{features.schema.toNullable().toDDL()}, score DOUBLE, main_cause STRING"
    scored = points.groupBy("symbol").applyInArrow(score_symbol, schema)
    return scored.selectExpr("*", f"score > {threshold} AS is_unusual")


def _asinh_scale_sql(feature: str) -> str:
    median_magnitude = f"median(nullif(abs({feature}), 0)) OVER (PARTITION BY symbol)"
    return f"sign({feature}) * asinh(abs({feature}) / coalesce({median_magnitude}, 1))"


def _robust_distances(
    points: np.ndarray,
    prior_mean: np.ndarray,
    prior_variance: np.ndarray,
    prior_weight: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Mahalanobis distances and z-scores, iteratively refitting with outliers trimmed."""
    is_inlier = np.ones(len(points), dtype=bool)
    for _ in range(_TRIMMING_PASSES):
        weight = is_inlier.sum() + prior_weight
        centred = (
            points
            - (points[is_inlier].sum(axis=0) + prior_weight * prior_mean) / weight
        )
        variance = (
            (centred[is_inlier] ** 2).sum(axis=0) + prior_weight * prior_variance
        ) / weight
        z_scores = centred / np.maximum(np.sqrt(variance), _MIN_SPREAD)
        correlation = z_scores[is_inlier].T @ z_scores[is_inlier] / weight
        np.fill_diagonal(correlation, 1 + _SHRINKAGE)
        distances = np.sqrt(
            (z_scores @ np.linalg.inv(correlation) * z_scores).sum(axis=1)
        )
        is_inlier = distances <= np.quantile(distances, _INLIER_FRACTION)
    return distances, z_scores
