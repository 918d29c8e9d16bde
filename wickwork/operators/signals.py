"""Pattern detection and signal backtesting on candle series.

Each function takes candles of a single width (``symbol``, ``candle_start`` and non-null prices) and
treats a symbol's candles as one continuous series across gaps and days. All comparisons are exact.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, expr, lag, lead

from wickwork.functions.prices import price_ratio, sum_of_units, to_units
from wickwork.operators.candles import symbol_window
from wickwork.operators.smoothing import with_step

# Pattern definitions. Columns ending in _1 and _2 are lagged by one and two candles.
_PATTERNS = {
    "doji": "body * 10 <= high - low",
    "hammer": "body > 0 AND lower_shadow >= 2 * body AND upper_shadow <= body",
    "shooting_star": "body > 0 AND upper_shadow >= 2 * body AND lower_shadow <= body",
    "bullish_engulfing": """open <= close_1 AND close_1 < open_1 AND open_1 <= close
                            AND body > open_1 - close_1""",
    "bearish_engulfing": """open >= close_1 AND close_1 > open_1 AND open_1 >= close
                            AND body > close_1 - open_1""",
    "three_soldiers": """close > open AND close_1 > open_1 AND close_2 > open_2
                         AND close > close_1 AND close_1 > close_2""",
    "three_crows": """close < open AND close_1 < open_1 AND close_2 < open_2
                      AND close < close_1 AND close_1 < close_2""",
}


def detect_breakouts(candles: DataFrame, lookback: int = 20) -> DataFrame:
    """Return candles that close outside the high-low range of the previous ``lookback`` candles."""
    window = symbol_window().rowsBetween(-lookback, -1)
    return (
        with_step(candles)
        .withColumns(
            {
                "channel_high": F.max("high").over(window),
                "channel_low": F.min("low").over(window),
            }
        )
        .filter(
            f"step >= {lookback} AND close NOT BETWEEN channel_low AND channel_high"
        )
        .selectExpr(
            "symbol",
            "candle_start",
            "if(close > channel_high, 'up', 'down') AS side",
            "close",
            "channel_high",
            "channel_low",
        )
    )


def detect_patterns(candles: DataFrame) -> DataFrame:
    """Return one row per candlestick pattern a candle completes, skipping zero-range candles."""
    window = symbol_window()
    lagged_prices = {
        f"{price}_{offset}": lag(price, offset).over(window)
        for price, offset in product(("open", "close"), (1, 2))
    }
    pattern_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in _PATTERNS.items()
    )
    return (
        candles.withColumns(lagged_prices)
        .filter("high > low")
        .selectExpr(
            "*",
            "abs(close - open) AS body",
            "high - greatest(open, close) AS upper_shadow",
            "least(open, close) - low AS lower_shadow",
        )
        .selectExpr(
            "symbol", "candle_start", f"explode(array({pattern_exprs})) AS pattern"
        )
        .filter("pattern IS NOT NULL")
    )


def compute_sequence_outcomes(
    candles: DataFrame, horizons: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Aggregate forward returns by ``shape`` and horizon (in candles) across all symbols.

    A shape encodes three consecutive candles, oldest first, as U (up), D (down) or F (flat).
    Prices must be positive.
    """
    window = symbol_window()
    direction = "CASE WHEN close > open THEN 'U' WHEN close < open THEN 'D' ELSE 'F' END AS letter"
    shape = concat(lag("letter", 2).over(window), lag("letter").over(window), "letter")
    forward_closes = {
        f"close_{horizon}": lead("close", horizon).over(window) for horizon in horizons
    }
    stack_args = ", ".join(f"{horizon}, close_{horizon}" for horizon in horizons)
    return (
        candles.selectExpr("*", direction)
        .withColumns({"shape": shape, **forward_closes})
        .selectExpr(
            "shape",
            "close",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, later)",
        )
        .filter("shape IS NOT NULL AND later IS NOT NULL")
        .groupBy("shape", "horizon")
        .agg(
            expr("count(*) AS n_cases"),
            expr("count_if(later > close) AS n_up"),
            avg(price_ratio("later - close", "close")).alias("mean_return"),
        )
    )


def backtest_crossovers(
    candles: DataFrame,
    fast_periods: Sequence[int] = (3, 5, 10),
    slow_periods: Sequence[int] = (20, 50),
) -> DataFrame:
    """Backtest a moving average crossover on each symbol for every pair of fast and slow periods.

    The signal is long while the fast average of closes is above the slow one and short while below.
    ``points`` is the total P&L from holding each signal for one candle, and ``n_switches`` counts
    signal changes. The whole parameter grid is evaluated in a single pass over the series.
    """
    window = symbol_window()
    grid = list(product(fast_periods, slow_periods))
    rolling_sums = {
        f"sum_{period}": F.sum("units").over(window.rowsBetween(1 - period, 0))
        for period in {*fast_periods, *slow_periods}
    }
    candles_with_sums = with_step(
        candles.withColumn("units", to_units("close"))
    ).withColumns(rolling_sums)
    signal_exprs = ", ".join(
        f"if(step >= {max(f, s) - 1}, INT(sign(sum_{f} * {s} - sum_{s} * {f})), NULL)"
        for f, s in grid
    )
    positions = candles_with_sums.selectExpr(
        "*", f"array({signal_exprs}) AS signals"
    ).withColumns(
        {
            "before": lag("signals").over(window),
            "next_units": lead("units").over(window),
        }
    )
    stack_args = ", ".join(
        f"{f}, {s}, signals[{i}], before[{i}]" for i, (f, s) in enumerate(grid)
    )
    return (
        positions.selectExpr(
            "symbol",
            "next_units - units AS move",
            f"stack({len(grid)}, {stack_args}) AS (fast, slow, signal, signal_before)",
        )
        .groupBy("symbol", "fast", "slow")
        .agg(
            expr("count(signal * move) AS n_steps"),
            sum_of_units("signal * move").alias("points"),
            expr("count_if(signal != signal_before) AS n_switches"),
        )
        .filter("n_steps > 0")
    )
