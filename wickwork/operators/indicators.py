"""Technical indicators.

Each function takes candles of a single width (``symbol``, ``candle_start`` and non-null prices) and
treats a symbol's candles as one continuous series, spanning gaps and days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    last,
    stddev_pop,
    try_divide,
    when,
)

from wickwork.functions.prices import UNITS_PER_POINT, price_ratio, to_units
from wickwork.operators.candles import symbol_window
from wickwork.operators.smoothing import (
    with_decaying_sums,
    with_exponential_averages,
    with_step,
    with_wilder_average,
)


def compute_bollinger_bands(
    candles: DataFrame, period: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute the close's moving average with bands at ``n_stddevs`` population standard deviations."""
    rolling_window = symbol_window().rowsBetween(1 - period, 0)
    # Sums of integer price units are exact, so constant closes give bands of exactly zero width.
    rolling_stats = with_step(
        candles.withColumn("units", to_units("close"))
    ).withColumns(
        {
            "mean": avg("units").over(rolling_window),
            "deviation": stddev_pop("units").over(rolling_window),
        }
    )
    offsets = {"sma": 0.0, "upper_band": n_stddevs, "lower_band": -n_stddevs}
    return rolling_stats.selectExpr(
        "symbol",
        "candle_start",
        "close",
        *(
            f"""if(step >= {period - 1}, (mean + {offset}D * deviation) / {UNITS_PER_POINT}, NULL)
                AS {name}"""
            for name, offset in offsets.items()
        ),
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its signal line."""
    lines = with_exponential_averages(
        with_step(candles), "close", ema_fast=fast, ema_slow=slow
    )
    lines = lines.selectExpr("*", "ema_fast - ema_slow AS macd")
    return with_exponential_averages(lines, "macd", signal=signal).selectExpr(
        "symbol", "candle_start", "close", "ema_fast", "ema_slow", "macd", "signal"
    )


def compute_rsi(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), which is null until the close has changed."""
    price_changes = with_step(candles).withColumn(
        "move", col("close") - lag("close").over(symbol_window())
    )
    smoothed = with_wilder_average(
        price_changes,
        period,
        first_step=1,
        gain="greatest(move, 0)",
        loss="greatest(-move, 0)",
    )
    # An unchanged close does not change the RSI. Forward-filling keeps it defined even after both
    # averages have underflowed to zero.
    raw_rsi = expr(
        f"if(move != 0 OR step = {period}, 100 * try_divide(gain, gain + loss), NULL)"
    )
    return smoothed.select(
        "symbol",
        "candle_start",
        "close",
        last(raw_rsi, True).over(symbol_window()).alias("rsi"),
    )


def compute_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute each candle's true range and the Wilder-smoothed average true range (``atr``)."""
    true_ranges = (
        with_step(candles)
        .withColumn("before", lag("close").over(symbol_window()))
        .selectExpr("*", "greatest(high, before) - least(low, before) AS true_range")
    )
    return with_wilder_average(
        true_ranges, period, first_step=0, atr="true_range"
    ).selectExpr(
        "symbol",
        "candle_start",
        "CAST(true_range AS DECIMAL(38,4)) AS true_range",
        "atr",
    )


def compute_stochastic(
    candles: DataFrame, k_period: int = 14, d_period: int = 3
) -> DataFrame:
    """Compute the stochastic oscillator: the close's position in the rolling range, from 0 to 100.

    ``percent_k`` is null until there are ``k_period`` candles and whenever their range is zero.
    ``percent_d`` is its moving average and requires ``d_period`` consecutive non-null values.
    """
    k_window, d_window = (
        symbol_window().rowsBetween(1 - period, 0) for period in (k_period, d_period)
    )
    rolling_ranges = with_step(candles).withColumns(
        {"top": F.max("high").over(k_window), "bottom": F.min("low").over(k_window)}
    )
    percent_k = 100 * price_ratio("close - bottom", "top - bottom")
    candles_with_k = rolling_ranges.withColumn(
        "percent_k", when(expr(f"step >= {k_period - 1} AND top > bottom"), percent_k)
    )
    has_full_window = count("percent_k").over(d_window) == d_period
    percent_d = when(has_full_window, avg("percent_k").over(d_window)).alias(
        "percent_d"
    )
    return candles_with_k.select(
        "symbol", "candle_start", "close", "percent_k", percent_d
    )


def compute_money_flow(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute on-balance volume and the money flow index. Requires a ``volume`` column.

    ``on_balance_volume`` is a running total that adds volume on higher closes and subtracts it on
    lower ones. ``money_flow_index`` is positive money flow as a percentage of positive plus
    negative flow over the last ``period`` candles, based on changes in the typical price (the mean
    of high, low and close).
    """
    rolling_window = symbol_window().rowsBetween(1 - period, 0)
    lagged = (
        with_step(candles)
        .selectExpr("*", "high + low + close AS typical")
        .withColumns(
            {
                f"{name}_before": lag(name).over(symbol_window())
                for name in ("close", "typical")
            }
        )
    )
    obv = F.sum(expr("nvl(INT(sign(close - close_before)), 0) * volume")).over(
        symbol_window()
    )
    positive_flow, total_flow = (
        F.sum(
            expr(
                f"if(typical {operator} typical_before, DOUBLE(abs(typical)) * volume, 0)"
            )
        )
        for operator in (">", "!=")
    )
    mfi = 100 * try_divide(
        positive_flow.over(rolling_window), total_flow.over(rolling_window)
    )
    return lagged.select(
        "symbol",
        "candle_start",
        obv.alias("on_balance_volume"),
        when(col("step") >= period, mfi).alias("money_flow_index"),
    )


def compute_heikin_ashi(candles: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles: close is the OHLC mean, open is the previous body's midpoint."""
    with_ha_close = (
        with_step(candles)
        .selectExpr("*", "DOUBLE(open + high + low + close) / 4 AS ha_close")
        .withColumn("before", lag("ha_close").over(symbol_window()))
    )
    with_ha_open = with_decaying_sums(
        with_ha_close, 0.5, ha_open="coalesce(before, DOUBLE(open + close)) / 2"
    )
    return with_ha_open.selectExpr(
        "symbol",
        "candle_start",
        "ha_open",
        "greatest(DOUBLE(high), ha_open, ha_close) AS ha_high",
        "least(DOUBLE(low), ha_open, ha_close) AS ha_low",
        "ha_close",
    )
