"""Returns and the risk metrics derived from them. Non-positive prices are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    regr_slope,
    sort_array,
    struct,
    unix_date,
)

from wickwork.functions.clock import FIVE_MINUTES_MS, HOUR_MS, MINUTE_MS, epoch_micros
from wickwork.functions.prices import log_return, price_ratio
from wickwork.operators.candles import symbol_window, build_time_candles
from wickwork.operators.trades import filter_positive_prices, with_trade_date


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute the close-to-close ``log_return`` for each symbol and clock hour with trades.

    ``previous_start`` is the start of the symbol's previous hour with trades.
    """
    previous_candle = lag(expr("struct(candle_start, close)")).over(symbol_window())
    return (
        build_time_candles(filter_positive_prices(trades), HOUR_MS)
        .withColumn("before", previous_candle)
        .filter("before IS NOT NULL")
        .select(
            "symbol",
            "candle_start",
            expr("before.candle_start AS previous_start"),
            log_return("close", "before.close").alias("log_return"),
        )
    )


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect each symbol's ``hours`` (epoch microseconds) and ``returns`` into time-ordered arrays.

    The arrays grow by at most 8,784 entries a year, regardless of the number of trades.
    """
    entry = struct(epoch_micros("candle_start").alias("hour"), "log_return")
    return (
        returns.groupBy("symbol")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr("symbol", "entries.hour AS hours", "entries.log_return AS returns")
    )


def compute_daily_volatility(
    trades: DataFrame, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Compute two volatility estimates per symbol and date, neither annualised.

    ``realized_vol`` uses the intraday close-to-close returns, and ``range_vol`` is the Parkinson
    estimate from the daily high and low.
    """
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("candle_start")
    return (
        with_trade_date(
            build_time_candles(filter_positive_prices(trades), width_ms), "candle_start"
        )
        .withColumn("before", lag("close").over(day_window))
        .withColumn("log_return", log_return("close", "before"))
        .groupBy("symbol", "trade_date")
        .agg(
            expr("count(log_return) AS n_returns"),
            expr("sqrt(sum(log_return * log_return)) AS realized_vol"),
            (log_return("max(high)", "min(low)") / expr("sqrt(4 * ln(2))")).alias(
                "range_vol"
            ),
        )
    )


def compute_max_drawdowns(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Compute each symbol's maximum drawdown on closes, with its peak, trough and recovery times.

    Ties go to the earliest drawdown. The timestamps are null if the close never fell, and
    ``recovery_start`` is also null if the close has not recovered to the peak.
    """
    # A drawdown period starts at each candle that closes at the running peak and ends at the next.
    drawdown_periods = (
        build_time_candles(filter_positive_prices(trades), width_ms)
        .withColumn(
            "top", F.max(expr("struct(close, candle_start)")).over(symbol_window())
        )
        .groupBy(
            "symbol", expr("top.close AS peak"), expr("top.candle_start AS spell_start")
        )
        .agg(expr("min(struct(close, candle_start)) AS trough"))
        .withColumn(
            "recovery_start", lead("spell_start").over(symbol_window("spell_start"))
        )
        .withColumn(
            "peak_start",
            F.min("spell_start").over(Window.partitionBy("symbol", "peak")),
        )
    )
    max_drawdown = expr(
        """min(struct(trough.close / peak AS kept, trough.candle_start AS trough_start,
                      trough.close AS bottom, peak, peak_start, recovery_start)) AS deepest"""
    )
    return (
        drawdown_periods.groupBy("symbol")
        .agg(max_drawdown)
        .selectExpr("symbol", "deepest.*")
        .select(
            "symbol",
            price_ratio("peak - bottom", "peak").alias("drawdown"),
            *(
                expr(f"if(bottom < peak, {name}, NULL) AS {name}")
                for name in ("peak_start", "trough_start", "recovery_start")
            ),
        )
    )


def compute_rolling_beta(
    returns: DataFrame,
    benchmark_symbol: str,
    window_days: int = 14,
    min_hours: int = 10,
) -> DataFrame:
    """Compute each symbol's beta to the benchmark over the trailing ``window_days`` calendar days.

    Only hours in which both have a return are used. ``beta`` is null if there are fewer than
    ``min_hours`` of them, or if the benchmark's returns have zero variance.
    """
    benchmark_returns = returns.filter(col("symbol") == benchmark_symbol).selectExpr(
        "candle_start", "log_return AS leader_return"
    )
    rolling_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        with_trade_date(returns.join(benchmark_returns, "candle_start"), "candle_start")
        .withColumns(
            {
                "n_hours": count("log_return").over(rolling_window),
                "slope": regr_slope("log_return", "leader_return").over(rolling_window),
            }
        )
        .dropDuplicates(["symbol", "trade_date"])
        .selectExpr(
            "symbol",
            "trade_date",
            "n_hours",
            f"if(n_hours >= {min_hours}, slope, NULL) AS beta",
        )
    )
