"""Backtests of trading rules and risk limits on historical data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lag

from wickwork.functions.clock import FIVE_MINUTES_MS
from wickwork.functions.prices import PRICE_TYPE
from wickwork.operators.candles import symbol_window, build_time_candles
from wickwork.operators.trades import (
    TRADE_STRUCT,
    filter_positive_prices,
    with_candle_start,
    with_trade_date,
)


def backtest_stop_target(
    trades: DataFrame, percent: int = 1, width_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Buy at each candle's close and sell at the first later trade at least ``percent`` away.

    If neither the stop nor the target is hit, exit at the day's last trade. Candle highs and lows
    identify the exit candle, so each entry is joined only to that candle's distinct prices.
    """
    valid_trades = filter_positive_prices(trades)

    def build_exit_condition(high: str, low: str) -> str:
        return f"""({high} * 100 >= entry_price * {100 + percent}
                    OR {low} * 100 <= entry_price * {100 - percent})"""

    exit_candles_sql = f"filter(slice(day, place + 2, size(day)), c -> {build_exit_condition('c.high', 'c.low')})"
    entries = (
        with_trade_date(build_time_candles(valid_trades, width_ms), "candle_start")
        .groupBy("symbol", "trade_date")
        .agg(
            expr(
                "sort_array(collect_list(struct(candle_start, high, low, closing))) AS day"
            )
        )
        .selectExpr(
            "symbol", "day", "posexplode(slice(day, 1, size(day) - 1)) AS (place, own)"
        )
        .selectExpr("*", "own.candle_start", "own.closing.price AS entry_price")
        .selectExpr(
            "symbol",
            "candle_start",
            "entry_price",
            f"get({exit_candles_sql}, 0).candle_start AS exit_start",
            "element_at(day, -1).closing AS day_end",
        )
    )
    first_trade_per_price = (
        with_candle_start(valid_trades, width_ms)
        .groupBy("symbol", col("candle_start").alias("exit_start"), "price")
        .agg(expr(f"min({TRADE_STRUCT}) AS trade"))
    )
    outcome_sql = """CASE WHEN reached IS NULL THEN 'day_end'
                      WHEN reached.price > entry_price THEN 'target' ELSE 'stop' END"""
    return (
        entries.join(first_trade_per_price, ["symbol", "exit_start"], "left")
        .groupBy("symbol", "candle_start", "entry_price", "day_end")
        .agg(
            expr(
                f"min(trade) FILTER (WHERE {build_exit_condition('price', 'price')}) AS reached"
            )
        )
        .selectExpr("*", "coalesce(reached, day_end) AS sale")
        .selectExpr(
            "symbol",
            "candle_start",
            "entry_price",
            f"{outcome_sql} AS outcome",
            "sale.moment AS exit_moment",
            "sale.price AS exit_price",
            f"CAST(sale.price - entry_price AS {PRICE_TYPE}) AS points",
        )
    )


def value_at_risk(
    candles: DataFrame, lookback: int = 100, tail_size: int = 5
) -> DataFrame:
    """Backtest historical VaR against each candle's ``loss`` for a long and a short position.

    ``value_at_risk`` is the minimum and ``expected_shortfall`` the mean of the ``tail_size``
    largest of the previous ``lookback`` losses. Both columns and ``breached`` are null until the
    lookback window is full.
    """
    lookback_window = symbol_window().rowsBetween(-lookback, -1)
    # Both sides share one sorted array, since a short position's losses are a long one's gains.
    sides_sql = f"""stack(2, 'long', fall, slice(past, -{tail_size}, {tail_size}),
                         'short', -fall, transform(slice(past, 1, {tail_size}), x -> -x))
                AS (side, loss, worst)"""
    tail_sum_sql = "aggregate(worst, CAST(0 AS DECIMAL(30,4)), (a, b) -> CAST(a + b AS DECIMAL(30,4)))"
    return (
        candles.withColumn("fall", lag("close").over(symbol_window()) - col("close"))
        .filter("fall IS NOT NULL")
        .withColumn("past", collect_list("fall").over(lookback_window))
        .withColumn(
            "past", expr(f"if(size(past) = {lookback}, sort_array(past), NULL)")
        )
        .selectExpr("symbol", "candle_start", sides_sql)
        .selectExpr(
            "symbol",
            "candle_start",
            "side",
            "CAST(loss AS DECIMAL(38,4)) AS loss",
            "CAST(array_min(worst) AS DECIMAL(38,4)) AS value_at_risk",
            f"DOUBLE({tail_sum_sql}) / {tail_size} AS expected_shortfall",
            "loss > array_min(worst) AS breached",
        )
    )
