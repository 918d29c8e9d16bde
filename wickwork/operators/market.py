"""Market-wide reports. Trades are aggregated per symbol before any join or ranking."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, first, lag, row_number, struct, when

from wickwork.functions.clock import FIVE_MINUTES_MS, MINUTE_MS
from wickwork.functions.prices import price_ratio
from wickwork.operators.candles import (
    build_daily_candles,
    symbol_window,
    repartition_by_symbol,
    build_time_candles,
    total_volume,
)
from wickwork.operators.instruments import filter_futures
from wickwork.operators.trades import (
    TRADED_VOLUME,
    in_time_range,
    filter_positive_prices,
    filter_priced,
    with_trade_date,
    filter_by_hours,
)


def rank_top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by relative change from the previous daily close."""
    daily_changes = (
        build_daily_candles(filter_positive_prices(trades))
        .withColumn("previous_close", lag("close").over(symbol_window("trade_date")))
        .filter("close != previous_close")
        .selectExpr("*", "if(close > previous_close, 'gainer', 'loser') AS side")
        .withColumn("change", price_ratio("close - previous_close", "previous_close"))
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("change").desc(), "symbol"
    )
    return (
        daily_changes.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "trade_date", "side", "place", "symbol", "close", "previous_close", "change"
        )
    )


def find_opening_gaps(trades: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Find the days on which a symbol's open differs from its previous daily close.

    ``filled_at`` is the start of the day's first candle that fills the gap, or null if none does.
    """
    candles = with_trade_date(
        build_time_candles(filter_priced(trades), width_ms), "candle_start"
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("candle_start")
    fills_gap = """if(start.open > start.previous_close,
                 low <= start.previous_close, high >= start.previous_close)"""
    return (
        repartition_by_symbol(candles)
        .withColumn("previous_close", lag("close").over(symbol_window()))
        .withColumn("start", first(struct("previous_close", "open")).over(day_window))
        .filter("start.open != start.previous_close")
        .groupBy("symbol", "trade_date", "start")
        .agg(expr(f"min(if({fills_gap}, candle_start, NULL)) AS filled_at"))
        .selectExpr("symbol", "trade_date", "start.*", "filled_at")
    )


def compute_settlement_prices(
    trades: DataFrame, window_from: time = time(17, 30), window_to: time = time(18)
) -> DataFrame:
    """Compute daily mark-to-market prices that resist manipulation by a single closing trade.

    Uses the volume-weighted average price in the closing window (``method`` is ``vwap``). If the
    window has no volume, falls back to the day's last price before the window ends (``last``).
    """
    weight = when(in_time_range(window_from, window_to), expr(TRADED_VOLUME)).otherwise(
        0
    )
    daily_candles = build_daily_candles(
        filter_by_hours(filter_priced(trades), time(0), window_to).withColumn(
            "weight", weight
        ),
        expr("sum(weight) AS window_volume"),
        expr("sum(if(weight > 0, price * weight, NULL)) AS turnover"),
    )
    return daily_candles.selectExpr(
        "symbol",
        "trade_date",
        "if(window_volume > 0, DOUBLE(turnover) / window_volume, close) AS settlement",
        "if(window_volume > 0, 'vwap', 'last') AS method",
        "window_volume",
    )


def roll_up_activity(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up daily trade and symbol counts, volume and notional by underlying, sector and market.

    Symbols missing from ``instruments`` are reported as ``unknown``, so each level sums to its
    parent.
    """
    traded_value = expr(f"sum(abs(price) * {TRADED_VOLUME}) AS value")
    symbol_totals = (
        build_daily_candles(filter_priced(trades), total_volume(), traded_value)
        .join(instruments, "symbol", "left")
        .fillna({"sector": "unknown", "underlying": "unknown", "lot_size": 1})
    )
    keys = ["trade_date", "sector", "underlying"]
    totals = symbol_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        expr("sum(n_trades) AS n_trades"),
        expr("count(*) AS n_symbols"),
        expr("sum(volume) AS volume"),
        expr("CAST(sum(value * lot_size) AS DECIMAL(38,4)) AS notional"),
    )
    return totals.selectExpr(
        "trade_date",
        "nvl2(underlying, 'underlying', nvl2(sector, 'sector', 'market')) AS level",
        "* EXCEPT (trade_date)",
    )


def compute_sector_indices(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute an equal-weighted futures index (base 100) per sector by compounding hourly returns.

    Only returns between consecutive hours are used, so illiquid futures add no stale price changes.
    """
    constituents = filter_futures(instruments).filter("sector IS NOT NULL")
    sector_returns = (
        returns.filter("candle_start - previous_start = INTERVAL 1 HOUR")
        .join(constituents, "symbol")
        .groupBy("sector", "candle_start")
        .agg(
            expr("count(*) AS n_symbols"),
            expr("count_if(log_return > 0) AS n_up"),
            expr("count_if(log_return < 0) AS n_down"),
            expr("avg(log_return) AS mean_return"),
        )
    )
    cumulative_log_return = F.sum("mean_return").over(
        Window.partitionBy("sector").orderBy("candle_start")
    )
    return sector_returns.withColumn(
        "index_level", 100 * exp(cumulative_log_return)
    ).drop("mean_return")


def compute_seasonality(trades: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each symbol's mean volume and median price range by time of day (``slot``, as HHmm).

    The median is exact and is computed over one candle per date.
    """
    slot = (
        "lpad(STRING(hour(candle_start) * 100 + minute(candle_start)), 4, '0') AS slot"
    )
    return (
        build_time_candles(
            filter_priced(trades), slot_minutes * MINUTE_MS, total_volume()
        )
        .groupBy("symbol", expr(slot))
        .agg(
            expr("count(*) AS n_days"),
            expr("avg(volume) AS mean_volume"),
            expr("median(DOUBLE(high - low)) AS median_range"),
        )
    )
