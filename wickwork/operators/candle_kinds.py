"""Variants of time-based OHLC candles with additional measures, time grids and calendars."""

from collections.abc import Sequence
from datetime import time
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, to_date

from wickwork.functions.clock import (
    DAY_MS,
    FIVE_MINUTES_MS,
    HOUR_MS,
    MINUTE_MS,
    bucket_start,
    explode_calendar_periods,
    millis_of_day,
    parse_timestamp,
)
from wickwork.operators.candles import (
    OHLC,
    aggregate_candles,
    merge_candles,
    symbol_window,
    build_time_candles,
    total_volume,
)
from wickwork.operators.trades import (
    TRADED_VOLUME,
    as_trades,
    minutes_since_midnight,
    filter_priced,
    filter_timestamped,
    with_session,
    with_trade_date,
    filter_by_hours,
)
from wickwork.sources.workspace import materialize_to_parquet

CHART_WIDTHS_MS = (MINUTE_MS, FIVE_MINUTES_MS, 15 * MINUTE_MS, HOUR_MS, DAY_MS)


def build_series_candles(
    df: DataFrame, width_ms: int, *, key: str, moment: str, tie_break: str, value: str
) -> DataFrame:
    """Build candles from any keyed time series, ignoring null and non-finite values."""
    points = as_trades(df, symbol=key, moment=moment, deal_id=tie_break, price=value)
    finite_points = filter_timestamped(points).filter(
        "abs(CAST(price AS DOUBLE)) < DOUBLE('infinity')"
    )
    candles = build_time_candles(finite_points, width_ms)
    return candles.selectExpr("symbol", "candle_start", *OHLC, "n_trades AS n_values")


def build_volume_candles(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Build candles with trade count, volume, exact turnover and volume-weighted average price."""
    turnover = expr(f"CAST(sum(price * {TRADED_VOLUME}) AS DECIMAL(38,4)) AS turnover")
    return build_time_candles(
        filter_priced(trades), width_ms, total_volume(), turnover
    ).selectExpr(
        "symbol",
        "candle_start",
        *OHLC,
        "n_trades",
        "volume",
        "turnover",
        # Clamp the VWAP to [low, high] to guard against rounding error in the division.
        "if(volume > 0, least(greatest(DOUBLE(turnover) / volume, low), high), NULL) AS vwap",
    )


def order_flow(trades: DataFrame, width_ms: int = FIVE_MINUTES_MS) -> DataFrame:
    """Return each candle's volume by aggressor side and the day's cumulative volume delta."""
    flow = build_time_candles(
        filter_timestamped(trades),
        width_ms,
        total_volume(),
        expr(f"sum(if(direction = 'B', {TRADED_VOLUME}, 0)) AS buy_volume"),
        expr(f"sum(if(direction = 'S', {TRADED_VOLUME}, 0)) AS sell_volume"),
    ).selectExpr(
        "symbol",
        "candle_start",
        "buy_volume",
        "sell_volume",
        "volume - buy_volume - sell_volume AS other_volume",
        "buy_volume - sell_volume AS delta",
    )
    day_window = Window.partitionBy("symbol", to_date("candle_start")).orderBy(
        "candle_start"
    )
    return flow.withColumn("day_delta", F.sum("delta").over(day_window))


def build_open_interest_candles(
    trades: DataFrame, width_ms: int = HOUR_MS
) -> DataFrame:
    """Build open interest candles, with the change from the symbol's previous candle."""
    candles = build_series_candles(
        trades,
        width_ms,
        key="symbol",
        moment="moment",
        tie_break="deal_id",
        value="open_pos",
    )
    change = expr("BIGINT(close)") - lag("close").over(symbol_window())
    return candles.drop("n_values").withColumn("change", change)


def build_multi_width_candles(
    trades: DataFrame, widths_ms: Sequence[int] = CHART_WIDTHS_MS
) -> DataFrame:
    """Build candles at several widths, each a multiple of the previous, labelled by ``width_ms``.

    The trades are read once; each wider level is rolled up from the previous one.
    """
    if any(wide <= narrow or wide % narrow for narrow, wide in pairwise(widths_ms)):
        raise ValueError(
            f"each width must be a larger multiple of the one before: {widths_ms}"
        )
    levels = [build_time_candles(filter_priced(trades), widths_ms[0])]
    for width_ms in widths_ms[1:]:
        rebucketed = levels[-1].withColumn(
            "candle_start", bucket_start("candle_start", width_ms)
        )
        levels.append(merge_candles(rebucketed, ["symbol", "candle_start"]))
    labelled = (
        level.selectExpr(
            f"{width_ms}L AS width_ms", "symbol", "candle_start", *OHLC, "n_trades"
        )
        for width_ms, level in zip(widths_ms, levels, strict=True)
    )
    return reduce(DataFrame.unionByName, labelled)


def build_sliding_candles(
    trades: DataFrame, length_ms: int = 15 * MINUTE_MS, step_ms: int = FIVE_MINUTES_MS
) -> DataFrame:
    """Build sliding-window candles that start every ``step_ms`` and may cross midnight.

    Trades are pre-aggregated per step, so only candles are replicated across overlapping windows.
    """
    if length_ms % step_ms or DAY_MS % step_ms:
        raise ValueError("the step must divide both the length and a day")
    step_candles = (
        build_time_candles(filter_priced(trades), step_ms)
        .selectExpr(
            "*", f"explode(sequence(0L, {length_ms - step_ms}, {step_ms})) AS back_ms"
        )
        .selectExpr(
            "*", "candle_start - INTERVAL 1 MILLISECOND * back_ms AS window_start"
        )
    )
    window_candles = merge_candles(step_candles, ["symbol", "window_start"])
    return window_candles.selectExpr("symbol", "window_start", *OHLC, "n_trades")


def build_gap_filled_candles(
    trades: DataFrame,
    width_ms: int = FIVE_MINUTES_MS,
    time_from: time = time(10),
    time_to: time | None = time(18),
) -> DataFrame:
    """Build a gap-filled series from each day's first candle to the end of trading hours.

    Empty buckets are forward-filled with the previous close as all four OHLC prices. Values are
    never backfilled or carried into the next day.
    """
    candles = build_time_candles(
        filter_by_hours(filter_priced(trades), time_from, time_to), width_ms
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("candle_start")
    closing_ms = minutes_since_midnight(time_to) * MINUTE_MS
    grid = (
        with_trade_date(candles, "candle_start")
        .withColumn("start_ms", millis_of_day("candle_start"))
        .withColumn("next_ms", lead("start_ms", default=closing_ms).over(day_window))
        .selectExpr(
            "*",
            f"explode(sequence(0L, (next_ms - start_ms - 1) DIV {width_ms})) AS step",
        )
    )
    return grid.selectExpr(
        "symbol",
        f"candle_start + INTERVAL 1 MILLISECOND * (step * {width_ms}) AS candle_start",
        *(f"if(step = 0, {price_col}, close) AS {price_col}" for price_col in OHLC),
        "if(step = 0, n_trades, 0) AS n_trades",
    )


def build_session_candles(trades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one candle per symbol and calendar session. Sessions may overlap and cross midnight."""
    keys = ["symbol", "session_id", "trade_date", "session_name"]
    candles = aggregate_candles(
        with_session(filter_priced(trades), sessions), keys, total_volume()
    )
    return candles.selectExpr(*keys, *OHLC, "n_trades", "volume")


def build_booking_date_candles(trades: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build one candle per symbol and booking date.

    A trade's booking date is the earliest ``trade_date`` of the sessions containing it. The
    calendar is first split into non-overlapping intervals, so the join cannot duplicate trades.
    """
    boundaries = sessions.selectExpr(
        "explode(array(opens_at, closes_at)) AS edge"
    ).distinct()
    intervals = boundaries.selectExpr(
        "edge", "lead(edge) OVER (ORDER BY edge) AS next_edge"
    )
    booking_intervals = (
        with_session(intervals, sessions, "edge")
        .groupBy("edge", "next_edge")
        .agg(F.min("trade_date"))
        .toDF("opens_at", "closes_at", "trade_date")
    )
    keys = ["symbol", "trade_date"]
    # Materialize the calendar so Spark has size statistics and can avoid shuffling the trades.
    session_trades = with_session(
        filter_priced(trades), materialize_to_parquet(booking_intervals, "calendar")
    )
    candles = aggregate_candles(session_trades, keys, total_volume())
    return candles.selectExpr(
        *keys, "first_moment", "last_moment", *OHLC, "n_trades", "volume"
    )


def roll_up_published_candles(candles: DataFrame) -> DataFrame:
    """Roll up published candles by day, week and month, without needing the source trades.

    Rows with an unparseable timestamp are dropped, and null prices are ignored.
    """
    daily_candles = (
        candles.withColumn("day", to_date(parse_timestamp("moment")))
        .groupBy("symbol", "day")
        .agg(
            expr(
                "min(struct(moment, open)) FILTER (WHERE open IS NOT NULL) AS opening"
            ),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr(
                "max(struct(moment, close)) FILTER (WHERE close IS NOT NULL) AS closing"
            ),
            expr("count(day) AS n_candles"),
        )
        .filter("n_candles > 0")
    )
    return (
        daily_candles.select("*", explode_calendar_periods("day"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            expr("min(opening).open AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max(closing).close AS close"),
            expr("sum(n_candles) AS n_candles"),
        )
    )
