"""Filters and derived columns for the trades that candles are built from."""

from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod

from wickwork.functions.clock import DAY_MS, bucket_start, minute_of_day, wall_clock
from wickwork.parameters import CandleParameters

# Sort order for trades, nulls first. Price is the tiebreaker for duplicate trades.
TRADE_ORDER = ("moment", "deal_id", "price")
TRADE_STRUCT = f"struct({', '.join(TRADE_ORDER)})"

# Treat null or negative volume as zero.
TRADED_VOLUME = "greatest(volume, 0)"

# Aggressor side: 1 if buyer-initiated, -1 if seller-initiated, null if unknown.
SIDE = "CASE direction WHEN 'B' THEN 1 WHEN 'S' THEN -1 END"

IS_PRICED = "symbol IS NOT NULL AND moment IS NOT NULL AND price IS NOT NULL"


def as_trades(
    df: DataFrame, *, symbol: str, moment: str, deal_id: str, price: str
) -> DataFrame:
    """Map the given columns of any keyed time series to the trade schema."""
    return df.select(
        col(symbol).alias("symbol"),
        col(moment).cast("timestamp_ntz").alias("moment"),
        col(deal_id).alias("deal_id"),
        col(price).alias("price"),
    )


def filter_timestamped(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null symbol and timestamp."""
    return trades.filter("symbol IS NOT NULL AND moment IS NOT NULL")


def filter_priced(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null symbol, timestamp and price."""
    return trades.filter(IS_PRICED)


def filter_positive_prices(trades: DataFrame) -> DataFrame:
    """Keep trades valid for computing returns; spreads can trade at zero or negative prices."""
    return trades.filter("symbol IS NOT NULL AND moment IS NOT NULL AND price > 0")


def filter_nonblank_symbols(trades: DataFrame) -> DataFrame:
    """Keep trades whose symbol is neither null nor blank, so it can be used as a file name."""
    return trades.filter("trim(symbol) != ''")


def filter_by_dates(trades: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Keep trades in ``[date_from, date_to)``. Both bounds are pushed down to Parquet scans."""
    return trades.filter(in_date_range(date_from, date_to))


def filter_by_hours(
    trades: DataFrame, time_from: time, time_to: time | None
) -> DataFrame:
    """Keep trades with a time of day in ``[time_from, time_to)``; ``None`` means end of day."""
    return trades.filter(in_time_range(time_from, time_to))


def in_date_range(
    date_from: date, date_to: date, time_column: str = "moment"
) -> Column:
    """Build a predicate for timestamps in ``[date_from, date_to)``; bounds may be datetimes."""
    timestamp = col(time_column)
    return (timestamp >= wall_clock(date_from)) & (timestamp < wall_clock(date_to))


def in_time_range(time_from: time, time_to: time | None) -> Column:
    """Build a predicate for trades whose minute of the day is in ``[time_from, time_to)``."""
    start = minutes_since_midnight(time_from)
    end = minutes_since_midnight(time_to)
    # Use one comparison instead of two, since Spark would recompute the minute for each.
    return (
        pmod(minute_of_day("moment") - start, minutes_since_midnight(None))
        < end - start
    )


def minutes_since_midnight(bound: time | None) -> int:
    """Convert a time-of-day bound to minutes since midnight; ``None`` means end of day."""
    return 24 * 60 if bound is None else bound.hour * 60 + bound.minute


def filter_by_parameters(trades: DataFrame, parameters: CandleParameters) -> DataFrame:
    """Keep trades within the configured date range and daily trading hours."""
    date_filtered = filter_by_dates(trades, parameters.date_from, parameters.date_to)
    return filter_by_hours(date_filtered, parameters.time_from, parameters.time_to)


def with_trade_date(df: DataFrame, time_column: str = "moment") -> DataFrame:
    """Add ``trade_date``, the calendar date of a time column."""
    return df.withColumn("trade_date", expr(f"CAST({time_column} AS DATE)"))


def with_candle_start(
    df: DataFrame, width_ms: int, time_column: str = "moment"
) -> DataFrame:
    """Set ``candle_start`` to each row's midnight-aligned bucket, dropping null timestamps."""
    if width_ms <= 0:
        raise ValueError(f"the candle width must be above 0, not {width_ms}")
    width_ms = min(width_ms, DAY_MS)
    if DAY_MS % width_ms == 0:
        # Spark's tumbling windows are epoch-aligned, so they match midnight only for these widths.
        # They use plain integer arithmetic and are several times cheaper than the general formula.
        start = expr(f"window({time_column}, '{width_ms} milliseconds').start")
    else:
        start = bucket_start(time_column, width_ms)
        df = df.filter(f"{time_column} IS NOT NULL")
    return df.withColumn("candle_start", start)


def with_session(
    df: DataFrame, sessions: DataFrame, time_column: str = "moment"
) -> DataFrame:
    """Inner-join each row to every calendar session that contains its timestamp.

    Sessions are exploded to one row per date they span, turning the range join into an equi-join.
    """
    days = "sequence(unix_date(DATE(opens_at)), unix_date(DATE(closes_at)))"
    session_days = sessions.filter("opens_at < closes_at").selectExpr(
        "*", f"explode({days}) AS day"
    )
    return (
        df.selectExpr("*", f"unix_date(DATE({time_column})) AS day")
        .join(session_days, "day")
        .filter(f"opens_at <= {time_column} AND {time_column} < closes_at")
        .drop("day")
    )
