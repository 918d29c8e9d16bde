"""Core OHLC candle aggregation used by the other operators.

Candles are built with a single ``groupBy``: the open and close come from the min and max of
``(moment, deal_id, price)``. Map-side partial aggregation runs before the only shuffle, so skewed
symbols or buckets add no extra cost. Retaining the ``opening`` and ``closing`` trades makes candles
mergeable, which roll-ups to wider intervals and stored tables rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from wickwork.functions.clock import format_timestamp
from wickwork.functions.prices import round_price
from wickwork.operators.trades import (
    TRADE_STRUCT,
    TRADED_VOLUME,
    filter_nonblank_symbols,
    filter_by_parameters,
    with_candle_start,
    with_trade_date,
)
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters

Keys = Sequence[str | Column]

OHLC = ("open", "high", "low", "close")

_TRADE_TYPE = "STRUCT<moment: TIMESTAMP_NTZ, deal_id: BIGINT, price: DECIMAL(15,4)>"
# Columns a candle must retain to be passed to `merge_candles` later.
MERGEABLE_COLUMNS = ("opening", "high", "low", "closing", "n_trades")
MERGEABLE_SCHEMA = f"""opening {_TRADE_TYPE}, high DECIMAL(15,4), low DECIMAL(15,4),
                       closing {_TRADE_TYPE}, n_trades BIGINT"""


def aggregate_candles(trades: DataFrame, keys: Keys, *extra_aggs: Column) -> DataFrame:
    """Aggregate trades into one candle per group of ``keys``, including any ``extra_aggs``.

    Besides the OHLC prices, the result has ``n_trades``, ``first_moment``, ``last_moment`` and the
    ``opening`` and ``closing`` trades; Spark prunes the unused ones. A null price can be the open
    or the close but never the high or the low.
    """
    return _aggregate_ohlc(
        trades,
        keys,
        (TRADE_STRUCT, "price", "price", TRADE_STRUCT, "count(*)"),
        extra_aggs,
    )


def to_single_trade_candles(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade candle that can be merged with other candles."""
    exprs = (TRADE_STRUCT, "price", "price", TRADE_STRUCT, "1L")
    columns = (
        f"{expr} AS {name}" for name, expr in zip(MERGEABLE_COLUMNS, exprs, strict=True)
    )
    return with_open_and_close(trades.selectExpr("symbol", *columns))


def merge_candles(
    partial_candles: DataFrame, keys: Keys, *extra_aggs: Column
) -> DataFrame:
    """Merge partial candles into one candle per group of ``keys``."""
    return _aggregate_ohlc(
        partial_candles,
        keys,
        ("opening", "high", "low", "closing", "sum(n_trades)"),
        extra_aggs,
    )


def _aggregate_ohlc(
    df: DataFrame, keys: Keys, input_exprs: Sequence[str], extra_aggs: Sequence[Column]
) -> DataFrame:
    opening, high, low, closing, n_trades = input_exprs
    candles = df.groupBy(*keys).agg(
        F.expr(f"min({opening}) AS opening"),
        F.expr(f"max({high}) AS high"),
        F.expr(f"min({low}) AS low"),
        F.expr(f"max({closing}) AS closing"),
        F.expr(f"{n_trades} AS n_trades"),
        *extra_aggs,
    )
    return with_open_and_close(candles)


def with_open_and_close(candles: DataFrame) -> DataFrame:
    """Add the prices and timestamps of the ``opening`` and ``closing`` trades."""
    return candles.selectExpr(
        "*",
        "opening.price AS open",
        "closing.price AS close",
        "opening.moment AS first_moment",
        "closing.moment AS last_moment",
    )


def total_volume() -> Column:
    """Return the ``volume`` aggregate: contracts traded in a candle or in the merged candles."""
    return F.expr(f"sum({TRADED_VOLUME}) AS volume")


def build_time_candles(
    trades: DataFrame, width_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Build one candle per ``symbol`` and ``candle_start``, omitting empty buckets."""
    bucketed = with_candle_start(trades, width_ms)
    return aggregate_candles(bucketed, ["symbol", "candle_start"], *extra_aggs)


def build_daily_candles(trades: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one candle per ``symbol`` and ``trade_date``."""
    return aggregate_candles(
        with_trade_date(trades), ["symbol", "trade_date"], *extra_aggs
    )


def repartition_by_symbol(candles: DataFrame) -> DataFrame:
    """Repartition candles by symbol for time series processing.

    Candles are small but expensive to process. An explicit partition count stops adaptive query
    execution (AQE) from coalescing the partitions by size.
    """
    n_partitions = int(candles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return candles.repartition(n_partitions, "symbol")


def symbol_window(time_column: str = "candle_start") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by time, spanning gaps and days."""
    return Window.partitionBy("symbol").orderBy(time_column)


def build_candles(
    trades: DataFrame, parameters: CandleParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Build unrounded candles from the trades within the configured date and time ranges.

    Symbols are compared exactly, and null symbols form their own group.
    """
    candles = build_time_candles(
        filter_by_parameters(trades, parameters), parameters.width_ms
    )
    return candles.selectExpr("symbol", "candle_start", *OHLC)


def format_candles(candles: DataFrame, *label_columns: str) -> DataFrame:
    """Format candles for output: trimmed symbol, 17-digit timestamp and one-decimal prices.

    Symbols that differ only in padding remain separate candles with the same output symbol.
    ``label_columns`` are passed through as the leading columns.
    """
    return candles.select(
        *label_columns,
        F.expr("trim(symbol) AS symbol"),
        format_timestamp("candle_start").alias("moment"),
        *(round_price(price).alias(price) for price in OHLC),
    )


def published_candles(
    trades: DataFrame, parameters: CandleParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Return the formatted rows that the candle job writes for these trades."""
    return format_candles(build_candles(filter_nonblank_symbols(trades), parameters))


def build_symbol_candles(
    trades: DataFrame, symbol: str, parameters: CandleParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Build the formatted candles for one symbol, including its space-padded variants."""
    # The substring predicate can be pushed down to Parquet; the trimmed comparison cannot.
    matches_symbol = col("symbol").contains(symbol) & (trim("symbol") == symbol)
    return published_candles(trades.filter(matches_symbol), parameters)


def count_candles_by_symbol(candles: DataFrame) -> DataFrame:
    """Count formatted candles per symbol; ``n_candles`` is the line count of its output file."""
    return candles.groupBy("symbol").agg(F.expr("count(*) AS n_candles"))
