"""Bars sampled by trading activity or price movement rather than by time."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickwork.functions.clock import FIVE_MINUTES_MS
from wickwork.functions.prices import from_units, to_units
from wickwork.operators.candles import (
    OHLC,
    aggregate_candles,
    build_time_candles,
    total_volume,
)
from wickwork.operators.instruments import with_tick_distance
from wickwork.operators.slicing import WindowAggregate, slice_groups
from wickwork.operators.trades import TRADE_ORDER, filter_priced

_BAR_COLUMNS = ("symbol", "bar_no", "first_moment", "last_moment", *OHLC)


def bars_by_trade_count(trades: DataFrame, trades_per_bar: int = 50) -> DataFrame:
    """Split each symbol's full history into bars of ``trades_per_bar`` trades, numbered from 1."""
    ranked = slice_groups(filter_priced(trades), ["symbol"], TRADE_ORDER).with_totals(
        position=WindowAggregate("sum", "1")
    )
    bar_trades = ranked.rows.selectExpr(
        "*", f"(position - 1) DIV {trades_per_bar} + 1 AS bar_no"
    )
    return aggregate_candles(bar_trades, ["symbol", "bar_no"]).selectExpr(
        *_BAR_COLUMNS, "n_trades"
    )


def bars_by_volume(trades: DataFrame, volume_per_bar: int = 500) -> DataFrame:
    """Build bars of approximately equal volume.

    Each trade is assigned to a bar by the cumulative volume before it. Trades are never split, so
    a large trade can leave gaps in the bar numbers.
    """
    bar_trades = _assign_bars_by_amount(trades, "volume", volume_per_bar)
    bars = aggregate_candles(bar_trades, ["symbol", "bar_no"], total_volume())
    return bars.selectExpr(*_BAR_COLUMNS, "volume")


def bars_by_turnover(trades: DataFrame, turnover_per_bar: int = 100_000) -> DataFrame:
    """Build bars of approximately equal turnover (absolute price times volume).

    Works like `bars_by_volume`, but the bars stay comparable as prices drift.
    """
    amount_sql = "abs(price) * volume"
    turnover = expr(f"CAST(sum({amount_sql}) AS DECIMAL(38,4)) AS turnover")
    bar_trades = _assign_bars_by_amount(trades, amount_sql, turnover_per_bar)
    bars = aggregate_candles(bar_trades, ["symbol", "bar_no"], turnover)
    return bars.selectExpr(*_BAR_COLUMNS, "turnover")


def _assign_bars_by_amount(
    trades: DataFrame, amount_sql: str, amount_per_bar: int
) -> DataFrame:
    valid_trades = filter_priced(trades).filter("volume > 0")
    cumulative = slice_groups(
        valid_trades, ["symbol"], [*TRADE_ORDER, "volume"]
    ).with_totals(so_far=WindowAggregate("sum", amount_sql))
    return cumulative.rows.selectExpr(
        "*", f"(so_far - {amount_sql}) DIV {amount_per_bar} + 1 AS bar_no"
    )


def build_renko_bricks(
    trades: DataFrame,
    instruments: DataFrame,
    ticks_per_brick: int = 20,
    width_ms: int = FIVE_MINUTES_MS,
) -> DataFrame:
    """Return a Renko move for each candle closing at least one brick above or below the last brick.

    ``bricks`` is the signed number of new bricks and ``level`` is the price they reach. Bricks are
    anchored at each symbol's first close.
    """
    candles = with_tick_distance(
        build_time_candles(filter_priced(trades), width_ms),
        instruments,
        brick=ticks_per_brick,
    )
    moves = (
        candles.select(
            "symbol", "candle_start", to_units("close").alias("close"), "brick"
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", "candle_start")
        .mapInArrow(
            _compute_brick_batches,
            "symbol STRING, candle_start TIMESTAMP_NTZ, bricks BIGINT, level BIGINT",
        )
    )
    return moves.withColumn("level", from_units("level"))


def _compute_brick_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_symbol = top = bottom = None
    for batch in batches:
        row_indices, brick_counts, levels = [], [], []
        columns = (batch[name].to_pylist() for name in ("symbol", "close", "brick"))
        for row_index, (symbol, close, brick_size) in enumerate(
            zip(*columns, strict=True)
        ):
            if symbol != current_symbol:
                current_symbol, top, bottom = symbol, close, close
            if close - top >= brick_size:
                brick_count = (close - top) // brick_size
                level = top = top + brick_count * brick_size
                bottom = top - brick_size
            elif bottom - close >= brick_size:
                brick_count = -((bottom - close) // brick_size)
                level = bottom = bottom + brick_count * brick_size
                top = bottom + brick_size
            else:
                continue
            row_indices.append(row_index)
            brick_counts.append(brick_count)
            levels.append(level)
        if row_indices:
            moves = batch.select(["symbol", "candle_start"]).take(row_indices)
            yield moves.append_column("bricks", brick_counts).append_column(
                "level", levels
            )
