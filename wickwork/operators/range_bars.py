"""Range bars: candles that close once the price has covered a fixed range.

Each bar's end depends on the previous bar's end, so a naive implementation needs one task for a
whole day. However, the only state a slice of the day depends on is the high and low of its incoming
bar (the one open when the slice begins), and that bar can only close where the slice sets a new
high or low. Days with multiple slices are therefore processed in three steps:

1. Compute each slice's transitions: its few candidate closing rows and the final state resulting
   from each (`_compute_slice_transitions`).
2. Apply the transitions in slice order to get each slice's starting state (`_propagate_open_bars`).
3. Aggregate each slice into partial bars (`_aggregate_partial_bars`) and merge them across slices.

A day that fits in one slice needs only the last step. No step holds more than one batch of trades
in memory. All prices are integers in units of 0.0001.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wickwork.batches import iter_key_groups
from wickwork.functions.prices import from_units, to_units
from wickwork.operators.candles import OHLC
from wickwork.operators.instruments import with_tick_distance
from wickwork.operators.slicing import Slices, slice_groups
from wickwork.operators.trades import filter_priced, with_trade_date

_DAY_KEYS = ("symbol", "trade_date")
_SLICE_KEYS = (*_DAY_KEYS, "slice")
_SLICE_SCHEMA = "symbol STRING, trade_date DATE, slice INT"
_SORT_COLUMNS = ("moment", "deal_id", "units")
_INITIAL_SCAN_SIZE = 128


class _OpenBar(NamedTuple):
    """State of the bar that receives the next trade. An empty bar has a sentinel high and low."""

    bars_before: int = 0
    high: int = -(2**60)
    low: int = 2**60


# The running high and low at a given row of a chunk of trades, followed by the _OpenBar fields
# at the end of the chunk if the incoming bar closes at that row.
_Transition = list[int]


def build_range_bars(
    trades: DataFrame, instruments: DataFrame, ticks_per_bar: int = 40
) -> DataFrame:
    """Build range bars per symbol and date, closing each on the trade that completes its range.

    ``complete`` is false for a day's last bar if its range is under ``ticks_per_bar`` ticks.
    Symbols without a positive tick size are excluded.
    """
    ticks = with_tick_distance(
        with_trade_date(filter_priced(trades)), instruments, span=ticks_per_bar
    ).select(*_DAY_KEYS, "moment", "deal_id", to_units("price").alias("units"), "span")
    partial_bars = _sort_within_slices(
        _with_starting_state(slice_groups(ticks, _DAY_KEYS, _SORT_COLUMNS))
    ).mapInArrow(
        _aggregate_partial_bars,
        f"""{_SLICE_SCHEMA}, bar_no BIGINT, position BIGINT, first_moment TIMESTAMP_NTZ,
            open BIGINT, high BIGINT, low BIGINT, close BIGINT, n_trades BIGINT, span BIGINT""",
    )
    bars = partial_bars.groupBy(*_DAY_KEYS, "bar_no").agg(
        expr("min(first_moment) AS first_moment"),
        expr("min_by(open, struct(slice, position)) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, struct(slice, position)) AS close"),
        expr("sum(n_trades) AS n_trades"),
        expr("max(span) AS span"),
    )
    return bars.select(
        *_DAY_KEYS,
        "bar_no",
        "first_moment",
        *(from_units(price).alias(price) for price in OHLC),
        "n_trades",
        expr("high - low >= span AS complete"),
    )


def _sort_within_slices(ticks: DataFrame) -> DataFrame:
    sorted_ticks = ticks.repartition(*_SLICE_KEYS).sortWithinPartitions(
        *_SLICE_KEYS, *_SORT_COLUMNS
    )
    return sorted_ticks.drop("deal_id", "crowded")


def _with_starting_state(slices: Slices) -> DataFrame:
    """Add the fields of the bar that is open when the row's slice begins."""
    initial_state = _OpenBar()._asdict()
    if not slices.any_crowded:
        return slices.rows.withColumns(
            {name: lit(value) for name, value in initial_state.items()}
        )
    states = (
        _sort_within_slices(slices.rows.filter("crowded"))
        .mapInArrow(
            _compute_slice_transitions,
            f"{_SLICE_SCHEMA}, span BIGINT, outcomes ARRAY<ARRAY<BIGINT>>",
        )
        .repartition(*_DAY_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
        .mapInArrow(
            _propagate_open_bars,
            f"{_SLICE_SCHEMA}, bars_before BIGINT, high BIGINT, low BIGINT",
        )
    )
    return slices.attach(states).rows.fillna(initial_state)


def _compute_slice_transitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each slice of sorted trades to one row holding its state transitions."""
    chunks = (
        (key, batch[rows])
        for batch in batches
        for key, rows in iter_key_groups(batch, *_SLICE_KEYS, "span")
    )
    for key, slice_chunks in groupby(chunks, itemgetter(0)):
        span, chunk_transitions = key["span"], []
        for _, trades in slice_chunks:
            chunk_transitions.append(
                _compute_transitions(trades["units"].to_numpy(), span)
            )
        transitions = pa.array(
            [reduce(partial(_compose_transitions, span=span), chunk_transitions)]
        )
        yield trades.select(list(key))[:1].append_column("outcomes", transitions)


def _compute_transitions(prices: np.ndarray, span: int) -> list[_Transition]:
    """Return a transition for each row at which an incoming bar could close."""
    next_starts = _find_next_bar_starts(prices, span)
    # Pointer jumping: for each starting row, count the completed bars and find the open bar's start.
    last_start = np.append(next_starts, np.arange(len(next_starts), len(prices) + 1))
    n_bars = (np.arange(len(last_start)) < len(next_starts)).astype(np.int64)
    while (n_additional := n_bars[last_start]).any():
        n_bars = n_bars + n_additional
        last_start = last_start[last_start]
    suffix_highs = np.maximum.accumulate(np.append(prices, _OpenBar().high)[::-1])[::-1]
    suffix_lows = np.minimum.accumulate(np.append(prices, _OpenBar().low)[::-1])[::-1]

    # An incoming bar is at least as wide as a new one, so it closes no later.
    prefix = prices[: next_starts[0]] if len(next_starts) else prices
    highs = np.maximum.accumulate(prefix)
    lows = np.minimum.accumulate(prefix)
    transitions = []
    for row in np.flatnonzero(np.diff(highs - lows, prepend=-1)):
        n_completed = n_bars[row + 1] + 1
        open_start = last_start[row + 1]
        transitions.append(
            [
                highs[row],
                lows[row],
                n_completed,
                suffix_highs[open_start],
                suffix_lows[open_start],
            ]
        )
    return transitions


def _find_next_bar_starts(prices: np.ndarray, span: int) -> np.ndarray:
    """Return the next bar's start index for a bar starting at each row, omitting incomplete bars.

    Uses binary lifting over a sparse table of highs and lows: all bars are extended at once, in
    steps of halving length, while their range stays below ``span``.
    """
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= len(prices):
        n, highs, lows = sparse_table[-1]
        next_level = np.maximum(highs[:-n], highs[n:]), np.minimum(lows[:-n], lows[n:])
        sparse_table.append((2 * n, *next_level))
    ends = np.arange(len(prices))
    high = prices
    low = prices
    for n, highs, lows in reversed(sparse_table):
        new_high = np.maximum(high, highs.take(ends, mode="clip"))
        new_low = np.minimum(low, lows.take(ends, mode="clip"))
        can_extend = (ends < len(highs)) & (new_high - new_low < span)
        ends = ends + n * can_extend
        high = np.where(can_extend, new_high, high)
        low = np.where(can_extend, new_low, low)
    return ends[ends < len(prices)] + 1


def _compose_transitions(
    first: list[_Transition], second: list[_Transition], span: int
) -> list[_Transition]:
    """Compose the transitions of two consecutive chunks into those of the combined chunk."""
    composed = [
        [high, low, *_apply_transitions(_OpenBar(*bar), second, span)]
        for high, low, *bar in first
    ]
    first_high, first_low, *_ = first[-1]
    if first_high - first_low < span:
        composed += [
            [max(high, first_high), min(low, first_low), *bar]
            for high, low, *bar in second
            if high > first_high or low < first_low
        ]
    return composed


def _apply_transitions(
    bar: _OpenBar, transitions: list[_Transition], span: int
) -> _OpenBar:
    """Return the bar left open after a chunk of trades, given its incoming ``bar``."""
    index = bisect_left(
        transitions, span, key=lambda t: max(bar.high, t[0]) - min(bar.low, t[1])
    )
    if index == len(transitions):
        high, low, *_ = transitions[-1]
        return _OpenBar(bar.bars_before, max(bar.high, high), min(bar.low, low))
    *_, n_completed, high, low = transitions[index]
    return _OpenBar(bar.bars_before + n_completed, high, low)


def _propagate_open_bars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's starting state, carrying the open bar forward per symbol and date."""
    day_key, bar = None, _OpenBar()
    for batch in batches:
        states = []
        for summary in batch.to_pylist():
            if (summary["symbol"], summary["trade_date"]) != day_key:
                day_key = (summary["symbol"], summary["trade_date"])
                bar = _OpenBar()
            states.append(bar)
            bar = _apply_transitions(bar, summary["outcomes"], summary["span"])
        columns = [*(batch[name] for name in _SLICE_KEYS), *np.transpose(states)]
        yield pa.record_batch(columns, [*_SLICE_KEYS, *_OpenBar._fields])


def _aggregate_partial_bars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted trades into one row per bar, slice and batch."""
    current_key = None
    bar = _OpenBar()
    batch_offset = 0
    for batch in batches:
        prices = batch["units"].to_numpy()
        bar_starts, bar_numbers = [], []
        for key, rows in iter_key_groups(
            batch, *_SLICE_KEYS, "span", *_OpenBar._fields
        ):
            if key != current_key:
                current_key = key
                bar = _OpenBar(*(key[name] for name in _OpenBar._fields))
            ends, outgoing_bar = _find_bar_ends(prices[rows], key["span"], bar)
            starts = [
                rows.start + end for end in (0, *ends) if rows.start + end < rows.stop
            ]
            bar_starts += starts
            bar_numbers += range(bar.bars_before + 1, bar.bars_before + 1 + len(starts))
            bar = outgoing_bar

        bounds = np.array([*bar_starts, len(prices)])
        first_trades = batch.take(bounds[:-1])
        yield pa.record_batch(
            {
                **{name: first_trades[name] for name in _SLICE_KEYS},
                "bar_no": bar_numbers,
                "position": batch_offset + bounds[:-1],
                "first_moment": first_trades["moment"],
                "open": first_trades["units"],
                "high": np.maximum.reduceat(prices, bounds[:-1]),
                "low": np.minimum.reduceat(prices, bounds[:-1]),
                "close": prices[bounds[1:] - 1],
                "n_trades": np.diff(bounds),
                "span": first_trades["span"],
            }
        )
        batch_offset += len(prices)


def _find_bar_ends(
    prices: np.ndarray, span: int, bar: _OpenBar
) -> tuple[list[int], _OpenBar]:
    """Return the exclusive end index of each completed bar, and the bar left open.

    Each end is found by a vectorised scan over chunks of prices that double in size.
    """
    ends = []
    offset = 0
    scan_size = _INITIAL_SCAN_SIZE
    _, high, low = bar
    while offset < len(prices):
        chunk = prices[offset : offset + scan_size]
        highs = np.maximum(np.maximum.accumulate(chunk), high)
        lows = np.minimum(np.minimum.accumulate(chunk), low)
        if (close_index := int((highs - lows).searchsorted(span))) < len(chunk):
            offset, scan_size, (_, high, low) = (
                offset + close_index + 1,
                _INITIAL_SCAN_SIZE,
                _OpenBar(),
            )
            ends.append(offset)
        else:
            offset = offset + scan_size
            scan_size = 2 * scan_size
            high = highs[-1]
            low = lows[-1]
    return ends, _OpenBar(bar.bars_before + len(ends), high, low)
