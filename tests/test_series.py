"""Test stateful time series calculations against sequential reference implementations."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from tests.made_up import frame, trade
from wickwork.operators import indicators
from wickwork.operators.bars import build_renko_bricks
from wickwork.operators.range_bars import build_range_bars
from wickwork.operators.slicing import SLICE_ROWS_SETTING
from wickwork.operators.smoothing import with_decaying_sums, with_step

SESSION_OPEN = datetime(2019, 12, 2, 10)
HOURLY_CANDLE_START_EXPR = (
    "TIMESTAMP_NTZ '2019-01-01' + INTERVAL 1 HOUR * id AS candle_start"
)


@pytest.fixture
def instruments(spark):
    return frame(spark, [{"symbol": "A", "tick_size": Decimal(1)}], "instruments")


@pytest.mark.parametrize("decay", [0.01, 0.5, 13 / 14])
def test_decaying_sums_stay_accurate_across_many_blocks(spark, decay):
    candles_df = spark.range(20_000).selectExpr(
        "'A' AS symbol", HOURLY_CANDLE_START_EXPR, "1e11 * (2 + sin(id)) AS x"
    )
    rows = (
        with_decaying_sums(with_step(candles_df), decay, y="x")
        .orderBy("step")
        .collect()
    )
    expected = accumulate((row.x for row in rows), lambda acc, x: decay * acc + x)
    assert [row.y for row in rows] == pytest.approx(list(expected), rel=1e-13)


def test_rsi_is_stable_over_years_of_flat_prices(spark):
    close_expr = "CAST(CASE id WHEN 0 THEN 10 WHEN 1 THEN 13 ELSE 12 END AS DECIMAL(15,4)) AS close"
    candles_df = spark.range(30_000).selectExpr(
        "'A' AS symbol", HOURLY_CANDLE_START_EXPR, close_expr
    )
    rows = indicators.compute_rsi(candles_df).orderBy("candle_start").collect()
    assert [row.rsi for row in rows] == [None] * 14 + [pytest.approx(75)] * (
        30_000 - 14
    )


def _random_walk(steps: list[int]) -> list[int]:
    return list(accumulate(random.Random(1).choices(steps, k=3000)))


@pytest.mark.parametrize(
    "prices",
    [
        _random_walk([-1, 0, 1]),
        _random_walk([-30, -7, 7, 30]),
        list(range(3000)),
        [0, 40] * 1500,
        [5] * 3000,
    ],
    ids=["bars longer than slices", "short bars", "ramp", "every second trade", "flat"],
)
@pytest.mark.parametrize(("rows_per_slice", "rows_per_batch"), [(70, 700), (500, 37)])
def test_sliced_range_bars_match_single_pass(
    spark, setting, instruments, prices, rows_per_slice, rows_per_batch
):
    expected = [[]]
    for price in prices:
        if expected[-1] and max(expected[-1]) - min(expected[-1]) >= 40:
            expected.append([])
        expected[-1].append(price)

    setting(SLICE_ROWS_SETTING, rows_per_slice)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    trades = [
        trade(SESSION_OPEN + timedelta(seconds=n), price)
        for n, price in enumerate(prices)
    ]
    bars_df = build_range_bars(frame(spark, trades), instruments).orderBy("bar_no")
    assert bars_df.select(
        "bar_no", "open", "high", "low", "close", "n_trades"
    ).collect() == [
        (bar_no, bar[0], max(bar), min(bar), bar[-1], len(bar))
        for bar_no, bar in enumerate(expected, start=1)
    ]


def test_renko_reversal_requires_two_bricks(spark, instruments):
    closes = [100, 119, 145, 101, 100, 59, 99, 100]
    trades = [
        trade(SESSION_OPEN + timedelta(minutes=5 * n), close)
        for n, close in enumerate(closes)
    ]
    bricks_df = build_renko_bricks(frame(spark, trades), instruments).orderBy(
        "candle_start"
    )
    assert bricks_df.select("bricks", "level").collect() == [
        (2, 140),
        (-1, 100),
        (-2, 60),
        (1, 100),
    ]
