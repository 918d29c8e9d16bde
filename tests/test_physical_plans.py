"""Test the physical plan properties that keep the jobs fast on large tables."""

import contextlib
import io
import re

import pytest

from wickwork import published_candles, read_trade_files
from wickwork.operators.candle_kinds import build_multi_width_candles
from wickwork.operators.corrections import apply_corrections
from wickwork.plans import candles, charts, estimates, quality, stages
from wickwork.sources.tables import read_table, read_trades


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.fixture(autouse=True)
def unabridged_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


def test_candles_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = get_executed_plan(stages.ohlc_candles(spark, sample_dir))
    assert count_shuffles(plan) == plan.count("FileScan") == 1
    assert "partial_min" in plan
    assert "Window" not in plan and "Python" not in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(moment.*LessThan\(moment", plan
    )
    assert (
        "ReadSchema: struct<symbol:string,moment:timestamp_ntz,deal_id:bigint,price:"
        in plan
    )
    assert "volume" not in plan


def test_symbol_filter_is_pushed_down(spark, sample_dir):
    assert "StringContains(symbol,QVKKH0)" in get_executed_plan(
        stages.filter_symbol(spark, sample_dir)
    )


def test_timestamp_is_parsed_once_and_unused_fields_are_pruned(spark, tmp_path):
    (tmp_path / "trades.csv").write_text("header\nA,F,20191202100000000,1,5,1,1,B\n")
    plan = get_executed_plan(published_candles(read_trade_files(spark, tmp_path)))
    assert plan.count("make_timestamp") == plan.count("split(") == 1
    assert "open_pos" not in plan


@pytest.mark.parametrize("plan", [charts.macd_lines, charts.crossover_signal_results])
def test_indicators_add_one_shuffle_and_avoid_python_udfs(spark, sample_dir, plan):
    executed_plan = get_executed_plan(plan(spark, sample_dir))
    assert (count_shuffles(executed_plan), executed_plan.count("FileScan")) == (2, 1)
    assert "Python" not in executed_plan and "Arrow" not in executed_plan


def test_macd_fast_and_slow_averages_share_a_window(spark, sample_dir):
    assert (
        get_executed_plan(charts.macd_lines(spark, sample_dir)).count("- Window ") == 6
    )


def test_multi_stage_queries_scan_input_once(spark, sample_dir):
    multi_width_df = build_multi_width_candles(read_trades(spark, sample_dir))
    large_trades_df = estimates.approx_large_trades(spark, sample_dir)
    for df in (
        multi_width_df,
        large_trades_df,
        quality.deal_id_gaps(spark, sample_dir),
    ):
        assert get_executed_plan(df).count("FileScan") == 1


def test_session_lookup_uses_equi_join(spark, sample_dir):
    plan = get_executed_plan(candles.candles_by_session(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_corrections_use_skew_join_when_broadcast_is_disabled(
    spark, setting, sample_dir
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 40)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    trades_df = spark.range(90_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 7, id) AS deal_id",
        "CAST(id AS DECIMAL(15,4)) AS price",
        "hash(id) AS volume",
    )
    corrections_df = read_table(spark, sample_dir, "trade_corrections")
    assert "skew=true" in get_executed_plan(
        apply_corrections(trades_df, corrections_df)
    )
