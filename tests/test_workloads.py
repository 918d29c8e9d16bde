"""Tests for shuffle volume, materialized row counts and task sizing, using synthetic trades."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_matches_sql
from tests.made_up import at, trade, write_tables
from wickwork.functions.clock import FIVE_MINUTES_MS
from wickwork.jobs.candle_history import CandleHistory
from wickwork.operators.bars import (
    bars_by_trade_count,
    bars_by_turnover,
    bars_by_volume,
)
from wickwork.operators.instruments import build_spread_candles
from wickwork.operators.quality import find_missing_deal_ranges, flag_price_spikes
from wickwork.operators.slicing import SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from wickwork.plans import candles, upkeep
from wickwork.streaming.correction_matches import CorrectionMatcher
from wickwork.streaming.distinct_trades import TradeDeduplicator, with_minute

N_TRADES = 30_000
TASK_ROWS = 1_000


@pytest.fixture
def trades(spark) -> DataFrame:
    """Generate one trade per second: a third in one symbol and the rest across 200 others."""
    return spark.range(N_TRADES, numPartitions=2).selectExpr(
        "concat('S', if(id % 3 = 0, 0, id % 300)) AS symbol",
        "'F' AS trade_system",
        "TIMESTAMP_NTZ '2019-12-02 09:00' + INTERVAL 1 SECOND * id AS moment",
        "id AS deal_id",
        "CAST(100 + pmod(hash(id), 7) AS DECIMAL(15,4)) AS price",
        "INT(1 + id % 5) AS volume",
        "0 AS open_pos",
        "'B' AS direction",
        "moment AS received_at",
    )


@pytest.fixture
def corrections(trades) -> DataFrame:
    """Generate a cancellation for every hundredth trade."""
    return trades.filter("deal_id % 100 = 0").selectExpr(
        "deal_id AS correction_id",
        "deal_id",
        "'cancel' AS kind",
        "CAST(NULL AS DECIMAL(15,4)) AS new_price",
        "moment + INTERVAL 1 MINUTE AS issued_at",
    )


@pytest.fixture(params=[300, 8_000], ids=["crowded", "uncrowded"])
def small_tasks(request, setting) -> None:
    setting(SLICE_ROWS_SETTING, request.param)
    setting(TASK_ROWS_SETTING, TASK_ROWS)


def get_final_plan(df: DataFrame, mode: str = "simple") -> str:
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> float:
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_final_plan(df, "formatted")
    )
    assert counts
    return sum(map(float, counts))


def count_window_tasks(df: DataFrame) -> int:
    """Return the last window's task count, or 1 if AQE was free to coalesce its partitions."""
    subplan = get_final_plan(df).partition("- Window ")[2]
    match = re.search(
        r"(\d+)\), REPARTITION_BY_NUM", re.search(r"- Exchange .*", subplan)[0]
    )
    return int(match[1]) if match else 1


def test_correction_matching_shuffles_only_candidate_trades(
    spark, setting, tmp_path, trades, corrections
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    incoming_df = trades.select("deal_id", "symbol", "price", "received_at")
    job = CorrectionMatcher(spark, tmp_path / "job")
    matches = job._matches(corrections.selectExpr("*", "true AS is_new"), incoming_df)
    assert count_shuffled_rows(matches) < N_TRADES / 10
    assert sorted(row.deal_id for row in matches.collect()) == list(
        range(0, N_TRADES, 100)
    )


@pytest.mark.usefixtures("small_tasks")
def test_spread_parallelism_scales_with_trade_count(spark, trades):
    instruments = spark.range(300).selectExpr(
        "concat('S', id) AS symbol",
        "STRING(id DIV 2) AS underlying",
        "'future' AS kind",
        "DATE '2020-01-01' + INT(id) AS expiry",
    )
    assert (
        count_window_tasks(build_spread_candles(trades, instruments))
        > N_TRADES / TASK_ROWS / 2
    )


def test_timestamp_spanning_many_slices_yields_one_spread_point(
    spark, setting, tmp_path
):
    setting(SLICE_ROWS_SETTING, 16)
    setting(TASK_ROWS_SETTING, 50)
    skewed = [
        trade("10:01", n * 7 % 31, "AB"[n % 2], deal_id=n % 50 or None)
        for n in range(300)
    ]
    others = [trade(f"10:0{n}", n, symbol) for n in (0, 2) for symbol in "ABC"]
    instruments = [
        {
            "symbol": symbol,
            "underlying": "U",
            "kind": "future",
            "expiry": date(2020, 1, 1),
        }
        for symbol in "ABC"
    ]
    data_dir = write_tables(
        tmp_path, {"trades": skewed + others, "instruments": instruments}
    )
    spreads = candles.calendar_spread_candles(spark, data_dir)
    assert_matches_sql(spreads, candles.CALENDAR_SPREAD_CANDLES_SQL, data_dir)


def test_versioning_shuffles_uncorrected_trades_once_without_materializing_them(
    spark, setting, monkeypatch, tmp_path, trades, corrections
):
    def record_metrics(versions: DataFrame) -> None:
        n_stored = sum(
            spark.read.parquet(path).count() for path in versions.inputFiles()
        )
        metrics.append((n_stored, count_shuffled_rows(versions)))

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(SLICE_ROWS_SETTING, 1_000)
    setting(TASK_ROWS_SETTING, TASK_ROWS)
    metrics = []
    history = CandleHistory(spark, tmp_path / "history", FIVE_MINUTES_MS)
    monkeypatch.setattr(history.table, "replace", record_metrics)
    history.rebuild(trades, corrections)
    [(n_stored, n_shuffled)] = metrics
    assert n_stored < N_TRADES / 10
    assert n_shuffled < N_TRADES * 1.1


def test_timestamp_spanning_many_slices_creates_one_version(spark, setting, tmp_path):
    setting(SLICE_ROWS_SETTING, 16)
    setting(TASK_ROWS_SETTING, 50)
    early = [trade(f"10:0{n}", 100 * n, deal_id=n) for n in (1, 2, 3)]
    skewed = [
        trade("10:02", n % 31, deal_id=10 + n, received_at=at("11:00"))
        for n in range(300)
    ]
    cancels = [
        {
            "correction_id": deal_id,
            "deal_id": deal_id,
            "kind": "cancel",
            "issued_at": at(time),
        }
        for deal_id, time in ((3, "10:30"), (2, "11:00"), (1, "11:30"), (309, "12:00"))
    ]
    data_dir = write_tables(
        tmp_path, {"trades": early + skewed, "trade_corrections": cancels}
    )
    assert_matches_sql(
        upkeep.candle_versions(spark, data_dir), upkeep.CANDLE_VERSIONS_SQL, data_dir
    )


@pytest.mark.usefixtures("small_tasks")
def test_spike_detection_parallelism_scales_with_trade_count(setting, trades):
    flagged_df = flag_price_spikes(trades)
    assert count_window_tasks(flagged_df) > N_TRADES / TASK_ROWS / 2
    setting(SLICE_ROWS_SETTING, 10**9)
    assert sorted(flagged_df.collect()) == sorted(flag_price_spikes(trades).collect())


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "build", [bars_by_volume, bars_by_turnover, bars_by_trade_count]
)
def test_bar_parallelism_scales_with_trade_count(setting, trades, build):
    bars = build(trades)
    assert count_window_tasks(bars) > N_TRADES / TASK_ROWS / 2
    setting(SLICE_ROWS_SETTING, 10**9)
    assert sorted(bars.collect()) == sorted(build(trades).collect())


@pytest.mark.parametrize("n_copies", [1, N_TRADES])
def test_dedup_bounds_task_size_and_drops_hot_key_duplicates_before_shuffle(
    spark, setting, monkeypatch, tmp_path, trades, n_copies
):
    setting(SLICE_ROWS_SETTING, 300)
    setting(TASK_ROWS_SETTING, TASK_ROWS)
    job = TradeDeduplicator(spark, tmp_path / "job")
    incoming_df = with_minute(trades.drop("received_at"))
    job.table.append(incoming_df.filter("deal_id < 10"))
    duplicates = (
        incoming_df.filter("deal_id IN (9, 10)")
        .crossJoin(spark.range(n_copies))
        .drop("id")
    )
    appended = []
    monkeypatch.setattr(job.table, "append", lambda df, _: appended.append(df))
    job._append_new(incoming_df.unionByName(duplicates), 0)
    [new_df] = appended
    assert sorted(row.deal_id for row in new_df.collect()) == list(range(10, N_TRADES))
    assert count_shuffled_rows(new_df) < N_TRADES * 1.1
    partition_sizes = (
        new_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 2 * TASK_ROWS


def test_late_trade_dedup_parallelism_scales_with_stored_candidates(
    spark, setting, monkeypatch, tmp_path, trades
):
    setting(TASK_ROWS_SETTING, TASK_ROWS)
    job = TradeDeduplicator(spark, tmp_path / "job")
    incoming_df = with_minute(trades.drop("received_at"))
    job.table.append(incoming_df.filter("deal_id != 60"))
    appended = []
    monkeypatch.setattr(job.table, "append", lambda df, _: appended.append(df))
    job._append_new(incoming_df.filter("deal_id % 60 = 0"), 0)
    [new_df] = appended
    assert [row.deal_id for row in new_df.collect()] == [60]
    assert new_df.rdd.getNumPartitions() >= N_TRADES / TASK_ROWS


@pytest.mark.parametrize("n_copies", [1, N_TRADES])
def test_gap_detection_shuffles_id_ranges_instead_of_trades(spark, trades, n_copies):
    duplicates = (
        trades.filter("deal_id = 499").crossJoin(spark.range(n_copies)).drop("id")
    )
    gaps = find_missing_deal_ranges(
        trades.filter("deal_id % 500 != 0").unionByName(duplicates)
    )
    assert count_shuffled_rows(gaps) < N_TRADES / 10
    assert sorted(gap[:2] for gap in gaps.collect()) == [
        (n, n) for n in range(500, N_TRADES, 500)
    ]


def test_gap_detection_shuffles_unordered_deal_ids_once(trades):
    unordered_df = trades.withColumn("deal_id", expr(f"deal_id * 7919 % {N_TRADES}"))
    gaps = find_missing_deal_ranges(unordered_df.filter("deal_id != 500"))
    # The shuffle is counted once for each of its two readers.
    assert count_shuffled_rows(gaps) < N_TRADES * 2.1
    assert [gap[:2] for gap in gaps.collect()] == [(500, 500)]
