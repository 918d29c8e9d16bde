"""Tests for the streaming jobs: incremental processing and recovery from uncommitted batches."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_matches_sql, assert_same_tables
from tests.made_up import at, frame, trade
from wickwork.operators.candles import OHLC
from wickwork.operators.slicing import SLICE_ROWS_SETTING
from wickwork.plans import files, streams
from wickwork.sources.tables import read_table, read_trades
from wickwork.streaming.alerts import PriceBandAlerts
from wickwork.streaming.bursts import BurstCandles
from wickwork.streaming.closed_candles import ClosedCandles
from wickwork.streaming.correction_matches import CorrectionMatcher
from wickwork.streaming.distinct_trades import TradeDeduplicator, with_minute
from wickwork.streaming.feeds import correction_feed, replay, trade_feed
from wickwork.streaming.live_candles import LiveCandles
from wickwork.streaming.running import finish
from wickwork.streaming.ticker_board import TickerBoard


@pytest.fixture
def feed(spark, tmp_path):
    return trade_feed(spark, tmp_path / "feed")


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that writes trades to the feed and runs a job on all available input."""

    def run(job, trades: list[dict], complete_until: str | None = None) -> None:
        feed.deliver(frame(spark, trades), complete_until and at(complete_until))
        finish(job.start(feed.stream()))

    return run


def delete_last_batch_commit(job_dir: Path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        (LiveCandles, files.CANDLES_CSV_BY_SYMBOL_SQL),
        (ClosedCandles, streams.STREAM_CLOSED_CANDLES_SQL),
        (TradeDeduplicator, streams.STREAM_TRADE_DEDUP_SQL),
        (TickerBoard, streams.STREAM_TICKER_BOARD_SQL),
        (PriceBandAlerts, streams.STREAM_PRICE_BAND_ALERTS_SQL),
        (BurstCandles, streams.STREAM_BURST_CANDLES_SQL),
        (CorrectionMatcher, streams.STREAM_CORRECTION_MATCHES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_batch_replay_after_each_restart_is_idempotent(
    spark, tmp_path, awkward_dir, feed, job_class, statement
):
    history = {feed: read_trades(spark, awkward_dir)}
    job = job_class(spark, tmp_path / "job")
    if job_class is PriceBandAlerts:
        job.store_closes(history[feed], read_table(spark, awkward_dir, "instruments"))
    if job_class is CorrectionMatcher:
        corrections = read_table(spark, awkward_dir, "trade_corrections")
        history[correction_feed(spark, tmp_path / "corrections")] = corrections

    def restart_job() -> None:
        delete_last_batch_commit(tmp_path / "job")
        finish(
            job_class(spark, tmp_path / "job").start(
                *(source.stream() for source in history)
            )
        )

    replay(history, restart_job, deliveries=4)
    restart_job()
    assert_matches_sql(job.read(), statement, awkward_dir)


def test_candle_is_published_when_grace_period_expires(spark, tmp_path, deliver):
    job = ClosedCandles(spark, tmp_path / "job")
    future_dated_trade = trade("2020-12-02 10:00", 3, received_at=at("10:00:20"))
    deliver(job, [trade("10:00:10", 5), future_dated_trade], complete_until="10:01:29")
    assert job.read().isEmpty()

    on_time_trade = trade("10:00:05", 4, received_at=at("10:01:29.999999"))
    deliver(
        job,
        [on_time_trade, trade("10:00:01", 99, received_at=at("10:01:30"))],
        "10:01:30",
    )
    assert job.read().collect() == [("A", at("10:00"), 4, 5, 4, 5, 2)]
    assert [row.price for row in job.read_late().collect()] == [99]


def test_late_trade_merges_two_bursts_across_midnight(spark, tmp_path, deliver):
    job = BurstCandles(spark, tmp_path / "job")
    deliver(job, [trade("23:59:00", 1), trade("2019-12-03 00:01:00", 2)])
    assert job.read().count() == 2
    deliver(job, [trade("2019-12-03 00:00:00", 9)])
    assert job.read().select(*OHLC, "n_trades").collect() == [(1, 9, 1, 2, 3)]


def test_late_trade_updates_only_previous_close(spark, tmp_path, deliver):
    job = TickerBoard(spark, tmp_path / "job")
    deliver(job, [trade("2019-12-02 12:00", 1), trade("2019-12-05 12:00", 5)])
    assert job.read().select("close", "previous_close").collect() == [(5, 1)]
    deliver(job, [trade("2019-12-03 12:00", 3), trade("2019-12-02 17:00", 2)])
    assert job.read().select("close", "previous_close").collect() == [(5, 3)]


def test_latest_close_is_forward_filled_for_dates_missing_from_history(
    spark, tmp_path, deliver
):
    job = PriceBandAlerts(spark, tmp_path / "job")
    instruments = frame(spark, [{"symbol": "A", "kind": "future"}], "instruments")
    job.store_closes(frame(spark, [trade("12:00", 100)]), instruments)
    deliver(
        job,
        [
            trade("13:00", 200),
            *(trade("2020-03-02 10:00", p) for p in (105, "94.9999")),
        ],
    )
    assert job.read().select("price", "side").collect() == [
        (Decimal("94.9999"), "below")
    ]


def test_alerts_use_skew_join_when_closes_cannot_be_broadcast(
    spark, tmp_path, setting, feed
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    job = PriceBandAlerts(spark, tmp_path / "job")
    instruments = frame(
        spark, [{"symbol": s, "kind": "future"} for s in "ABC"], "instruments"
    )
    closes = [trade(f"2019-12-0{day} 12:00", 100, s) for day in "23" for s in "ABC"]
    job.store_closes(frame(spark, closes), instruments)
    prices = [("B", 90), ("C", 100), *(("A", price) for price in range(100, 400))]
    for _ in range(4):
        feed.deliver(
            frame(spark, [trade("2019-12-03 10:00", p, symbol=s) for s, p in prices])
        )

    query = job.start(feed.stream())
    finish(query)
    assert dict(job.read().groupBy("symbol").count().collect()) == {
        "A": 4 * 294,
        "B": 4,
    }
    assert query._jsq.explainInternal(False).count("Join(skew=true)") == 2


def test_correction_is_marked_unmatched_only_after_timeout(spark, tmp_path, feed):
    job = CorrectionMatcher(spark, tmp_path / "job")
    corrections_feed = correction_feed(spark, tmp_path / "corrections")

    def run_batch(
        trades: list[dict], corrections: list[dict], until: str
    ) -> dict[int, bool]:
        feed.deliver(frame(spark, trades), at(until))
        corrections_feed.deliver(
            frame(spark, corrections, "trade_corrections"), at(until)
        )
        finish(job.start(feed.stream(), corrections_feed.stream()))
        rows = spark.read.parquet(job.path).collect()
        assert len(rows) == len({row.deal_id for row in rows})
        return {row.deal_id: row.matched for row in rows}

    corrections = [
        {"correction_id": n, "deal_id": n, "issued_at": at("10:00")} for n in (0, 1)
    ]
    assert run_batch([], corrections, until="10:30") == {}
    assert run_batch([trade("11:00", deal_id=1)], [], until="11:00") == {1: True}
    assert run_batch([], [], until="13:00") == {0: False, 1: True}


def test_matcher_retains_only_trades_within_match_window(spark, tmp_path, feed):
    job = CorrectionMatcher(spark, tmp_path / "job")
    corrections_feed = correction_feed(spark, tmp_path / "corrections")

    def run_batch(trades: list[dict], corrections: list[dict], until: str) -> list[int]:
        feed.deliver(frame(spark, trades), at(until))
        corrections_feed.deliver(
            frame(spark, corrections, "trade_corrections"), at(until)
        )
        finish(query := job.start(feed.stream(), corrections_feed.stream()))
        state_operators = [
            op for batch in query.recentProgress for op in batch.stateOperators
        ]
        assert sum(op.numRowsUpdated for op in state_operators) == 0
        return [row.deal_id for row in job.waiting.read().collect()]

    noon = "2019-12-09 12:00"
    prior_week_trades = [
        trade(f"2019-12-0{day} 12:00", deal_id=day) for day in range(2, 9)
    ]
    corrections = [
        {"correction_id": n, "deal_id": n, "issued_at": at(noon)} for n in (7, 8)
    ]
    assert run_batch(prior_week_trades, [], until=noon) == [8]
    assert run_batch([], corrections, until=noon) == [8]
    resent_trade = trade("2019-12-09 13:00", 2, deal_id=8)
    assert run_batch([resent_trade], corrections, until="2019-12-11 12:00") == []
    results = job.read().select("deal_id", "matched", "price").collect()
    assert sorted(results) == [(7, False, None), (8, True, 1), (8, True, 2)]
    assert job.pending.is_empty()


@pytest.mark.parametrize("job_class", [LiveCandles, BurstCandles, TradeDeduplicator])
def test_single_new_trade_appends_one_row(spark, tmp_path, deliver, job_class):
    job = job_class(spark, tmp_path / "job")
    deliver(
        job, [trade(f"{hour}:00", symbol=s) for hour in range(10, 18) for s in "AB"]
    )
    before = set(job.read().inputFiles())
    deliver(job, [trade("12:00:01", 2)])
    after = set(job.read().inputFiles())
    assert before < after and spark.read.parquet(*after - before).count() == 1


def test_dedup_lookup_avoids_scanning_full_date_partition(spark, tmp_path):
    job = TradeDeduplicator(spark, tmp_path / "job")
    df = frame(spark, [trade("00:00")]).selectExpr(
        "*", "explode(sequence(0, 86399)) AS second"
    )
    trades = df.withColumn(
        "moment", expr("moment + INTERVAL 1 SECOND * (second * 7 % 86400)")
    )
    job.table.append(with_minute(trades))
    candidates = job.stored_near(frame(spark, [trade("12:00:30")]))
    assert len(candidates.collect()) == 60
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 86_400 / 3


def test_batch_is_scanned_only_once_before_deduplication(spark, tmp_path, feed):
    job = TradeDeduplicator(spark, tmp_path / "job")
    for prices in (range(100), range(50, 150)):
        feed.deliver(
            frame(spark, [trade(f"10:{price % 60:02}", price) for price in prices])
        )
        finish(query := job.start(feed.stream()))
        # Spark adds a batch's rows to numInputRows every time the batch is scanned.
        assert sum(batch.numInputRows for batch in query.recentProgress) == 2 * len(
            prices
        )
    assert sorted(row.price for row in job.read().collect()) == list(range(150))


@pytest.mark.parametrize("rows_per_slice", [8, 1_000], ids=["flooded", "quiet"])
def test_edge_case_trades_are_deduplicated_across_batches(
    spark, tmp_path, setting, deliver, rows_per_slice
):
    setting(SLICE_ROWS_SETTING, rows_per_slice)
    job = TradeDeduplicator(spark, tmp_path / "job")
    # Synthetic edge cases: null fields, blank symbols, and distinct trades sharing a deal ID.
    first = [
        trade(None, None, None),
        trade("10:00", 1, "", deal_id=7),
        trade("1899-12-31 12:00"),
    ]
    later = [
        trade(None, 2),
        trade("10:00", 1, " ", deal_id=7),
        trade("10:00", 2, "", deal_id=7),
    ]
    for batch in ([], first * 2, [], (first + later) * 20):
        deliver(job, [row | {"received_at": at("11:00")} for row in batch], "11:00")
    expected_df = frame(spark, first + later).drop("received_at")
    assert_same_tables(job.read().toArrow(), expected_df.toArrow())


def test_job_runs_with_processing_time_trigger(spark, tmp_path, feed):
    job = TradeDeduplicator(spark, tmp_path / "job")
    query = job.start(feed.stream(), every="100 milliseconds")
    try:
        for prices in ([1, 1], [1, 2]):
            feed.deliver(frame(spark, [trade("10:00", price) for price in prices]))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.price for row in job.read().collect()) == [1, 2]
