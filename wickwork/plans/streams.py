"""Plans that run the streaming jobs on historical data.

Tables are replayed as streams in arrival order. Each job stops after a batch of input and
resumes from its checkpoint for the next one.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickwork.plans import sql_parts as sql
from wickwork.plans.files import restored_trade_files
from wickwork.sources.location import HadoopPath
from wickwork.sources.tables import read_table, read_trades
from wickwork.sources.trade_files import stream_trade_files
from wickwork.sources.workspace import create_scratch_folder
from wickwork.streaming.alerts import PriceBandAlerts
from wickwork.streaming.bursts import BurstCandles
from wickwork.streaming.closed_candles import ClosedCandles
from wickwork.streaming.correction_matches import CorrectionMatcher
from wickwork.streaming.distinct_trades import TradeDeduplicator
from wickwork.streaming.feeds import correction_feed, replay, trade_feed
from wickwork.streaming.live_candles import LiveCandles
from wickwork.streaming.running import finish, run_one_batch, create_stateful_session
from wickwork.streaming.ticker_board import TickerBoard

_FILE_BATCHES = 3


def _replay_trades(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery | list[StreamingQuery]],
) -> None:
    feed = trade_feed(spark, create_scratch_folder(spark, "trade-feed"))
    replay(
        {feed: read_trades(spark, data_dir)}, lambda: finish(start_job(feed.stream()))
    )


def stream_candle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update formatted candles as trade files arrive in a directory."""
    input_dir = restored_trade_files(spark, data_dir)
    files_per_batch = math.ceil(HadoopPath(spark, input_dir).count() / _FILE_BATCHES)
    job = LiveCandles(spark, create_scratch_folder(spark, "live-candles"))
    trades = stream_trade_files(spark, input_dir, files_per_batch)
    run_one_batch(lambda trigger_interval: job.start(trades, trigger_interval))
    finish(job.start(trades))
    return job.read()


STREAM_CANDLE_JOB_SQL = sql.published(sql.PARSED_LINES)


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each one-minute candle once, after a 30-second grace period; quarantine late trades."""
    job = ClosedCandles(spark, create_scratch_folder(spark, "closed-candles"))
    _replay_trades(create_stateful_session(spark), data_dir, job.start)
    return job.read()


STREAM_CLOSED_CANDLES_SQL = f"""
    WITH on_time AS (
        SELECT * FROM {sql.PRICED_TRADES}
        WHERE received_at < date_trunc('minute', moment) + INTERVAL 90 SECOND)
    SELECT * FROM {sql.candles(60_000, "on_time")}"""


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered trades so that each trade is emitted exactly once."""
    job = TradeDeduplicator(spark, create_scratch_folder(spark, "distinct-trades"))
    _replay_trades(spark, data_dir, job.start)
    return job.read()


STREAM_TRADE_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM trades"


def stream_ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ticker board with each symbol's latest daily candle and previous close."""
    job = TickerBoard(spark, create_scratch_folder(spark, "ticker-board"))
    _replay_trades(spark, data_dir, job.start)
    return job.read()


STREAM_TICKER_BOARD_SQL = f"""
    SELECT *, lead(close) OVER newest_first AS previous_close
    FROM (SELECT symbol, max(moment) AS last_moment, {sql.OHLC}, sum({sql.NON_NEGATIVE_VOLUME})::BIGINT AS volume
          FROM {sql.PRICED_TRADES} GROUP BY symbol, moment::DATE)
    WINDOW newest_first AS (PARTITION BY symbol ORDER BY last_moment DESC)
    QUALIFY row_number() OVER newest_first = 1"""


def stream_price_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each futures trade more than five percent from the previous close."""
    job = PriceBandAlerts(spark, create_scratch_folder(spark, "price-alerts"))
    job.store_closes(
        read_trades(spark, data_dir), read_table(spark, data_dir, "instruments")
    )
    _replay_trades(spark, data_dir, job.start)
    return job.read()


STREAM_PRICE_BAND_ALERTS_SQL = f"""
    SELECT t.symbol, moment, deal_id, price, close AS previous_close,
           if(price > close, 'above', 'below') AS side
    FROM {sql.PRICED_TRADES} t ASOF JOIN {sql.days()} d
      ON t.symbol = d.symbol AND moment::DATE > trade_date
    WHERE t.symbol IN (SELECT symbol FROM instruments WHERE kind = 'future')
      AND close > 0 AND abs(price - close) > 0.05 * close"""


def stream_burst_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per trading burst, sessionized with a one-minute inactivity gap."""
    job = BurstCandles(spark, create_scratch_folder(spark, "bursts"))
    _replay_trades(spark, data_dir, job.start)
    return job.read()


STREAM_BURST_CANDLES_SQL = f"""
    SELECT symbol, min(moment) AS first_moment, max(moment) AS last_moment, {sql.OHLC},
           count(*) AS n_trades
    FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY moment)
                    AS burst
          FROM (SELECT *, moment > lag(moment) OVER (PARTITION BY symbol ORDER BY moment)
                                   + INTERVAL 60 SECOND AS after_silence
                FROM {sql.PRICED_TRADES}))
    GROUP BY symbol, burst"""


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the correction and trade streams, and report unmatched corrections."""
    job = CorrectionMatcher(spark, create_scratch_folder(spark, "correction-matches"))
    trades = trade_feed(spark, create_scratch_folder(spark, "trade-feed"))
    corrections = correction_feed(
        spark, create_scratch_folder(spark, "correction-feed")
    )
    history_by_feed = {
        trades: read_trades(spark, data_dir),
        corrections: read_table(spark, data_dir, "trade_corrections"),
    }
    replay(
        history_by_feed,
        lambda: finish(job.start(trades.stream(), corrections.stream())),
    )
    return job.read()


STREAM_CORRECTION_MATCHES_SQL = """
    SELECT correction_id, c.deal_id, kind, received_at IS NOT NULL AS matched, symbol, price,
           received_at
    FROM (SELECT DISTINCT correction_id, deal_id, kind, issued_at FROM trade_corrections) c
    LEFT JOIN trades t ON c.deal_id = t.deal_id
     AND received_at BETWEEN issued_at - INTERVAL 24 HOUR AND issued_at + INTERVAL 1 HOUR"""
