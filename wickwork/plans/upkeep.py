"""Maintenance of stored trade and candle tables. Each plan builds its table in scratch space."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import FIVE_MINUTES_MS, HOUR_MS
from wickwork.jobs.candle_history import CandleHistory
from wickwork.jobs.candle_store import CandleStore
from wickwork.jobs.trade_store import TradeStore
from wickwork.operators.candles import OHLC
from wickwork.operators.trades import in_date_range, filter_priced
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_table, read_trades
from wickwork.sources.workspace import create_scratch_folder

_CANDLE_COLUMNS = ("symbol", "candle_start", *OHLC, "n_trades")
_BATCH_CUTOFF_DATES = (date(2019, 12, 6), date(2019, 12, 18), date(2020, 1, 8))


def trade_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trades and merge the exchange's cancellations and amendments into the table."""
    store = TradeStore(spark, create_scratch_folder(spark, "trades"))
    store.load(read_trades(spark, data_dir))
    store.merge_corrections(read_table(spark, data_dir, "trade_corrections"))
    return store.trades().selectExpr(
        "symbol", "moment", "deal_id", "price", "volume", "amended"
    )


TRADE_CORRECTIONS_MERGE_SQL = f"SELECT * FROM {sql.CORRECTED_TRADES}"


def candles_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candles in four batches split by arrival date; late trades update existing candles."""
    store = CandleStore(spark, create_scratch_folder(spark, "candles"), FIVE_MINUTES_MS)
    trades = filter_priced(read_trades(spark, data_dir))
    for batch_id, (start, end) in enumerate(
        pairwise((date.min, *_BATCH_CUTOFF_DATES, date.max)), start=1
    ):
        store.apply_batch(
            trades.filter(in_date_range(start, end, "received_at")), batch_id
        )
    return store.candles().selectExpr(*_CANDLE_COLUMNS, "first_batch", "last_batch")


CANDLES_INCREMENTAL_UPSERT_SQL = f"""
    SELECT symbol, {sql.bucket(FIVE_MINUTES_MS)} AS candle_start, {sql.OHLC}, count(*) AS n_trades,
           min(batch) AS first_batch, max(batch) AS last_batch
    FROM (SELECT *, CASE WHEN received_at < DATE '2019-12-06' THEN 1
                         WHEN received_at < DATE '2019-12-18' THEN 2
                         WHEN received_at < DATE '2020-01-08' THEN 3 ELSE 4 END AS batch
          FROM {sql.PRICED_TRADES})
    GROUP BY symbol, candle_start"""


def candles_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored candles after trade corrections and publish the list of changed candles."""
    scratch_dir = create_scratch_folder(spark, "restatement")
    store = CandleStore(spark, f"{scratch_dir}/candles", FIVE_MINUTES_MS)
    trades = read_trades(spark, data_dir)
    store.apply_batch(filter_priced(trades), batch_id=1)
    corrections = read_table(spark, data_dir, "trade_corrections")
    return store.restate(trades, corrections, f"{scratch_dir}/changes")


CANDLES_RESTATED_SQL = f"""
    WITH corrected AS (
        SELECT * FROM {sql.CORRECTED_TRADES}
        WHERE symbol IS NOT NULL AND moment IS NOT NULL AND price IS NOT NULL)
    SELECT symbol, candle_start,
           CASE WHEN b.open IS NULL THEN 'inserted' WHEN a.open IS NULL THEN 'deleted'
                ELSE 'updated' END AS change,
           a.open, a.high, a.low, a.close
    FROM {sql.candles(FIVE_MINUTES_MS)} b
    FULL JOIN {sql.candles(FIVE_MINUTES_MS, "corrected")} a USING (symbol, candle_start)
    WHERE [a.open, a.high, a.low, a.close] IS DISTINCT FROM [b.open, b.high, b.low, b.close]"""


def candles_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twelve days of a candle table to include late trades; other dates are unchanged."""
    store = CandleStore(spark, create_scratch_folder(spark, "candles"), HOUR_MS)
    trades = filter_priced(read_trades(spark, data_dir))
    store.apply_batch(trades.filter("DATE(received_at) <= DATE(moment)"), batch_id=1)
    store.backfill(trades, date(2019, 12, 9), date(2019, 12, 21))
    return store.candles().selectExpr(*_CANDLE_COLUMNS, "rebuilt")


CANDLES_DATE_BACKFILL_SQL = f"""
    SELECT symbol, date_trunc('hour', moment) AS candle_start, {sql.OHLC}, count(*) AS n_trades,
           rebuilt
    FROM (SELECT *, moment >= DATE '2019-12-09' AND moment < DATE '2019-12-21' AS rebuilt
          FROM {sql.PRICED_TRADES})
    WHERE rebuilt OR received_at::DATE <= moment::DATE GROUP BY symbol, candle_start, rebuilt"""


def candle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each five-minute candle with its validity interval (SCD Type 2)."""
    history = CandleHistory(
        spark, create_scratch_folder(spark, "candle-history"), FIVE_MINUTES_MS
    )
    history.rebuild(
        read_trades(spark, data_dir), read_table(spark, data_dir, "trade_corrections")
    )
    return history.versions()


CANDLE_VERSIONS_SQL = f"""
    WITH t AS (
        SELECT DISTINCT symbol, {sql.bucket(FIVE_MINUTES_MS)} AS candle_start, moment, deal_id,
               price, received_at
        FROM trades WHERE symbol IS NOT NULL AND moment IS NOT NULL),
    c AS (
        SELECT * FROM trade_corrections WHERE kind IN ('cancel', 'amend')
        QUALIFY row_number() OVER (PARTITION BY deal_id, issued_at ORDER BY -correction_id) = 1),
    instants AS (
        SELECT symbol, candle_start, received_at AS instant FROM t
        UNION SELECT symbol, candle_start, issued_at FROM t JOIN c USING (deal_id)),
    known AS (
        SELECT symbol, candle_start, instant, moment, k.deal_id, coalesce(new_price, price) AS price
        FROM (FROM instants JOIN t USING (symbol, candle_start) WHERE received_at <= instant) k
        ASOF LEFT JOIN c ON k.deal_id = c.deal_id AND instant >= issued_at
        WHERE kind IS DISTINCT FROM 'cancel'),
    changes AS (
        SELECT *, [open, high, low, close] AS prices
        FROM instants LEFT JOIN (
            SELECT symbol, candle_start, instant, {sql.OHLC} FROM known
            WHERE price IS NOT NULL GROUP BY 1, 2, 3) USING (symbol, candle_start, instant)
        QUALIFY prices IS DISTINCT FROM
                lag(prices) OVER (PARTITION BY symbol, candle_start ORDER BY instant))
    SELECT symbol, candle_start, instant AS valid_from,
           lead(instant) OVER (PARTITION BY symbol, candle_start ORDER BY instant) AS valid_to,
           open, high, low, close
    FROM changes QUALIFY open IS NOT NULL"""
