"""Data quality checks and cleansing for the trade feed and published candles."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.jobs.spike_filter import filter_spikes
from wickwork.operators import quality
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_archived_candles, read_table, read_trades
from wickwork.sources.workspace import create_scratch_folder


def dropped_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades the default candle job uses or drops, by arrival date and outcome."""
    return quality.count_trades_by_outcome(read_trades(spark, data_dir))


DROPPED_TRADE_REPORT_SQL = f"""
    SELECT received_at::DATE AS received_date,
           CASE WHEN moment IS NULL THEN 'no_moment'
                WHEN NOT ({sql.DEFAULT_DATE_FILTER}) THEN 'outside_dates'
                WHEN NOT ({sql.DEFAULT_HOUR_FILTER}) THEN 'outside_hours'
                WHEN trim(coalesce(symbol, ''), ' ') = '' THEN 'no_symbol'
                WHEN price IS NULL THEN 'no_price' ELSE 'used' END AS fate,
           count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols,
           sum({sql.NON_NEGATIVE_VOLUME})::BIGINT AS volume
    FROM trades GROUP BY 1, 2"""


def trades_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each deal ID, flagging deals with conflicting duplicates."""
    return quality.deduplicate_trades(read_trades(spark, data_dir))


TRADES_DEDUPLICATED_SQL = """
    SELECT *, count(*) OVER deal AS n_copies,
           count(DISTINCT (symbol, trade_system, moment, price, volume, open_pos, direction))
           OVER deal > 1 AS conflicting
    FROM trades WHERE deal_id IS NOT NULL WINDOW deal AS (PARTITION BY deal_id)
    QUALIFY row_number() OVER (deal ORDER BY received_at DESC, moment DESC, price DESC, volume DESC,
                               open_pos DESC, symbol DESC, trade_system DESC, direction DESC) = 1
    UNION ALL SELECT *, 1, false FROM trades WHERE deal_id IS NULL"""


def deal_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing deal IDs so lost trades can be re-requested before publishing."""
    return quality.find_missing_deal_ranges(read_trades(spark, data_dir))


DEAL_ID_GAPS_SQL = """
    SELECT lower_id + 1 AS gap_from, deal_id - 1 AS gap_to, moment_before, moment_after
    FROM (SELECT deal_id, lag(deal_id) OVER by_id AS lower_id,
                 lag(max(moment)) OVER by_id AS moment_before, min(moment) AS moment_after
          FROM trades WHERE deal_id IS NOT NULL GROUP BY deal_id WINDOW by_id AS (ORDER BY deal_id))
    WHERE lower_id + 1 < deal_id"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps longer than a minute within a trading session, which may indicate outages."""
    sessions = read_table(spark, data_dir, "trading_sessions")
    return quality.find_feed_gaps(read_trades(spark, data_dir), sessions)


FEED_SILENCES_SQL = """
    WITH signs AS (
        SELECT session_id, received_at AS heard
        FROM trades JOIN trading_sessions ON opens_at <= received_at AND received_at < closes_at
        UNION ALL
        SELECT session_id, unnest([opens_at, closes_at])
        FROM trading_sessions WHERE opens_at < closes_at)
    SELECT session_id, lag(heard) OVER (PARTITION BY session_id ORDER BY heard) AS silent_from,
           heard AS silent_to
    FROM signs QUALIFY silent_to > silent_from + INTERVAL 1 MINUTE"""


def candles_without_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles after quarantining prices that are outliers among nearby trades."""
    quarantine_path = f"{create_scratch_folder(spark, 'spikes')}/quarantine"
    return filter_spikes(read_trades(spark, data_dir), quarantine_path)


CANDLES_WITHOUT_SPIKES_SQL = f"""
    WITH marked AS (
        SELECT *, date_trunc('hour', moment) AS candle_start,
               quantile_disc(price, 0.5) OVER around AS middle,
               count(*) OVER around = 11 AND middle > 0 AND abs(price - middle) > 0.05 * middle
               AS is_spike
        FROM {sql.PRICED_TRADES}
        WINDOW around AS (PARTITION BY symbol, moment::DATE ORDER BY {sql.TRADE_ORDER_BY}
                          ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING))
    SELECT symbol, candle_start, {sql.OHLC}, count(*) AS n_trades, max(n_spikes) AS n_spikes
    FROM (SELECT *, count(*) FILTER (is_spike) OVER (PARTITION BY symbol, candle_start) AS n_spikes
          FROM marked)
    WHERE NOT is_spike GROUP BY symbol, candle_start"""


def candle_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit published candles for invalid timestamps, missing or invalid prices, and duplicates."""
    return quality.audit_published_candles(read_archived_candles(spark, data_dir))


CANDLE_ARCHIVE_AUDIT_SQL = f"""
    SELECT symbol, moment, fault, count(*) AS n_rows
    FROM (SELECT symbol, moment, unnest([
              if(start IS NULL, 'bad_moment', NULL),
              if(start <> date_trunc('minute', start), 'off_grid', NULL),
              if(list_count([open_price, high_price, low_price, close_price]) < 4,
                 'missing_price', NULL),
              if(high_price < low_price, 'high_below_low', NULL),
              if(open_price > high_price OR close_price > high_price
                 OR open_price < low_price OR close_price < low_price, 'outside_range', NULL),
              if(n > 1, 'repeated', NULL)]) AS fault
          FROM (SELECT *, {sql.parsed_moment("moment")} AS start,
                       count(*) OVER (PARTITION BY symbol, moment) AS n
                FROM old_candles))
    WHERE fault IS NOT NULL GROUP BY 1, 2, 3"""
