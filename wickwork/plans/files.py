"""The candle job and related pipelines, run against files in a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import HOUR_MS, MINUTE_MS
from wickwork.functions.text import percent_decode
from wickwork.jobs.candle_job import run_candle_job
from wickwork.jobs.config_runs import validate_configs, run_configs
from wickwork.jobs.ingest import TradeIngest
from wickwork.operators.candle_kinds import roll_up_published_candles
from wickwork.operators.candles import (
    format_candles,
    published_candles,
    build_time_candles,
)
from wickwork.operators.quality import diff_rows
from wickwork.operators.trades import filter_nonblank_symbols
from wickwork.parameters import CandleParameters
from wickwork.plans import sql_parts as sql
from wickwork.sources.candle_files import (
    read_candle_files,
    read_partitioned_candles,
    write_candle_files,
)
from wickwork.sources.tables import read_archived_candles, read_table, read_trades
from wickwork.sources.trade_files import read_trade_files, restore_trade_files
from wickwork.sources.workspace import create_scratch_folder


def restored_trade_files(spark: SparkSession, data_dir: str) -> str:
    """Restore trade files from ``trade_lines`` to a scratch directory and return its path."""
    trades_dir = create_scratch_folder(spark, "trade-files")
    restore_trade_files(read_table(spark, data_dir, "trade_lines"), trades_dir)
    return trades_dir


def restore_candle_files(spark: SparkSession, data_dir: str) -> str:
    """Restore candle files from ``old_candles`` to a scratch directory and return its path."""
    return _write_to_scratch_dir(read_archived_candles(spark, data_dir), sort=True)


def _write_to_scratch_dir(candles: DataFrame, sort: bool = False) -> str:
    output_dir = f"{create_scratch_folder(candles.sparkSession, 'candles')}/output"
    write_candle_files(candles, output_dir, sort=sort)
    return output_dir


def candle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade files into one five-minute candle file per symbol and read the output."""
    output_dir = f"{create_scratch_folder(spark, 'candles')}/output"
    run_candle_job(spark, restored_trade_files(spark, data_dir), output_dir=output_dir)
    return read_candle_files(spark, output_dir)


CANDLE_JOB_SQL = sql.published(sql.PARSED_LINES)


def candle_job_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle job over existing output, overwriting only symbols with new candles."""
    output_dir = restore_candle_files(spark, data_dir)
    run_candle_job(spark, restored_trade_files(spark, data_dir), output_dir=output_dir)
    return read_candle_files(spark, output_dir)


def _overwrite_by_symbol_sql(new_candles_sql: str) -> str:
    return f"""
        WITH fresh AS ({new_candles_sql})
        SELECT * FROM fresh
        UNION ALL SELECT * FROM old_candles WHERE symbol NOT IN (SELECT symbol FROM fresh)"""


CANDLE_JOB_REFRESH_SQL = _overwrite_by_symbol_sql(CANDLE_JOB_SQL)


def candle_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each config file, apply defaults and log rejected configs."""
    return validate_configs(read_table(spark, data_dir, "candle_configs")).drop(
        "problem"
    )


CANDLE_CONFIG_CHECK_SQL = f"""
    SELECT config_name, width_ms IS NOT NULL AS is_valid, width_ms, date_from, date_to,
           time_from, time_to
    FROM candle_configs LEFT JOIN {sql.VALID_CONFIGS} USING (config_name)"""


def candle_job_all_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candles for all valid configs in a single pass, partitioned by config name."""
    output_dir = f"{create_scratch_folder(spark, 'candles')}/output"
    run_configs(
        read_trades(spark, data_dir),
        read_table(spark, data_dir, "candle_configs"),
        output_dir,
    )
    return read_partitioned_candles(spark, output_dir, "config_name")


CANDLE_JOB_ALL_CONFIGS_SQL = sql.published_candles_per_config("trades")


def candles_subsecond_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export 250 ms candles for the full history as time-sorted files per symbol."""
    candles = format_candles(
        build_time_candles(
            filter_nonblank_symbols(read_trades(spark, data_dir)), width_ms=250
        )
    )
    return read_candle_files(spark, _write_to_scratch_dir(candles, sort=True))


CANDLES_SUBSECOND_EXPORT_SQL = sql.published("trades", 250, "moment IS NOT NULL")


def candle_output_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the candles published with and without trades that arrive more than a minute late."""
    trades = read_trades(spark, data_dir)
    on_time_trades = trades.filter("received_at <= moment + INTERVAL 1 MINUTE")
    on_time_dir, all_trades_dir = (
        _write_to_scratch_dir(published_candles(df)) for df in (on_time_trades, trades)
    )
    return diff_rows(
        read_candle_files(spark, on_time_dir), read_candle_files(spark, all_trades_dir)
    )


_ON_TIME_TRADES_SQL = (
    "(SELECT * FROM trades WHERE received_at <= moment + INTERVAL 1 MINUTE)"
)
CANDLE_OUTPUT_DIFF_SQL = f"""
    SELECT symbol, moment, open, high, low, close,
           count(*) FILTER (run = 1) AS n_first, count(*) FILTER (run = 2) AS n_second
    FROM (SELECT *, 1 AS run FROM ({sql.published(_ON_TIME_TRADES_SQL)})
          UNION ALL SELECT *, 2 FROM ({sql.published("trades")}))
    GROUP BY ALL HAVING n_first <> n_second"""


def candles_csv_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish candles from the typed trades table with default parameters, one file per symbol."""
    return read_candle_files(
        spark, _write_to_scratch_dir(published_candles(read_trades(spark, data_dir)))
    )


CANDLES_CSV_BY_SYMBOL_SQL = sql.published("trades")


def candles_output_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly candles from the trades table, overwriting only symbols with new candles."""
    output_dir = restore_candle_files(spark, data_dir)
    hourly_params = CandleParameters(width_ms=HOUR_MS)
    write_candle_files(
        published_candles(read_trades(spark, data_dir), hourly_params), output_dir
    )
    return read_candle_files(spark, output_dir)


CANDLES_OUTPUT_REFRESH_SQL = _overwrite_by_symbol_sql(sql.published("trades", HOUR_MS))


def candles_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute session candles for all dates, with each file sorted chronologically."""
    minute_params = CandleParameters(
        width_ms=MINUTE_MS, date_from=date.min, date_to=date.max
    )
    candles = published_candles(read_trades(spark, data_dir), minute_params)
    return read_candle_files(spark, _write_to_scratch_dir(candles, sort=True))


CANDLES_SORTED_SQL = sql.published("trades", MINUTE_MS, sql.DEFAULT_HOUR_FILTER)


def trades_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade files into the eight-column schema, retaining malformed records with nulls."""
    return read_trade_files(spark, restored_trade_files(spark, data_dir))


TRADES_CSV_SCAN_SQL = f"SELECT * EXCLUDE (file_name, n_fields) FROM {sql.PARSED_LINES}"


def trade_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trade files, quarantine invalid records and return line counts by file and status."""
    ingest = TradeIngest(spark, create_scratch_folder(spark, "ingest"))
    ingest.load(restored_trade_files(spark, data_dir))
    # Unsafe characters in the archived file names were percent-encoded during the restore.
    return ingest.counts().withColumn("file_name", percent_decode("file_name"))


TRADE_INGEST_QUARANTINE_SQL = f"""
    SELECT file_name, verdict, count(*) AS n_lines,
           min(moment) FILTER (verdict = 'accepted') AS first_moment,
           max(moment) FILTER (verdict = 'accepted') AS last_moment
    FROM (SELECT *, CASE WHEN n_fields <> 8 THEN 'field_count'
                         WHEN trim(coalesce(symbol, ''), ' ') = '' THEN 'bad_symbol'
                         WHEN moment IS NULL THEN 'bad_moment'
                         WHEN deal_id IS NULL THEN 'bad_deal_id'
                         WHEN price IS NULL THEN 'bad_price' ELSE 'accepted' END AS verdict
          FROM {sql.PARSED_LINES})
    GROUP BY file_name, verdict"""


def candle_archive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read published candle files and roll them up to days, weeks and months."""
    return roll_up_published_candles(
        read_candle_files(spark, restore_candle_files(spark, data_dir))
    )


CANDLE_ARCHIVE_ROLLUP_SQL = f"""
    SELECT symbol, period, date_trunc(period, start)::DATE AS period_start,
           first(open_price ORDER BY moment, open_price) FILTER (open_price IS NOT NULL) AS open,
           max(high_price) AS high, min(low_price) AS low,
           last(close_price ORDER BY moment, close_price) FILTER (close_price IS NOT NULL) AS close,
           count(*) AS n_candles
    FROM (SELECT *, {sql.parsed_moment("moment")} AS start,
                 unnest(['day', 'week', 'month']) AS period
          FROM old_candles)
    WHERE start IS NOT NULL GROUP BY symbol, period, period_start"""
