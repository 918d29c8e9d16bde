"""Individual stages of the candle job, for inspecting intermediate results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions import clock
from wickwork.functions.prices import round_price
from wickwork.functions.text import get_csv_field, split_csv
from wickwork.operators.candles import (
    OHLC,
    build_candles,
    build_symbol_candles,
    published_candles,
    count_candles_by_symbol,
)
from wickwork.operators.trades import (
    as_trades,
    filter_by_parameters,
    with_candle_start,
    filter_by_dates,
    filter_by_hours,
)
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import TRADE_FIELDS, read_table, read_trades

SEVEN_MINUTES_MS = 7 * clock.MINUTE_MS


def parse_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each archived line, for debugging parse failures."""
    raw_timestamp = get_csv_field("fields", TRADE_FIELDS.index("moment"))
    return (
        read_table(spark, data_dir, "trade_lines")
        .withColumn("fields", split_csv("line_text"))
        .select("file_name", "line_no", raw_timestamp.alias("moment_text"))
        .withColumn("moment", clock.parse_timestamp("moment_text"))
    )


PARSE_TRADE_TIME_SQL = f"""
    SELECT *, {sql.parsed_moment("moment_text")} AS moment
    FROM (SELECT file_name, line_no, {sql.CSV_FIELDS}[3] AS moment_text FROM trade_lines)"""


def project_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four columns needed to build candles; the rest are pruned from the scan."""
    trades = read_trades(spark, data_dir)
    return as_trades(
        trades, symbol="symbol", moment="moment", deal_id="deal_id", price="price"
    )


PROJECT_TRADES_SQL = "SELECT symbol, moment, deal_id, price FROM trades"


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades to the default date range."""
    trades = read_trades(spark, data_dir)
    return filter_by_dates(
        trades, DEFAULT_PARAMETERS.date_from, DEFAULT_PARAMETERS.date_to
    )


FILTER_DATE_RANGE_SQL = f"SELECT * FROM trades WHERE {sql.DEFAULT_DATE_FILTER}"


def filter_daily_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades to the default session hours, regardless of date."""
    trades = read_trades(spark, data_dir)
    return filter_by_hours(
        trades, DEFAULT_PARAMETERS.time_from, DEFAULT_PARAMETERS.time_to
    )


FILTER_DAILY_SESSION_SQL = f"SELECT * FROM trades WHERE {sql.DEFAULT_HOUR_FILTER}"


def millis_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add wall-clock milliseconds since midnight to each trade."""
    trades = project_trades(spark, data_dir)
    return trades.withColumn("millis_of_day", clock.millis_of_day("moment"))


MILLIS_OF_DAY_SQL = f"""
    SELECT symbol, moment, deal_id, price, {sql.MILLIS_OF_DAY}::INT AS millis_of_day FROM trades"""


def candle_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign timestamped trades to seven-minute buckets, truncating the last one at midnight."""
    return with_candle_start(project_trades(spark, data_dir), SEVEN_MINUTES_MS)


CANDLE_BUCKET_SQL = f"""
    SELECT symbol, moment, deal_id, price, {sql.bucket(SEVEN_MINUTES_MS)} AS candle_start
    FROM trades WHERE moment IS NOT NULL"""


def session_trade_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades by date range and session hours, then assign them to seven-minute buckets."""
    parameters = CandleParameters(SEVEN_MINUTES_MS, date(2019, 12, 9), date(2020, 1, 8))
    trades = filter_by_parameters(millis_of_day(spark, data_dir), parameters)
    return with_candle_start(trades, parameters.width_ms)


SESSION_TRADE_BUCKETS_SQL = f"""
    SELECT *, {sql.bucket(SEVEN_MINUTES_MS)} AS candle_start FROM ({MILLIS_OF_DAY_SQL})
    WHERE moment >= DATE '2019-12-09' AND moment < DATE '2020-01-08' AND {sql.DEFAULT_HOUR_FILTER}"""


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unformatted five-minute candles with the default parameters, for downstream use."""
    return build_candles(read_trades(spark, data_dir))


OHLC_CANDLES_SQL = f"""
    SELECT symbol, {sql.bucket(300_000)} AS candle_start, {sql.OHLC}
    FROM trades WHERE {sql.DEFAULT_TRADE_FILTER} GROUP BY symbol, candle_start"""


def format_candle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default candle's start as a timestamp and in the published 17-digit format."""
    formatted_start = clock.format_timestamp("candle_start").alias("moment")
    return ohlc_candles(spark, data_dir).select(
        "symbol", "candle_start", formatted_start
    )


FORMAT_CANDLE_TIME_SQL = f"""
    SELECT symbol, candle_start, strftime(candle_start, '%Y%m%d%H%M%S%g') AS moment
    FROM ({OHLC_CANDLES_SQL})"""


def round_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round default candle prices to one decimal as published, keeping the timestamp key."""
    rounded_cols = {col_name: round_price(col_name) for col_name in OHLC}
    return ohlc_candles(spark, data_dir).withColumns(rounded_cols)


ROUND_PRICES_SQL = f"""
    SELECT symbol, candle_start, round(COLUMNS('^(open|high|low|close)$'), 1)::DECIMAL(13,1)
    FROM ({OHLC_CANDLES_SQL})"""


def trim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw symbol with its trimmed, published form and its candle count."""
    symbol_counts = count_candles_by_symbol(ohlc_candles(spark, data_dir))
    return symbol_counts.selectExpr(
        "symbol AS spelling", "trim(symbol) AS symbol", "n_candles"
    )


TRIM_SYMBOL_SQL = f"""
    SELECT spelling, trim(spelling, ' ') AS symbol, count(*) AS n_candles
    FROM (SELECT symbol AS spelling FROM ({OHLC_CANDLES_SQL})) GROUP BY spelling"""


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols published under the default parameters, with each file's row count."""
    return count_candles_by_symbol(published_candles(read_trades(spark, data_dir)))


DISTINCT_SYMBOLS_SQL = f"""
    SELECT symbol, count(*) AS n_candles FROM ({sql.published("trades")}) GROUP BY symbol"""


def filter_symbol(
    spark: SparkSession, data_dir: str, symbol: str = "QVKKH0"
) -> DataFrame:
    """Return the formatted candles for one symbol; the result is empty if it has no trades."""
    return build_symbol_candles(read_trades(spark, data_dir), symbol)


FILTER_SYMBOL_SQL = f"SELECT * FROM ({sql.published('trades')}) WHERE symbol = 'QVKKH0'"
