"""Bars sampled by trade count, volume or price movement rather than by time."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.bars import (
    bars_by_trade_count,
    bars_by_turnover,
    bars_by_volume,
    build_renko_bricks,
)
from wickwork.operators.range_bars import build_range_bars
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_table, read_trades

_BAR_COLUMNS_SQL = f"symbol, bar_no, min(moment) AS first_moment, max(moment) AS last_moment, {sql.OHLC}"


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of 50 trades each."""
    return bars_by_trade_count(read_trades(spark, data_dir))


TICK_BARS_SQL = f"""
    SELECT {_BAR_COLUMNS_SQL}, count(*) AS n_trades
    FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER_BY}) + 49) // 50
                    AS bar_no
          FROM {sql.PRICED_TRADES})
    GROUP BY symbol, bar_no"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of about 500 contracts each."""
    return bars_by_volume(read_trades(spark, data_dir))


VOLUME_BARS_SQL = f"""
    SELECT {_BAR_COLUMNS_SQL}, sum(volume)::BIGINT AS volume
    FROM (SELECT *, (sum(volume) OVER so_far - volume)::BIGINT // 500 + 1 AS bar_no
          FROM {sql.PRICED_TRADES} WHERE volume > 0
          WINDOW so_far AS (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER_BY}, volume
                            ROWS UNBOUNDED PRECEDING))
    GROUP BY symbol, bar_no"""


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of about 100,000 in turnover (price times volume) each."""
    return bars_by_turnover(read_trades(spark, data_dir))


TURNOVER_BARS_SQL = f"""
    SELECT {_BAR_COLUMNS_SQL}, sum(amount) AS turnover
    FROM (SELECT *, abs(price)::DECIMAL(38,4) * volume AS amount,
                 (floor(sum(amount) OVER so_far - amount)::HUGEINT // 100000 + 1)::BIGINT AS bar_no
          FROM {sql.PRICED_TRADES} WHERE volume > 0
          WINDOW so_far AS (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER_BY}, volume
                            ROWS UNBOUNDED PRECEDING))
    GROUP BY symbol, bar_no"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close once their high-low range reaches 40 ticks."""
    return build_range_bars(
        read_trades(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


RANGE_BARS_SQL = f"""
    WITH RECURSIVE ticks AS MATERIALIZED (
        SELECT symbol, moment::DATE AS trade_date, moment, deal_id, price, 40 * tick_size AS span,
               row_number() OVER (PARTITION BY symbol, moment::DATE ORDER BY {sql.TRADE_ORDER_BY}) AS n
        FROM {sql.PRICED_TRADES} JOIN instruments USING (symbol) WHERE tick_size > 0),
    walk AS (
        SELECT *, 1::BIGINT AS bar_no, price AS top, price AS bottom FROM ticks WHERE n = 1
        UNION ALL
        SELECT t.*, bar_no + (top - bottom >= t.span)::INT,
               if(top - bottom >= t.span, t.price, greatest(top, t.price)),
               if(top - bottom >= t.span, t.price, least(bottom, t.price))
        FROM walk w JOIN ticks t
          ON t.symbol = w.symbol AND t.trade_date = w.trade_date AND t.n = w.n + 1)
    SELECT symbol, trade_date, bar_no, min(moment) AS first_moment, {sql.OHLC},
           count(*) AS n_trades, max(price) - min(price) >= max(span) AS complete
    FROM walk GROUP BY symbol, trade_date, bar_no"""


def renko_bricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 20-tick Renko bricks from five-minute closes, ignoring smaller moves."""
    return build_renko_bricks(
        read_trades(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


RENKO_BRICKS_SQL = f"""
    WITH RECURSIVE closes AS MATERIALIZED (
        SELECT symbol, candle_start, n, (close * 10000::HUGEINT)::BIGINT AS units,
               (tick_size * 200000::HUGEINT)::BIGINT AS brick
        FROM {sql.numbered_candles(300_000)} JOIN instruments USING (symbol) WHERE tick_size > 0),
    walk(symbol, candle_start, n, bricks, top, bottom) AS (
        SELECT symbol, candle_start, n, 0::BIGINT, units, units FROM closes WHERE n = 1
        UNION ALL
        SELECT symbol, candle_start, n, up - down,
               CASE WHEN up > 0 THEN top + up * brick
                    WHEN down > 0 THEN bottom - (down - 1) * brick ELSE top END,
               CASE WHEN up > 0 THEN top + (up - 1) * brick
                    WHEN down > 0 THEN bottom - down * brick ELSE bottom END
        FROM (SELECT c.*, top, bottom, greatest(units - top, 0) // brick AS up,
                     greatest(bottom - units, 0) // brick AS down
              FROM walk w JOIN closes c ON c.symbol = w.symbol AND c.n = w.n + 1))
    SELECT symbol, candle_start, bricks,
           (if(bricks > 0, top, bottom) * 0.0001)::DECIMAL(15,4) AS level
    FROM walk WHERE bricks <> 0"""
