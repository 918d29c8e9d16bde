"""Tick-level analytics on the trade tape."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import tape
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_trades

_BUCKETED_TRADES = f"""(
    SELECT symbol, moment, deal_id, price, {sql.bucket(300_000)} AS candle_start
    FROM trades WHERE {sql.DEFAULT_TRADE_FILTER})"""
_FULL_CANDLE_WINDOW = f"""PARTITION BY symbol, candle_start ORDER BY {sql.TRADE_ORDER_BY}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"""
_LAST_PRICE_PER_TIMESTAMP = f"""(
    SELECT symbol, moment, last(price ORDER BY {sql.TRADE_ORDER_BY}) AS price
    FROM {sql.PRICED_TRADES} GROUP BY symbol, moment)"""


def trade_candle_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the candle's opening price to each trade that passes the default filters."""
    return tape.enrich_with_candle(read_trades(spark, data_dir)).drop(
        "running_close", "close"
    )


TRADE_CANDLE_OPEN_SQL = f"""
    SELECT *, first_value(price) OVER ({_FULL_CANDLE_WINDOW}) AS open FROM {_BUCKETED_TRADES}"""


def trade_candle_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the candle's running and final close to each trade that passes the default filters."""
    return tape.enrich_with_candle(read_trades(spark, data_dir)).drop("open")


TRADE_CANDLE_CLOSE_SQL = f"""
    SELECT *, max(price) OVER (PARTITION BY symbol, moment, deal_id) AS running_close,
           last_value(price) OVER ({_FULL_CANDLE_WINDOW}) AS close
    FROM {_BUCKETED_TRADES}"""


def trade_running_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the running daily high, low, volume and VWAP to each trade."""
    return tape.enrich_with_running_daily_stats(read_trades(spark, data_dir))


TRADE_RUNNING_DAY_SQL = f"""
    SELECT symbol, moment, deal_id, price, max(price) OVER past AS day_high,
           min(price) OVER past AS day_low, (sum({sql.NON_NEGATIVE_VOLUME}) OVER past)::BIGINT AS day_volume,
           (sum(price::DECIMAL(38,4) * {sql.NON_NEGATIVE_VOLUME}) OVER past)::DOUBLE / nullif(day_volume, 0)
           AS day_vwap
    FROM {sql.PRICED_TRADES} WINDOW past AS (PARTITION BY symbol, moment::DATE ORDER BY moment)"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aggressor-side markouts at one-second, one-minute and five-minute horizons."""
    return tape.compute_markouts(read_trades(spark, data_dir))


TRADE_MARKOUTS_SQL = f"""
    SELECT symbol, trade_date, horizon_seconds, count(*) AS n_trades,
           count(*) FILTER (markout > 0) AS n_favourable, sum(markout) AS total_markout
    FROM (SELECT t.symbol, t.moment::DATE AS trade_date, horizon_seconds,
                 if(direction = 'B', later.price - t.price, t.price - later.price) AS markout
          FROM (SELECT *, unnest([1, 60, 300]) AS horizon_seconds
                FROM {sql.PRICED_TRADES} WHERE direction IN ('B', 'S')) t
          ASOF JOIN {_LAST_PRICE_PER_TIMESTAMP} later
            ON t.symbol = later.symbol AND t.moment + to_seconds(horizon_seconds) >= later.moment)
    GROUP BY 1, 2, 3"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) from irregularly spaced trades."""
    return tape.compute_twap(read_trades(spark, data_dir))


TIME_WEIGHTED_PRICE_SQL = f"""
    WITH spans AS (
        SELECT *, lead(moment) OVER (PARTITION BY symbol ORDER BY moment) AS replaced
        FROM {_LAST_PRICE_PER_TIMESTAMP}),
    shares AS (
        SELECT symbol, candle_start, price,
               epoch_us(least(replaced, candle_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(moment, candle_start)) AS micros
        FROM (SELECT *, unnest(list_distinct([date_trunc('hour', moment),
                                              date_trunc('hour', replaced)])) AS candle_start
              FROM spans))
    SELECT symbol, candle_start, sum(micros) / 1e6 AS covered_seconds,
           sum(price::DECIMAL(38,4) * micros)::DOUBLE / sum(micros) AS twap
    FROM shares GROUP BY symbol, candle_start"""


def daily_spread_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily bid-ask spread from trade prices using Roll's estimator."""
    return tape.estimate_roll_spreads(read_trades(spark, data_dir))


DAILY_SPREAD_ESTIMATE_SQL = f"""
    SELECT symbol, moment::DATE AS trade_date, count(product) AS n_pairs,
           2 * sqrt(nullif(greatest(-avg(product), 0), 0)) AS spread
    FROM (SELECT *, (price - lag(price) OVER w)::DECIMAL(19,4) * (lead(price) OVER w - price)
                    AS product
          FROM {sql.PRICED_TRADES}
          WINDOW w AS (PARTITION BY symbol, moment::DATE ORDER BY {sql.TRADE_ORDER_BY}))
    GROUP BY 1, 2"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume by price level, flagging the level with the highest volume."""
    return tape.compute_volume_profile(read_trades(spark, data_dir))


VOLUME_PROFILE_SQL = f"""
    SELECT *, sum(volume) OVER (of_day ORDER BY price) / sum(volume) OVER of_day
              AS share_at_or_below,
           row_number() OVER (of_day ORDER BY volume DESC, price) = 1 AS is_peak
    FROM (SELECT symbol, moment::DATE AS trade_date, price, count(*) AS n_trades,
                 sum(volume)::BIGINT AS volume
          FROM {sql.PRICED_TRADES} WHERE volume > 0 GROUP BY 1, 2, 3)
    WINDOW of_day AS (PARTITION BY symbol, trade_date)"""
