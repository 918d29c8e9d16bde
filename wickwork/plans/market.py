"""Risk measures, market reports and comparisons between symbols."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import correlation, market, returns, similarity
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_table, read_trades


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_hourly_returns(read_trades(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised (five-minute returns) and Parkinson (range) volatility per symbol."""
    return returns.compute_daily_volatility(read_trades(spark, data_dir))


DAILY_VOLATILITY_SQL = f"""
    SELECT symbol, trade_date, count(r) AS n_returns, sqrt(sum(r * r)) AS realized_vol,
           ln(max(high) / min(low)) / sqrt(4 * ln(2)) AS range_vol
    FROM (SELECT *, candle_start::DATE AS trade_date,
                 ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY candle_start))
                 AS r
          FROM {sql.candles(300_000, sql.POSITIVE_PRICE_TRADES)})
    GROUP BY symbol, trade_date"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times."""
    return returns.compute_max_drawdowns(read_trades(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
    WITH closes AS (
        SELECT symbol, candle_start, close, max(close) OVER ({sql.SERIES_WINDOW}) AS peak
        FROM {sql.candles(60_000, sql.POSITIVE_PRICE_TRADES)}),
    troughs AS (
        SELECT *, 1 - {sql.ratio("close", "peak")} AS drawdown FROM closes
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, candle_start) = 1)
    SELECT symbol, drawdown,
           min(c.candle_start) FILTER (drawdown > 0 AND c.close = t.peak) AS peak_start,
           min(t.candle_start) FILTER (drawdown > 0) AS trough_start,
           min(c.candle_start) FILTER (drawdown > 0 AND c.close >= t.peak
                                       AND c.candle_start > t.candle_start) AS recovery_start
    FROM troughs t JOIN closes c USING (symbol) GROUP BY symbol, drawdown"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers by close-to-close return."""
    return market.rank_top_movers(read_trades(spark, data_dir))


DAILY_TOP_MOVERS_SQL = f"""
    SELECT trade_date, side,
           (row_number() OVER (PARTITION BY trade_date, side
                               ORDER BY abs(change) DESC, symbol))::INT
           AS place, symbol, close, previous_close, change
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
                 {sql.ratio("close", "previous_close")} - 1 AS change,
                 if(change > 0, 'gainer', 'loser') AS side
          FROM {sql.days(sql.POSITIVE_PRICE_TRADES)})
    WHERE change <> 0 QUALIFY place <= 10"""


def opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opening gaps from the previous close and their same-day fill times, if any."""
    return market.find_opening_gaps(read_trades(spark, data_dir))


OPENING_GAPS_SQL = f"""
    SELECT d.symbol, trade_date, previous_close, open,
           min({sql.bucket(300_000)})
           FILTER (sign(price - previous_close) <> sign(open - previous_close)) AS filled_at
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
          FROM {sql.days()} QUALIFY open <> previous_close) d
    JOIN {sql.PRICED_TRADES} t ON t.symbol = d.symbol AND moment::DATE = trade_date
    GROUP BY 1, 2, 3, 4"""


def daily_settlement_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily settlement price from trades in the 30 minutes before 18:00."""
    return market.compute_settlement_prices(read_trades(spark, data_dir))


DAILY_SETTLEMENT_PRICES_SQL = f"""
    SELECT symbol, moment::DATE AS trade_date,
           coalesce(sum(price::DECIMAL(38,4) * weight)::DOUBLE / nullif(sum(weight), 0),
                    last(price ORDER BY {sql.TRADE_ORDER_BY})) AS settlement,
           if(sum(weight) > 0, 'vwap', 'last') AS method, sum(weight)::BIGINT AS window_volume
    FROM (SELECT *, if(moment::TIME >= TIME '17:30', {sql.NON_NEGATIVE_VOLUME}, 0) AS weight
          FROM {sql.PRICED_TRADES} WHERE hour(moment) < 18)
    GROUP BY 1, 2"""


def market_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily trade count, volume and notional to underlying, sector and market level."""
    instruments = read_table(spark, data_dir, "instruments")
    return market.roll_up_activity(read_trades(spark, data_dir), instruments)


MARKET_ACTIVITY_ROLLUP_SQL = f"""
    SELECT trade_date,
           CASE grouping(sector, underlying) WHEN 0 THEN 'underlying' WHEN 1 THEN 'sector'
                ELSE 'market' END AS level,
           sector, underlying, count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols,
           sum(size)::BIGINT AS volume, sum(abs(price)::DECIMAL(38,4) * size * lot) AS notional
    FROM (SELECT moment::DATE AS trade_date, coalesce(sector, 'unknown') AS sector,
                 coalesce(underlying, 'unknown') AS underlying, symbol, price,
                 {sql.NON_NEGATIVE_VOLUME} AS size, coalesce(lot_size, 1) AS lot
          FROM {sql.PRICED_TRADES} LEFT JOIN instruments USING (symbol))
    GROUP BY trade_date, ROLLUP (sector, underlying)"""


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted hourly futures index per sector, with advance/decline counts."""
    instruments = read_table(spark, data_dir, "instruments")
    return market.compute_sector_indices(
        _load_hourly_returns(spark, data_dir), instruments
    )


SECTOR_INDEX_SQL = f"""
    SELECT sector, candle_start, count(*) AS n_symbols, count(*) FILTER (r > 0) AS n_up,
           count(*) FILTER (r < 0) AS n_down,
           100 * exp(sum(avg(r)) OVER (PARTITION BY sector ORDER BY candle_start)) AS index_level
    FROM {sql.HOURLY_RETURNS} JOIN instruments USING (symbol)
    WHERE kind = 'future' AND sector IS NOT NULL AND previous_start + INTERVAL 1 HOUR = candle_start
    GROUP BY sector, candle_start"""


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean volume and median price range per 30-minute time-of-day bucket."""
    return market.compute_seasonality(read_trades(spark, data_dir))


INTRADAY_SEASONALITY_SQL = f"""
    SELECT symbol, strftime(start, '%H%M') AS slot, count(*) AS n_days, avg(size) AS mean_volume,
           median(spread::DOUBLE) AS median_range
    FROM (SELECT symbol, {sql.bucket(1_800_000)} AS start, sum({sql.NON_NEGATIVE_VOLUME}) AS size,
                 max(price) - min(price) AS spread
          FROM {sql.PRICED_TRADES} GROUP BY 1, 2)
    GROUP BY symbol, slot"""


def rolling_market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = "QVKKH0"
) -> DataFrame:
    """Compute each symbol's beta to the benchmark future over a rolling two-week window."""
    return returns.compute_rolling_beta(
        _load_hourly_returns(spark, data_dir), benchmark
    )


ROLLING_MARKET_BETA_SQL = f"""
    WITH moves AS {sql.HOURLY_RETURNS},
    shared AS (
        SELECT own.symbol, candle_start::DATE AS day, own.r AS y, leader.r AS x
        FROM moves own JOIN moves leader USING (candle_start) WHERE leader.symbol = 'QVKKH0')
    SELECT symbol, trade_date, count(*) AS n_hours,
           if(n_hours >= 10 AND min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS beta
    FROM (SELECT DISTINCT symbol, day AS trade_date FROM shared) JOIN shared USING (symbol)
    WHERE day BETWEEN trade_date - 13 AND trade_date GROUP BY symbol, trade_date"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly return correlations for symbol pairs with at least ten overlapping hours."""
    return correlation.correlations(_load_hourly_returns(spark, data_dir))


RETURN_CORRELATIONS_SQL = f"""
    WITH moves AS {sql.HOURLY_RETURNS}
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM moves a JOIN moves b USING (candle_start)
    WHERE a.symbol < b.symbol GROUP BY 1, 2 HAVING n_hours >= 10"""


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.find_correlated_groups(_load_hourly_returns(spark, data_dir))


CORRELATION_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
        FROM ({RETURN_CORRELATIONS_SQL}) WHERE n_hours >= 20 AND correlation > 0.7),
    reached(symbol, member) AS (
        SELECT DISTINCT symbol, symbol FROM {sql.HOURLY_RETURNS}
        UNION SELECT symbol, there FROM reached JOIN links ON member = here)
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size
    FROM reached GROUP BY symbol"""


def similar_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and day, find the five most similar earlier price paths across all symbols."""
    return similarity.find_nearest_earlier_days(
        similarity.compute_day_shapes(read_trades(spark, data_dir))
    )
