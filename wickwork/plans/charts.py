"""Technical indicators, patterns and signal backtests over each symbol's full candle history."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import FIVE_MINUTES_MS, HOUR_MS
from wickwork.operators import backtests, indicators, signals
from wickwork.operators.candles import (
    repartition_by_symbol,
    build_time_candles,
    total_volume,
)
from wickwork.operators.trades import filter_positive_prices, filter_priced
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_trades

_NEXT_CANDLE_JOIN = "walk w JOIN candles c ON c.symbol = w.symbol AND c.n = w.n + 1"


def load_chart_candles(spark: SparkSession, data_dir: str, width_ms: int) -> DataFrame:
    """Build candles from all priced trades, without date or session filters."""
    trades = filter_priced(read_trades(spark, data_dir))
    return repartition_by_symbol(build_time_candles(trades, width_ms, total_volume()))


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute Heikin-Ashi candles; each depends recursively on all earlier ones."""
    return indicators.compute_heikin_ashi(
        load_chart_candles(spark, data_dir, FIVE_MINUTES_MS)
    )


HEIKIN_ASHI_CANDLES_SQL = f"""
    WITH RECURSIVE candles AS MATERIALIZED (
        SELECT *, (open + high + low + close)::DOUBLE / 4 AS ha_close
        FROM {sql.numbered_candles(FIVE_MINUTES_MS)}),
    walk AS (
        SELECT *, (open + close)::DOUBLE / 2 AS ha_open FROM candles WHERE n = 1
        UNION ALL SELECT c.*, (ha_open + w.ha_close) / 2 FROM {_NEXT_CANDLE_JOIN})
    SELECT symbol, candle_start, ha_open, greatest(high, ha_open, ha_close) AS ha_high,
           least(low, ha_open, ha_close) AS ha_low, ha_close
    FROM walk"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 periods, two standard deviations) on five-minute closes."""
    return indicators.compute_bollinger_bands(
        load_chart_candles(spark, data_dir, FIVE_MINUTES_MS)
    )


MOVING_AVERAGE_BANDS_SQL = f"""
    SELECT symbol, candle_start, close, if(n >= 20, avg(close) OVER recent, NULL) AS sma,
           sma + 2 * stddev_pop(close) OVER recent AS upper_band,
           sma - 2 * stddev_pop(close) OVER recent AS lower_band
    FROM {sql.numbered_candles(FIVE_MINUTES_MS)} WINDOW recent AS ({sql.SERIES_WINDOW} ROWS 19 PRECEDING)"""


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line on five-minute closes."""
    return indicators.macd(load_chart_candles(spark, data_dir, FIVE_MINUTES_MS))


MACD_LINES_SQL = f"""
    WITH RECURSIVE candles AS MATERIALIZED {sql.numbered_candles(FIVE_MINUTES_MS)},
    walk AS (
        SELECT *, close::DOUBLE AS ema_fast, close::DOUBLE AS ema_slow, 0::DOUBLE AS signal
        FROM candles WHERE n = 1
        UNION ALL
        SELECT c.*, ema_fast + (c.close - ema_fast) * 2 / 13 AS fast,
               ema_slow + (c.close - ema_slow) * 2 / 27 AS slow,
               signal + (fast - slow - signal) * 2 / 10
        FROM {_NEXT_CANDLE_JOIN})
    SELECT symbol, candle_start, close, ema_fast, ema_slow, ema_fast - ema_slow AS macd, signal
    FROM walk"""


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI of hourly closes with Wilder's smoothing."""
    return indicators.compute_rsi(load_chart_candles(spark, data_dir, HOUR_MS))


RELATIVE_STRENGTH_INDEX_SQL = f"""
    WITH RECURSIVE candles AS MATERIALIZED {sql.numbered_candles(HOUR_MS)},
    walk AS (
        SELECT *, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM candles WHERE n = 1
        UNION ALL
        SELECT c.*, (if(c.n <= 15, 14, 13) * gain + greatest(c.close - c.before, 0)) / 14,
               (if(c.n <= 15, 14, 13) * loss + greatest(c.before - c.close, 0)) / 14
        FROM {_NEXT_CANDLE_JOIN})
    SELECT symbol, candle_start, close,
           if(n >= 15, 100 * gain / nullif(gain + loss, 0), NULL) AS rsi
    FROM walk"""


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly true range, including any gap from the previous close, and the ATR."""
    return indicators.compute_atr(load_chart_candles(spark, data_dir, HOUR_MS))


AVERAGE_TRUE_RANGE_SQL = f"""
    WITH RECURSIVE candles AS MATERIALIZED (
        SELECT *, (greatest(high, before) - least(low, before))::DECIMAL(38,4) AS true_range
        FROM {sql.numbered_candles(HOUR_MS)}),
    walk AS (
        SELECT *, true_range::DOUBLE / 14 AS mean FROM candles WHERE n = 1
        UNION ALL
        SELECT c.*, (if(c.n <= 14, 14, 13) * mean + c.true_range) / 14 FROM {_NEXT_CANDLE_JOIN})
    SELECT symbol, candle_start, true_range, if(n >= 14, mean, NULL) AS atr FROM walk"""


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period stochastic oscillator (%K and %D) on hourly candles."""
    return indicators.compute_stochastic(load_chart_candles(spark, data_dir, HOUR_MS))


STOCHASTIC_OSCILLATOR_SQL = f"""
    SELECT *, (percent_k + lag(percent_k) OVER w + lag(percent_k, 2) OVER w) / 3 AS percent_d
    FROM (SELECT symbol, candle_start, close,
                 if(n >= 14, 100, NULL) * ((close - min(low) OVER recent)
                     / nullif(max(high) OVER recent - min(low) OVER recent, 0)) AS percent_k
          FROM {sql.numbered_candles(HOUR_MS)} WINDOW recent AS ({sql.SERIES_WINDOW} ROWS 13 PRECEDING))
    WINDOW w AS ({sql.SERIES_WINDOW})"""


def money_flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume and the 14-period money flow index on hourly candles."""
    return indicators.compute_money_flow(load_chart_candles(spark, data_dir, HOUR_MS))


MONEY_FLOW_LINES_SQL = f"""
    WITH candles AS (
        SELECT symbol, date_trunc('hour', moment) AS candle_start, {sql.OHLC},
               sum({sql.NON_NEGATIVE_VOLUME}) AS size
        FROM {sql.PRICED_TRADES} GROUP BY 1, 2),
    moves AS (
        SELECT *, sign(close - lag(close) OVER w) AS close_move,
               sign(high + low + close - lag(high + low + close) OVER w) AS typical_move,
               abs(high + low + close) / 3 * size AS flow
        FROM candles WINDOW w AS ({sql.SERIES_WINDOW}))
    SELECT symbol, candle_start,
           coalesce(sum(close_move * size) OVER ({sql.SERIES_WINDOW}), 0)::BIGINT AS on_balance_volume,
           if(count(typical_move) OVER recent = 14, 100, NULL)
           * sum(flow * greatest(typical_move, 0)) OVER recent
           / nullif(sum(flow * abs(typical_move)) OVER recent, 0) AS money_flow_index
    FROM moves WINDOW recent AS ({sql.SERIES_WINDOW} ROWS 13 PRECEDING)"""


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute candles that close outside the range of the previous 20 candles."""
    return signals.detect_breakouts(
        load_chart_candles(spark, data_dir, FIVE_MINUTES_MS)
    )


CHANNEL_BREAKOUTS_SQL = f"""
    SELECT symbol, candle_start, if(close > max(high) OVER channel, 'up', 'down') AS side, close,
           max(high) OVER channel AS channel_high, min(low) OVER channel AS channel_low
    FROM {sql.numbered_candles(FIVE_MINUTES_MS)}
    WINDOW channel AS ({sql.SERIES_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY n > 20 AND (close > channel_high OR close < channel_low)"""


def candlestick_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect classic one-, two- and three-candle patterns in hourly candles."""
    return signals.detect_patterns(load_chart_candles(spark, data_dir, HOUR_MS))


CANDLESTICK_PATTERNS_SQL = f"""
    WITH shaped AS (
        SELECT *, greatest(open, close) AS top, least(open, close) AS bottom, top - bottom AS body,
               sign(close - open) AS way, sign(close - before) AS step
        FROM {sql.numbered_candles(HOUR_MS)}),
    compared AS (
        SELECT *, way * lag(way) OVER w = -1 AND body > lag(body) OVER w
                  AND top >= lag(top) OVER w AND bottom <= lag(bottom) OVER w AS engulfs,
               way + lag(way) OVER w + lag(way, 2) OVER w + step + lag(step) OVER w AS march
        FROM shaped WINDOW w AS ({sql.SERIES_WINDOW}))
    SELECT symbol, candle_start, unnest(list_distinct([
        if(body * 10 <= high - low, 'doji', NULL),
        if(body > 0 AND bottom - low >= 2 * body AND high - top <= body, 'hammer', NULL),
        if(body > 0 AND high - top >= 2 * body AND bottom - low <= body, 'shooting_star', NULL),
        if(engulfs, if(way = 1, 'bullish_engulfing', 'bearish_engulfing'), NULL),
        CASE march WHEN 5 THEN 'three_soldiers' WHEN -5 THEN 'three_crows' END])) AS pattern
    FROM compared WHERE high > low"""


def candle_sequence_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forward returns for each sequence of three up, down or flat five-minute candles."""
    trades = filter_positive_prices(read_trades(spark, data_dir))
    return signals.compute_sequence_outcomes(
        repartition_by_symbol(build_time_candles(trades, FIVE_MINUTES_MS))
    )


CANDLE_SEQUENCE_OUTCOMES_SQL = f"""
    WITH lettered AS (
        SELECT *, ['D', 'F', 'U'][sign(close - open) + 2] AS letter
        FROM {sql.candles(FIVE_MINUTES_MS, sql.POSITIVE_PRICE_TRADES)}),
    cases AS (
        SELECT lag(letter, 2) OVER w || lag(letter) OVER w || letter AS shape, close,
               [lead(close) OVER w, lead(close, 3) OVER w, lead(close, 12) OVER w] AS laters
        FROM lettered WINDOW w AS ({sql.SERIES_WINDOW}))
    SELECT shape, horizon, count(*) AS n_cases, count(*) FILTER (later > close) AS n_up,
           avg(later / close - 1) AS mean_return
    FROM (SELECT shape, close, unnest([1, 3, 12]) AS horizon, unnest(laters) AS later FROM cases)
    WHERE shape IS NOT NULL AND later IS NOT NULL GROUP BY shape, horizon"""


def crossover_signal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest moving-average crossovers on five-minute candles over a grid of window lengths."""
    return signals.backtest_crossovers(
        load_chart_candles(spark, data_dir, FIVE_MINUTES_MS)
    )


def _crossover_sql(fast_period: int, slow_period: int) -> str:
    return f"""
        SELECT symbol, {fast_period} AS fast, {slow_period} AS slow, count(move) AS n_steps,
               sum(signal * move) AS points, count(*) FILTER (signal <> next_signal) AS n_switches
        FROM (SELECT *, lead(close) OVER ({sql.SERIES_WINDOW}) - close AS move,
                     lead(signal) OVER ({sql.SERIES_WINDOW}) AS next_signal
              FROM (SELECT *,
                           sign({slow_period} * sum(close) OVER ({sql.SERIES_WINDOW} ROWS {fast_period - 1} PRECEDING)
                                - {fast_period} * sum(close) OVER ({sql.SERIES_WINDOW} ROWS {slow_period - 1} PRECEDING))
                           AS signal
                    FROM {sql.numbered_candles(FIVE_MINUTES_MS)} QUALIFY n >= {slow_period}))
        GROUP BY symbol HAVING n_steps > 0"""


CROSSOVER_SIGNAL_RESULTS_SQL = " UNION ALL ".join(
    _crossover_sql(fast, slow) for fast in (3, 5, 10) for slow in (20, 50)
)


def stop_target_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long entry at each five-minute close with a 1% stop-loss and profit target."""
    return backtests.backtest_stop_target(read_trades(spark, data_dir))


STOP_TARGET_BACKTEST_SQL = f"""
    WITH later AS (
        SELECT c.symbol, candle_start, close AS entry_price, moment, price,
               CASE WHEN price * 100::HUGEINT >= close * 101::HUGEINT THEN 'target'
                    WHEN price * 100::HUGEINT <= close * 99::HUGEINT THEN 'stop'
                    ELSE 'day_end' END AS outcome,
               row_number() OVER (PARTITION BY c.symbol, candle_start ORDER BY {sql.TRADE_ORDER_BY}) n
        FROM {sql.candles(FIVE_MINUTES_MS, sql.POSITIVE_PRICE_TRADES)} c JOIN {sql.POSITIVE_PRICE_TRADES} t
          ON t.symbol = c.symbol AND moment::DATE = candle_start::DATE
         AND moment >= candle_start + INTERVAL 5 MINUTE)
    SELECT symbol, candle_start, entry_price, outcome, moment AS exit_moment, price AS exit_price,
           (price - entry_price)::DECIMAL(15,4) AS points
    FROM later
    QUALIFY row_number() OVER (PARTITION BY symbol, candle_start
                               ORDER BY outcome = 'day_end', if(outcome = 'day_end', -n, n)) = 1"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return backtests.value_at_risk(load_chart_candles(spark, data_dir, HOUR_MS))


VALUE_AT_RISK_BACKTEST_SQL = f"""
    SELECT symbol, candle_start, side, loss, worst[5] AS value_at_risk,
           list_avg(worst) AS expected_shortfall, loss > worst[5] AS breached
    FROM (SELECT *, CASE WHEN count(*) OVER w = 100
                         THEN list_reverse_sort(list(loss) OVER w)[:5] END AS worst
          FROM (SELECT symbol, candle_start, unnest(['long', 'short']) AS side,
                       unnest([before - close, close - before])::DECIMAL(38,4) AS loss
                FROM {sql.numbered_candles(HOUR_MS)} WHERE n > 1)
          WINDOW w AS (PARTITION BY symbol, side ORDER BY candle_start
                       ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))"""
