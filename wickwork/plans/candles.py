"""Candle queries with aggregations, intervals, calendars and grouping keys beyond the candle job's."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import HOUR_MS
from wickwork.operators import candle_kinds, instruments
from wickwork.plans import sql_parts as sql
from wickwork.sources.tables import read_table, read_trades
from wickwork.sources.workspace import create_scratch_folder


def event_value_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles per event type; OHLC aggregation applies to any keyed time series."""
    events = read_table(spark, data_dir, "events")
    candles = candle_kinds.build_series_candles(
        events,
        HOUR_MS,
        key="event_type",
        moment="ts",
        tie_break="event_id",
        value="value",
    )
    return candles.withColumnRenamed("n_values", "n_events")


EVENT_VALUE_CANDLES_SQL = """
    SELECT event_type AS symbol, date_trunc('hour', ts) AS candle_start,
           first(value ORDER BY ts, event_id, value) AS open, max(value) AS high, min(value) AS low,
           last(value ORDER BY ts, event_id, value) AS close, count(*) AS n_events
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY 1, 2"""


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles with trade count, volume, turnover and VWAP."""
    return candle_kinds.build_volume_candles(read_trades(spark, data_dir))


OHLCV_CANDLES_SQL = f"""
    SELECT *, turnover::DOUBLE / nullif(volume, 0) AS vwap
    FROM (SELECT symbol, {sql.bucket(60_000)} AS candle_start, {sql.OHLC}, count(*) AS n_trades,
                 sum({sql.NON_NEGATIVE_VOLUME})::BIGINT AS volume,
                 sum(price::DECIMAL(38,4) * {sql.NON_NEGATIVE_VOLUME}) AS turnover
          FROM {sql.PRICED_TRADES} GROUP BY symbol, candle_start)"""


def order_flow_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute buy and sell volume, with the cumulative volume delta for each day."""
    return candle_kinds.order_flow(read_trades(spark, data_dir))


ORDER_FLOW_CANDLES_SQL = f"""
    SELECT *, buy_volume - sell_volume AS delta,
           (sum(buy_volume - sell_volume)
            OVER (PARTITION BY symbol, candle_start::DATE ORDER BY candle_start))::BIGINT
           AS day_delta
    FROM (SELECT symbol, {sql.bucket(300_000)} AS candle_start,
                 sum(if(direction = 'B', {sql.NON_NEGATIVE_VOLUME}, 0))::BIGINT AS buy_volume,
                 sum(if(direction = 'S', {sql.NON_NEGATIVE_VOLUME}, 0))::BIGINT AS sell_volume,
                 sum(if(direction IN ('B', 'S'), 0, {sql.NON_NEGATIVE_VOLUME}))::BIGINT AS other_volume
          FROM trades WHERE symbol IS NOT NULL AND moment IS NOT NULL GROUP BY 1, 2)"""


def open_interest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly open interest candles with the change from the previous candle."""
    return candle_kinds.build_open_interest_candles(read_trades(spark, data_dir))


OPEN_INTEREST_CANDLES_SQL = f"""
    WITH positions AS (
        SELECT symbol, moment, deal_id, open_pos AS price FROM trades
        WHERE symbol IS NOT NULL AND moment IS NOT NULL AND open_pos IS NOT NULL)
    SELECT * EXCLUDE (n_trades), close::BIGINT - lag(close) OVER ({sql.SERIES_WINDOW}) AS change
    FROM {sql.candles(HOUR_MS, "positions")}"""


def candles_multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candles at standard widths (one minute to one day) to a table partitioned by width."""
    candles = candle_kinds.build_multi_width_candles(read_trades(spark, data_dir))
    table_path = f"{create_scratch_folder(spark, 'charts')}/candles"
    candles.write.partitionBy("width_ms").parquet(table_path)
    return (
        spark.read.schema(candles.schema)
        .parquet(table_path)
        .selectExpr(*candles.columns)
    )


CANDLES_MULTI_WIDTH_SQL = " UNION ALL ".join(
    f"SELECT {width_ms}::BIGINT AS width_ms, * FROM {sql.candles(width_ms)}"
    for width_ms in (60_000, 300_000, 900_000, 3_600_000, 86_400_000)
)


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session candles for each day with trades, forward-filling gaps with the last close."""
    return candle_kinds.build_gap_filled_candles(read_trades(spark, data_dir))


CANDLES_GAP_FILLED_SQL = f"""
    WITH session AS (SELECT * FROM {sql.PRICED_TRADES} WHERE {sql.DEFAULT_HOUR_FILTER}),
    traded AS {sql.candles(300_000, "session")},
    grid AS (
        SELECT symbol, unnest(generate_series(min(candle_start), day + INTERVAL '17:55:00',
                                              INTERVAL 5 MINUTE)) AS slot
        FROM (SELECT *, candle_start::DATE AS day FROM traded) GROUP BY symbol, day)
    SELECT grid.symbol, slot AS candle_start,
           if(slot = traded.candle_start, open, close) AS open,
           if(slot = traded.candle_start, high, close) AS high,
           if(slot = traded.candle_start, low, close) AS low, close,
           if(slot = traded.candle_start, n_trades, 0) AS n_trades
    FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot >= traded.candle_start"""


def candles_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one candle per symbol and exchange session, including short and overnight sessions."""
    sessions = read_table(spark, data_dir, "trading_sessions")
    return candle_kinds.build_session_candles(read_trades(spark, data_dir), sessions)


CANDLES_BY_SESSION_SQL = f"""
    SELECT symbol, session_id, trade_date, session_name, {sql.OHLC}, count(*) AS n_trades,
           sum({sql.NON_NEGATIVE_VOLUME})::BIGINT AS volume
    FROM {sql.PRICED_TRADES} JOIN trading_sessions ON opens_at <= moment AND moment < closes_at
    GROUP BY 1, 2, 3, 4"""


def candles_by_booking_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles by booking date; evening sessions belong to the next trading day."""
    sessions = read_table(spark, data_dir, "trading_sessions")
    return candle_kinds.build_booking_date_candles(
        read_trades(spark, data_dir), sessions
    )


CANDLES_BY_BOOKING_DATE_SQL = f"""
    SELECT symbol, trade_date, min(moment) AS first_moment, max(moment) AS last_moment, {sql.OHLC},
           count(*) AS n_trades, sum({sql.NON_NEGATIVE_VOLUME})::BIGINT AS volume
    FROM (SELECT *, (SELECT min(trade_date) FROM trading_sessions
                     WHERE opens_at <= moment AND moment < closes_at) AS trade_date
          FROM {sql.PRICED_TRADES})
    WHERE trade_date IS NOT NULL GROUP BY 1, 2"""


def calendar_spread_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles of the spread between consecutive futures expiries per underlying."""
    instruments_df = read_table(spark, data_dir, "instruments")
    return instruments.build_spread_candles(
        read_trades(spark, data_dir), instruments_df
    )


CALENDAR_SPREAD_CANDLES_SQL = f"""
    WITH pairs AS (
        SELECT underlying, symbol AS near_symbol,
               lead(symbol) OVER (PARTITION BY underlying ORDER BY expiry, symbol) AS far_symbol
        FROM instruments WHERE kind = 'future' AND expiry IS NOT NULL),
    prices AS (
        SELECT symbol, moment, moment::DATE AS day, last(price ORDER BY {sql.TRADE_ORDER_BY}) AS price
        FROM {sql.PRICED_TRADES} GROUP BY 1, 2),
    points AS (
        SELECT m.*, (f.price - n.price)::DECIMAL(38,4) AS gap
        FROM (SELECT DISTINCT pairs.*, moment, day
              FROM pairs, unnest([near_symbol, far_symbol]) legs(leg), prices WHERE symbol = leg) m
        ASOF JOIN prices n ON n.symbol = near_symbol AND n.day = m.day AND m.moment >= n.moment
        ASOF JOIN prices f ON f.symbol = far_symbol AND f.day = m.day AND m.moment >= f.moment)
    SELECT underlying, near_symbol, far_symbol, date_trunc('hour', moment) AS candle_start,
           arg_min(gap, moment) AS open, max(gap) AS high, min(gap) AS low,
           arg_max(gap, moment) AS close, count(*) AS n_points
    FROM points GROUP BY 1, 2, 3, 4"""


def candles_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles over a 15-minute sliding window with a five-minute slide interval."""
    return candle_kinds.build_sliding_candles(read_trades(spark, data_dir))


CANDLES_SLIDING_SQL = f"""
    SELECT symbol, {sql.bucket(300_000)} - to_minutes(back) AS window_start, {sql.OHLC},
           count(*) AS n_trades
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {sql.PRICED_TRADES}) GROUP BY 1, 2"""


def continuous_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily continuous futures series per underlying, back-adjusted at each roll."""
    instruments_df = read_table(spark, data_dir, "instruments")
    return instruments.build_continuous_series(
        read_trades(spark, data_dir), instruments_df
    )


CONTINUOUS_CONTRACT_SQL = f"""
    WITH closes AS (
        SELECT * FROM {sql.days()} JOIN instruments USING (symbol)
        WHERE kind = 'future' AND expiry > trade_date),
    front AS (
        SELECT * FROM closes
        QUALIFY row_number() OVER (PARTITION BY underlying, trade_date
                                   ORDER BY expiry, symbol) = 1),
    chained AS (
        SELECT *, lag(trade_date) OVER by_date AS last_date, lag(close) OVER by_date AS last_close
        FROM front WINDOW by_date AS (PARTITION BY underlying ORDER BY trade_date)),
    gaps AS (
        SELECT c.underlying, c.trade_date, c.symbol, c.close,
               coalesce(own.close - last_close, 0)::DECIMAL(38,4) AS roll_gap
        FROM chained c LEFT JOIN closes own ON own.symbol = c.symbol AND own.trade_date = last_date)
    SELECT *, close + coalesce(sum(roll_gap) OVER (
               PARTITION BY underlying ORDER BY trade_date
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adjusted_close
    FROM gaps"""


def candles_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles, mapping each instrument's former symbols to its current symbol."""
    renames = read_table(spark, data_dir, "symbol_renames")
    return instruments.build_daily_candles_by_current_symbol(
        read_trades(spark, data_dir), renames
    )


CANDLES_ACROSS_RENAMES_SQL = f"""
    WITH RECURSIVE reached(origin, name) AS (
        SELECT old_symbol, new_symbol FROM symbol_renames
        UNION SELECT origin, new_symbol FROM reached JOIN symbol_renames ON name = old_symbol),
    ends AS (SELECT * FROM reached WHERE name NOT IN (SELECT old_symbol FROM symbol_renames))
    SELECT coalesce(name, t.symbol) AS symbol, moment::DATE AS trade_date, {sql.OHLC},
           count(*) AS n_trades, count(DISTINCT t.symbol) AS n_names
    FROM {sql.PRICED_TRADES} t LEFT JOIN ends ON t.symbol = origin GROUP BY 1, 2"""
