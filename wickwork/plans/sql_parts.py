"""SQL fragments shared by the ``*_SQL`` reference queries defined alongside the plans.

Each query expresses a plan's expected result in plain DuckDB SQL and is not designed to scale.
The tests run the plan and its query on the same tables and compare the results.
"""

TRADE_ORDER_BY = "moment, deal_id NULLS FIRST, price NULLS FIRST"
NON_NEGATIVE_VOLUME = "greatest(coalesce(volume, 0), 0)"
SERIES_WINDOW = "PARTITION BY symbol ORDER BY candle_start"

PRICED_TRADES = """(SELECT * FROM trades
             WHERE symbol IS NOT NULL AND moment IS NOT NULL AND price IS NOT NULL)"""
POSITIVE_PRICE_TRADES = f"(SELECT * FROM {PRICED_TRADES} WHERE price > 0)"

OHLC = f"""first(price ORDER BY {TRADE_ORDER_BY}) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY {TRADE_ORDER_BY}) AS close"""

DEFAULT_DATE_FILTER = "moment >= DATE '1900-01-01' AND moment < DATE '2020-01-01'"
DEFAULT_HOUR_FILTER = "hour(moment) BETWEEN 10 AND 17"
DEFAULT_TRADE_FILTER = f"{DEFAULT_DATE_FILTER} AND {DEFAULT_HOUR_FILTER}"

MILLIS_OF_DAY = (
    "(hour(moment) * 3600000 + minute(moment) * 60000 + millisecond(moment))"
)


def bucket(width_ms: int | str) -> str:
    """Return SQL for the start of the bucket containing ``moment``, aligned to midnight."""
    offset = f"{MILLIS_OF_DAY} // {width_ms} * {width_ms}"
    return f"(moment::DATE::TIMESTAMP + to_milliseconds({offset}))"


def candles(width_ms: int, source: str = PRICED_TRADES) -> str:
    """Return a subquery that aggregates trades into candles by symbol and time bucket."""
    return f"""(
        SELECT symbol, {bucket(width_ms)} AS candle_start, {OHLC}, count(*) AS n_trades
        FROM {source} GROUP BY symbol, candle_start)"""


def days(source: str = PRICED_TRADES) -> str:
    """Return a subquery that aggregates trades into daily candles by symbol."""
    return f"""(
        SELECT symbol, moment::DATE AS trade_date, {OHLC}, count(*) AS n_trades
        FROM {source} GROUP BY symbol, trade_date)"""


def numbered_candles(width_ms: int) -> str:
    """Return a candle subquery with per-symbol row number ``n`` and previous close ``before``."""
    return f"""(
        SELECT *, row_number() OVER ({SERIES_WINDOW}) AS n, lag(close) OVER ({SERIES_WINDOW}) AS before
        FROM {candles(width_ms)})"""


def ratio(price: str, base_price: str) -> str:
    """Return SQL for the correctly rounded ratio of two prices."""
    return f"((({price}) * 10000::HUGEINT)::BIGINT / (({base_price}) * 10000::HUGEINT)::BIGINT)"


def parsed_moment(expr: str) -> str:
    """Return SQL that parses a 17-digit timestamp, yielding NULL if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{17}}') AND {expr} NOT LIKE '0000%'
                    THEN try_strptime({expr}, '%Y%m%d%H%M%S%g') END"""


FORMATTED_CANDLE_COLUMNS = """trim(symbol, ' ') AS symbol, strftime(candle_start, '%Y%m%d%H%M%S%g') AS moment,
    round(open, 1)::DECIMAL(13,1) AS open, round(high, 1)::DECIMAL(13,1) AS high,
    round(low, 1)::DECIMAL(13,1) AS low, round(close, 1)::DECIMAL(13,1) AS close"""


def published(
    source: str, width_ms: int = 300_000, predicate: str = DEFAULT_TRADE_FILTER
) -> str:
    """Return a query for the candle job's formatted output rows."""
    filtered_trades = (
        f"(SELECT * FROM {source} WHERE trim(symbol, ' ') <> '' AND {predicate})"
    )
    return (
        f"SELECT {FORMATTED_CANDLE_COLUMNS} FROM {candles(width_ms, filtered_trades)}"
    )


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


CSV_FIELDS = """[nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""

PARSED_LINES = f"""(
    SELECT file_name, len(f) AS n_fields, f[1] AS symbol, f[2] AS trade_system,
           {parsed_moment("f[3]")} AS moment, {_parse_integer("f[4]", "BIGINT")} AS deal_id,
           if(regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'),
              try_cast(f[5] AS DECIMAL(15,4)), NULL) AS price,
           {_parse_integer("f[6]", "INT")} AS volume, {_parse_integer("f[7]", "INT")} AS open_pos,
           f[8] AS direction
    FROM (SELECT file_name, {CSV_FIELDS} AS f FROM trade_lines WHERE trim(line_text, ' ') <> ''
          QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1))"""

HOURLY_RETURNS = f"""(
    SELECT symbol, candle_start, lag(candle_start) OVER ({SERIES_WINDOW}) AS previous_start,
           ln({ratio("close", f"lag(close) OVER ({SERIES_WINDOW})")}) AS r
    FROM {candles(3_600_000, POSITIVE_PRICE_TRADES)} QUALIFY r IS NOT NULL)"""

CORRECTED_TRADES = """(
    SELECT symbol, moment, deal_id, coalesce(new_price, price) AS price,
           coalesce(new_volume, volume) AS volume, kind IS NOT NULL AS amended
    FROM trades LEFT JOIN (
        SELECT * FROM trade_corrections WHERE kind IN ('cancel', 'amend')
        QUALIFY row_number() OVER (PARTITION BY deal_id
                                   ORDER BY issued_at DESC, correction_id DESC) = 1
    ) USING (deal_id)
    WHERE kind IS DISTINCT FROM 'cancel')"""


def _extract_setting(name: str, default: str) -> str:
    pattern = rf"<name>candle[.]{name}</name>\s*<value>([^<]*)</value>"
    return f"coalesce(regexp_extract_all(body, '{pattern}', 1)[-1], '{default}')"


def _parse_date(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y%m%d')::DATE"
    return f"if(regexp_full_match({expr}, '[0-9]{{8}}'), {parsed}, NULL)"


# SQL has no XML parser, so only simply structured files are parsed; all others count as invalid.
VALID_CONFIGS = rf"""(
    SELECT config_name, {_parse_integer("trim(width)", "BIGINT")} AS width_ms,
           {_parse_date("first_day")} AS date_from, {_parse_date("end_day")} AS date_to, time_from, time_to
    FROM (SELECT config_name, body, {_extract_setting("width", "300000")} AS width,
                 {_extract_setting("date[.]from", "19000101")} AS first_day,
                 {_extract_setting("date[.]to", "20200101")} AS end_day,
                 {_extract_setting("time[.]from", "1000")} AS time_from,
                 {_extract_setting("time[.]to", "1800")} AS time_to
          FROM (SELECT config_name,
                       regexp_replace(config_xml, '(?s)<!--.*?-->|<[?].*?[?]>', '', 'g') AS body
                FROM candle_configs))
    WHERE regexp_full_match(body, '\s*<\w+>(\s*<\w+>\s*<name>[^<]*</name>\s*<value>[^<]*</value>'
                                  || '\s*</\w+>)*\s*</\w+>\s*') IS NOT FALSE
      AND width_ms > 0 AND date_from IS NOT NULL AND date_to IS NOT NULL
      AND regexp_full_match(time_from, '([01][0-9]|2[0-3])[0-5][0-9]')
      AND regexp_full_match(time_to, '([01][0-9]|2[0-3])[0-5][0-9]'))"""


def published_candles_per_config(source: str, configs: str = VALID_CONFIGS) -> str:
    """Return a query for the candle job's formatted output rows under each config."""
    return f"""
        SELECT config_name, {FORMATTED_CANDLE_COLUMNS}
        FROM (SELECT config_name, symbol, {bucket("width_ms")} AS candle_start, {OHLC}
              FROM {source} JOIN {configs}
                ON moment >= date_from AND moment < date_to
               AND strftime(moment, '%H%M') >= time_from AND strftime(moment, '%H%M') < time_to
              WHERE trim(symbol, ' ') <> ''
              GROUP BY config_name, symbol, candle_start)"""
