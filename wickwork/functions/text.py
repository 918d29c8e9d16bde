"""Strict parsing and formatting of CSV fields.

Spark's casts are too lenient for market data: they accept ``" 7"`` and ``"1e3"`` as numbers. These
parsers return null for anything but plain decimal notation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wickwork.functions.prices import PRICE_TYPE

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def parse_integer(text: str, sql_type: str = "BIGINT") -> Column:
    """Parse an optionally signed integer; return null if malformed or out of range for the type."""
    return _cast_if_matching(text, _INTEGER_PATTERN, sql_type)


def parse_price(text: str) -> Column:
    """Parse a price to four decimals (ties away from zero); return null if invalid or too large."""
    return _cast_if_matching(text, _DECIMAL_PATTERN, PRICE_TYPE)


def split_csv(line: str) -> Column:
    """Split a CSV line on unquoted commas, preserving each field's quotes."""
    return expr(
        f"""if(contains({line}, '"'),
               regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}'), split({line}, ','))"""
    )


def get_csv_field(fields: str, index: int) -> Column:
    """Return the unquoted `split_csv` field at a zero-based index, or null if empty or missing."""
    field = f"get({fields}, {index})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""CASE WHEN {field} IN ('', '""') THEN NULL
                 WHEN {field} LIKE '"%"' THEN {unquoted} ELSE {field} END""")


def quote_csv_field(text: str) -> Column:
    """Format text as a CSV field, quoting and escaping it only when required."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return expr(f"""if(({text}) RLIKE r'[",\\r\\n]', {quoted}, {text})""")


def percent_decode(text: str) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return expr(f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})")


def _cast_if_matching(text: str, pattern: str, sql_type: str) -> Column:
    return expr(
        f"CASE WHEN ({text}) RLIKE r'{pattern}' THEN try_cast({text} AS {sql_type}) END"
    )
