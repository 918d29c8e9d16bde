"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts them on DST transition days. These functions avoid that conversion, so their
results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
FIVE_MINUTES_MS = 5 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# yyyyMMddHHmmssSSS. Reject year 0 and second 60 here because Spark would accept them.
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{12}[0-5][0-9]{4}\z"


def wall_clock(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain date is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def epoch_micros(ts: str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return expr(f"(({ts}) - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND")


def to_utc_instant(ts: str) -> Column:
    """Interpret the timestamp as UTC for watermarks, which do not support ``timestamp_ntz``."""
    return timestamp_micros(epoch_micros(ts))


def millis_of_day(ts: str) -> Column:
    """Return whole milliseconds since midnight."""
    return expr(f"CAST({_millis_of_day_sql(ts)} AS INT)")


def minute_of_day(ts: str) -> Column:
    """Return whole minutes since midnight."""
    return expr(f"hour({ts}) * 60 + minute({ts})")


def bucket_start(ts: str, width_ms: int | str) -> Column:
    """Return the start of the timestamp's bucket; ``width_ms`` may be a constant or a column.

    Buckets reset at midnight, so the last bucket of a day may be shorter, and a width of a day or
    more gives one bucket per day.
    """
    offset_ms = f"{_millis_of_day_sql(ts)} DIV ({width_ms}) * ({width_ms})"
    return expr(f"{_midnight_sql(ts)} + INTERVAL 1 MILLISECOND * ({offset_ms})")


def explode_calendar_periods(day: str) -> Column:
    """Explode a date into day, week (from Monday) and month ``(period, period_start)`` rows."""
    return expr(
        f"""stack(3, 'day', {day}, 'week', trunc({day}, 'WEEK'), 'month', trunc({day}, 'MONTH'))
            AS (period, period_start)"""
    )


def parse_timestamp(text: str) -> Column:
    """Parse ``yyyyMMddHHmmssSSS``; return null unless the text is a valid 17-digit timestamp.

    Spark's built-in parser cannot parse fractional seconds without a separator, and its legacy
    parser would roll 30 February over into March.
    """
    year = f"CAST(substr({text}, 1, 4) AS INT)"
    month_to_minute = ", ".join(
        f"CAST(substr({text}, {pos}, 2) AS INT)" for pos in (5, 7, 9, 11)
    )
    seconds = f"CAST(substr({text}, 13, 5) AS INT) * 0.001"
    return expr(
        f"""CASE WHEN ({text}) RLIKE r'{_TIMESTAMP_PATTERN}'
                 THEN try_make_timestamp_ntz({year}, {month_to_minute}, {seconds}) END"""
    )


def format_timestamp(ts: str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmssSSS``, which sorts chronologically."""
    date_key = f"year({ts}) * 10000L + month({ts}) * 100 + day({ts})"
    minute_key = f"({date_key}) * 10000 + hour({ts}) * 100 + minute({ts})"
    millis = f"CAST(extract(SECOND FROM {ts}) * 1000 AS INT)"
    return expr(f"lpad(CAST(({minute_key}) * 100000 + {millis} AS STRING), 17, '0')")


def _midnight_sql(ts: str) -> str:
    return f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ)"


def _millis_of_day_sql(ts: str) -> str:
    return f"((({ts}) - {_midnight_sql(ts)}) DIV INTERVAL 1 MILLISECOND)"
