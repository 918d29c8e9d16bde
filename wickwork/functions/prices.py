"""Exact fixed-point arithmetic on prices with four decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, ln

PRICE_TYPE = "DECIMAL(15,4)"
PUBLISHED_PRICE_TYPE = "DECIMAL(13,1)"
UNITS_PER_POINT = 10_000


def round_price(price: str) -> Column:
    """Round to one decimal place for published candles, with ties away from zero."""
    return expr(f"CAST(round({price}, 1) AS {PUBLISHED_PRICE_TYPE})")


def to_units(price: str) -> Column:
    """Convert a price to integer units of 0.0001, which are exact and much faster than decimals."""
    return expr(_to_units_sql(price))


def from_units(units: str) -> Column:
    """Convert integer units of 0.0001 to a decimal price."""
    return expr(f"CAST(({units}) * 0.0001 AS {PRICE_TYPE})")


def sum_of_units(units: str) -> Column:
    """Aggregate price differences in units of 0.0001 into an exact decimal sum."""
    return expr(f"CAST(sum(CAST({units} AS DECIMAL(18,0))) * 0.0001 AS DECIMAL(38,4))")


def price_ratio(price: str, base_price: str) -> Column:
    """Return ``price / base_price`` as a double.

    Dividing integer units rounds only once, so equal ratios of different prices compare equal.
    """
    return expr(f"{_to_units_sql(price)} / {_to_units_sql(base_price)}")


def log_return(price: str, base_price: str) -> Column:
    """Return ``ln(price / base_price)`` for positive prices."""
    return ln(price_ratio(price, base_price))


def _to_units_sql(price: str) -> str:
    return f"CAST(({price}) * {UNITS_PER_POINT} AS BIGINT)"
