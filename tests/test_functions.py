from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import size

from wickwork.functions import clock, prices, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that casts strings to a SQL type as ``x`` and evaluates an expression."""

    def run(expression, inputs, sql_type="STRING"):
        raw_df = spark.createDataFrame([(value,) for value in inputs], "x STRING")
        typed_df = raw_df.selectExpr(f"CAST(x AS {sql_type}) AS x")
        return dict(
            zip(
                inputs,
                (row[0] for row in typed_df.select(expression).collect()),
                strict=True,
            )
        )

    return run


def test_parse_timestamp_requires_valid_17_digit_string(evaluate):
    expected = {
        "20110111100459999": datetime(2011, 1, 11, 10, 4, 59, 999_000),
        "18991231235959001": datetime(1899, 12, 31, 23, 59, 59, 1000),
        "20200229000000000": datetime(2020, 2, 29),
        "20240310023000000": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["20190229000000000", "20190101240000000", "20190101100060000"]
        ),
        **dict.fromkeys(
            ["00000101000000000", "2019010110000000", "201901011000000000"]
        ),
        **dict.fromkeys(
            ["20190101100000000\n", " 20190101100000000", "2019-01-01 10:00"]
        ),
        **dict.fromkeys(["", None]),
    }
    assert evaluate(clock.parse_timestamp("x"), expected) == expected


def test_format_timestamp_uses_wall_clock_time(evaluate):
    expected = {
        "2024-03-10 02:30:00": "20240310023000000",
        "1969-12-31 23:59:59.999999": "19691231235959999",
        "0900-01-02 03:04:05.06": "09000102030405060",
        None: None,
    }
    assert evaluate(clock.format_timestamp("x"), expected, "TIMESTAMP_NTZ") == expected


def test_millis_of_day_ignores_daylight_saving(evaluate):
    expected = {
        "2024-03-10 10:00:00": 36_000_000,
        "2024-11-03 10:00:00.0019": 36_000_001,
        "1899-01-01 23:59:59.999999": 86_399_999,
    }
    assert evaluate(clock.millis_of_day("x"), expected, "TIMESTAMP_NTZ") == expected


@pytest.mark.parametrize(
    ("width_ms", "moment", "start"),
    [
        (420_000, "2011-01-11 10:00:00", "2011-01-11 09:55:00"),
        (420_000, "2011-01-11 23:59:59", "2011-01-11 23:55:00"),
        (420_000, "2011-01-12 00:00:00", "2011-01-12 00:00:00"),
        (250, "1950-01-11 10:04:59.9999", "1950-01-11 10:04:59.750"),
        (2**63 - 1, "2011-01-11 10:00:00", "2011-01-11 00:00:00"),
    ],
)
def test_buckets_restart_at_midnight(evaluate, width_ms, moment, start):
    actual = evaluate(clock.bucket_start("x", width_ms), [moment], "TIMESTAMP_NTZ")
    assert actual == {moment: datetime.fromisoformat(start)}


def test_parse_integer_rejects_malformed_and_out_of_range_values(evaluate):
    expected = {"7": 7, "+007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", " 7", "7.0", "1e3", "-", "", "٧"])
    assert evaluate(text.parse_integer("x", "INT"), expected) == expected


def test_parse_price_rounds_half_away_from_zero_and_rejects_invalid_values(evaluate):
    expected = {
        "1.24996": Decimal("1.25"),
        "-1.00005": Decimal("-1.0001"),
        ".5": Decimal("0.5"),
    }
    expected |= dict.fromkeys(["99999999999.99995", "1,5", "NaN", "1e3", ".", " 1"])
    assert evaluate(text.parse_price("x"), expected) == expected


def test_round_price_rounds_half_away_from_zero(evaluate):
    expected = {"1.25": "1.3", "-1.25": "-1.3", "-0.04": "0.0"}
    expected["99999999999.9999"] = "100000000000.0"
    assert (
        evaluate(prices.round_price("x").cast("string"), expected, prices.PRICE_TYPE)
        == expected
    )


def test_price_ratio_is_scale_invariant(evaluate):
    base_prices = ["0.1", "0.3", "110.7"]
    ratios = evaluate(
        prices.price_ratio("x * 1.1", "x"), base_prices, prices.PRICE_TYPE
    )
    assert set(ratios.values()) == {1.1}


def test_split_csv_ignores_commas_in_quoted_fields(evaluate):
    expected = {
        "a": 1,
        ",,": 3,
        '"a,b",c': 2,
        'a,"b"",c",d': 3,
        'a"b,c"d': 2,
        '"",""': 2,
    }
    assert evaluate(size(text.split_csv("x")), expected) == expected


def test_get_csv_field_unquotes_and_preserves_whitespace(evaluate):
    expected = {
        " a ": " a ",
        '" a,b"': " a,b",
        '""""': '"',
        '"': '"',
        '""': None,
        "": None,
    }
    assert evaluate(text.get_csv_field("array(x)", 0), expected) == expected
