"""Test data builders. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.tables import SCHEMAS

HEADER = "symbol,system,moment,deal,price,volume,positions,direction"

_DAYS = [
    *(date(2019, 12, day) for day in (2, 3, 5, 6, 9, 10, 17, 18, 20, 21, 30, 31)),
    *(date(2020, 1, day) for day in (1, 2, 7, 8)),
]
# Maps each symbol to its starting price (in ticks of 0.05) and its sampling weight.
_SYMBOL_PROFILES = {
    "QVKKH0": (2200, 9),
    "QVKKZ9": (2190, 3),
    "QVKKF0": (2195, 3),
    "TWIN": (4400, 3),
    "A/B": (0, 2),
    "OLD1": (300, 1),
    "OLD2": (310, 1),
    "LOOP1": (50, 1),
}
_EDGE_CASE_SYMBOLS = [
    *(None, "", "  ", " QVKKH0", "QVKKH0 ", "qvkkh0", "\tTAB", "試験", "Ж😀", "ﬁ"),
    *("a,b", 'say "hi"', "back\\slash", "#1", "_x", "..", "50%", "a+b", "L" * 300),
]
_EDGE_CASE_TIMESTAMPS = [
    datetime(1899, 12, 31, 12),
    datetime(1969, 12, 31, 17, 59, 59, 999_999),
    # New York DST transitions: the first time does not exist and the second is ambiguous.
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 3, 10, 10),
    datetime(2019, 12, 9),
    datetime(2019, 12, 9, 9, 59, 59, 999_999),
    datetime(2019, 12, 9, 10),
    datetime(2019, 12, 9, 18),
    datetime(2019, 12, 31, 23, 59, 30),
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 0, 1),
]


def trade(
    moment: str | datetime, price: object = 1, symbol: str | None = "A", **fields
) -> dict:
    """Build a trade record. If ``moment`` has no date, it defaults to 2019-12-02."""
    event_time = at(moment) if isinstance(moment, str) else moment
    price = None if price is None else Decimal(str(price))
    return {
        "symbol": symbol,
        "moment": event_time,
        "price": price,
        "received_at": event_time,
        **fields,
    }


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(
        timestamp if "-" in timestamp else f"2019-12-02 {timestamp}"
    )


def frame(
    spark: SparkSession, rows: list[dict], table_name: str = "trades"
) -> DataFrame:
    """Create a DataFrame with the given exchange table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE TABLE t ({SCHEMAS[table_name].replace('TIMESTAMP_NTZ', 'TIMESTAMP')})"
        )
        return pa.Table.from_pylist(rows, conn.table("t").to_arrow_table().schema)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with ties, nulls, heavy duplication, microseconds, day boundaries and adversarial text."""
    rng = random.Random(7)
    trades = _make_trades(rng)
    return {
        "trades": trades,
        "trade_lines": _make_trade_lines(rng, trades),
        "trade_corrections": _make_corrections(rng, trades),
        "old_candles": _make_old_candles(rng),
        "candle_configs": _make_configs(),
        "instruments": _make_instruments(),
        "trading_sessions": _make_sessions(),
        "symbol_renames": _make_symbol_renames(),
        "events": _make_events(rng),
    }


def _make_trades(rng: random.Random) -> list[dict]:
    trades = []
    ticks = {symbol: start for symbol, (start, _) in _SYMBOL_PROFILES.items()}
    weights = [weight for _, weight in _SYMBOL_PROFILES.values()]
    for day in _DAYS:
        timestamp = datetime(day.year, day.month, day.day, 9, 30)
        while timestamp.hour < 19:
            timestamp += timedelta(
                seconds=rng.choice([0, 0, 1e-6, 0.25, 1, 1, 60, 61.5, 300, 700])
            )
            symbol = rng.choices(list(_SYMBOL_PROFILES), weights)[0]
            ticks[symbol] += rng.choice([-12, -3, -1, 0, 0, 1, 3, 12])
            ticks["TWIN"] = 2 * ticks["QVKKH0"]
            spike_factor = 2 if rng.random() < 0.004 else 1
            trades.append(
                trade(timestamp, spike_factor * ticks[symbol] * Decimal("0.05"), symbol)
            )
        trades += [
            trade(timestamp.replace(hour=hour), 5, "FLAT") for hour in range(10, 15)
        ]
    for symbol in _EDGE_CASE_SYMBOLS:
        trades += [trade(row["moment"], row["price"], symbol) for row in trades[40:46]]
    trades += [
        trade(timestamp, 110.05, "QVKKH0") for timestamp in _EDGE_CASE_TIMESTAMPS
    ]
    trades += [trade("12:00", f"{sign}99999999999.9999", "HUGE") for sign in "+-+"]
    trades += [
        trade("2019-12-10 11:00", rng.randint(105, 115), "QVKKH0") for _ in range(400)
    ]

    deal_id = 2**32 - 2000
    for row in trades:
        deal_id += rng.choice([1] * 30 + [0, -1, 2, 70_000])
        delay = timedelta(
            seconds=rng.choice([-1.5005, 0, 0.02, 0.02, 30, 60, 89.999, 200_000])
        )
        row.update(
            deal_id=deal_id,
            trade_system=rng.choice("FCN"),
            volume=rng.choice([-2, 0, 1, 1, 1, 2, 3, 7, 40, 40, 1200]),
            open_pos=rng.randint(900, 1100),
            direction=rng.choice("BBBBSSSSb?"),
            received_at=max(row["moment"] + delay, datetime(2019, 1, 1)),
        )
    trades += [trades[900]] * 500
    trades += [
        {
            **row,
            "price": row["price"] + rng.choice([0, 1]),
            "received_at": datetime(2020, 1, 8),
        }
        for row in rng.sample(trades[:3000], 150)
    ]
    trades += [
        {**trades[5], "deal_id": outlier_id}
        for outlier_id in (-(2**63), -5, 0, 2**50, 2**63 - 1)
    ]
    trades += [
        {**trades[60], "volume": 2**31 - 1, "open_pos": n}
        for n in (2**31 - 1, -(2**31))
    ]
    trades.append(trade("2020-01-08 12:00", 7, "EARLY", received_at=at("10:00")))
    trades = [
        {
            name: None if name != "received_at" and rng.random() < 0.02 else value
            for name, value in row.items()
        }
        for row in trades
    ]
    rng.shuffle(trades)
    return trades


def _make_trade_lines(rng: random.Random, trades: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        timestamp = row["moment"] and f"{row['moment']:%Y%m%d%H%M%S%f}"[:17]
        symbol = row["symbol"] and '"' + row["symbol"].replace('"', '""') + '"'
        other_fields = (
            row[name]
            for name in ("deal_id", "price", "volume", "open_pos", "direction")
        )
        fields = (symbol, "F", timestamp, *other_fields)
        return ",".join("" if field is None else str(field) for field in fields)

    valid_fields = ["X", "F", "20191210120000000", "1", "2.5", "3", "4", "B"]
    edge_cases_by_index = {
        2: [
            "20190230120000000",
            "20191210240000000",
            "20191210120060000",
            "2019121012000000",
            "",
        ],
        3: ["+7", "-0", " 7", "7.0", "9223372036854775808", "٧", '"8"'],
        4: [
            "1.24996",
            "-1.00005",
            ".5",
            "5.",
            "1e3",
            "NaN",
            '"1,5"',
            "99999999999.99995",
            " 1",
        ],
        5: ["2147483648", "many"],
    }
    edge_case_lines = [
        ",".join([*valid_fields[:field_index], value, *valid_fields[field_index + 1 :]])
        for field_index, values in edge_cases_by_index.items()
        for value in values
    ]
    files = {
        "first.csv": [HEADER, *map(to_csv_line, trades[:700]), "", HEADER, "   "],
        "second file+%.csv": [
            "",
            "  ",
            "any,names",
            *map(to_csv_line, trades[600:1500]),
        ],
        "_damaged.csv": [
            HEADER,
            *edge_case_lines,
            "X",
            ",,,,,,,",
            ",".join(valid_fields * 2),
            "no, " * 3000,
        ],
        "endless.csv": [
            HEADER,
            ",".join(valid_fields) + "," * 30_000,
            '"a",' * 30_000,
            '"' * 30_000,
        ],
        "tabs.csv": [
            " ",
            "\t",
            ",".join(valid_fields),
            "\t",
            " \x01 ",
            ",".join(valid_fields),
        ],
        "header_only.csv": [HEADER],
        "blank.csv": [" "],
    }
    rows = [
        {"file_name": name, "line_no": 1 + 997 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_corrections(rng: random.Random, trades: list[dict]) -> list[dict]:
    deals = [row for row in trades[:400] if row["deal_id"] is not None]
    delay_seconds = [-3600.000001, -3600, 0, 0, 500, 86_400, 86_400.000001]
    corrections = []
    for correction_id in rng.sample(range(10_000), 600):
        deal = rng.choice(deals)
        corrections.append(
            {
                "correction_id": correction_id,
                "deal_id": deal["deal_id"] if rng.random() < 0.95 else 12345,
                "kind": rng.choice(["cancel", "amend", "amend", "remark", "Cancel"]),
                "new_price": rng.choice([None, Decimal("101.25")]),
                "new_volume": rng.choice([None, 9]),
                "issued_at": deal["received_at"]
                + timedelta(seconds=rng.choice(delay_seconds)),
            }
        )
    return corrections + corrections[:30]


def _make_old_candles(rng: random.Random) -> list[dict]:
    days = (1028, 1031, 1101, 1104)
    timestamps = [f"2019{day}10{minute:02}00000" for day in days for minute in range(9)]
    timestamps += [
        "20191031100030000",
        "20191031100000001",
        "20191131100000000",
        "201910",
        "",
        "a,b",
    ]
    return [
        {
            "symbol": rng.choice(
                ["QVKKH0", "GONE", "GONE ", "G/H", "", 'q"', "two\nlines"]
            ),
            "moment": rng.choice(timestamps),
            **{
                f"{name}_price": rng.choice(
                    [None, *(Decimal(n) / 2 for n in range(-2, 7))]
                )
                for name in ("open", "high", "low", "close")
            },
        }
        for _ in range(300)
    ]


def config_xml(**properties: object) -> str:
    """A parameter file; ``date_to`` stands for ``candle.date.to``, and so on."""
    entries = (
        f"<property><name>candle.{name.replace('_', '.')}</name><value>{value}</value></property>"
        for name, value in properties.items()
    )
    return f"<configuration>{''.join(entries)}</configuration>"


def _make_configs() -> list[dict]:
    configs = {
        "no_file": None,
        "seven_minute": config_xml(width=420000, date_to=20200109, time_from="0930"),
        "odd/width": config_xml(width=90_001, time_from="1001", time_to="1759"),
        "007": config_xml(width=2**63 - 1, date_from="00010101", time_from="0000"),
        "reversed": config_xml(time_from="1800", time_to="1000"),
        "too_wide": config_xml(width=2**63),
        "cut_off": config_xml(width=5)[:-4],
    }
    return [{"config_name": name, "config_xml": xml} for name, xml in configs.items()]


def _make_instruments() -> list[dict]:
    tick_size = Decimal("0.05")
    fields = (
        "symbol",
        "underlying",
        "sector",
        "kind",
        "expiry",
        "tick_size",
        "lot_size",
    )
    rows = [
        ("QVKKZ9", "QVKK", "index", "future", date(2019, 12, 9), tick_size, 10),
        ("QVKKF0", "QVKK", "index", "future", date(2019, 12, 31), tick_size, None),
        ("QVKKH0", "QVKK", "index", "future", date(2020, 3, 20), tick_size, 10),
        ("TWIN", "QVKK", None, "future", date(2020, 3, 20), Decimal("0.0001"), 1),
        ("A/B", "QVKK", "index", "spread", date(2020, 3, 20), tick_size, 1),
        ("OLD1", "OLD", "metal", "future", None, None, 100),
        ("FLAT", "FLAT", "metal", "future", date(2020, 6, 1), Decimal(0), 1),
        (
            "HUGE",
            "HUGE",
            "unknown",
            "future",
            date(2020, 6, 1),
            Decimal(10**9),
            2**31 - 1,
        ),
    ]
    return [dict(zip(fields, row, strict=True)) for row in rows]


def _make_sessions() -> list[dict]:
    session_hours = [
        ("day", 10, 18),
        ("overlapping", 17, 34.5),
        ("empty", 12, 12),
        ("reversed", 40, 11),
    ]
    return [
        {
            "session_id": day.toordinal() * 10 + index,
            "trade_date": day,
            "session_name": name,
            "opens_at": datetime(day.year, day.month, day.day)
            + timedelta(hours=open_hour),
            "closes_at": datetime(day.year, day.month, day.day)
            + timedelta(hours=close_hour),
        }
        for day in _DAYS[::2] + [date(2019, 12, 31)]
        for index, (name, open_hour, close_hour) in enumerate(session_hours)
    ]


def _make_symbol_renames() -> list[dict]:
    chain = ["OLD1", *(f"STEP{i}" for i in range(40)), "QVKKH0"]
    pairs = [*zip(chain, chain[1:], strict=False), ("OLD2", "STEP7"), ("FLAT", "FLAT")]
    pairs += [
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("TWIN", "LOOP2"),
        ("A/B", "NEVER TRADED"),
    ]
    return [{"old_symbol": old, "new_symbol": new} for old, new in pairs]


def _make_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": rng.randint(1, 40),
            "ts": rng.choice([None, *_EDGE_CASE_TIMESTAMPS]),
            "event_type": rng.choice(["view", "View", "", None]),
            "value": rng.choice(
                [None, float("nan"), float("-inf"), 0.1, -2.5, 1e300, 7.0]
            ),
        }
        for _ in range(600)
    ]
