"""Data quality checks, metrics and deduplication for trades and published candles."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    isnull,
    lag,
    shiftrightunsigned,
    when,
)

from wickwork.functions.clock import MINUTE_MS, parse_timestamp
from wickwork.functions.prices import from_units, to_units
from wickwork.operators.slicing import slice_groups
from wickwork.operators.trades import (
    TRADE_ORDER,
    TRADED_VOLUME,
    in_date_range,
    in_time_range,
    filter_priced,
    with_candle_start,
    with_session,
    with_trade_date,
)
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters
from wickwork.sources.tables import TRADE_FIELDS

# Tie-breakers for duplicates with the same received_at: the greatest is treated as the latest.
_DELIVERY_ORDER = "moment, price, volume, open_pos, symbol, trade_system, direction"
# The first levels use small blocks to spread a heavily duplicated id range over many tasks.
_ID_BITS_PER_LEVEL = (8, 8, 16, 16, 16)


def with_verdict(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each parsed line: its first failed validation, or ``accepted``."""
    return lines.selectExpr(
        "*",
        f"""CASE WHEN n_fields != {len(TRADE_FIELDS)} THEN 'field_count'
                 WHEN symbol IS NULL OR trim(symbol) = '' THEN 'bad_symbol'
                 WHEN moment IS NULL THEN 'bad_moment'
                 WHEN deal_id IS NULL THEN 'bad_deal_id'
                 WHEN price IS NULL THEN 'bad_price'
                 ELSE 'accepted' END AS verdict""",
    )


def count_trades_by_outcome(
    trades: DataFrame, parameters: CandleParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Count the trades the candle job uses or excludes, by arrival date and exclusion reason."""
    outcome = (
        when(isnull("moment"), "no_moment")
        .when(~in_date_range(parameters.date_from, parameters.date_to), "outside_dates")
        .when(~in_time_range(parameters.time_from, parameters.time_to), "outside_hours")
        .when(expr("symbol IS NULL OR trim(symbol) = ''"), "no_symbol")
        .when(isnull("price"), "no_price")
        .otherwise("used")
    )
    return trades.groupBy(
        expr("DATE(received_at) AS received_date"), outcome.alias("fate")
    ).agg(
        expr("count(*) AS n_trades"),
        expr("count(DISTINCT symbol) AS n_symbols"),
        expr(f"sum({TRADED_VOLUME}) AS volume"),
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the latest record per deal id, adding ``n_copies`` and a ``conflicting`` flag.

    Rows with a null deal id cannot be deduplicated; they are all kept and bypass the shuffle.
    """
    payload = f"struct({_DELIVERY_ORDER})"
    deduplicated = (
        trades.filter("deal_id IS NOT NULL")
        .groupBy("deal_id")
        .agg(
            expr(f"max(struct(received_at, {_DELIVERY_ORDER})) AS latest"),
            expr("count(*) AS n_copies"),
            expr(f"min({payload}) != max({payload}) AS conflicting"),
        )
        .selectExpr("deal_id", "latest.*", "n_copies", "conflicting")
    )
    null_id_trades = trades.filter("deal_id IS NULL").selectExpr(
        *TRADE_FIELDS, "received_at", "1L AS n_copies", "false AS conflicting"
    )
    return null_id_trades.unionByName(deduplicated)


def find_missing_deal_ranges(trades: DataFrame) -> DataFrame:
    """Find gaps in the deal id sequence, with the timestamps of the deals on either side.

    Ids are collapsed into consecutive spans before any shuffle, since only a span's endpoints can
    border a gap. To avoid a global sort in a single window partition, spans are compared within
    blocks of ids. Each block is then merged into one span, and the comparison repeats with larger
    blocks until all 64 bits are covered.
    """
    deals = trades.filter("deal_id IS NOT NULL").select("deal_id", "moment")
    id_type, moment_type = (sql_type for _, sql_type in deals.dtypes)
    schema = f"first_id {id_type}, first_moment {moment_type}, last_id {id_type}, last_moment {moment_type}"
    spans = deals.mapInArrow(_find_consecutive_spans, schema).withColumn(
        "block", col("first_id")
    )
    # Spans from different batches may overlap, so a gap starts after the highest preceding last_id.
    preceding_window = (
        Window.partitionBy("block")
        .orderBy("first_id", asc_nulls_last("first_moment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = expr("max(struct(last_id, last_moment))").over(preceding_window)
    start_key = "struct(first_id, first_moment IS NULL, first_moment)"
    gap_candidates = []
    for bits in _ID_BITS_PER_LEVEL:
        # The window and the aggregation share this shuffle.
        spans = spans.withColumn(
            "block", shiftrightunsigned("block", bits)
        ).repartition("block")
        gap_candidates.append(spans.withColumn("before", previous_end))
        spans = spans.groupBy("block").agg(
            expr(f"min_by(first_moment, {start_key}) AS first_moment"),
            expr("max_by(last_moment, struct(last_id, last_moment)) AS last_moment"),
            expr("min(first_id) AS first_id"),
            expr("max(last_id) AS last_id"),
        )
    return (
        reduce(DataFrame.unionByName, gap_candidates)
        .filter("try_add(before.last_id, 1) < first_id")
        .selectExpr(
            "before.last_id + 1 AS gap_from",
            "first_id - 1 AS gap_to",
            "before.last_moment AS moment_before",
            "first_moment AS moment_after",
        )
    )


def _find_consecutive_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's spans of consecutive deal ids, split at block boundaries."""
    for batch in filter(len, batches):
        grouped = pa.table(batch).group_by("deal_id", use_threads=False)
        deals = grouped.aggregate([("moment", "min"), ("moment", "max")]).sort_by(
            "deal_id"
        )
        ids = deals["deal_id"].to_numpy()
        is_boundary = (np.diff(ids) != 1) | (np.diff(ids >> _ID_BITS_PER_LEVEL[0]) != 0)
        starts = deals.filter(np.append(True, is_boundary))
        ends = deals.filter(np.append(is_boundary, True))
        spans = {
            "first_id": starts["deal_id"],
            "first_moment": starts["moment_min"],
            "last_id": ends["deal_id"],
            "last_moment": ends["moment_max"],
        }
        yield from pa.table(spans).to_batches()


def find_feed_gaps(
    trades: DataFrame, sessions: DataFrame, threshold_ms: int = MINUTE_MS
) -> DataFrame:
    """Find intervals in a session longer than ``threshold_ms`` with no arrivals for any symbol.

    Such a gap cannot fit inside a bucket of ``threshold_ms``, so only each bucket's first and last
    arrivals are compared. The session open and close are treated as arrivals.
    """
    arrivals = with_candle_start(trades, threshold_ms, "received_at")
    bucket_bounds = (
        with_session(arrivals, sessions, "received_at")
        .groupBy("session_id", "candle_start")
        .agg(
            expr("min(received_at) AS silent_to"),
            expr("max(received_at) AS heard_until"),
        )
        .drop("candle_start")
    )
    session_bounds = sessions.filter("opens_at < closes_at").selectExpr(
        "session_id",
        "stack(2, opens_at, opens_at, closes_at, closes_at) AS (silent_to, heard_until)",
    )
    window = Window.partitionBy("session_id").orderBy("silent_to", "heard_until")
    return (
        bucket_bounds.unionByName(session_bounds)
        .select(
            "session_id",
            lag("heard_until").over(window).alias("silent_from"),
            "silent_to",
        )
        .filter(f"silent_to - silent_from > INTERVAL {threshold_ms} MILLISECOND")
    )


def flag_price_spikes(
    trades: DataFrame, reach: int = 5, threshold_pct: int = 5
) -> DataFrame:
    """Add a rolling ``median`` price, centred with ``reach`` trades on each side, and ``is_spike``.

    A spike deviates from a positive median by more than ``threshold_pct`` percent. The window is
    per symbol and date; a trade with an incomplete window has a null median and is never flagged.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        return {"around": collect_list("units").over(window.rowsBetween(-reach, reach))}

    ticks = with_trade_date(filter_priced(trades)).withColumn(
        "units", to_units("price")
    )
    slices = slice_groups(ticks, ["symbol", "trade_date"], TRADE_ORDER)
    ticks_with_median = slices.with_neighbours(
        reach, collect_window_prices
    ).rows.selectExpr(
        "*",
        f"if(size(around) = {2 * reach + 1}, sort_array(around)[{reach}], NULL) AS middle",
    )
    is_spike = f"middle > 0 AND abs(units - middle) * 100 > middle * {threshold_pct}"
    return ticks_with_median.select(
        *trades.columns,
        from_units("middle").alias("median"),
        expr(f"({is_spike}) IS TRUE AS is_spike"),
    )


def audit_published_candles(candles: DataFrame) -> DataFrame:
    """Validate published one-minute candles, returning ``n_rows`` per symbol, moment and fault."""
    counts = candles.groupBy("symbol", "moment").agg(
        expr("count(*) AS n"),
        expr("count_if(open + high + low + close IS NULL) AS missing_price"),
        expr("count_if(high < low) AS high_below_low"),
        expr(
            "count_if(greatest(open, close) > high OR least(open, close) < low) AS outside"
        ),
    )
    unpivot_expr = """stack(6,
        'bad_moment', if(start IS NULL, n, 0),
        'off_grid', if(extract(SECOND FROM start) != 0, n, 0),
        'missing_price', missing_price,
        'high_below_low', high_below_low,
        'outside_range', outside,
        'repeated', if(n > 1, n, 0)) AS (fault, n_rows)"""
    return (
        counts.withColumn("start", parse_timestamp("moment"))
        .selectExpr("symbol", "moment", unpivot_expr)
        .filter("n_rows > 0")
    )


def diff_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return rows whose counts in the two DataFrames, ``n_first`` and ``n_second``, differ."""
    combined = first.selectExpr("*", "true AS in_first").unionByName(
        second.selectExpr("*", "false AS in_first")
    )
    return (
        combined.groupBy(*first.columns)
        .agg(
            expr("count_if(in_first) AS n_first"),
            expr("count_if(NOT in_first) AS n_second"),
        )
        .filter("n_first != n_second")
    )
