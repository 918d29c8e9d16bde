"""Point-in-time candle history with validity intervals, for backtests without look-ahead bias.

Each trade price is valid over an interval. Nearly all intervals are open-ended and feed a running
OHLC aggregate. The few closed by a correction are aggregated separately and merged with it.
Only possibly corrected trades are joined and materialized; the rest go straight to the window.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    lead,
    log2,
    struct,
)

from wickwork.functions.clock import wall_clock
from wickwork.functions.prices import PRICE_TYPE
from wickwork.operators.candles import OHLC
from wickwork.operators.corrections import with_maybe_corrected
from wickwork.operators.slicing import WindowFrame, WindowAggregate, slice_groups
from wickwork.operators.trades import (
    TRADE_STRUCT,
    TRADE_ORDER,
    filter_timestamped,
    with_candle_start,
    with_trade_date,
)
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.workspace import scratch_tables

_KEY_COLUMNS = ["symbol", "candle_start"]
_SCHEMA = f"""symbol STRING, candle_start TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ,
              valid_to TIMESTAMP_NTZ, {", ".join(f"{price} {PRICE_TYPE}" for price in OHLC)},
              trade_date DATE"""
_OHLC_AGGREGATES = {"opening": "min", "high": "max", "low": "min", "closing": "max"}


class CandleHistory:
    """A table of candle versions for one candle width, partitioned by trade date."""

    def __init__(self, spark: SparkSession, path: str, width_ms: int) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA)
        self.width_ms = width_ms

    def versions(self) -> DataFrame:
        """Return all versions, valid over ``[valid_from, valid_to)``; a null end is open-ended."""
        return self.table.read().drop("trade_date")

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return the candles based on trades received and corrections issued up to ``as_of``."""
        as_of_ts = wall_clock(as_of)
        is_expired = (col("valid_to") <= as_of_ts).eqNullSafe(True)
        return (
            self.versions()
            .filter((col("valid_from") <= as_of_ts) & ~is_expired)
            .select(*_KEY_COLUMNS, *OHLC)
        )

    def rebuild(self, trades: DataFrame, corrections: DataFrame) -> None:
        """Overwrite the date partitions in ``trades``, which must be complete for those dates."""
        corrections = corrections.filter("kind IN ('cancel', 'amend')")
        flagged = with_maybe_corrected(
            with_candle_start(filter_timestamped(trades), self.width_ms), corrections
        )
        uncorrected = flagged.filter("NOT maybe_corrected AND price IS NOT NULL")
        with scratch_tables(self.table.spark, "versions") as materialize:
            intervals = materialize(
                _build_price_intervals(flagged.filter("maybe_corrected"), corrections)
            )
            interval_candles = materialize(
                _aggregate_active_intervals(intervals.filter("until IS NOT NULL"))
            )
            events = (
                uncorrected.selectExpr(
                    *_KEY_COLUMNS, "received_at AS since", *TRADE_ORDER
                )
                .unionByName(
                    intervals.filter("until IS NULL").select(
                        *_KEY_COLUMNS, "since", "opening.*"
                    )
                )
                .unionByName(interval_candles, allowMissingColumns=True)
            )
            self.table.replace(with_trade_date(_build_versions(events), "candle_start"))


def _build_ohlc_aggregates() -> list[Column]:
    return [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _OHLC_AGGREGATES.items()
    ]


def _build_price_intervals(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a single-trade candle per trade and constant-price interval ``[since, until)``."""
    over_clause = "OVER (PARTITION BY deal_id ORDER BY issued_at)"
    # A corrected deal has one interval per correction, plus one before the first correction.
    correction_intervals = (
        corrections.groupBy("deal_id", "issued_at")
        .agg(expr("max(struct(correction_id, kind, new_price)) AS last"))
        .selectExpr(
            "deal_id",
            f"lag(issued_at) {over_clause} IS NULL AS is_first",
            f"struct(issued_at, lead(issued_at) {over_clause} AS until, last) AS after",
            "struct(NULL AS issued_at, issued_at AS until, NULL AS last) AS before",
        )
        .selectExpr(
            "deal_id", "inline(if(is_first, array(after, before), array(after)))"
        )
        .hint("rebalance")
    )
    return (
        trades.groupBy(*_KEY_COLUMNS, *TRADE_ORDER)
        .agg(F.min("received_at").alias("received_at"))
        .join(correction_intervals, "deal_id", "left")
        .withColumn("since", greatest("received_at", "issued_at"))
        .withColumn("price", coalesce("last.new_price", "price"))
        .filter(
            "price IS NOT NULL AND NOT last.kind <=> 'cancel' AND (since < until) IS NOT FALSE"
        )
        .selectExpr(
            *_KEY_COLUMNS,
            "since",
            "until",
            f"{TRADE_STRUCT} AS opening",
            "price AS high",
            "price AS low",
        )
        .selectExpr("*", "opening AS closing")
    )


def _aggregate_active_intervals(intervals: DataFrame) -> DataFrame:
    """At each interval boundary, aggregate the intervals active at that time into a candle.

    Each candle's boundaries are numbered. As in a segment tree, an interval is assigned to a few
    segments of 1, 2, 4, ... boundaries that cover it, and a boundary looks up its enclosing segment
    at each level. This is O(n log n), whereas joining intervals to boundaries would be quadratic.
    """
    candle_window = Window.partitionBy(*_KEY_COLUMNS)
    boundaries = (
        intervals.withColumn("instant", explode(array("since", "until")))
        .withColumn("number", dense_rank().over(candle_window.orderBy("instant")) - 1)
        .withColumn("levels", log2(F.max("number").over(candle_window) + 1).cast("int"))
        .withColumn("level", expr("explode(sequence(0, levels))"))
    )
    segments = (
        boundaries.groupBy(*_KEY_COLUMNS, "since", "until", *_OHLC_AGGREGATES, "level")
        .agg(
            expr("-shiftright(-min(number), level) AS first"),
            expr("max(number) AS stop"),
        )
        .filter("first < shiftright(stop, level)")
        .withColumn("run", expr("explode(array(first, shiftright(stop, level) - 1))"))
        .groupBy(*_KEY_COLUMNS, "level", "run")
        .agg(*_build_ohlc_aggregates())
    )
    return (
        boundaries.selectExpr(
            *_KEY_COLUMNS, "instant", "level", "shiftright(number, level) AS run"
        )
        .join(segments, [*_KEY_COLUMNS, "level", "run"], "left")
        .groupBy(*_KEY_COLUMNS, "instant")
        .agg(*_build_ohlc_aggregates())
        .withColumn("passing", struct("instant", *_OHLC_AGGREGATES))
        .selectExpr(*_KEY_COLUMNS, "instant AS since", "passing")
    )


def _build_versions(events: DataFrame) -> DataFrame:
    """Emit a version per price change. Simultaneous events share prices, so emit at most one."""
    trade_expr = f"nvl2(price, {TRADE_STRUCT}, NULL)"
    running = slice_groups(events, _KEY_COLUMNS, ["since"]).with_totals(
        held=WindowAggregate("max", "passing", WindowFrame.UP_TO_LAST_TIE),
        opening_so_far=WindowAggregate("min", trade_expr, WindowFrame.UP_TO_LAST_TIE),
        high_so_far=WindowAggregate("max", "price", WindowFrame.UP_TO_LAST_TIE),
        low_so_far=WindowAggregate("min", "price", WindowFrame.UP_TO_LAST_TIE),
        closing_so_far=WindowAggregate("max", trade_expr, WindowFrame.UP_TO_LAST_TIE),
    )
    prices_expr = """struct(least(opening_so_far, held.opening).price AS open,
                       greatest(high_so_far, held.high) AS high, least(low_so_far, held.low) AS low,
                       greatest(closing_so_far, held.closing).price AS close) AS prices"""
    priced = replace(
        running, rows=running.rows.selectExpr(*running.slice_keys, "since", prices_expr)
    )
    with_previous = priced.with_neighbours(
        1, lambda window: {"before": lag("prices").over(window)}
    )
    changes = replace(
        with_previous, rows=with_previous.rows.filter("prices IS DISTINCT FROM before")
    )
    with_valid_to = changes.with_neighbours(
        1, lambda window: {"valid_to": lead("since").over(window)}
    )
    non_empty = with_valid_to.rows.filter("prices.open IS NOT NULL")
    return non_empty.selectExpr(
        *_KEY_COLUMNS, "since AS valid_from", "valid_to", "prices.*"
    )
