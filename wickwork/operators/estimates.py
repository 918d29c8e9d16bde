"""Approximate quantiles and distinct counts from bounded-size sketches merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, percentile_approx

from wickwork.functions.clock import HOUR_MS, explode_calendar_periods
from wickwork.functions.prices import from_units, to_units
from wickwork.operators.candles import build_daily_candles
from wickwork.operators.trades import (
    filter_priced,
    filter_timestamped,
    with_candle_start,
    with_trade_date,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8% and uses at most 16 kB.
SKETCH_BITS = 14


def estimate_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's daily 5%, 50% and 95% price quantiles, with the exact low and high."""
    quantiles = percentile_approx(
        to_units("price"), [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    return build_daily_candles(
        filter_priced(trades), quantiles.alias("quantiles")
    ).select(
        "symbol",
        "trade_date",
        "n_trades",
        "low",
        from_units("quantiles[0]").alias("p05"),
        from_units("quantiles[1]").alias("p50"),
        from_units("quantiles[2]").alias("p95"),
        "high",
    )


def estimate_feed_delays(trades: DataFrame) -> DataFrame:
    """Return the approximate p50 and p99 and the max feed delay in milliseconds per arrival hour."""
    delays = (
        with_candle_start(trades.filter("moment IS NOT NULL"), HOUR_MS, "received_at")
        .selectExpr(
            "candle_start",
            "(received_at - moment) DIV INTERVAL 1 MICROSECOND AS micros",
        )
        .selectExpr(
            "candle_start AS received_hour",
            "(micros - pmod(micros, 1000)) DIV 1000 AS ms",
        )
    )
    quantiles = f"percentile_approx(ms, array(0.5, 0.99), {QUANTILE_ACCURACY})"
    return delays.groupBy("received_hour").agg(
        expr("count(*) AS n_trades"),
        expr(f"{quantiles}[0] AS p50_ms"),
        expr(f"{quantiles}[1] AS p99_ms"),
        expr("max(ms) AS max_ms"),
    )


def summarise_large_trades(trades: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return each symbol's size ``threshold`` and the count and volume of its trades above it.

    The threshold is the given ``quantile`` of trade sizes. All metrics come from one size
    histogram, which is partially aggregated before the shuffle.
    """
    trade_sizes = trades.filter("symbol IS NOT NULL AND volume > 0").selectExpr(
        "symbol", "volume AS size"
    )
    partition_clause = "PARTITION BY symbol"
    cumulative_share = f"sum(n) OVER ({partition_clause} ORDER BY size) / sum(n) OVER ({partition_clause})"
    return (
        trade_sizes.groupBy("symbol", "size")
        .agg(expr("count(*) AS n"))
        .selectExpr("*", f"{cumulative_share} >= {quantile} AS reached")
        .selectExpr(
            "*", f"min(if(reached, size, NULL)) OVER ({partition_clause}) AS threshold"
        )
        .groupBy("symbol")
        .agg(
            expr("sum(n) AS n_trades"),
            expr("sum(n * size) AS volume"),
            expr("max(threshold) AS threshold"),
            expr("sum(if(size > threshold, n, 0)) AS n_large"),
            expr("sum(if(size > threshold, n * size, 0)) AS large_volume"),
        )
    )


def build_daily_deal_sketches(trades: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a mergeable HyperLogLog ``sketch`` of deal IDs per symbol and date."""
    return (
        with_trade_date(filter_timestamped(trades).filter("deal_id IS NOT NULL"))
        .groupBy("symbol", "trade_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_agg(deal_id, {SKETCH_BITS}) AS sketch"),
        )
    )


def estimate_distinct_deals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct deal counts by day, week and month using only the daily sketches."""
    return (
        sketches.select("*", explode_calendar_periods("trade_date"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_deals"),
        )
        .withColumn("approx_deals", least("approx_deals", "n_rows"))
    )
