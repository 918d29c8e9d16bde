"""Price series that span multiple symbols, and lookups in the instrument reference table.

No join hints are used here. Spark broadcasts the instrument table when it is small enough and falls
back to a shuffle join otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lag, lead, row_number

from wickwork.functions.clock import HOUR_MS
from wickwork.functions.prices import to_units
from wickwork.operators.candles import (
    OHLC,
    aggregate_candles,
    build_daily_candles,
    merge_candles,
)
from wickwork.operators.components import connected_components
from wickwork.operators.slicing import WindowFrame, WindowAggregate, slice_groups
from wickwork.operators.trades import (
    TRADE_STRUCT,
    filter_priced,
    with_candle_start,
    with_trade_date,
)


def filter_futures(instruments: DataFrame) -> DataFrame:
    """Return the outright futures, excluding spreads."""
    return instruments.filter("kind = 'future'")


def with_tick_distance(
    df: DataFrame, instruments: DataFrame, **tick_counts: int
) -> DataFrame:
    """Add one column per keyword, converting its tick count to a price distance in ten-thousandths.

    Rows whose symbol has no positive tick size are dropped.
    """
    distances = instruments.filter("tick_size > 0").select(
        "symbol",
        *(
            to_units(f"tick_size * {count}").alias(name)
            for name, count in tick_counts.items()
        ),
    )
    return df.join(distances, "symbol")


def build_continuous_series(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build a continuous daily close per underlying from the traded future with the nearest expiry.

    The series rolls on the contract's expiry date. ``roll_gap`` is the new contract's close minus
    the old contract's close on the previous date. ``adjusted_close`` is back-adjusted by all later
    gaps, so rolls cause no jumps and the latest prices are unadjusted.
    """
    closes = (
        build_daily_candles(filter_priced(trades))
        .join(filter_futures(instruments), "symbol")
        .filter("expiry > trade_date")
        .select("underlying", "trade_date", "symbol", "expiry", "close")
        .repartition("underlying")
    )
    contract_window = Window.partitionBy("underlying", "symbol").orderBy("trade_date")
    expiry_window = Window.partitionBy("underlying", "trade_date").orderBy(
        "expiry", "symbol"
    )
    series_window = Window.partitionBy("underlying").orderBy("trade_date")
    reverse_series_window = Window.partitionBy("underlying").orderBy(desc("trade_date"))
    daily_close = expr("struct(trade_date, close)")
    roll_gap = "if(own_before.trade_date = before.trade_date, own_before.close - before.close, 0)"
    return (
        closes.withColumn("own_before", lag(daily_close).over(contract_window))
        .withColumn("place", row_number().over(expiry_window))
        .filter("place = 1")
        .withColumn("before", lag(daily_close).over(series_window))
        .withColumn("gap", expr(roll_gap))
        .withColumn("gaps_from_here", F.sum("gap").over(reverse_series_window))
        .selectExpr(
            "underlying",
            "trade_date",
            "symbol",
            "close",
            "CAST(gap AS DECIMAL(38,4)) AS roll_gap",
            "CAST(close + gaps_from_here - gap AS DECIMAL(38,4)) AS adjusted_close",
        )
    )


def build_spread_candles(
    trades: DataFrame, instruments: DataFrame, width_ms: int = HOUR_MS
) -> DataFrame:
    """Build calendar spread candles (far minus near price) for futures with consecutive expiries.

    The spread is sampled whenever either leg trades, once both have traded on that date. Each leg's
    latest price is forward-filled within the day, and skewed pairs are split into slices.
    """
    expiry_window = Window.partitionBy("underlying").orderBy("expiry", "symbol")
    pair_keys = ["underlying", "near_symbol", "far_symbol"]
    legs = (
        filter_futures(instruments)
        .filter("expiry IS NOT NULL")
        .select("underlying", "symbol", lead("symbol").over(expiry_window))
        .toDF(*pair_keys)
        .filter("far_symbol IS NOT NULL")
        .selectExpr("*", "explode(array(near_symbol, far_symbol)) AS symbol")
    )
    leg_trades = with_trade_date(filter_priced(trades)).join(legs, "symbol")
    flagged_trades = leg_trades.selectExpr(
        "*", *(f"symbol = {leg}_symbol AS is_{leg}" for leg in ("near", "far"))
    )
    # Trades with the same timestamp get the same two leg prices, so only the first is kept.
    forward_filled = slice_groups(
        flagged_trades, [*pair_keys, "trade_date"], ["moment"]
    ).with_totals(
        near=WindowAggregate(
            "max", f"if(is_near, {TRADE_STRUCT}, NULL)", WindowFrame.UP_TO_LAST_TIE
        ),
        far=WindowAggregate(
            "max", f"if(is_far, {TRADE_STRUCT}, NULL)", WindowFrame.UP_TO_LAST_TIE
        ),
        previous=WindowAggregate("max", "moment", WindowFrame.BEFORE_ROW),
    )
    spread = "CAST(far.price - near.price AS DECIMAL(38,4))"
    spread_prices = (
        forward_filled.rows.filter("previous IS DISTINCT FROM moment")
        .selectExpr(*pair_keys, "moment", "0 AS deal_id", f"{spread} AS price")
        .filter("price IS NOT NULL")
    )
    candles = aggregate_candles(
        with_candle_start(spread_prices, width_ms), [*pair_keys, "candle_start"]
    )
    return candles.selectExpr(*pair_keys, "candle_start", *OHLC, "n_trades AS n_points")


def resolve_current_symbols(renames: DataFrame) -> DataFrame:
    """Map each ``symbol`` to the ``current_symbol`` at the end of its rename chain.

    A symbol is renamed at most once, so each connected component leads either to a single symbol
    that was never renamed or to a cycle. Components with a cycle are omitted.
    """
    components = connected_components(renames, "old_symbol", "new_symbol")
    never_renamed = components.join(
        renames.selectExpr("old_symbol AS node"), "node", "anti"
    )
    current_symbols = never_renamed.withColumnRenamed("node", "current_symbol")
    return components.join(current_symbols, "component").selectExpr(
        "node AS symbol", "current_symbol"
    )


def build_daily_candles_by_current_symbol(
    trades: DataFrame, renames: DataFrame
) -> DataFrame:
    """Build daily candles keyed by current symbol; ``n_names`` counts the symbols merged into each.

    Symbols whose rename chain leads to a cycle keep their original name.
    """
    renamed = (
        build_daily_candles(filter_priced(trades))
        .join(resolve_current_symbols(renames), "symbol", "left")
        .withColumn("symbol", coalesce("current_symbol", "symbol"))
    )
    merged = merge_candles(
        renamed, ["symbol", "trade_date"], expr("count(*) AS n_names")
    )
    return merged.selectExpr("symbol", "trade_date", *OHLC, "n_trades", "n_names")
