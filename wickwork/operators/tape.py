"""Tick-level calculations over each symbol's trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, lead

from wickwork.functions.clock import DAY_MS, HOUR_MS, epoch_micros
from wickwork.functions.prices import UNITS_PER_POINT, sum_of_units, to_units
from wickwork.operators.slicing import (
    WindowFrame,
    WindowAggregate,
    slice_groups,
    split_skewed_groups,
)
from wickwork.operators.trades import (
    SIDE,
    TRADE_STRUCT,
    TRADE_ORDER,
    TRADED_VOLUME,
    filter_priced,
    filter_by_parameters,
    with_candle_start,
    with_trade_date,
)
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters

_MARKOUT_EXPRS = (
    "symbol",
    "trade_date",
    "horizon",
    "side * (later - units) AS markout",
)


def enrich_with_candle(
    trades: DataFrame, parameters: CandleParameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Return each selected trade with its candle's ``open``, ``close`` and ``running_close``.

    The running close is the last price up to and including the trade's ``(moment, deal_id)``. It
    differs from the trade's own price only if a duplicate of the trade has a higher price.
    """
    bucketed = with_candle_start(
        filter_by_parameters(trades, parameters), parameters.width_ms
    )
    slices = slice_groups(bucketed, ["symbol", "candle_start"], ["moment", "deal_id"])
    enriched = slices.with_totals(
        opening=WindowAggregate("min", TRADE_STRUCT, WindowFrame.WHOLE_GROUP),
        latest=WindowAggregate("max", TRADE_STRUCT, WindowFrame.UP_TO_LAST_TIE),
        closing=WindowAggregate("max", TRADE_STRUCT, WindowFrame.WHOLE_GROUP),
    )
    return enriched.rows.selectExpr(
        "symbol",
        *TRADE_ORDER,
        "candle_start",
        "opening.price AS open",
        "latest.price AS running_close",
        "closing.price AS close",
    )


def enrich_with_running_daily_stats(trades: DataFrame) -> DataFrame:
    """Return each trade with the running daily high, low, volume and VWAP as of its timestamp."""
    slices = slice_groups(
        with_trade_date(filter_priced(trades)), ["symbol", "trade_date"], ["moment"]
    )
    enriched = slices.with_totals(
        day_high=WindowAggregate("max", "price", WindowFrame.UP_TO_LAST_TIE),
        day_low=WindowAggregate("min", "price", WindowFrame.UP_TO_LAST_TIE),
        day_volume=WindowAggregate("sum", TRADED_VOLUME, WindowFrame.UP_TO_LAST_TIE),
        day_turnover=WindowAggregate(
            "sum", f"price * {TRADED_VOLUME}", WindowFrame.UP_TO_LAST_TIE
        ),
    )
    return enriched.rows.selectExpr(
        "symbol",
        *TRADE_ORDER,
        "day_high",
        "day_low",
        "day_volume",
        "try_divide(DOUBLE(day_turnover), day_volume) AS day_vwap",
    )


def compute_markouts(
    trades: DataFrame, horizons_seconds: Sequence[int] = (1, 60, 300)
) -> DataFrame:
    """Aggregate markouts (price moves in the aggressor's favour) per symbol, day and horizon.

    A trade is compared with its symbol's last price at or before its timestamp plus the horizon.
    """
    if min(horizons_seconds) <= 0:
        raise ValueError("horizons must be above 0")
    non_skewed, skewed = split_skewed_groups(filter_priced(trades), ["symbol"])
    markouts = _compute_markouts_by_window(
        _to_signed_ticks(non_skewed), horizons_seconds
    )
    if skewed is not None:
        markouts = markouts.unionByName(
            _compute_markouts_by_probe(_to_signed_ticks(skewed), horizons_seconds)
        )
    return markouts.groupBy(
        "symbol", "trade_date", expr("horizon AS horizon_seconds")
    ).agg(
        expr("count(*) AS n_trades"),
        expr("count_if(markout > 0) AS n_favourable"),
        sum_of_units("markout").alias("total_markout"),
    )


def _to_signed_ticks(trades: DataFrame) -> DataFrame:
    columns = {
        "micros": epoch_micros("moment"),
        "units": to_units("price"),
        "side": expr(SIDE),
    }
    return with_trade_date(trades).withColumns(columns)


def _compute_markouts_by_window(ticks: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute markouts with forward-looking range frames, for symbols that fit in one task."""
    last_prices = ", ".join(
        f"""{horizon}, (max(struct(micros, deal_id, units)) OVER (
                PARTITION BY symbol ORDER BY micros
                RANGE BETWEEN UNBOUNDED PRECEDING AND {horizon * 10**6} FOLLOWING)).units"""
        for horizon in horizons
    )
    return (
        ticks.selectExpr("*", f"map({last_prices}) AS ahead")
        .filter("side IS NOT NULL")
        .selectExpr("*", "explode(ahead) AS (horizon, later)")
        .selectExpr(*_MARKOUT_EXPRS)
    )


def _compute_markouts_by_probe(ticks: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute markouts with an as-of lookup, for symbols of any size.

    Window frames cannot cross slice boundaries, so each trade emits a probe row at every horizon.
    Trades and probes are sliced together, and the last price is forward-filled into each probe.
    """
    offsets_expr = (
        f"if(side IS NULL, array(0), array(0, {', '.join(map(str, horizons))}))"
    )
    ticks_and_probes = ticks.selectExpr(
        "*", f"explode({offsets_expr}) AS horizon"
    ).withColumn("micros", expr("micros + horizon * 1000000L"))
    slices = slice_groups(
        ticks_and_probes, ["symbol"], ["micros", "horizon", "deal_id", "units"]
    )
    filled = slices.with_totals(
        later=WindowAggregate("last", "if(horizon = 0, units, NULL)")
    )
    return filled.rows.filter("horizon > 0").selectExpr(*_MARKOUT_EXPRS)


def compute_twap(trades: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Compute the time-weighted average price (TWAP) for each bucket that has trades.

    A price carries forward to the symbol's next trade, however long the gap. ``covered_seconds`` is
    less than the bucket width only in the bucket containing the symbol's first trade.
    """
    if DAY_MS % width_ms:
        raise ValueError("the width must divide a day")
    ticks = with_candle_start(filter_priced(trades), width_ms).withColumns(
        {
            "micros": expr("(moment - candle_start) DIV INTERVAL 1 MICROSECOND"),
            "units": to_units("price").cast("double"),
        }
    )
    slices = slice_groups(ticks, ["symbol", "candle_start"], TRADE_ORDER)
    spans = (
        slices.spread(slices.rows)
        .withColumn("next_micros", lead("micros").over(slices.window))
        .groupBy(*slices.slice_keys)
        .agg(
            expr("min(micros) AS first_micros"),
            expr("max(micros) AS last_micros"),
            expr("max(if(next_micros IS NULL, units, NULL)) AS last_units"),
            expr("coalesce(sum(units * (next_micros - micros)), 0) AS inner_area"),
        )
    )

    # Carry each span's last price forward to the next span or the end of the bucket. The gap before
    # a bucket's first span uses the previous bucket's last price.
    span_window = Window.partitionBy("symbol").orderBy("candle_start", "slice")
    span = expr("struct(candle_start, first_micros, last_units)")
    padded = spans.withColumns(
        {
            "previous": lag(span).over(span_window),
            "following": lead(span).over(span_window),
        }
    ).selectExpr(
        "*",
        "if(previous.candle_start < candle_start, first_micros, 0) AS head",
        f"""if(following.candle_start = candle_start, following.first_micros, {width_ms * 1000})
            - last_micros AS tail""",
    )
    buckets = padded.groupBy("symbol", "candle_start").agg(
        expr("sum(head + last_micros - first_micros + tail) AS micros"),
        expr(
            "sum(head * nvl(previous.last_units, 0) + inner_area + tail * last_units) AS area"
        ),
    )
    return buckets.selectExpr(
        "symbol",
        "candle_start",
        "micros / 1000000 AS covered_seconds",
        f"area / micros / {UNITS_PER_POINT} AS twap",
    )


def estimate_roll_spreads(trades: DataFrame) -> DataFrame:
    """Estimate the daily bid-ask ``spread`` from trade prices using Roll's model.

    Bid-ask bounce makes consecutive price changes negatively correlated. The spread is
    ``2 * sqrt(-mean)``, where ``mean`` is their mean product, or null if that is not negative.
    Every day with trades is returned; ``n_pairs`` is the number of products in its estimate.
    """

    def get_adjacent_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": lag("units").over(window),
            "after": lead("units").over(window),
        }

    ticks = with_trade_date(filter_priced(trades)).withColumn(
        "units", to_units("price")
    )
    slices = slice_groups(ticks, ["symbol", "trade_date"], TRADE_ORDER)
    return (
        slices.with_neighbours(1, get_adjacent_prices)
        .rows.selectExpr("*", "DOUBLE(units - before) * (after - units) AS product")
        .groupBy("symbol", "trade_date")
        .agg(expr("count(product) AS n_pairs"), expr("avg(product) AS mean"))
        .selectExpr(
            "* EXCEPT (mean)",
            f"if(mean < 0, 2 * sqrt(-mean) / {UNITS_PER_POINT}, NULL) AS spread",
        )
    )


def compute_volume_profile(trades: DataFrame) -> DataFrame:
    """Compute daily volume and cumulative volume share per price level.

    ``is_peak`` flags the level with the highest volume, breaking ties by lowest price.
    """
    levels = (
        with_trade_date(filter_priced(trades).filter("volume > 0"))
        .groupBy("symbol", "trade_date", "price")
        .agg(expr("count(*) AS n_trades"), expr("sum(volume) AS volume"))
    )
    slices = slice_groups(levels, ["symbol", "trade_date"], ["price"], distinct=True)
    profile = slices.with_totals(
        at_or_below=WindowAggregate("sum", "volume"),
        day_volume=WindowAggregate("sum", "volume", WindowFrame.WHOLE_GROUP),
        peak=WindowAggregate(
            "min", "struct(-volume AS rank, price)", WindowFrame.WHOLE_GROUP
        ),
    )
    return profile.rows.selectExpr(
        *levels.columns,
        "at_or_below / day_volume AS share_at_or_below",
        "price = peak.price AS is_peak",
    )
