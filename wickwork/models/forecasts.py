"""Forecasting models for hourly trading volume and daily price range."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, hour, lag, ln, when

from wickwork.functions.clock import HOUR_MS, wall_clock
from wickwork.functions.prices import log_return
from wickwork.models.regression import fit_least_squares, score_or_null
from wickwork.operators.candles import (
    build_daily_candles,
    symbol_window,
    build_time_candles,
    total_volume,
)
from wickwork.operators.smoothing import with_step
from wickwork.operators.trades import filter_positive_prices, filter_timestamped
from wickwork.sources.workspace import materialize

_VOLUME_FEATURES = ("season", "scaled_season", "last_hour", "market_last_hour", "habit")
# L2 penalty that shrinks forecasts toward the seasonal baseline when training data is limited.
_VOLUME_RIDGE = 20.0
# Pseudo-count that shrinks mean residuals toward zero, so small samples cannot inflate them.
_SHRINKAGE = 8


def forecast_daily_ranges(
    trades: DataFrame, holdout_from: date, lookback_days: int = 5
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` ``ln(ln(high / low))`` per symbol and holdout day.

    Fits a single least-squares model across all symbols, using the previous day's value and the
    mean over the previous ``lookback_days`` as features. Days where high equals low are excluded.
    """
    features_df = materialize(
        build_daily_candles(filter_positive_prices(trades))
        .filter("high > low")
        .select("symbol", "trade_date", ln(log_return("high", "low")).alias("actual"))
        .transform(with_step, "trade_date")
        .withColumns(
            {
                "last_day": lag("actual").over(symbol_window("trade_date")),
                "last_days": avg("actual").over(
                    symbol_window("trade_date").rowsBetween(-lookback_days, -1)
                ),
            }
        )
        .filter(f"step >= {lookback_days}")
    )
    in_holdout = col("trade_date") >= holdout_from
    model = fit_least_squares(
        features_df.filter(~in_holdout), "actual", ["last_day", "last_days"]
    )
    return features_df.filter(in_holdout).select(
        "symbol", "trade_date", "actual", score_or_null(model).alias("predicted")
    )


def forecast_hourly_volumes(trades: DataFrame, holdout_from: date) -> DataFrame:
    """Return the ``actual`` and ``predicted`` ``ln(1 + volume)`` per symbol and holdout hour.

    The baseline is the symbol's training mean plus an hour-of-day seasonal component. A ridge
    regression adjusts it using lagged residuals. No data from the forecast hour or later is used,
    which avoids look-ahead bias. Symbols first seen in the holdout period are excluded.
    """
    features_df = materialize(
        _with_lagged_residuals(_compute_hourly_baseline(trades, holdout_from))
    )
    model = fit_least_squares(
        features_df.filter("teaches"), "surprise", _VOLUME_FEATURES, _VOLUME_RIDGE
    )
    # Round off floating-point noise caused by Spark's nondeterministic summation order.
    predicted = F.round(expr("level + season") + score_or_null(model), 6)
    return features_df.filter("NOT teaches").select(
        "symbol", "candle_start", "actual", predicted.alias("predicted")
    )


def _compute_hourly_baseline(trades: DataFrame, holdout_from: date) -> DataFrame:
    """Decompose each traded hour's log volume (``actual``) into a baseline and a residual.

    ``level`` is the symbol's training mean, ``season`` is the hour-of-day component and
    ``surprise`` is the residual. ``teaches`` flags the training rows.
    """
    symbol_mean = avg(expr("if(teaches, actual, NULL)")).over(
        Window.partitionBy("symbol")
    )
    hourly_df = materialize(
        build_time_candles(filter_timestamped(trades), HOUR_MS, total_volume())
        .selectExpr("symbol", "candle_start", "ln(1 + volume) AS actual")
        .withColumn("hour", hour("candle_start"))
        .withColumn("teaches", col("candle_start") < wall_clock(holdout_from))
        .withColumn("level", symbol_mean)
        .filter("level IS NOT NULL")
    )
    # At most 24 rows, so safe to broadcast.
    seasonality_df = (
        hourly_df.filter("teaches")
        .groupBy("hour")
        .agg(expr("avg(actual - level) AS season"))
    )
    return (
        hourly_df.join(broadcast(seasonality_df), "hour", "left")
        .fillna({"season": 0.0})
        .selectExpr(
            "*",
            "actual - level - season AS surprise",
            "season * level AS scaled_season",
        )
    )


def _with_lagged_residuals(hours: DataFrame) -> DataFrame:
    """Add lagged residual features, filling missing values with zero.

    ``last_hour`` is the symbol's residual in the previous hour, ``market_last_hour`` is that
    hour's mean residual across symbols, and ``habit`` is the symbol's mean residual for the same
    hour on prior days. Both means are shrunk toward zero.
    """
    market_residuals_df = hours.groupBy(
        expr("candle_start + INTERVAL 1 HOUR AS candle_start")
    ).agg(expr(f"sum(surprise) / (count(*) + {_SHRINKAGE}) AS market_last_hour"))
    is_consecutive_hour = lag("candle_start").over(symbol_window()) == expr(
        "candle_start - INTERVAL 1 HOUR"
    )
    prior_days_window = (
        Window.partitionBy("symbol", "hour")
        .orderBy("candle_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    residual_sum, residual_count = (
        agg_fn("surprise").over(prior_days_window) for agg_fn in (F.sum, count)
    )
    return (
        hours.join(market_residuals_df, "candle_start", "left")
        .withColumn(
            "last_hour",
            when(is_consecutive_hour, lag("surprise").over(symbol_window())),
        )
        .withColumn("habit", residual_sum / (residual_count + _SHRINKAGE))
        .fillna(0.0, _VOLUME_FEATURES)
    )
