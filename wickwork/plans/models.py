"""Model training and scoring. Forecasting models train on pre-2020 data and score the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.clock import FIVE_MINUTES_MS
from wickwork.models import (
    anomalies,
    clusters,
    direction,
    factors,
    forecasts,
    garch,
    regimes,
)
from wickwork.operators.returns import compute_hourly_returns
from wickwork.plans.charts import load_chart_candles
from wickwork.sources.tables import read_trades

HOLDOUT_FROM = date(2020, 1, 1)


def trade_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify trades as buyer- or seller-initiated to impute missing directions."""
    return direction.predict_trade_sides(read_trades(spark, data_dir), HOLDOUT_FROM)


def next_candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from each five-minute candle's shape."""
    candles = load_chart_candles(spark, data_dir, FIVE_MINUTES_MS)
    return direction.predict_next_candles(candles, HOLDOUT_FROM)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volume one hour ahead from its history and the time of day."""
    return forecasts.forecast_hourly_volumes(read_trades(spark, data_dir), HOLDOUT_FROM)


def daily_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily price range from the ranges of the previous day and previous five days."""
    return forecasts.forecast_daily_ranges(read_trades(spark, data_dir), HOLDOUT_FROM)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's hourly returns and forecast next-period volatility."""
    return garch.fit_garch(compute_hourly_returns(read_trades(spark, data_dir)))


def intraday_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by hourly activity to help set session bounds for each."""
    return clusters.cluster_profiles(
        clusters.build_hourly_profiles(read_trades(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of hourly returns by explained variance."""
    return factors.compute_principal_factors(
        compute_hourly_returns(read_trades(spark, data_dir))
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol's hourly regime as calm, trending or turbulent with a hidden Markov model."""
    return regimes.label_regimes(
        regimes.compute_hourly_features(read_trades(spark, data_dir))
    )


def unusual_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score five-minute candles for anomalies in range, volume, order flow and open interest."""
    return anomalies.score_candles(
        anomalies.compute_candle_features(read_trades(spark, data_dir))
    )
