"""Approximate quantiles and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import estimates
from wickwork.sources.tables import read_trades
from wickwork.sources.workspace import create_scratch_folder


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles, which are more robust to bad ticks than the high and low."""
    return estimates.estimate_price_quantiles(read_trades(spark, data_dir))


def approx_distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct deals per symbol by day, week and month from persisted daily sketches."""
    sketches = estimates.build_daily_deal_sketches(read_trades(spark, data_dir))
    table_path = f"{create_scratch_folder(spark, 'sketches')}/daily"
    sketches.write.parquet(table_path)
    return estimates.estimate_distinct_deals(
        spark.read.schema(sketches.schema).parquet(table_path)
    )


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed latency per hour to help choose the allowed lateness for streaming candles."""
    return estimates.estimate_feed_delays(read_trades(spark, data_dir))


def approx_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's large-trade threshold and the volume of trades above it."""
    return estimates.summarise_large_trades(read_trades(spark, data_dir))
