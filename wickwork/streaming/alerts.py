"""Alerts for futures trades outside a price band around the previous daily close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lead
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.candles import build_daily_candles, symbol_window
from wickwork.operators.instruments import filter_futures
from wickwork.operators.trades import filter_priced
from wickwork.sources.stored_table import PartitionedTable
from wickwork.streaming.running import start_parquet_append

_CLOSES_SCHEMA = "symbol STRING, day INT, close DECIMAL(15,4), is_latest INT"


class PriceBandAlerts:
    """Streaming job that flags futures trades more than ``percent``% from the previous close.

    Call `store_closes` before starting. After each trading day, call it again and restart the query.
    """

    def __init__(self, spark: SparkSession, path: str, percent: int = 5) -> None:
        self.spark = spark
        self.path = str(path)
        self.percent = percent
        self.closes = PartitionedTable(
            spark, f"{path}/closes", _CLOSES_SCHEMA, partition_by="is_latest"
        )

    def store_closes(
        self, historical_trades_df: DataFrame, instruments_df: DataFrame
    ) -> None:
        """Compute and store daily futures closing prices from historical trades.

        Each close is expanded to one row per day on which it is the previous close, so even late
        trades can look it up with an equi-join. A symbol's latest close applies from its ``day``
        onward.
        """
        closes_df = (
            build_daily_candles(filter_priced(historical_trades_df))
            .join(filter_futures(instruments_df), "symbol", "semi")
            .withColumn(
                "next_date", lead("trade_date").over(symbol_window("trade_date"))
            )
            .selectExpr("*", "unix_date(trade_date) + 1 AS first_day")
            .selectExpr(
                "symbol",
                "explode(sequence(first_day, coalesce(unix_date(next_date), first_day))) AS day",
                "close",
                "INT(next_date IS NULL) AS is_latest",
            )
        )
        self.closes.replace(closes_df, partitions=[0, 1])

    def start(self, trades_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Append an alert for each trade outside the band around a positive previous close."""
        past_closes_df = self.closes.read([0]).selectExpr(
            "symbol", "day", "close AS past_close"
        )
        latest_closes_df = self.closes.read([1]).selectExpr(
            "symbol", "day AS since", "close AS latest_close"
        )
        alerts_df = (
            filter_priced(trades_df)
            .selectExpr("*", "unix_date(DATE(moment)) AS day")
            .join(latest_closes_df, "symbol")
            .join(past_closes_df, ["symbol", "day"], "left")
            .selectExpr(
                "*", "if(day >= since, latest_close, past_close) AS previous_close"
            )
            .filter("previous_close > 0")
            .filter(
                f"abs(price - previous_close) * 100 > previous_close * {self.percent}"
            )
            .selectExpr(
                "symbol",
                "moment",
                "deal_id",
                "price",
                "previous_close",
                "if(price > previous_close, 'above', 'below') AS side",
            )
        )
        return start_parquet_append(alerts_df, f"{self.path}/alerts", every)

    def read(self) -> DataFrame:
        """Read the alerts emitted so far."""
        return self.spark.read.parquet(f"{self.path}/alerts")
