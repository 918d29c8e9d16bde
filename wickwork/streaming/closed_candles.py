"""Finalized candles, emitted once after a grace period and never updated."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, session_window, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS, epoch_micros
from wickwork.operators.candles import OHLC, aggregate_candles
from wickwork.operators.trades import IS_PRICED, with_candle_start
from wickwork.sources.tables import TRADE_FIELDS
from wickwork.streaming.running import start_parquet_append


class ClosedCandles:
    """Streaming job that emits finalized candles and routes late trades to a separate output.

    A trade is on time if it arrives before its candle's end plus the grace period, regardless of
    micro-batch boundaries. The feed must be ordered by arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int = MINUTE_MS,
        grace_ms: int = 30 * SECOND_MS,
    ) -> None:
        if DAY_MS % width_ms:
            raise ValueError("the width must divide a day")
        self.spark = spark
        self.path = str(path)
        self.width_ms = width_ms
        self.grace_ms = grace_ms

    def start(
        self, feed_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start two append queries: one for finalized candles and one for late trades."""
        deadline_offset_micros = (self.width_ms + self.grace_ms) * 1000
        # Treat heartbeats as on-time trades without a price so that they advance the watermark.
        events_df = feed_df.filter(f"heartbeat OR {IS_PRICED}").withColumn(
            "moment", coalesce("moment", "received_at")
        )
        trades_df = with_candle_start(events_df, self.width_ms).withColumns(
            {
                "deadline": epoch_micros("candle_start") + deadline_offset_micros,
                "arrival": epoch_micros("received_at"),
            }
        )
        late_df = trades_df.filter("arrival >= deadline").select(
            *TRADE_FIELDS, "received_at"
        )
        candles_df = self._candles(trades_df.filter("arrival < deadline"))
        return [
            start_parquet_append(candles_df, f"{self.path}/candles", every),
            start_parquet_append(late_df, f"{self.path}/late", every),
        ]

    def read(self) -> DataFrame:
        """Read the candles emitted so far."""
        return self.spark.read.parquet(f"{self.path}/candles")

    def read_late(self) -> DataFrame:
        """Read the trades that arrived at or after their candle's deadline."""
        return self.spark.read.parquet(f"{self.path}/late")

    def _candles(self, on_time_df: DataFrame) -> DataFrame:
        # Watermark on arrival time so that a future-dated trade cannot close candles early.
        # Each trade opens a session window from its arrival to its candle's deadline. These merge
        # into one window, which Spark emits after the deadline. Rounding arrival times down enables
        # partial aggregation of a candle's trades before the shuffle.
        granularity_micros = math.gcd(self.width_ms, self.grace_ms) * 1000
        watermarked_df = (
            on_time_df.withColumn(
                "arrival", expr(f"arrival - pmod(arrival, {granularity_micros})")
            )
            .withColumn("arrived_at", timestamp_micros("arrival"))
            .withWatermark("arrived_at", "0 seconds")
        )
        gap_duration = expr("CAST('1 microsecond' AS INTERVAL) * (deadline - arrival)")
        group_keys = [
            "symbol",
            "candle_start",
            session_window("arrived_at", gap_duration),
        ]
        candles_df = aggregate_candles(watermarked_df, group_keys).filter(
            "high IS NOT NULL"
        )
        return candles_df.selectExpr("symbol", "candle_start", *OHLC, "n_trades")
