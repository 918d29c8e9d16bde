"""Sessionize trades into bursts separated by an inactivity gap and build one candle per burst."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import MINUTE_MS
from wickwork.operators.candles import (
    MERGEABLE_SCHEMA,
    OHLC,
    merge_candles,
    build_time_candles,
)
from wickwork.operators.trades import filter_priced, with_trade_date
from wickwork.sources.stored_table import PartitionedTable
from wickwork.streaming.running import start_foreach_batch


class BurstCandles:
    """Streaming burst aggregation with unbounded lateness. A late trade may merge two bursts.

    Trades in a time bucket no wider than the inactivity gap always belong to the same burst, so
    each micro-batch is pre-aggregated into candles of that width. Its bursts are split at midnight
    and appended, then merged with the existing bursts on read or during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = MINUTE_MS) -> None:
        self.table = PartitionedTable(
            spark, path, f"symbol STRING, {MERGEABLE_SCHEMA}, trade_date DATE"
        )
        self.silence_ms = gap_ms

    def start(self, trades_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Extend and merge the stored bursts with each micro-batch. Trades may arrive out of order."""
        return start_foreach_batch(
            filter_priced(trades_df), self._update, self.table.progress_path, every
        )

    def read(self) -> DataFrame:
        """Read all burst candles, including those for bursts that may still be open."""
        return self._joined(self.table.read(), ["symbol"]).selectExpr(
            "symbol", "first_moment", "last_moment", *OHLC, "n_trades"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_candles_df = with_trade_date(
            build_time_candles(batch_df, self.silence_ms), "candle_start"
        )
        merge_daily_bursts = partial(self._joined, keys=["symbol", "trade_date"])
        self.table.append(merge_daily_bursts(partial_candles_df), batch_id)
        self.table.compact(merge=merge_daily_bursts)

    def _joined(self, partial_candles_df: DataFrame, keys: list[str]) -> DataFrame:
        ordered_window = Window.partitionBy(*keys).orderBy("began")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_burst = expr(
            f"began - busy_until > INTERVAL {self.silence_ms} MILLISECOND"
        )
        sessionized_df = (
            partial_candles_df.selectExpr(
                "*", "opening.moment AS began", "closing.moment AS ended"
            )
            .withColumn("busy_until", F.max("ended").over(preceding_window))
            .withColumn("burst", count_if(is_new_burst).over(ordered_window))
        )
        return merge_candles(sessionized_df, [*keys, "burst"])
