"""A live ticker board with each symbol's latest daily candle and previous close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lead, row_number
from pyspark.sql.streaming import StreamingQuery

from wickwork.operators.candles import (
    MERGEABLE_SCHEMA,
    OHLC,
    build_daily_candles,
    merge_candles,
    total_volume,
    with_open_and_close,
)
from wickwork.operators.trades import filter_priced
from wickwork.sources.stored_table import PartitionedTable
from wickwork.streaming.running import start_foreach_batch

_SCHEMA = f"""symbol STRING, trade_date DATE, {MERGEABLE_SCHEMA}, volume BIGINT,
              previous_close DECIMAL(15,4), days_back INT"""


class TickerBoard:
    """Maintain the latest two daily candles per symbol. Older trades cannot affect the board."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA, partition_by="days_back")

    def start(self, trades: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the board per micro-batch. Trades may arrive out of order."""
        return start_foreach_batch(
            filter_priced(trades), self._update, self.table.progress_path, every
        )

    def read(self) -> DataFrame:
        """Return the current board, with one row per symbol."""
        latest_candles = with_open_and_close(self.table.read([0]))
        return latest_candles.selectExpr(
            "symbol", "last_moment", *OHLC, "volume", "previous_close"
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        batch_candles = build_daily_candles(batch, total_volume())
        partial_candles = self.table.read().unionByName(
            batch_candles, allowMissingColumns=True
        )
        daily_candles = merge_candles(
            partial_candles.repartition("symbol"),
            ["symbol", "trade_date"],
            total_volume(),
        )
        latest_first_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
        ranked = daily_candles.withColumns(
            {
                "days_back": row_number().over(latest_first_window) - 1,
                "previous_close": lead("close").over(latest_first_window),
            }
        )
        self.table.replace(ranked.filter("days_back <= 1"), batch_id=batch_id)
