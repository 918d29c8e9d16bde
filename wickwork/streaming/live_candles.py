"""Streaming candle aggregation over a directory of incoming trade files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickwork.jobs.candle_store import CandleStore
from wickwork.operators.candles import format_candles
from wickwork.operators.trades import filter_nonblank_symbols, filter_by_parameters
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters
from wickwork.streaming.running import start_foreach_batch


class LiveCandles:
    """Maintain candles that match a batch run over all trades so far, with no lateness limit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parameters: CandleParameters = DEFAULT_PARAMETERS,
    ) -> None:
        self.store = CandleStore(spark, path, parameters.width_ms)
        self.parameters = parameters

    def start(self, trades: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts the candles affected by each micro-batch of trades."""
        filtered_trades = filter_by_parameters(
            filter_nonblank_symbols(trades), self.parameters
        )
        return start_foreach_batch(
            filtered_trades,
            self.store.apply_batch,
            self.store.table.progress_path,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current version of every candle, formatted for output."""
        return format_candles(self.store.candles())
