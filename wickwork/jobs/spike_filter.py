"""Build candles excluding fat-finger price spikes, and quarantine the spikes for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickwork.functions.clock import HOUR_MS
from wickwork.operators.candles import OHLC, aggregate_candles
from wickwork.operators.quality import flag_price_spikes
from wickwork.operators.trades import with_candle_start
from wickwork.sources.location import write_folder_atomically
from wickwork.sources.workspace import materialize


def filter_spikes(
    trades: DataFrame, quarantine_path: str, width_ms: int = HOUR_MS
) -> DataFrame:
    """Write the spikes and their medians to a new folder and return candles of the other trades.

    ``n_spikes`` is the number of trades excluded from each candle.
    """
    flagged = with_candle_start(flag_price_spikes(trades), width_ms).selectExpr(
        "*", "if(is_spike, struct(moment, deal_id, price, median), NULL) AS spike"
    )
    # Group each spike separately so that one pass over the trades produces both outputs.
    aggregated = materialize(
        aggregate_candles(flagged, ["symbol", "candle_start", "spike"]).drop(
            "opening", "closing"
        )
    )
    spikes = aggregated.filter("spike IS NOT NULL").selectExpr(
        "symbol", "spike.*", "n_trades AS n_copies"
    )
    write_folder_atomically(trades.sparkSession, quarantine_path, spikes.write.parquet)
    return (
        aggregated.groupBy("symbol", "candle_start")
        .agg(
            *(
                expr(f"max(if(spike IS NULL, {c}, NULL)) AS {c}")
                for c in (*OHLC, "n_trades")
            ),
            expr("sum(if(spike IS NULL, 0, n_trades)) AS n_spikes"),
        )
        .filter("n_trades IS NOT NULL")
    )
