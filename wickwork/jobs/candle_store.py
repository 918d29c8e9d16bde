"""A candle table updated incrementally from new trades, late-arriving trades and corrections."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, struct, when, zeroifnull

from wickwork.operators.candles import (
    MERGEABLE_COLUMNS,
    MERGEABLE_SCHEMA,
    OHLC,
    merge_candles,
    build_time_candles,
    with_open_and_close,
)
from wickwork.operators.corrections import apply_corrections, get_latest_corrections
from wickwork.operators.trades import (
    filter_priced,
    filter_timestamped,
    with_candle_start,
    with_trade_date,
    filter_by_dates,
)
from wickwork.sources.location import HadoopPath, write_folder_atomically
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.workspace import cached, scratch_tables

_KEY_COLUMNS = ["symbol", "candle_start", "trade_date"]
_SCHEMA = f"""symbol STRING, candle_start TIMESTAMP_NTZ, {MERGEABLE_SCHEMA},
              first_batch INT, last_batch INT, rebuilt BOOLEAN, update_no BIGINT, trade_date DATE"""


class CandleStore:
    """Candles of one width, partitioned by trade date. Updates write only the affected candles.

    The table stores partial candles, each with its opening and closing trade, which are merged
    on read and during periodic compaction. A ``rebuilt`` partial candle supersedes all
    earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, width_ms: int) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA)
        self.width_ms = width_ms

    def candles(self) -> DataFrame:
        """Return the merged candles with their first and last batch ids and ``rebuilt`` flag."""
        return _merge_partial_candles(self.table.read()).filter("n_trades > 0")

    def apply_batch(self, trades: DataFrame, batch_id: int) -> None:
        """Upsert the candles for a batch of trades.

        Batch ids must be increasing. Batches that were already applied are skipped, so it is safe
        to replay all batches after a failure.
        """
        self.table.append(self._candles_of(trades, batch_id), batch_id)
        self.table.compact(merge=_merge_partial_candles)

    def backfill(self, history: DataFrame, date_from: date, date_to: date) -> None:
        """Rebuild the partitions in ``[date_from, date_to)`` from the full trade history."""
        dates = [
            date_from + timedelta(days) for days in range((date_to - date_from).days)
        ]
        self.table.replace(
            self._candles_of(filter_by_dates(history, date_from, date_to)), dates
        )

    def restate(
        self,
        history: DataFrame,
        corrections: DataFrame,
        changes_path: str,
        restatement_id: int = 1,
    ) -> DataFrame:
        """Rebuild the candles of corrected deals from their priced trades; return the change feed.

        ``history`` holds the uncorrected trades and ``corrections`` all corrections so far. Changes
        are written to ``restatement=<restatement_id>`` before the table is updated, so a failure
        cannot lose them. A retry completes any unfinished work and returns the same changes.
        """
        spark = self.table.spark
        output_path = f"{changes_path}/restatement={restatement_id}"
        with scratch_tables(spark, "restatement") as materialize:
            affected_trades = filter_timestamped(history).join(
                get_latest_corrections(corrections), "deal_id", "semi"
            )
            keys = materialize(
                self._with_keys(affected_trades).select(*_KEY_COLUMNS).distinct()
            )
            dates = self.table.partitions_of(keys)
            trades = self._with_keys(_filter_by_dates(history, dates)).join(
                keys, _KEY_COLUMNS, "semi"
            )
            before = _merge_partial_candles(
                self.table.read(dates).join(keys, _KEY_COLUMNS, "semi")
            )
            after = self._candles_of(
                filter_priced(apply_corrections(trades, corrections))
            )
            with cached(_diff_candles(before, after)) as diff:
                changes = _build_change_feed(diff)
                if not HadoopPath(spark, output_path).exists():
                    write_folder_atomically(spark, output_path, changes.write.parquet)
                if not diff.isEmpty():
                    self.table.append(
                        self._as_parts(diff.select(*_KEY_COLUMNS, "new.*"))
                    )
        return spark.read.schema(changes.schema).parquet(output_path)

    def _with_keys(self, trades: DataFrame) -> DataFrame:
        return with_trade_date(with_candle_start(trades, self.width_ms))

    def _candles_of(self, trades: DataFrame, batch_id: int | None = None) -> DataFrame:
        candles = with_trade_date(
            build_time_candles(trades, self.width_ms), "candle_start"
        )
        return self._as_parts(candles, batch_id)

    def _as_parts(self, candles: DataFrame, batch_id: int | None = None) -> DataFrame:
        batch_col = lit(batch_id).cast("int")
        lineage = {
            "first_batch": batch_col,
            "last_batch": batch_col,
            "rebuilt": lit(batch_id is None),
        }
        lineage["update_no"] = lit(self.table.version() + 1).cast("long")
        return candles.withColumns(lineage).selectExpr(*self.table.schema.names)


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    """Merge partial candles into one row per candle, with null values if no trades remain."""
    last_rebuilt = expr("max(if(rebuilt, update_no, NULL))").over(
        Window.partitionBy(*_KEY_COLUMNS)
    )
    is_current = zeroifnull("update_no") >= zeroifnull("last_rebuilt")
    current = parts.withColumn("last_rebuilt", last_rebuilt).withColumns(
        {name: when(is_current, col(name)) for name in MERGEABLE_COLUMNS}
    )
    return merge_candles(
        current,
        _KEY_COLUMNS,
        expr("min(first_batch) AS first_batch"),
        expr("max(last_batch) AS last_batch"),
        expr("bool_or(rebuilt) AS rebuilt"),
        expr("max(update_no) AS update_no"),
    )


def _filter_by_dates(trades: DataFrame, dates: list[date]) -> DataFrame:
    if not dates:
        return trades.limit(0)
    in_range = filter_by_dates(trades, min(dates), max(dates) + timedelta(days=1))
    return in_range.filter(
        f"DATE(moment) IN ({', '.join(f"DATE '{day}'" for day in dates)})"
    )


def _diff_candles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return candles whose ``old`` and ``new`` states differ. A missing candle has a null state."""
    old, new = (
        candles.filter("n_trades > 0").select(
            *_KEY_COLUMNS, struct(*MERGEABLE_COLUMNS).alias(name)
        )
        for name, candles in (("old", before), ("new", after))
    )
    return old.join(new, _KEY_COLUMNS, "full").filter("old IS DISTINCT FROM new")


def _build_change_feed(diff: DataFrame) -> DataFrame:
    """Return candle inserts, deletes and price updates, with the new prices."""
    change_type = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"""
    old_prices = "array(old.opening.price, old.high, old.low, old.closing.price)"
    return (
        with_open_and_close(diff.selectExpr("*", "new.*"))
        .filter(f"{old_prices} IS DISTINCT FROM array({', '.join(OHLC)})")
        .selectExpr("symbol", "candle_start", f"{change_type} AS change", *OHLC)
    )
