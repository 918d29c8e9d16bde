"""Exactly-once trade deduplication, with no limit on how late a duplicate can arrive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import DAY_MS, MINUTE_MS, minute_of_day
from wickwork.operators.slicing import exceeds_skew_threshold, split_skewed_groups
from wickwork.operators.trades import with_trade_date
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.tables import TRADE_FIELDS, TRADE_SCHEMA
from wickwork.streaming.running import start_foreach_batch

_MAX_RANGES = 32
_MINUTES_PER_DAY = DAY_MS // MINUTE_MS


class TradeDeduplicator:
    """Deduplicate a stream on all eight trade fields, using null-safe equality.

    Duplicates share a timestamp, so each batch is only checked against stored trades from the same
    minutes. Files are sorted by the integer ``minute`` column to enable data skipping, because
    Spark does not push filters on the TIMESTAMP_NTZ ``moment`` column down to Parquet.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TRADE_SCHEMA}, minute BIGINT, trade_date DATE"
        self.table = PartitionedTable(spark, path, schema, sort_by=["minute"])

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that appends the first occurrence of each trade."""
        trades = with_minute(feed.filter(~col("heartbeat")).select(*TRADE_FIELDS))
        return start_foreach_batch(
            trades, self._append_new, self.table.progress_path, every
        )

    def read(self) -> DataFrame:
        """Return the deduplicated trades stored so far."""
        return self.table.read().drop("minute", "trade_date")

    def stored_near(
        self, trades: DataFrame, minute_counts: pa.Table | None = None
    ) -> DataFrame:
        """Return stored trades from a bounded set of time ranges covering all input minutes.

        Scans ``trades`` once, unless precomputed ``minute_counts`` are provided.
        """
        if self.table.is_empty():
            return self.table.read()
        if minute_counts is None:
            minute_counts = _count_per_minute(with_minute(trades))
        batch_minutes = minute_counts["minute"]
        minutes = np.sort(batch_minutes.drop_null().to_numpy())
        dates = np.unique(minutes // _MINUTES_PER_DAY).astype("datetime64[D]").tolist()
        largest_gap_indices = np.sort(np.argsort(np.diff(minutes))[1 - _MAX_RANGES :])
        minute_ranges = filter(len, np.split(minutes, largest_gap_indices + 1))
        predicates = [
            "minute IS NULL",
            *(f"minute >= {r[0]} AND minute <= {r[-1]}" for r in minute_ranges),
        ]
        return self.table.read(dates + [None] * batch_minutes.null_count).filter(
            " OR ".join(predicates)
        )

    def _append_new(self, batch: DataFrame, batch_id: int) -> None:
        # An empty table has no minutes to look up, so the first batch is only sampled for skew.
        minute_counts = None if self.table.is_empty() else _count_per_minute(batch)
        stored = self.stored_near(batch, minute_counts).selectExpr("*", "true AS seen")
        unskewed_count = (
            None
            if minute_counts is None
            else _count_unless_skewed(minute_counts, stored)
        )
        trades = batch.selectExpr("*", "false AS seen").unionByName(stored)
        # Only heavily duplicated trades are pre-aggregated before the shuffle. For the rest,
        # map-side aggregation would save very little and hold an entire input split in memory.
        unskewed, skewed = split_skewed_groups(
            trades, batch.columns, n_quiet=unskewed_count
        )
        new_trades = (
            _deduplicate_new_trades(unskewed)
            if skewed is None
            else _deduplicate_new_trades(unskewed).unionByName(
                _deduplicate_new_trades(skewed)
            )
        )
        self.table.append(new_trades, batch_id)
        self.table.compact()


def _count_per_minute(trades: DataFrame) -> pa.Table:
    """Collect trade counts by ``minute``. The result size is bounded by the minutes spanned."""
    return trades.groupBy("minute").count().toArrow()


def _count_unless_skewed(minute_counts: pa.Table, stored: DataFrame) -> int | None:
    """Count incoming and stored trades, or return None if a minute exceeds the skew threshold."""
    counts = minute_counts["count"].to_numpy()
    if exceeds_skew_threshold(stored.sparkSession, counts.max(initial=0)):
        return None
    # A few late trades can overlap many stored ones, so include those when sizing the shuffle.
    return int(counts.sum()) + stored.count()


def _deduplicate_new_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate trades, excluding those with any occurrence marked ``seen``."""
    grouped = trades.groupBy(*trades.drop("seen").columns)
    return grouped.agg(expr("bool_or(seen) AS seen")).filter("NOT seen")


def with_minute(trades: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``minute`` (minutes since the Unix epoch)."""
    epoch_minute = unix_date("trade_date").cast(
        "long"
    ) * _MINUTES_PER_DAY + minute_of_day("moment")
    return with_trade_date(trades).withColumn("minute", epoch_minute)
