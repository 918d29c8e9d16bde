"""Incrementally match the correction stream against the trade stream."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.clock import wall_clock
from wickwork.functions.prices import PRICE_TYPE
from wickwork.operators.corrections import with_maybe_corrected
from wickwork.operators.trades import with_trade_date
from wickwork.sources.location import HadoopPath, write_folder_atomically
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.workspace import scratch_tables
from wickwork.streaming.running import start_foreach_batch

_CORRECTION_COLUMNS = ["correction_id", "deal_id", "kind", "issued_at"]
_TRADE_COLUMNS = ["symbol", "price", "received_at"]
_PENDING_CORRECTIONS_SCHEMA = """correction_id BIGINT, deal_id BIGINT, kind STRING, issued_at TIMESTAMP_NTZ,
                     matched BOOLEAN, trade_date DATE"""
_BUFFERED_TRADES_SCHEMA = f"""deal_id BIGINT, symbol STRING, price {PRICE_TYPE}, received_at TIMESTAMP_NTZ,
                      trade_date DATE"""


class CorrectionMatcher:
    """Match corrections to trades on ``deal_id`` within a time window around ``issued_at``.

    Each micro-batch runs a regular batch join of corrections and candidate trades, which lets Spark
    broadcast a small set of corrections and split skewed partitions for heavily duplicated deals.
    Only rows that can still match in a later batch are retained, in two Parquet state tables:
    ``waiting`` for buffered trades and ``pending`` for corrections. A stream-stream join would
    instead insert every trade into the state store and evict it, one row at a time.

    Both feeds must be ordered by timestamp. A row is dropped as late if both feeds had advanced at
    least one second past its timestamp in earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours_before: int = 24,
        hours_after: int = 1,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.hours_before = hours_before
        self.hours_after = hours_after
        self.waiting = PartitionedTable(
            spark, f"{path}/_state/trades", _BUFFERED_TRADES_SCHEMA
        )
        self.pending = PartitionedTable(
            spark, f"{path}/_state/corrections", _PENDING_CORRECTIONS_SCHEMA
        )

    def start(
        self, trades_df: DataFrame, corrections_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Append matches as they are found, and unmatched corrections once their window expires."""
        combined_df = trades_df.select("deal_id", *_TRADE_COLUMNS).unionByName(
            corrections_df.select(*_CORRECTION_COLUMNS), allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_df, self._take_in, f"{self.path}/_progress", every
        )

    def read(self) -> DataFrame:
        """Read the results: one row per match and one per correction that expired unmatched."""
        return self.spark.read.parquet(self.path).drop("batch")

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_times = self._clocks_after(batch_id - 1)
        # Heartbeats have no deal ID and only advance the feeds' maximum timestamps.
        has_deal_id = isnotnull("deal_id")
        watermark = _compute_watermark(prev_max_times)
        trades_df = batch_df.filter(
            has_deal_id & (col("received_at") > watermark)
        ).select("deal_id", *_TRADE_COLUMNS)
        # Commit results first, then corrections, then trades. This order ensures that on retry,
        # each remaining step sees the same state as in the first attempt.
        if not self.pending.has_batch(batch_id):
            with scratch_tables(self.spark, "matches") as materialize:
                summary_df = materialize(_get_corrections_and_last_trade_time(batch_df))
                batch_max_times = summary_df.agg(
                    F.max("received_at"), F.max("issued_at")
                ).first()
                max_times = [
                    max(old, new or old)
                    for old, new in zip(prev_max_times, batch_max_times, strict=True)
                ]
                new_corrections_df = summary_df.filter(
                    has_deal_id & (col("issued_at") > watermark)
                ).select(*_CORRECTION_COLUMNS)
                corrections_df = materialize(self._with_pending(new_corrections_df))
                matches_df = materialize(self._matches(corrections_df, trades_df))
                self._settle(corrections_df, matches_df, max_times, batch_id)
        retention_cutoff = _compute_watermark(
            self._clocks_after(batch_id)
        ) - _hours_interval(self.hours_before)
        self._keep_waiting(trades_df, retention_cutoff, batch_id)

    def _with_pending(self, new_corrections_df: DataFrame) -> DataFrame:
        """Union new and pending corrections and deduplicate them, preferring the pending record."""
        pending_df = self.pending.read().selectExpr(
            *_CORRECTION_COLUMNS, "matched", "false AS is_new"
        )
        return (
            new_corrections_df.selectExpr("*", "false AS matched", "true AS is_new")
            .unionByName(pending_df)
            .groupBy("correction_id", "issued_at")
            .agg(expr("min(struct(is_new, matched, deal_id, kind)) AS earliest"))
            .select("correction_id", "issued_at", "earliest.*")
        )

    def _matches(
        self, corrections_df: DataFrame, new_trades_df: DataFrame
    ) -> DataFrame:
        """Return the matches where the correction or the trade is new in this batch."""
        trades_df = new_trades_df.selectExpr("*", "true AS just_arrived")
        if not corrections_df.filter("is_new").isEmpty():
            buffered_df = self.waiting.read().selectExpr(
                *new_trades_df.columns, "false AS just_arrived"
            )
            trades_df = trades_df.unionByName(buffered_df)
        issued_at = col("issued_at")
        in_match_window = col("received_at").between(
            issued_at - _hours_interval(self.hours_before),
            issued_at + _hours_interval(self.hours_after),
        )
        return (
            with_maybe_corrected(trades_df, corrections_df)
            .filter("maybe_corrected")
            .join(corrections_df, "deal_id")
            .filter(in_match_window & expr("is_new OR just_arrived"))
            .selectExpr(*_CORRECTION_COLUMNS, "true AS matched", *_TRADE_COLUMNS)
        )

    def _settle(
        self,
        corrections_df: DataFrame,
        matches_df: DataFrame,
        max_times: Sequence[datetime],
        batch_id: int,
    ) -> None:
        """Write matches and expired unmatched corrections, and keep unexpired corrections pending."""
        match_status_df = (
            corrections_df.select(*_CORRECTION_COLUMNS, "matched")
            .unionByName(matches_df.drop(*_TRADE_COLUMNS))
            .groupBy(*_CORRECTION_COLUMNS)
            .agg(expr("bool_or(matched) AS matched"))
        )
        is_expired = col("issued_at") + _hours_interval(
            self.hours_after
        ) <= _compute_watermark(max_times)
        unmatched_df = match_status_df.filter(is_expired & ~col("matched"))
        results_df = matches_df.unionByName(
            unmatched_df, allowMissingColumns=True
        ).drop("issued_at")

        def write_results(staging_path: str) -> None:
            results_df.hint("rebalance").write.parquet(staging_path)
            serialized_times = "\n".join(
                timestamp.isoformat() for timestamp in max_times
            )
            HadoopPath(self.spark, f"{staging_path}/_clocks").create_text(
                serialized_times
            )

        if not self._folder(batch_id).exists():
            write_folder_atomically(
                self.spark, str(self._folder(batch_id)), write_results
            )
        pending_df = with_trade_date(match_status_df.filter(~is_expired), "issued_at")
        self.pending.replace(
            pending_df, self.pending.partitions_of(self.pending.read()), batch_id
        )

    def _keep_waiting(
        self, trades_df: DataFrame, retention_cutoff: Column, batch_id: int
    ) -> None:
        """Buffer trades received after ``retention_cutoff`` and drop older date partitions."""
        recent_df = with_trade_date(
            trades_df.filter(col("received_at") > retention_cutoff), "received_at"
        )
        self.waiting.append(recent_df, batch_id)
        expired_df = self.waiting.read().filter(
            col("trade_date") < retention_cutoff.cast("date")
        )
        if expired_dates := self.waiting.partitions_of(expired_df):
            self.waiting.replace(expired_df.limit(0), expired_dates)
        self.waiting.compact()

    def _clocks_after(self, batch_id: int) -> list[datetime]:
        """Return the maximum trade and correction timestamps seen as of the given batch."""
        if batch_id < 0:
            return [datetime.min, datetime.min]
        serialized_times = (self._folder(batch_id) / "_clocks").read_bytes().decode()
        return [
            datetime.fromisoformat(timestamp) for timestamp in serialized_times.split()
        ]

    def _folder(self, batch_id: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/batch={batch_id}")


def _get_corrections_and_last_trade_time(batch_df: DataFrame) -> DataFrame:
    """Extract a batch's corrections and one row with its latest trade arrival time, in one pass."""
    correction_deal_id = expr("nvl2(issued_at, deal_id, NULL)")
    return (
        batch_df.withColumn("deal_id", correction_deal_id)
        .groupBy(*_CORRECTION_COLUMNS)
        .agg(expr("max(received_at) AS received_at"))
    )


def _compute_watermark(max_times: Sequence[datetime]) -> Column:
    """Return the timestamp up to which both feeds are complete."""
    return wall_clock(min(max_times)) - expr("INTERVAL 1 SECOND")


def _hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours} HOURS")
