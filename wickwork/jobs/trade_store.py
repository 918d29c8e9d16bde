"""A merge-on-read trade table that applies exchange corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, year

from wickwork.operators.corrections import (
    CORRECTION_TYPE,
    get_latest_corrections,
    with_correction_applied,
    with_original_values,
)
from wickwork.operators.trades import with_trade_date
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.tables import SCHEMAS, TRADE_FIELDS

_SCHEMA = f"""{SCHEMAS["trades"]}, amended BOOLEAN, cancelled BOOLEAN,
              original_price DECIMAL(15,4), original_volume INT, correction {CORRECTION_TYPE},
              trade_date DATE"""
_PENDING_SCHEMA = f"deal_id BIGINT, correction {CORRECTION_TYPE}, issue_year INT"


class TradeStore:
    """Trades partitioned by date, plus the corrections not yet compacted into their files.

    A merge only appends to the ``pending`` corrections, which are applied on read, so its cost is
    proportional to the changes. Use `compact` to write them into the trades once they accumulate.

    Each row keeps its original values and its current correction, and cancelled rows remain as
    tombstones. Merges are therefore idempotent and independent of batching and order,
    and an amendment can still restore a cancelled deal.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA)
        self.pending = PartitionedTable(
            spark, f"{path}/pending", _PENDING_SCHEMA, "issue_year"
        )

    def trades(self) -> DataFrame:
        """Return the trades with all merged corrections applied and an ``amended`` flag."""
        active = self._corrected(self.table.read()).filter("NOT cancelled")
        return active.selectExpr(*TRADE_FIELDS, "received_at", "amended")

    def load(self, trades: DataFrame, batch_id: int | None = None) -> None:
        """Append raw, uncorrected trades."""
        uncorrected = with_original_values(with_trade_date(trades)).selectExpr(
            "*", f"CAST(NULL AS {CORRECTION_TYPE}) AS correction"
        )
        self.table.append(with_correction_applied(uncorrected), batch_id)

    def merge_corrections(self, corrections: DataFrame) -> None:
        """Record deletes and updates as pending, without reading or writing the trade files."""
        new_corrections = (
            get_latest_corrections(corrections)
            .join(self._latest_pending(), "deal_id", "left")
            .filter("pending IS NULL OR pending < correction")
        )
        self.pending.append(
            new_corrections.withColumn("issue_year", year("correction.issued_at"))
        )
        self.pending.compact()

    def compact(self) -> None:
        """Rewrite partitions affected by pending corrections. Unmatched ones remain pending."""
        stored = self.table.read()
        outdated = stored.join(self._latest_pending(), "deal_id").filter(
            "correction IS NULL OR correction < pending"
        )
        if dates := self.table.partitions_of(outdated):
            self.table.replace(self._corrected(self.table.read(dates)))
        pending = self.pending.read()
        unmatched = pending.join(stored.select("deal_id").distinct(), "deal_id", "anti")
        self.pending.replace(unmatched, self.pending.partitions_of(pending))

    def _latest_pending(self) -> DataFrame:
        latest = get_latest_corrections(
            self.pending.read().select("deal_id", "correction.*")
        )
        return latest.withColumnRenamed("correction", "pending")

    def _corrected(self, stored: DataFrame) -> DataFrame:
        joined = stored.join(self._latest_pending(), "deal_id", "left")
        latest = joined.withColumn("correction", greatest("correction", "pending"))
        return with_correction_applied(latest)
