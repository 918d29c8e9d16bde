"""Ingest trade files into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wickwork.operators.quality import with_verdict
from wickwork.operators.trades import with_trade_date
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.tables import TRADE_SCHEMA
from wickwork.sources.trade_files import stream_trade_files
from wickwork.sources.workspace import cached
from wickwork.streaming.running import finish, start_foreach_batch


class TradeIngest:
    """Loads an ``accepted`` table partitioned by trade date and a ``quarantine`` table by load.

    Both share a root folder, and every non-blank line after a header goes to exactly one of them.
    Files are tracked by name, so file names must be unique, even across folders.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.accepted = PartitionedTable(
            spark,
            f"{path}/accepted",
            f"{TRADE_SCHEMA}, file_name STRING, trade_date DATE",
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{path}/quarantine",
            "file_name STRING, line_text STRING, verdict STRING, load_no INT",
            partition_by="load_no",
        )

    def load(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Resume any interrupted load, then ingest the files whose names have not been seen."""
        lines = with_verdict(
            stream_trade_files(self.spark, input_dir, files_per_batch, by_name=True)
        )
        finish(start_foreach_batch(lines, self._store, self.accepted.progress_path))

    def counts(self) -> DataFrame:
        """Return line counts per file and verdict, with the time range of accepted lines."""
        accepted = self.accepted.read().selectExpr(
            "file_name", "'accepted' AS verdict", "moment"
        )
        lines = accepted.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return lines.groupBy("file_name", "verdict").agg(
            expr("count(*) AS n_lines"),
            expr("min(moment) AS first_moment"),
            expr("max(moment) AS last_moment"),
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        # The raw text dominates the row size, so keep it only for rejected lines.
        pruned = batch.withColumn(
            "line_text", expr("if(verdict = 'accepted', NULL, line_text)")
        )
        with cached(pruned) as lines:
            self.accepted.append(
                with_trade_date(lines.filter("verdict = 'accepted'")), batch_id
            )
            rejected = lines.filter("verdict != 'accepted'").withColumn(
                "load_no", lit(batch_id)
            )
            self.quarantine.append(rejected, batch_id)
