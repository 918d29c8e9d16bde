"""Typed streaming feeds backed by Parquet directories, with support for historical replay."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from wickwork.functions.clock import wall_clock
from wickwork.sources.location import HadoopPath, ManagedFolder
from wickwork.sources.tables import PARQUET_OPTIONS, SCHEMAS
from wickwork.sources.trade_files import create_file_stream_reader

# Far enough ahead to exceed any job's allowed lateness and close candles of future-dated trades.
_END_OF_STREAM_TIMESTAMP = datetime(9000, 1, 1)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


class Feed:
    """A directory of Parquet deliveries, ordered by the timestamp column ``time_col``.

    A delivery may end with a ``heartbeat`` row whose data columns are null except the timestamp.
    It marks the feed as complete up to that time, so jobs can emit buffered results when idle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, time_col: str
    ) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.schema = schema
        self.clock = time_col

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows and heartbeats."""
        self.folder.make_folder()
        reader = create_file_stream_reader(self.spark).schema(
            f"{self.schema}, heartbeat BOOLEAN"
        )
        return reader.parquet(str(self.folder))

    def deliver(self, df: DataFrame, complete_until: datetime | None = None) -> None:
        """Atomically append rows to the feed."""
        staging_dir = ManagedFolder(self.spark, self.folder, "_delivery-")
        delivery = self._with_heartbeats(df, [complete_until] if complete_until else [])
        delivery.write.mode("append").options(**PARQUET_OPTIONS).parquet(
            str(staging_dir)
        )
        staging_dir.move_to(self.folder / staging_dir.name.lstrip("_"))

    def deliver_in_steps(
        self, df: DataFrame, cutoffs: Sequence[datetime]
    ) -> Iterator[None]:
        """Deliver rows up to each inclusive cutoff, then yield. ``cutoffs`` must be ascending."""
        after_cutoff_flags = (
            (col(self.clock) > wall_clock(cutoff)).cast("int")
            for cutoff in cutoffs[:-1]
        )
        step = sum(after_cutoff_flags, lit(0))
        # Too few input partitions would produce single-file deliveries that only one task can read.
        parallelism = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            df = df.repartition(parallelism, self.clock)
        staging_dir = ManagedFolder(self.spark, self.folder, "_delivery-")
        try:
            steps_df = self._with_heartbeats(df, cutoffs).withColumn("step", step)
            writer = steps_df.write.partitionBy("step").options(**PARQUET_OPTIONS)
            with _enable_concurrent_writers(df.sparkSession):
                writer.parquet(f"{staging_dir}/steps")
            for step_index in range(len(cutoffs)):
                target_dir = (
                    self.folder / f"{staging_dir.name.lstrip('_')}-{step_index}"
                )
                (staging_dir / f"steps/step={step_index}").move_to(target_dir)
                yield
        finally:
            staging_dir.discard()

    def _with_heartbeats(
        self, df: DataFrame, timestamps: Sequence[datetime]
    ) -> DataFrame:
        timestamp_array = array(*map(wall_clock, timestamps)).cast(
            "array<timestamp_ntz>"
        )
        heartbeats = self.spark.range(1, numPartitions=1).select(
            explode(timestamp_array).alias(self.clock), expr("true AS heartbeat")
        )
        data_rows = df.selectExpr("*", "false AS heartbeat")
        return data_rows.unionByName(heartbeats, allowMissingColumns=True)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several partitions concurrently to avoid sorting its rows."""
    original_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(original_value), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_value)


def trade_feed(spark: SparkSession, folder: str) -> Feed:
    """Create a feed of trades ordered by arrival time."""
    return Feed(spark, folder, SCHEMAS["trades"], "received_at")


def correction_feed(spark: SparkSession, folder: str) -> Feed:
    """Create a feed of corrections ordered by issue time."""
    return Feed(spark, folder, SCHEMAS["trade_corrections"], "issued_at")


def replay(
    history: Mapping[Feed, DataFrame],
    run_job: Callable[[], object],
    deliveries: int = 2,
) -> None:
    """Replay historical rows through their feeds to test a streaming job, then end the streams.

    The historical dates are split across the deliveries. After each delivery, ``run_job`` must
    process all available data, so the job stops and resumes as it would in production.
    """
    date_dfs = [df.selectExpr(f"DATE({feed.clock})") for feed, df in history.items()]
    dates = sorted(
        row[0] for row in reduce(DataFrame.union, date_dfs).distinct().collect()
    )
    # Cut off deliveries at noon so that open candles carry over between runs.
    cutoff_dates = {
        dates[len(dates) * i // deliveries] for i in range(1, deliveries) if dates
    }
    cutoffs = [
        *(datetime(day.year, day.month, day.day, 12) for day in sorted(cutoff_dates)),
        _END_OF_STREAM_TIMESTAMP,
    ]
    delivery_iterators = [
        feed.deliver_in_steps(df, cutoffs) for feed, df in history.items()
    ]
    for _ in zip(*delivery_iterators, strict=True):
        run_job()
