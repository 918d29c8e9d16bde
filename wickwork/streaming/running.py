"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured for streaming with the RocksDB state store.

    Shuffle partitions are capped at the core count because Spark never coalesces them for a
    stateful query, and each partition writes files in every micro-batch.
    """
    session = spark.newSession()
    for key, value in (_ROCKSDB_STATE_STORE_CONFIG | spark.conf.getAll).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    shuffle_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    session.conf.set(
        _PARTITIONS_SETTING,
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )
    return session


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch(batch, batch_id)`` per micro-batch. A restart may replay the last one."""
    return _start_query(
        stream.writeStream.foreachBatch(process_batch),
        checkpoint_path,
        trigger_interval,
    )


def start_parquet_append(
    stream: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", str(path))
    return _start_query(writer, f"{path}/_progress", trigger_interval)


def finish(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = queries if isinstance(queries, list) else [queries]
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run_one_batch(start_query: Callable[[str], StreamingQuery]) -> None:
    """Call ``start_query(trigger_interval)`` and stop the query once it commits one micro-batch."""
    query = start_query("36500 days")
    try:
        while query.lastProgress is None and not query.awaitTermination(timeout=0.05):
            pass
    finally:
        query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()
