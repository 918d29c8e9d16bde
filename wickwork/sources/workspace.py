"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever lies there outlives the loss of any executor.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.location import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = ManagedFolder(
            spark, f"file://{tempfile.gettempdir()}", "wickwork-"
        )
        temp_folder.discard_on_exit()
        folder = str(temp_folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"{label}-")
    folder.discard_on_exit()
    return str(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted on application exit.

    Unlike a checkpoint, the table is compressed, has size statistics and supports column pruning.
    """
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_to_parquet` whose tables are deleted on context exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"{label}-")
    table_ids = count()
    try:
        yield lambda rows: _write_and_read(rows, f"{folder}/{next(table_ids)}")
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on the executors until context exit. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
