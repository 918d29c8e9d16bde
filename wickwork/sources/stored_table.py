"""A partitioned Parquet table with atomic updates and snapshot reads.

Overwriting partitions in place loses data if the application fails mid-write. Instead, each update
performs a regular partitioned write to a new revision folder, then commits a small JSON manifest
listing the folders that make up each partition::

    <table>/revision=<id>/trade_date=2019-12-02/part-*.parquet
    <table>/_versions/0000000007.json

An update has no effect until its manifest is committed. A long-running writer deletes its own
unreferenced revisions after a retention period. It never deletes revisions from other runs;
`PartitionedTable.superseded` lists them for manual cleanup.
"""

import json
import time
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickwork.sources.location import HadoopPath, ManagedFolder
from wickwork.sources.tables import PARQUET_OPTIONS

PartitionValue = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A single-writer table partitioned by one date or integer column.

    Updates that specify a ``batch_id`` are idempotent: IDs must be ascending, and batches that are
    already committed are skipped, so an interrupted job can be rerun safely. Readers have at least
    ``retention_seconds`` to finish after their version is superseded. Files are sorted by
    ``sort_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str = "trade_date",
        retention_seconds: float = 6 * 3600,
        sort_by: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.retention_seconds = retention_seconds
        self.sort_by = tuple(sort_by)
        # Revisions written by this instance: name -> (folder, time last seen in use).
        self._own_revisions: dict[str, tuple[ManagedFolder, float]] = {}
        manifest_files = HadoopPath(spark, f"{path}/_versions").names("*.json")
        self._known_version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    @property
    def progress_path(self) -> str:
        """The streaming checkpoint location, stored with the table to keep batch IDs in sync."""
        return f"{self.path}/_progress"

    def version(self) -> int:
        """Return the current version, which is the number of committed updates."""
        return self._current()["number"]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the batch has already been committed."""
        last_batch_id = self._current()["last_batch"]
        return None not in (batch_id, last_batch_id) and batch_id <= last_batch_id

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._current()["folders"]

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``rows``, bounded by the number of dates."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later updates."""
        partition_revisions = self._current()["folders"]
        partition_names = (
            partition_revisions
            if partitions is None
            else map(self._folder_name, partitions)
        )
        return self._read_folders(partition_revisions, partition_names)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to their partitions."""
        self._update(rows, batch_id, keep_old_rows=True, dropped={})

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others in ``partitions``."""
        partition_revisions = self._current()["folders"]
        dropped = {
            name: partition_revisions.get(name, [])
            for name in map(self._folder_name, partitions)
        }
        self._update(rows, batch_id, keep_old_rows=False, dropped=dropped)

    def compact(
        self,
        max_folders: int = 16,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact partitions that have more than ``max_folders`` folders in the same generation.

        Those folders are combined with ``merge`` into one folder of the next generation, which
        limits write amplification as appends accumulate. Merged folders always come from
        consecutive updates.
        """
        manifest = self._current()
        generations = manifest.get("generations", {})
        for generation in sorted({0, *generations.values()}):
            candidates = {
                name: [rev for rev in revs if generations.get(rev, 0) == generation]
                for name, revs in manifest["folders"].items()
            }
            if to_compact := {
                name: revs
                for name, revs in candidates.items()
                if len(revs) > max_folders
            }:
                merged_df = merge(self._read_folders(to_compact, to_compact))
                self._update(
                    merged_df,
                    None,
                    keep_old_rows=True,
                    dropped=to_compact,
                    generation=generation + 1,
                )

    def vacuum(self) -> None:
        """Delete this writer's unreferenced revisions immediately, without waiting for readers."""
        self._clear_own_revisions(set().union(*self._current()["folders"].values()), 0)

    def superseded(self) -> list[str]:
        """List folders from earlier or failed updates that the current version does not reference."""
        partition_revisions = self._current()["folders"]
        return [
            f"{self.path}/{revision}/{name}"
            for revision in HadoopPath(self.spark, self.path).names("revision=*")
            for name in self._folders_in(revision)
            if revision not in partition_revisions.get(name, ())
        ]

    def _update(
        self,
        rows: DataFrame,
        batch_id: int | None,
        keep_old_rows: bool,
        dropped: dict[str, list[str]],
        generation: int = 0,
    ) -> None:
        if self.has_batch(batch_id):
            return
        manifest = self._current()
        manifest["number"] += 1
        revision_folder = ManagedFolder(
            self.spark, self.path, f"revision={manifest['number']}_"
        )
        revision = revision_folder.name
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = self._own_columns(rows).hint("rebalance", self.partition_by)
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, *self.sort_by)
        writer = sorted_df.write.partitionBy(self.partition_by).options(
            **PARQUET_OPTIONS
        )
        writer.mode("append").parquet(str(revision_folder))

        partition_revisions = manifest["folders"]
        active_revisions = {revision}.union(*partition_revisions.values())
        for name, dropped_revs in dropped.items():
            if remaining := [
                rev
                for rev in partition_revisions.pop(name, ())
                if rev not in dropped_revs
            ]:
                partition_revisions[name] = remaining
        generations = manifest.get("generations", {}) | {revision: generation}
        manifest["generations"] = {
            rev: gen for rev in active_revisions if (gen := generations.get(rev))
        }
        for name in self._folders_in(revision):
            partition_revisions[name] = (
                [*partition_revisions.get(name, ()), revision]
                if keep_old_rows
                else [revision]
            )
        if batch_id is not None:
            manifest["last_batch"] = batch_id
        self._version_file(manifest["number"]).create_text(json.dumps(manifest))
        self._own_revisions[revision] = revision_folder, time.monotonic()
        self._clear_own_revisions(active_revisions, self.retention_seconds)

    def _clear_own_revisions(
        self, active_revisions: set[str], retention_seconds: float
    ) -> None:
        now = time.monotonic()
        for name, (folder, last_used) in list(self._own_revisions.items()):
            if name in active_revisions:
                self._own_revisions[name] = folder, now
            elif now - last_used >= retention_seconds and folder.discard():
                del self._own_revisions[name]

    def _read_folders(
        self, partition_revisions: dict[str, list[str]], partition_names: Iterable[str]
    ) -> DataFrame:
        paths = [
            f"{self.path}/{rev}/{name}"
            for name in partition_names
            for rev in partition_revisions.get(name, ())
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self._own_columns(reader.parquet(*paths))

    def _current(self) -> dict:
        # Streaming writes create many manifests, so probe for the next one instead of listing all.
        version = self._known_version
        while self._version_file(version + 1).exists():
            version += 1
        self._known_version = version
        if version == 0:
            return {"number": 0, "last_batch": None, "folders": {}}
        return json.loads(self._version_file(version).read_bytes())

    def _version_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_versions/{version:010d}.json")

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names)

    def _folders_in(self, revision: str) -> list[str]:
        return HadoopPath(self.spark, f"{self.path}/{revision}").names(
            f"{self.partition_by}=*"
        )

    def _folder_name(self, partition: PartitionValue) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )
