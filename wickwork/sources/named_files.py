"""Write one text file per name, such as ``<symbol>.csv``, even when file sizes are heavily skewed.

Spark's writers generate their own file names and require a single task per file. This module
shuffles lines by file *section* instead, so large files are sorted and encoded in parallel. Each
task appends its sections to a spool file in the shared scratch folder. A second stage concatenates
each file's byte ranges and renames the result into place, so partial files are never visible.

Each task attempt uses unique file names and spool files are retained until the job ends, so task
failures and retries are safe. Tasks access the folder through ``pyarrow.fs``.
"""

import hashlib
import logging
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from wickwork.batches import run_starts
from wickwork.sources.location import ManagedFolder
from wickwork.sources.workspace import materialize, get_shared_folder

log = logging.getLogger(__name__)

STAGING_PREFIX = "_staging-"
_RETIRED_INSIDE = "_retired"
_MAX_NAME_LENGTH = 200
_COPY_BYTES = 8 << 20
_OPEN_SPOOLS = 64
_DISCARD_SECONDS = 10


def write_named_files(
    lines_df: DataFrame, folder: str, suffix: str = "", *, clean: bool = False
) -> int:
    """Write ``(name, section, position, line)`` rows to files and return the file count.

    Each file contains the lines for one ``name``, sorted by ``section`` (a string) and then by
    ``position``. Each section is sorted by a single task, so its size should be bounded. Existing
    files with the same names are overwritten and other files are preserved. Concurrent writes to
    the same folder are not supported.

    If ``clean`` is set, existing entries are moved to ``<folder>.retired`` after all lines have been
    materialized, so an earlier failure leaves them unchanged. The folder itself is never removed.
    """
    spark = lines_df.sparkSession
    with ExitStack() as cleanup_stack:
        spools = ManagedFolder(spark, get_shared_folder(spark), "spools-")
        cleanup_stack.callback(_discard, spools)
        byte_ranges_df = (
            lines_df.selectExpr(
                "name", "section", "position", r"concat(line, '\n') AS line"
            )
            .repartition("name", "section")
            .sortWithinPartitions("name", "section", "position")
            .drop("position")
            .mapInArrow(
                partial(_spool_sections, spools=spools.physical_uri()),
                "name STRING, section STRING, spool STRING, start BIGINT, stop BIGINT",
            )
        )
        if clean:
            byte_ranges_df = materialize(byte_ranges_df)

        staging = ManagedFolder(spark, folder, STAGING_PREFIX)
        cleanup_stack.callback(_discard, staging)
        _move_siblings_with_prefix(staging, prefix="" if clean else STAGING_PREFIX)
        folder_uris = {
            "spools": spools.physical_uri(),
            "staging": staging.physical_uri(),
        }
        # Prevent partition coalescing: there are few rows, but each references a large byte range.
        file_counts_df = (
            byte_ranges_df.repartition(spark.sparkContext.defaultParallelism, "name")
            .sortWithinPartitions("name", "section", "start")
            .mapInArrow(
                partial(_assemble_files, suffix=suffix, **folder_uris), "n_files BIGINT"
            )
        )
        return sum(row.n_files for row in file_counts_df.collect())


def escape_name(name: str) -> str:
    """Encode ``name`` as a unique, portable file name that Spark does not treat as hidden."""
    escaped = quote(name, safe="") or "%"
    if escaped[0] in "._":
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    if len(escaped) > _MAX_NAME_LENGTH:
        escaped = f"{escaped[:_MAX_NAME_LENGTH]}~{hashlib.sha256(name.encode()).hexdigest()[:32]}"
    return escaped


def _move_siblings_with_prefix(staging: ManagedFolder, prefix: str) -> None:
    """Archive the staging folder's siblings whose names start with ``prefix``."""
    filesystem, staging_path = _resolve_filesystem(staging.physical_uri())
    folder = staging_path.rpartition("/")[0]
    names = {
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(folder))
    }
    remaining = [
        name
        for name in names - {staging.name, _RETIRED_INSIDE}
        if name.startswith(prefix)
    ]
    archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def move_to(archive_path: str) -> None:
        filesystem.create_dir(archive_path)
        log.info("Moving %d entries of %s to %s", len(remaining), folder, archive_path)
        while remaining:
            filesystem.move(
                f"{folder}/{remaining[-1]}", f"{archive_path}/{remaining[-1]}"
            )
            remaining.pop()

    if remaining:
        try:
            move_to(f"{folder}.retired/{archive_id}")
        except OSError:
            # Entries cannot be moved out of a mount point or bucket root, so fall back to a
            # subfolder that readers ignore.
            move_to(f"{folder}/{_RETIRED_INSIDE}/{archive_id}")


def _discard(folder: ManagedFolder) -> None:
    # Retry the delete: after a failure, tasks being cancelled may briefly keep writing files.
    deadline = time.monotonic() + _DISCARD_SECONDS
    while not folder.discard():
        if time.monotonic() > deadline:
            log.warning("Could not remove %s", folder)
            return
        time.sleep(0.1)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def _spool_sections(
    batches: Iterable[pa.RecordBatch], spools: str
) -> Iterator[pa.RecordBatch]:
    """Append a task's sorted lines to a spool file and yield the byte range of each section."""
    filesystem, spool_dir = _resolve_filesystem(spools)
    spool_name = f"{uuid.uuid4().hex}.spool"
    bytes_written = 0
    with filesystem.open_output_stream(f"{spool_dir}/{spool_name}") as output:
        for batch in batches:
            lines = batch["line"].cast(pa.large_binary())
            _, offsets, data_buffer = lines.buffers()
            offsets = np.frombuffer(offsets, np.int64, len(lines) + 1, 8 * lines.offset)
            output.write(data_buffer[offsets[0] : offsets[-1]])
            section_starts = run_starts(batch, "name", "section")
            byte_bounds = (
                bytes_written
                + offsets[np.append(section_starts, len(lines))]
                - offsets[0]
            )
            bytes_written = byte_bounds[-1]
            yield pa.record_batch(
                {
                    "name": batch["name"].take(section_starts),
                    "section": batch["section"].take(section_starts),
                    "spool": pa.repeat(spool_name, len(section_starts)),
                    "start": byte_bounds[:-1],
                    "stop": byte_bounds[1:],
                }
            )


def _assemble_files(
    batches: Iterable[pa.RecordBatch], spools: str, staging: str, suffix: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's byte ranges, publish the files and yield the file count."""
    output_fs, staging_dir = _resolve_filesystem(staging)
    spool_fs, spool_dir = _resolve_filesystem(spools)
    open_spool = lru_cache(_OPEN_SPOOLS)(
        lambda spool: spool_fs.open_input_file(f"{spool_dir}/{spool}")
    )
    byte_ranges = (row for batch in batches for row in batch.to_pylist())
    n_files = 0
    for name, parts in groupby(byte_ranges, itemgetter("name")):
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}.draft"
        with output_fs.open_output_stream(temp_path) as output:
            for part in parts:
                spool_file = open_spool(part["spool"])
                for offset in range(part["start"], part["stop"], _COPY_BYTES):
                    output.write(
                        spool_file.read_at(
                            min(_COPY_BYTES, part["stop"] - offset), offset
                        )
                    )
        publish_file(
            output_fs,
            temp_path,
            f"{staging_dir.rpartition('/')[0]}/{escape_name(name)}{suffix}",
        )
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def publish_file(filesystem: fs.FileSystem, temp_path: str, path: str) -> None:
    """Atomically publish a completed temporary file by moving it to its final path."""
    filesystem.move(temp_path, path)
