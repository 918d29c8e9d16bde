"""File and directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


class HadoopPath:
    """A path, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def physical_uri(self) -> str:
        """Resolve an existing path to its physical URI through any Hadoop mount tables."""
        return self._files.resolvePath(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob; empty if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching a glob without fetching each name."""
        return len(self._entries(pattern))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self}")

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file into memory."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if the path already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _entries(self, pattern: str) -> Sequence:
        if not self.exists():
            return ()
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return self._files.listStatus(self._path, glob_filter)


class ManagedFolder(HadoopPath):
    """A new directory created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.make_folder()

    def discard(self) -> bool:
        """Delete the directory recursively and return True if it no longer exists."""
        self._files.delete(self._path, True)
        return not self.exists()

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def write_folder_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging path, then rename it to ``path``, which must not exist.

    The commit is atomic, so an interrupted run leaves no partial output and can be safely retried.
    """
    target = HadoopPath(spark, path)
    if target.exists():
        raise FileExistsError(f"{target} exists already")
    staging_dir = ManagedFolder(spark, str(target).rpartition("/")[0], "_draft-")
    try:
        write_fn(f"{staging_dir}/rows")
        (staging_dir / "rows").move_to(target)
    finally:
        staging_dir.discard()
