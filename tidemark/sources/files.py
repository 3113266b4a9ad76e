"""Directory operations using the Hadoop FileSystem API, so they work on any Spark storage."""

import posixpath
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    size: int


class Folder:
    """A path on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def qualified(self) -> "Folder":
        """Return the fully qualified path, as the catalog resolves relative paths differently."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, skipping hidden entries as Spark does."""
        names = (status.getPath().getName() for status in self._matching(pattern))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count entries matching a glob without fetching their names from the JVM."""
        return len(self._matching(pattern))

    def mark(self, name: str) -> bool:
        """Create an empty marker file. Return True if created, or False if it already exists."""
        fs, path = (self / name)._resolve()
        return fs.createNewFile(path)

    def usage(self) -> StorageUsage:
        """Return the file count and total size in bytes, including subdirectories."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return StorageUsage(0, 0)
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def _matching(self, pattern: str):
        fs, path = self._resolve()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return fs.listStatus(path, glob_filter) if fs.exists(path) else []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class UniqueDirectory(Folder):
    """A directory with a generated name. This is the only ``Folder`` type that can be deleted.

    The name is an optional ``prefix`` followed by a random 31-bit integer.
    """

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{secrets.randbits(31)}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


@contextmanager
def isolated_append(target: Folder) -> Iterator[dict[str, str]]:
    """Yield writer options that give an append to ``target`` its own staging directory.

    By default all jobs share one staging directory, so a job could commit task files left by a
    killed job or delete those of a job that is still running.
    """
    staging_dir = UniqueDirectory(target / "_temporary")
    yield {
        "mapreduce.job.application.attempt.id": staging_dir.name,
        "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    }
    staging_dir.remove()
