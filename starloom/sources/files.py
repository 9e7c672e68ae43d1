"""Directory and small-file operations on any file system that Spark is configured for."""

from __future__ import annotations

from datetime import timedelta
from threading import Lock
from time import time
from uuid import uuid4

from pyspark.sql import SparkSession

# Unlike HDFS, a local rename overwrites an existing file, so serialize renames across threads.
_RENAME_LOCK = Lock()

# Parquet options for large tables of IDs and amounts, too high-cardinality for dictionary encoding.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


class Folder:
    """A directory that supports listing, reading and creating files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_matching(
        self, pattern: str, min_age: timedelta = timedelta()
    ) -> str | None:
        """Return the last matching name in sort order that is at least `min_age` old, or None."""
        entries = self._glob(pattern)
        cutoff_time = time() - min_age.total_seconds()
        for entry in reversed(entries):
            if not min_age or entry.getModificationTime() / 1000 <= cutoff_time:
                return entry.getPath().getName()
        return None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._entry(f".pending-{uuid4().hex}")
        target = self._entry(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            published = not self._system.exists(target) and self._system.rename(
                temp_path, target
            )
        if not published:
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(f"could not publish {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop.Path(self._location, name)

    def _glob(self, pattern: str):
        return self._system.globStatus(self._entry(pattern)) or []


class RemovableFolder(Folder):
    """A newly created directory with a random name. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
