"""Small-file I/O and directory operations on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path_of(self / name))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_of(self / name))

    def names_in(self, name: str = "") -> list[str]:
        """List the sorted entry names in this directory or a subdirectory; empty if missing."""
        entries = (
            self._fs.listStatus(self._path_of(self / name)) if self.has(name) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def move(self, name: str, new_name: str) -> None:
        target_path = self._path_of(self / new_name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path_of(self / name), target_path):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def remove_if_empty(self, name: str) -> None:
        """Delete a subdirectory if it is empty. Intended for directories the caller created."""
        if not self.names_in(name):
            self._fs.delete(self._path_of(self / name), False)

    def last_number(self, pattern: str) -> int:
        """Return the highest `n` for which `pattern % n` exists, or 0 if there is none.

        Files must be numbered consecutively from 1. Uses exponential search, which needs O(log n)
        existence checks and no directory listing.
        """
        low, high = 0, 1
        while self.has(pattern % high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(pattern % mid) else (low, mid)
        return low

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_of(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> bool:
        """Create a file that readers see whole or not at all; False if it exists already."""
        target_path = self._path_of(self / name)
        temp_path = self._path_of(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"could not create {self / name}")
        return False
