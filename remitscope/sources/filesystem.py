"""Minimal metadata operations for any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the lexicographically last child matching a glob pattern, or None."""
        sorted_matches = self._fs.globStatus((self / pattern)._path)
        return self / sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.location)


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder in ``parent``. This is the only path type that can be deleted.

    The folder is deleted on application exit, unless :meth:`remove` is called earlier.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
