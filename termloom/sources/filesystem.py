"""File utilities built on the Hadoop FileSystem API, using the cluster's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._hadoop_path().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _hadoop_path(self, *segments: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join((self.path, *segments)))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._fs.exists(self._hadoop_path(name))

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file, using a paginated, non-recursive listing."""
        entries = self._fs.listStatusIterator(self._hadoop_path())
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile():
                yield entry.getPath().getName(), entry.getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._hadoop_path(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted on ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/termloom-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path())
        self._fs.deleteOnExit(self._hadoop_path())

    def remove_entry(self, name: str) -> None:
        """Delete one table from the directory."""
        self._fs.delete(self._hadoop_path(name), True)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._hadoop_path(), True)
        self._fs.cancelDeleteOnExit(self._hadoop_path())
