"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._new_path(f"{self.uri}/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )
        return [status.getPath().toString()[len(self.uri) + 1 :] for status in statuses]

    def put(self, name: str, content: bytes) -> str:
        """Write a small file and return its URI."""
        stream = self._fs.create(self._new_path(f"{self.uri}/{name}"), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri}/{name}"

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self.put(name, b"")


class ScratchFolder(Folder):
    """A uniquely named temporary folder owned by this run. Only scratch folders support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._path):
            raise FileExistsError(
                f"{self.uri} exists already, so it can't serve as scratch space"
            )

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
