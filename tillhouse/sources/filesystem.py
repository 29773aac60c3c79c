"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# By default, the streaming file source ignores files over a week older than the newest one.
# Moved files keep their modification time, so they could otherwise be skipped.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, or None, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        glob_path = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._files.globStatus(glob_path) or []


class TemporaryFolder(Folder):
    """A folder with a unique random name. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
