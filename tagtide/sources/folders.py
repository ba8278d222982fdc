"""Minimal file system operations for the jobs, on any file system that Spark can write to."""

import posixpath
import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        self._fs = self._path_type(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _glob(self, directory: str, pattern: str) -> Any:
        escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
        return self._fs.globStatus(self._path_type(f"{escaped_dir}/{pattern}")) or []

    def names(self, directory: str, pattern: str) -> list[str]:
        """List the sorted names in `directory` that match a glob; empty if it does not exist."""
        return sorted(
            status.getPath().getName() for status in self._glob(directory, pattern)
        )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        statuses = self._glob(directory, pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path_type(path)).getLength()

    def read_note(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self._fs.exists(hadoop_path := self._path_type(path)):
            return None
        with closing(self._fs.open(hadoop_path)) as stream:
            return bytes(self._streams.readFullyToByteArray(stream)).decode()

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file, overwriting any existing file."""
        with closing(self._fs.create(self._path_type(path), True)) as stream:
            stream.write(bytearray(text.encode()))

    def make(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path_type(directory))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist."""
        self.make(posixpath.dirname(target))
        destination = self._path_type(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path_type(source), destination):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Callers pass only those they created in the same run."""
        self._fs.delete(self._path_type(directory), True)
