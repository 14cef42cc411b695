"""Minimal file utilities for any Hadoop-compatible file system that Spark can write to."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._root)

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at a relative path."""
        return self._files.exists(self._new_path(self._root, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty file at a relative path. Fails if the file already exists."""
        self._files.create(self._new_path(self._root, relative_path), False).close()

    def write_lines(self, relative_path: str, lines: Iterable[str]) -> None:
        """Write a small text file at a relative path."""
        with closing(
            self._files.create(self._new_path(self._root, relative_path))
        ) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self, relative_path: str) -> list[str]:
        """Read the lines of a small text file at a relative path."""
        with closing(
            self._files.open(self._new_path(self._root, relative_path))
        ) as stream:
            return stream.readAllBytes().decode().splitlines()

    def remove(self) -> None:
        """Recursively delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._root)

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under a relative path."""
        return self._files.getContentSummary(
            self._new_path(self._root, relative_path)
        ).getLength()
