"""Minimal file operations for publishing data on any file system that Spark supports.

Deleting arbitrary paths is deliberately unsupported. Data that a job replaces is archived and
kept until the storage retention policy removes it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cambist.errors import StorageError


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names, skipping those Spark treats as hidden. Return an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/cambist-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self.make_folder(target.rsplit("/", 1)[0])
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise StorageError(
                f"Could not move {source} to {target}. Is another job writing there?"
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
