"""Folder operations on any Spark-supported file system. Only this module uses the Hadoop API."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder path resolved through Hadoop's FileSystem API, as in Spark's own readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def find(self, pattern: str, result_slice: slice = slice(None)) -> list[str]:
        """Return the sorted paths under this folder that match a glob, optionally sliced."""
        matches = self._matches(pattern)
        return [
            matches[i].getPath().toString() for i in range(len(matches))[result_slice]
        ]

    def touch(self, name: str) -> None:
        """Create an empty file in this folder."""
        self._files.createNewFile(self._new_path(self._path, name))

    def move_to(self, target: str) -> None:
        """Move this folder to ``target``, which must not already exist."""
        path = self._new_path(target)
        self._files.mkdirs(path.getParent())
        if self._files.exists(path) or not self._files.rename(self._path, path):
            raise OSError(f"Could not move {self.location} to {target}")

    def make_temporary(self) -> str:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return self.location

    def _matches(self, pattern: str) -> Sequence[Any]:
        return (
            self._files.globStatus(self._new_path(f"{self.location}/{pattern}")) or []
        )
