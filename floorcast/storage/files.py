"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any file system Spark can access. None
of them overwrites or deletes anything.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def paths_below(self, directory: str, depth: int) -> list[str]:
        """Return the relative paths of non-hidden entries exactly `depth` levels below a directory."""
        paths = self.names_in(directory)
        for _ in range(depth - 1):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.names_in(f"{directory}/{parent}")
            ]
        return paths

    def qualified(self, path: str) -> str:
        """Return the path qualified with this file system's scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a path with a single rename, raising `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, path)
