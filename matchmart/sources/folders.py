"""File system operations for stored tables, on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_v(\d+)\.json")


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files in this directory."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path `name`."""
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_class(self._path, name)):
            raise OSError(f"Could not publish {name} in {self.qualified()}")


class VersionedFolder:
    """Version directories `v<number>` under one path, each visible only once its commit marker `_v<number>.json` exists.

    Overwriting a directory deletes the old output before the new output exists. With one directory per write, an
    interrupted run leaves committed data intact and a job can read what it is rewriting. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def folder(self, number: int) -> str:
        """Return the directory path for version `number`."""
        return f"{self.path}/v{number:08d}"

    def begun(self) -> list[int]:
        """Return the numbers of all version directories, committed or not, oldest first."""
        return [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self._folder.names())
            if match
        ]

    def next_number(self) -> int:
        """Return the next unused version number."""
        return max(self.begun(), default=0) + 1

    def commit(self, number: int, **metadata: object) -> None:
        """Commit a fully written version, storing a small amount of metadata in its marker."""
        self._folder.publish(f"_v{number:08d}.json", json.dumps(metadata))

    def committed(self) -> Iterator[tuple[int, dict]]:
        """Yield the number and metadata of each committed version, newest first."""
        for marker in filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, reversed(self._folder.names()))
        ):
            yield int(marker[1]), json.loads(self._folder.read_text(marker[0]))
