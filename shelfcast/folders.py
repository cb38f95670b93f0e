"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark also skips."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self) -> dict[str, int]:
        """Return the size, file count and modification time, for change detection."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        status = self._file_system.getFileStatus(self._hadoop_path)
        return {
            "bytes": summary.getLength(),
            "files": summary.getFileCount(),
            "modified": status.getModificationTime(),
        }

    def read_json(self) -> Any:
        """Read a small JSON file written by ``write_json``."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON file; fails if it exists."""
        self.write_bytes(json.dumps(value, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file; fails if it exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[Location], object]) -> bool:
        """Create this directory atomically and return whether this call created it.

        ``write_fn`` populates a hidden staging directory, which is renamed into place on success.
        An existing directory is therefore complete and is never overwritten.
        """
        if self.exists():
            return False
        parent = (
            self._file_system.makeQualified(self._hadoop_path).getParent().toString()
        )
        staging = Location(self.spark, parent) / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging)
            if self.exists() or not self._file_system.rename(
                staging._hadoop_path, self._hadoop_path
            ):
                raise OSError(f"could not publish {self}; is another job writing it?")
        except Exception:
            staging.discard()
            raise
        return True

    def discard(self) -> None:
        """Recursively delete this path. Only for staging or scratch paths generated by this run."""
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
