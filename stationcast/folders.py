"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoragePath:
    """A path with the metadata operations that the DataFrame API lacks. It only deletes directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._location)

    def is_directory(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.getFileStatus(self._location).isDirectory()

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file names."""
        return self._system.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def entry_sizes(self) -> Iterator[int | None]:
        """Yield each entry's size in bytes, or None for a subdirectory. A file path yields only its own size."""
        return (
            entry.getLen() if entry.isFile() else None
            for entry in self._system.listStatus(self._location)
        )

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._location) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values from subdirectories named ``<column>=<value>``."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def read_json(self, name: str) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        file_path = self._location.suffix(f"/{name}")
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Write a small JSON file unless it exists, using a temp file and rename to avoid partial writes."""
        file_path = self._location.suffix(f"/{name}")
        temp_path = self._location.suffix(f"/_draft-{uuid.uuid4().hex}")
        if self._system.exists(file_path):
            return
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, file_path) and not self._system.exists(
            file_path
        ):
            raise OSError(f"Could not create {name} in {self.path}.")

    def read_hint(self, name: str) -> int | None:
        """Return the value saved by ``write_hint``, or None if the file is missing or partially written."""
        with suppress(ValueError, Py4JJavaError):
            return (self.read_json(name) or [None])[0]
        return None

    def write_hint(self, name: str, value: int) -> None:
        """Overwrite a hint file. Hints are only an optimization and are not needed for correctness."""
        stream = self._system.create(self._location.suffix(f"/{name}"), True)
        try:
            stream.write(json.dumps([value]).encode())
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[StoragePath]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir._system.mkdirs(temp_dir._location)
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._location, True)

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
