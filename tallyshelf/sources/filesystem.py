"""Marker files, directory listings and small JSON records on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def version(self) -> str:
        """Return a hash of the relative path, size and modification time of every data file under this location.

        Directory timestamps are ignored because they are meaningless on object stores, and marker files
        because they are not data.
        """
        file_entries, stack = [], [("", self._path)]
        while stack:
            prefix, path = stack.pop()
            for status in self._files.listStatus(path):
                name = status.getPath().getName()
                if name.startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    stack.append((f"{prefix}{name}/", status.getPath()))
                else:
                    file_entries.append(
                        f"{prefix}{name}:{status.getLen()}:{status.getModificationTime()}"
                    )
        return hashlib.sha256("\n".join(sorted(file_entries)).encode()).hexdigest()

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion on application exit. Do nothing if it already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)
            self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a new, uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self / uuid.uuid4().hex
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)

    def write_text(self, text: str) -> None:
        """Write a short string as UTF-8, overwriting any existing file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def write_json(self, record: dict[str, Any]) -> None:
        """Write a small JSON record, overwriting any existing file. Dates are serialized as strings."""
        self.write_text(
            json.dumps(record, indent=2, ensure_ascii=False, default=str) + "\n"
        )

    def read_json(self) -> dict[str, Any]:
        """Read a JSON record. Return an empty dict if the file is missing or invalid, e.g. after a partial write."""
        if not self.exists():
            return {}
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return {}
        finally:
            stream.close()
