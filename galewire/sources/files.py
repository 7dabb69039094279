"""Metadata and marker file operations on any Hadoop-compatible file system. Row data is not handled here."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from galewire.session import make_unique_name

# Parquet options for large repeated values, such as asset geometries in exposure pairs. Row groups end before
# their dictionaries overflow, so each stores a value once. Unlike the default codec, zstd also compresses IDs.
REPEATED_VALUES_WRITE_OPTIONS = {
    "parquet.dictionary.page.size": str(32 * 2**20),
    "parquet.block.row.count.limit": "500000",
    "compression": "zstd",
}


class Location:
    """A file or folder, given as a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop_class("Path")
        self._path = self._new_path(self.path)
        self._system = self._path.getFileSystem(self._settings)

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._path = self._new_path(child.path)
        return child

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toString()

    def absolute(self) -> str:
        """Return the fully qualified, unescaped path, suitable for a catalog table location."""
        return self._system.makeQualified(self._path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._system.globStatus(self._new_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Move a completed file to ``target`` with a single rename, overwriting any existing file."""
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        self._system.mkdirs(target._path.getParent())
        file_context.rename(self._path, target._path, options)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a staging subfolder that is hidden from readers and deleted when the ``with`` block exits."""
        folder = self / make_unique_name("_staging")
        folder.create_folder()
        try:
            yield folder
        finally:
            self._system.delete(folder._path, True)
