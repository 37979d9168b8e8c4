"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import gzip
import os
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the file as UTF-8 text, decompressing it if its name ends in ``.gz``."""
        stream = self._files.open(self._path)
        try:
            data = bytes(stream.readAllBytes())
        finally:
            stream.close()
        is_gzipped = self._path.getName().endswith(".gz")
        return (gzip.decompress(data) if is_gzipped else data).decode("utf-8")

    def create_text(self, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")


class TemporaryFolder(Location):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/staging-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
