"""Paths on any Hadoop filesystem that Spark is configured for: local, HDFS, ABFS, S3 and so on."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory. Used for path operations and small metadata files, never table data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern without fetching their names from the JVM."""
        fs, path = self._resolve()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(fs.listStatus(path, glob_filter)) if fs.exists(path) else 0

    def entries(self) -> Iterator[Location]:
        """Yield entries in arbitrary order. Like Spark, skip names starting with ``_`` or ``.``."""
        fs, path = self._resolve()
        for status in fs.listStatus(path) if fs.exists(path) else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def children(self) -> list[Location]:
        """Return all ``entries``, sorted by name."""
        return sorted(self.entries(), key=str)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark)
        path = path_class(self.uri)
        return path.getFileSystem(hadoop_conf), path


class TempDirectory(Location):
    """A uniquely named directory created by this process, and therefore safe for it to delete."""

    @classmethod
    def create(cls, parent: Location, prefix: str) -> TempDirectory:
        directory = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)
        fs, path = directory._resolve()
        fs.mkdirs(path)
        return directory

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


@cache
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )
