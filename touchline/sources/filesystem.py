"""Folder listing and marker file helpers for any file system accessible to the Spark session."""

from __future__ import annotations

from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute URI to a PyArrow file system and path, for use in tasks, which have no Spark session."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class StoragePath:
    """A path on local disk, HDFS or an object store, resolved through Hadoop in the same way as Spark's readers."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{child}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).isDirectory()

    def modified_millis(self) -> int:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def write_text(self, text: str) -> None:
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def discard(self) -> None:
        """Delete this folder recursively. Use only on folders created by the current run."""
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def discard_on_exit(self) -> None:
        """Delete this folder on application exit. Use only on folders created by the current run."""
        filesystem, path = self._resolve()
        filesystem.deleteOnExit(path)
