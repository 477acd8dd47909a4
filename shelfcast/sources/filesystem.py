"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, which is the same on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode("utf-8"))

    def publish_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = (
            Location(self.spark, posixpath.dirname(self.path))
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"could not publish {self.path}")

    def new_folder(self, prefix: str) -> TempFolder:
        """Return a uniquely named subdirectory without creating it."""
        return TempFolder(self, prefix)


class TempFolder(Location):
    """A randomly named directory owned by this run. Only this kind of location can be deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, posixpath.join(parent.path, self.name))

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
