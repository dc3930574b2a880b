"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write completion marker. Spark's own _SUCCESS marker can be disabled in the cluster configuration.
WRITTEN = "_WRITTEN"


class Location:
    """A Hadoop file system path with a ``pathlib.Path``-like interface."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI for use in executor tasks."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def on_disk(self) -> str | None:
        """Return the OS path if this location is on a local or mounted disk, otherwise None."""
        uri = self._storage.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        return self._storage.isDirectory(self._path)

    def listing(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden; empty if the path is missing."""
        return sorted(name for name, _ in self._children()) if self.exists() else []

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of every data file under this directory, keyed by relative path."""
        return dict(self._files())

    def any_file(self) -> "Location | None":
        """Find any non-empty data file at or under this path without a full recursive listing."""
        if not self.is_folder():
            return self if self._storage.getFileStatus(self._path).getLen() else None
        return next((self / name for name, size in self._files() if size), None)

    def first_line(self) -> str:
        java_io = self._spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(self._storage.open(self._path), "UTF-8")
        )
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def touch(self) -> None:
        """Create an empty marker file if it does not already exist."""
        self._storage.createNewFile(self._path)

    def publish(self, line: str) -> None:
        """Atomically create a one-line file by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._storage.create(temp_file._path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        if not self._storage.rename(temp_file._path, self._path):
            raise OSError(f"Could not create {self}")

    def _children(self) -> Iterator[tuple[str, JavaObject]]:
        statuses = self._storage.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status

    def _files(self) -> Iterator[tuple[str, int]]:
        for name, status in self._children():
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name)._files()
                )
            else:
                yield name, status.getLen()


class TempDirectory(Location):
    """A uniquely named temporary directory for this run. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the completion marker, then the directory, so leftover data is never treated as complete."""
        self._storage.delete((self / WRITTEN)._path, False)
        self._storage.delete(self._path, True)
