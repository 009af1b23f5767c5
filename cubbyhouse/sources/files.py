"""Read and write small control files through the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding the hidden entries that Spark also skips."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._system.exists(self._path_type(self._path, name))

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self._system.exists(self._path)
            else None
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_type(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it when the context exits."""
        subfolder = self._new_child(prefix)
        try:
            yield subfolder.toString()
        finally:
            self._system.delete(subfolder, True)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._new_child(prefix)
        self._system.deleteOnExit(subfolder)
        return subfolder.toString()

    def _new_child(self, prefix: str) -> JavaObject:
        subfolder = self._path_type(self._path, f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(subfolder)
        return subfolder
