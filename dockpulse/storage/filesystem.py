"""Lightweight file operations on any Hadoop-compatible filesystem the session can write to."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on cluster storage, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._parse(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._parse(f"{self}/{name}")
        return child

    def _statuses(self) -> list:
        return self._files.globStatus(self._path) or []

    def count(self) -> int:
        """Count the files and folders matching the path, which may be a glob pattern."""
        return len(self._statuses())

    def exists(self) -> bool:
        """Return whether the path matches any file or folder."""
        return self.count() > 0

    def is_folder(self) -> bool:
        """Return whether the path is a folder, without glob expansion."""
        return self._files.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob and return the fully qualified matches."""
        return [status.getPath().toString() for status in self._statuses()]

    def new_folder(self, prefix: str, keep: bool = True) -> "Location":
        """Create a uniquely named subfolder, deleted when Spark exits if ``keep`` is false."""
        folder = self / f"{prefix}_{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        if not keep:
            self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Yield a new subfolder and delete it when the context exits."""
        folder = self.new_folder("scratch")
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(f"{self} was created by another writer")
