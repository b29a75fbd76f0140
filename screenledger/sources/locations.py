"""Path operations backed by the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        """The parent directory."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified_path.getParent().toString())

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The absolute URI, which resolves identically on every cluster node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths of subdirectories that match the glob `pattern`."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [entry.getPath().toString() for entry in entries if entry.isDirectory()]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this directory. Intended for directories the caller created."""
        self._file_system.delete(self._hadoop_path, True)

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
