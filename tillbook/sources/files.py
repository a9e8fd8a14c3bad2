"""File operations using the Hadoop FileSystem API, for any file system that Spark supports."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a shared file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern, without fetching entry names."""
        return bool(self._statuses(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path.getName() for path in self._glob(pattern))

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain `file_name`."""
        return sorted(
            path.getParent().getName() for path in self._glob(f"*/{file_name}")
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def depth(self) -> int:
        """Return the number of segments in the directory's absolute path."""
        return self._fs.makeQualified(self._root).depth()

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._fs.create(self._child(name), False).close()

    def write(self, name: str, content: bytes) -> str:
        """Create a small file and return its path; fail if it exists."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)
        return f"{self.path}/{name}"

    def make_temporary(self, name: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self._child(name)
        if self._fs.exists(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return f"{self.path}/{name}"

    def remove_temporary(self, name: str) -> None:
        """Delete a subdirectory now, only if this application created it with `make_temporary`."""
        child = self._child(name)
        if self._fs.cancelDeleteOnExit(child):
            self._fs.delete(child, True)

    def _child(self, name: str) -> JavaObject:
        return self._as_path(f"{self.path}/{name}")

    def _statuses(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._fs.globStatus(self._as_path(f"{literal_path(self.path)}/{pattern}"))
            or ()
        )

    def _glob(self, pattern: str) -> list[JavaObject]:
        return [status.getPath() for status in self._statuses(pattern)]
