"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import time
from contextlib import closing
from pathlib import Path

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def child(self, name: str) -> SharedPath:
        """Return the path to ``name`` within this directory."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def listing(self, depth: int = 1) -> str:
        """Return the NUL-separated paths ``depth`` levels below this directory, in a few Py4J calls regardless of count."""
        if not self.exists():
            return ""
        paths = self._path
        for _ in range(depth):
            paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
                self._fs.listStatus(paths)
            )
        return self._java("scala.Predef").genericWrapArray(paths).mkString("\0")

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return self._names_below(depth=1)

    def grandchild_names(self) -> list[str]:
        """Return the names of non-hidden entries in the immediate subdirectories."""
        return [
            name
            for name in self._names_below(depth=2)
            if not name.startswith(("_", "."))
        ]

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds. For a directory, this is when its listing last changed."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size_in_bytes(self) -> int:
        """Return the total size of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def age_in_seconds(self) -> float:
        """Return the time since the last modification, or zero if the file is missing or deleted concurrently."""
        if not self.exists():
            return 0.0
        try:
            return time.time() - self.modified_at() / 1000
        except Py4JJavaError as error:
            if "FileNotFound" not in _get_java_exception_name(error):
                raise
            return 0.0

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def create_if_absent(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        if self._fs.getScheme() == "file":
            return _create_local_file(Path(self._path.toUri().getPath()))
        try:
            self._fs.create(self._path, False).close()
        except Py4JJavaError as error:
            if "Already" not in _get_java_exception_name(error) and not self.exists():
                raise
            return False
        return True

    def touch(self) -> None:
        """Set the modification time to now."""
        self._fs.setTimes(self._path, int(time.time() * 1000), -1)

    def move_to(self, destination: SharedPath) -> None:
        """Rename this file or directory."""
        if not self._fs.rename(self._path, destination._path):
            raise OSError(
                f"could not move {self.absolute()} to {destination.absolute()}"
            )

    def delete(self) -> None:
        """Recursively delete a file or directory that this process created."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def delete_at_exit(self) -> None:
        """Mark a directory that this process created for deletion on application exit."""
        self._fs.deleteOnExit(self._path)

    def _names_below(self, depth: int) -> list[str]:
        return [
            path.rpartition("/")[2] for path in self.listing(depth).split("\0") if path
        ]

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


def _get_java_exception_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()


def _create_local_file(path: Path) -> bool:
    """Create a file atomically through the OS, because Hadoop's local file system uses a non-atomic check-then-create."""
    path.parent.mkdir(parents=True, exist_ok=True)
    try:
        path.touch(exist_ok=False)
    except FileExistsError:
        return False
    return True
