"""Small-file I/O on any Hadoop-compatible file system, and a commit log built on it."""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from loanscape.errors import ConcurrentWriteError


def make_unique_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def get_sibling_path(path: str, sibling_dir: str) -> str:
    """Return the matching path under ``sibling_dir``, which readers of ``path`` never scan."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{sibling_dir}/{name}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._fs.listStatus(self._path(path))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists.

        Where a rename overwrites its target, as on local disks and object stores, two concurrent
        writers can both succeed.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists(path) and self._fs.rename(temp_path, self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories. ``target`` must not exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} cannot be moved to {target}")

    def remove_tree(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by this run."""
        self._fs.delete(self._path(path), True)


class CommitLog:
    """Versioned JSON files under ``root/_commits`` that track the current data directories.

    Data is always written to a new directory first and then made current by a commit file. A
    failed write leaves the previous state readable, and nothing is overwritten in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, root)
        self._folder = f"{root}/_commits"
        self.version = self._newest_version()
        self.state: dict = {}
        if self.version:
            self.state = json.loads(self._files.read_text(self._file(self.version)))

    def append(self, state: dict) -> None:
        """Commit ``state``. Raise if another writer has committed since this log was read."""
        if not self._files.create_text(self._file(self.version + 1), json.dumps(state)):
            raise ConcurrentWriteError(
                f"{self._folder} has moved past version {self.version}"
            )
        self.version, self.state = self.version + 1, state

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
