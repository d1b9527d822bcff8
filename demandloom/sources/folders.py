"""Manage folders and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename output files to use a new suffix, which Spark's writers can't set."""
        for name in self.names():
            source = self._hadoop_path(self._root, name)
            target = self._hadoop_path(
                self._root, name.removesuffix(old_suffix) + new_suffix
            )
            if name.endswith(old_suffix) and not self._files.rename(source, target):
                raise OSError(f"Can't rename {self.path}/{name}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which file streams use to order their input."""
        self._files.setTimes(self._hadoop_path(self._root, name), epoch_millis, -1)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._new_child(prefix)
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self._new_child(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)

    def _new_child(self, prefix: str) -> str:
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        return path
