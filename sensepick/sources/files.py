"""File utilities for any Hadoop-compatible file system."""

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Checksums and _SUCCESS markers are not data, and Spark does not skip partition directories.
_NON_HIDDEN_DATA_PATTERN = re.compile(r"\..*\.crc|_SUCCESS|_.*=.*")


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)

    @property
    def absolute_path(self) -> str:
        """The directory's path without scheme and host."""
        return self._path.toUri().getPath()

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def hidden_data(self) -> list[str]:
        """Recursively list non-empty data paths that Spark would skip because of their names."""
        hidden_paths = []
        for depth in itertools.count():
            if not self._fs.globStatus(self._child("*/" * depth + "*")):
                return hidden_paths
            for status in self._fs.globStatus(
                self._child("*/" * depth + "{[._]*,*._COPYING_}")
            ):
                path = status.getPath()
                is_allowed = _NON_HIDDEN_DATA_PATTERN.fullmatch(path.getName())
                if not is_allowed and self._fs.getContentSummary(path).getLength():
                    hidden_paths.append(path.toString())

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, if any."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def create_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        path = self._create_unique(prefix)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        path = self._create_unique(prefix)
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def _create_unique(self, prefix: str):
        path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(path)
        return path

    def _child(self, name: str):
        return self._new_path(self._path, name)
