"""Inspect directories and read or write small text files on any file system Spark supports."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory at any path or URI that Spark accepts. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _locate(self, *segments: str):
        return self._hadoop_path(posixpath.join(self.path, *segments))

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._fs.globStatus(
                self._hadoop_path(posixpath.join(escaped_path, pattern))
            )
            or []
        )

    def exists(self, *segments: str) -> bool:
        """Return whether the path, joined with any given segments, exists."""
        return self._fs.exists(self._locate(*segments))

    def create(self) -> str:
        """Create the directory if it does not exist, and return its fully qualified URI."""
        self._fs.mkdirs(self._locate())
        return self._fs.makeQualified(self._locate()).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._locate())

    def is_complete(self) -> bool:
        """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
        return self._fs.exists(self._locate(SUCCESS_MARKER))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(pattern)
        )

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files that match a glob pattern."""
        return sum(entry.getLen() for entry in self._glob(pattern))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to a temporary path, then rename it into place. Fails if it already exists."""
        temp_path = self._locate(f"_{name}.draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(self._locate(name)) or not self._fs.rename(
            temp_path, self._locate(name)
        ):
            raise FileExistsError(f"cannot add {name} to {self.path}")
