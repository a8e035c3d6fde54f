"""Utilities for small files and directories on any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob pattern, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob pattern, if any."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def _matching(self, pattern: str):
        glob_path = SharedPath(self._spark, f"{escape_glob(self.location)}/{pattern}")
        return self._system.globStatus(glob_path._path) or []

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = self._draft(text)
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            temp_file.remove()
            raise FileExistsError(self.location)

    def write_text(self, text: str) -> None:
        """Create or overwrite the file in one step by renaming a temporary file."""
        self._draft(text).become(self)

    def _draft(self, text: str) -> SharedPath:
        parent, _, name = self.location.rpartition("/")
        temp_file = SharedPath(
            self._spark, f"{parent}/.{name}.{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return temp_file

    def become(self, target: SharedPath) -> None:
        """Rename this file to ``target``, overwriting it. The target's parent directory must exist."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        getattr(jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._system, self._path, target._path, options
        )

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current application."""
        self._system.delete(self._path, True)


class TemporaryFolder(SharedPath):
    """A new, randomly named directory that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "tallystar"):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)
