"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import time

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self._path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        if not self._system.createNewFile(self._new_path(self._path, name)):
            raise OSError(f"{self._path} already has {name}")

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the folder does not exist."""
        paths = (
            self._paths(self._system.listStatus(self._path))
            if self._system.exists(self._path)
            else []
        )
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under the folder that match a glob pattern."""
        return self._paths(self._system.globStatus(self._new_path(self._path, pattern)))

    def size(self) -> int:
        """Return the total size of all files under the folder in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self, name: str) -> int:
        """Return an entry's modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(
            self._new_path(self._path, name)
        ).getModificationTime()

    def touch(self, name: str) -> None:
        """Set an entry's modification time to now. Object stores ignore this, but update the time on a move."""
        self._system.setTimes(
            self._new_path(self._path, name), time.time_ns() // 1_000_000, -1
        )

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within the folder. Fails if the target already exists."""
        source = self._new_path(self._path, name)
        target = self._new_path(self._path, new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def _paths(self, statuses: JavaArray) -> list[str]:
        """Convert file statuses to path strings, joining them in the JVM to avoid several Py4J calls per entry."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString("\n").splitlines()
