"""Path utilities for the cluster's file system (HDFS, an object store or local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ClusterPath:
    """A Hadoop FileSystem path wrapper for metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self._spark, f"{self.uri}/{name}")

    @property
    def parent(self) -> ClusterPath:
        return ClusterPath(self._spark, self.uri.rpartition("/")[0])

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[ClusterPath]:
        """Return the entries in this directory that match the glob pattern, sorted by name."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        uris = sorted(status.getPath().toString() for status in statuses)
        return [ClusterPath(self._spark, uri) for uri in uris]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def partitions(self, column: str) -> list[int]:
        """Return the sorted values of an integer partition column, parsed from directory names."""
        return sorted(
            int(entry.name.partition("=")[2]) for entry in self.glob(f"{column}=*")
        )

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this directory."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: ClusterPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ManagedFolder(ClusterPath):
    """A newly created, uniquely named directory. This is the only path type that allows deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        self._fs.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
