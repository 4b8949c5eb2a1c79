"""Paths on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path wrapper providing the metadata operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def read_json(self) -> Any:
        stream = self._files.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A newly created folder with a unique name. This is the only location type that supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)
