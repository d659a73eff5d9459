"""File operations that Spark's writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self._hadoop_path("/".join([self.path, *parts]))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries that match a glob pattern."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(), glob_filter)
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry and return whether it succeeded. Many file systems reject a rename without raising."""
        return self._files.rename(self._at(name), self._at(new_name))


class OwnedFolder(Folder):
    """A new, uniquely named folder. Only owned folders are ever deleted, and only by the run that created them."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._at())
        self._files.delete(self._at(), True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the Spark application exits."""
        if not self._files.deleteOnExit(self._at()):
            self._files.mkdirs(self._at())
            self._files.deleteOnExit(self._at())
