"""File utilities for any storage accessible through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    name: str
    size: int
    modified_millis: int


class Folder:
    """A folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        return self._path.depth()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def files(self, pattern: str = "*") -> Iterator[File]:
        """Yield the top-level files whose names match the glob ``pattern``."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        for status in self._fs.listStatus(self._path, glob_filter):
            if status.isFile():
                yield File(
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.location}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a file containing ``text``. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named folder that the application creates, and deletes on exit.

    This is the only place where the library deletes anything.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)
