"""Folder operations on any file system accessible to the Spark session."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class Folder:
    """Directory listing and small text file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._new_path(path)
        self.files = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self.files.makeQualified(self.path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self.files.makeQualified(self.path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def holds(self, name: str) -> bool:
        return self.files.exists(self._new_path(self.path, name))

    def create(self) -> None:
        self.files.mkdirs(self.path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self.files.listStatus(self.path)
        )

    def read_text(self, name: str) -> str:
        stream = self.files.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._new_path(self.path, f".{uuid4().hex}")
        target_path = self._new_path(self.path, name)
        stream = self.files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.files.exists(target_path) and self.files.rename(
            temp_path, target_path
        )
