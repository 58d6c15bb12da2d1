"""Directory helpers for any file system that Spark can write to."""

import re
import string
import uuid
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


class Folder:
    """Hadoop FileSystem wrapper for directory operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the names of entries matching a glob pattern relative to this directory."""
        entries = self._files.globStatus((self / pattern)._path) or []
        return [entry.getPath().getName() for entry in entries]

    def mark(self, name: str, text: str = "") -> None:
        """Write a small marker file to the directory."""
        with closing(self._files.create((self / name)._path)) as file:
            file.write(text.encode())

    def marker(self, name: str) -> str | None:
        """Return the contents of a marker file, or None if it does not exist."""
        if not (self / name).exists():
            return None
        with closing(self._files.open((self / name)._path)) as file:
            return file.readAllBytes().decode()


class ScratchFolder(Folder):
    """A uniquely named scratch directory, the only kind that the library ever deletes."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
