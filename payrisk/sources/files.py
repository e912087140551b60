"""File and directory operations on any file system Spark can read: local, HDFS or cloud storage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with one of these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class FilePath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self._spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    @property
    def parent(self) -> FilePath:
        return FilePath(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def require(self, description: str) -> FilePath:
        """Return this path, or raise ``FileNotFoundError`` mentioning ``description`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no {description} at {self}")
        return self

    def require_new(self) -> FilePath:
        """Return this path, or raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        return self

    def entries(self) -> dict[str, int]:
        """Map each non-hidden entry name in this directory to its modification time in epoch milliseconds."""
        if not self.exists():
            return {}
        mtimes = {
            s.getPath().getName(): s.getModificationTime()
            for s in self._system.listStatus(self._path)
        }
        return {
            name: mtime
            for name, mtime in mtimes.items()
            if not name.startswith(HIDDEN_PREFIXES)
        }

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern. Unlike ``entries``, this is cheap for large directories."""
        return len(self._system.globStatus((self / pattern)._path) or ())

    def first_file_name(self) -> str:
        """Return the name of this file, or of the first non-hidden file found recursively in this directory.

        Returns an empty string if there is no such file.
        """
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            file_path = files.next().getPath()
            relative_parts = file_path.toString().removeprefix(self.uri).split("/")
            if not any(name.startswith(HIDDEN_PREFIXES) for name in relative_parts):
                return file_path.getName()
        return ""

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        self._system.mkdirs(self.require_new()._path)
        self._system.deleteOnExit(self._path)

    @contextmanager
    def scratch_folder(self) -> Iterator[FilePath]:
        """Yield a new, uniquely named subdirectory and delete it when the block exits."""
        scratch_dir = self / f"scratch-{uuid.uuid4().hex}"
        scratch_dir.create_temporary_folder()
        try:
            yield scratch_dir
        finally:
            self._system.delete(scratch_dir._path, True)

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def read_json(self) -> Any:
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    @contextmanager
    def publishing(self) -> Iterator[FilePath]:
        """Yield a hidden sibling path for staging output, then rename it to this path, which must not exist.

        On a file system with atomic renames, readers never see partial output, so an interrupted run can be
        retried safely.
        """
        staging_dir = self.require_new().parent / f"_pending-{uuid.uuid4().hex}"
        yield staging_dir
        if not self._system.rename(staging_dir._path, self.require_new()._path):
            raise OSError(f"Could not rename {staging_dir} to {self}")
