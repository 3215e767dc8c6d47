"""File operations not covered by the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# Hadoop exceptions that indicate a permanently unreadable path, where retrying will not help.
_NON_RETRYABLE_ERRORS = {
    "FileNotFoundException",
    "UnsupportedFileSystemException",
    "AccessControlException",
    "AccessDeniedException",
    "ClassNotFoundException",
}


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_folder(cls, spark: SparkSession, path: str) -> tuple[FileSystem | None, str]:
        """Return an untrusted directory's file system and absolute path, or ``(None, path)`` if unresolvable."""
        with _suppress_permanent_path_errors():
            fs = cls(spark, path)
            return fs, fs.absolute(path)
        return None, path

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the path is not an accessible file."""
        with _suppress_permanent_path_errors():
            status = self._files.getFileStatus(self._path(path))
            return status.getLen() if status.isFile() else None
        return None

    def subfolders(self, path: str) -> list[str]:
        """List the immediate children of ``path``, if it exists, excluding Spark's hidden entries."""
        statuses = self._files.listStatus(self._path(path)) if self.exists(path) else []
        names = sorted(status.getPath().getName() for status in statuses)
        return [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file; raise ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


@contextmanager
def _suppress_permanent_path_errors() -> Iterator[None]:
    """Suppress errors from malformed or permanently unreadable paths. Potentially transient errors propagate."""
    try:
        yield
    except IllegalArgumentException:
        pass
    except Py4JJavaError as error:
        causes = (error.java_exception, error.java_exception.getCause())
        if not any(
            cause is not None
            and cause.getClass().getSimpleName() in _NON_RETRYABLE_ERRORS
            for cause in causes
        ):
            raise
