"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def file_identity_expr(name: str) -> str:
    """Build SQL identifying a row's source file by ``file_name`` or ``file_path``, size and mtime."""
    mtime_expr = "unix_millis(_metadata.file_modification_time)"
    return f"concat_ws(' ', _metadata.{name}, _metadata.file_size, {mtime_expr})"


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the non-hidden names in a directory, sorted. Return an empty list for a file."""
        if not self._files.getFileStatus(self._path).isDirectory():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
