"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark.sparkContext._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._root = self._path(str(path))
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(self._root, name))

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._path(self._root, name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> str:
        """Write a new file atomically and return its fully qualified path."""
        target_path = self._path(self._root, name)
        temp_path = self._path(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"Could not write {target_path.toString()}.")
        return self._system.makeQualified(target_path).toString()


class UniqueFolder(Folder):
    """A subdirectory with a random name suffix, so it only ever contains this application's data.

    This is the only kind of directory that the library deletes from shared storage.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._root, True)


class TempFolder(UniqueFolder):
    """A temporary directory that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch")
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)
