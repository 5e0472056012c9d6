"""Utilities for listing directories and reading and writing small text files on Hadoop-compatible file systems."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the given file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subfolder))
        ]

    def count_data_files(self) -> int:
        """Count the top-level data files that Spark would read. Return 0 if the path is itself a file."""
        return len(self._system.globStatus(self._child("[^_.]*")) or ())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each top-level data file."""
        return [
            status.getLen()
            for status in self._system.globStatus(self._child("[^_.]*")) or ()
        ]

    def size(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path_class(self._path, name)
