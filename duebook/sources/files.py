"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def version(self) -> tuple[int, int]:
        """Return the file's size and modification time."""
        status = self._files.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def children(self) -> list[str]:
        """Return the names of the entries in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def names_matching(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob pattern relative to this folder."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        ]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path)


class ScratchFolder(Location):
    """A uniquely named temporary folder under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits. The folder must already exist."""
        self._files.deleteOnExit(self._path)


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())
