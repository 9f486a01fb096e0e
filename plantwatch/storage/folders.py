"""Folder utilities for any file system Spark supports. These never delete or move files."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they are missing."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the file and folder names matching a glob pattern, in descending order."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        entry.getPath().getName()
        for entry in reversed(file_system.globStatus(path) or ())
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so other applications can resolve it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`, as PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
