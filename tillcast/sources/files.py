"""Inspect, create and rename paths on any Hadoop file system available to the Spark session."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location is a file rather than a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file or directory in bytes. ``uri`` is URL-encoded, as in ``DataFrame.inputFiles``."""
    fs, path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.createNewFile(path)


def ensure_directory(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, path), (_, target) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(path, target):
        raise OSError(f"Cannot move {location} to {destination}.")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())
