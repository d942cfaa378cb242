"""File operations used by the sinks, for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.rpartition("/")[2]
        for entry in _extract_paths(spark, file_system.listStatus(path))
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return _extract_paths(spark, file_system.globStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is on a mounted disk rather than HDFS or an object store."""
    file_system, _ = _resolve(spark, location)
    return file_system.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetch all paths as one string, because every Py4J call is a socket round trip to the JVM.
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [entry for entry in joined_paths.split("\0") if entry]


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
