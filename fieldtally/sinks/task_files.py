"""Binary file I/O on shared storage from within Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fieldtally.sinks.folders import list_names, qualify_path


def resolve_empty_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified path of an output directory, raising if it is not empty."""
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    return qualify_path(spark, output_dir)


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``location`` on success.

    A failed task attempt leaves a hidden file, which readers ignore. A retry writes to the same
    final path, so output is never duplicated.
    """
    filesystem, path = _resolve(location)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Convert an unescaped Hadoop URI to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
