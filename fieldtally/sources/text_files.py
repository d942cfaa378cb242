"""Read text from a file, directory or glob, on a filesystem or in an object store.

Directories are read recursively, without partition discovery. Only hidden and metadata entries are
skipped: those whose names start with ``_`` or ``.``, such as ``_SUCCESS``. Spark cannot read such
a file even by its explicit path, so passing one raises an error.

CRLF, LF and CR are all line terminators. Large files are read in parallel splits.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from fieldtally.functions.delimited import split_fields
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize


def hadoop_location(location: str) -> str:
    """Require a non-empty location and replace the obsolete ``s3n`` scheme with ``s3a``."""
    if not location:
        raise ValueError("a file location is required")
    return (
        location.replace("s3n://", "s3a://", 1)
        if location.startswith("s3n://")
        else location
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per line into a ``line`` column, in no guaranteed order."""
    return _scan(spark, location).toDF("line")


def read_delimited(spark: SparkSession, location: str, sep: str = ",") -> DataFrame:
    """Split every line, including the header, into a ``fields`` array without quote handling."""
    return read_lines(spark, location).select(
        split_fields(col("line"), sep).alias("fields")
    )


def read_first_line(spark: SparkSession, location: str) -> str:
    """Return the first line of the first non-empty file in path order. No other data is read."""
    text_df = _scan(spark, location)
    for path in _list_input_paths(text_df):
        first_split_df = text_df.where(
            (col("_metadata.file_path") == path)
            & (col("_metadata.file_block_start") == 0)
        )
        if first_row := first_split_df.first():
            return first_row.value
    raise ValueError(f"{location} is empty, so it has no header")


def read_header(spark: SparkSession, location: str, sep: str = ",") -> DataFrame:
    """Parse the header line into rows of ``position`` and ``column_name``."""
    column_names = split_fields(lit(read_first_line(spark, location)), sep)
    return spark.range(1).select(
        posexplode(column_names).alias("position", "column_name")
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file_id`` and ``path`` of every file, including empty files.

    ``file_id`` is a hash of the path, so it is stable across runs and readers.
    """
    paths = _list_input_paths(_scan(spark, location))
    files_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return files_df.select(_file_id("path"), "path")


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines as ``file_id``, ``line_no`` (1-based within each file) and ``line``.

    Lines are numbered within each split, then offset by the line counts of the preceding splits.
    This avoids sorting a file or reading it in a single task.
    """
    # The checkpoint pins the split boundaries and row IDs that both passes below rely on.
    lines_df = materialize(
        _scan(spark, location).select(
            struct(_file_id("_metadata.file_path"), "_metadata.file_block_start").alias(
                "split"
            ),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )
    )
    file_window = Window.partitionBy("split.file_id").orderBy("split.file_block_start")
    offsets_df = (
        lines_df.groupBy("split")
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
        .select(
            "split",
            (F.sum("n_lines").over(file_window) - col("last_id")).alias("shift"),
        )
    )
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return (
        Lookup(offsets_df, "split")
        .attach(lines_df, "row_id")
        .select("split.file_id", line_no, "line")
    )


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file into one row of ``file_id`` and ``body``. Intended for small files."""
    files_df = _scan(spark, location, whole=True)
    return files_df.select(_file_id("_metadata.file_path"), col("value").alias("body"))


def _scan(spark: SparkSession, location: str, whole: bool = False) -> DataFrame:
    text_df = spark.read.text(
        hadoop_location(location), wholetext=whole, recursiveFileLookup=True
    )
    name = location.rstrip("/").rpartition("/")[2]
    if (
        name.startswith(("_", ".")) or name.endswith("._COPYING_")
    ) and not text_df.inputFiles():
        raise ValueError(
            f"{location} cannot be read, because Spark hides files of such a name"
        )
    return text_df


def _file_id(path_column: str) -> Column:
    return xxhash64(path_column).alias("file_id")


def _list_input_paths(df: DataFrame) -> list[str]:
    """Return a scan's sorted input paths, normalized to match ``_metadata.file_path``."""
    return sorted(path.replace(":///", ":/", 1) for path in df.inputFiles())
