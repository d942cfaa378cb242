"""Plain-text reports with one ``name: count`` line per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from fieldtally.sinks.commits import CommitFolder
from fieldtally.sinks.scratch import materialize

_LINES_PER_FILE = 1_000_000
_BYTE_ORDER_MARK = "\ufeff"


def format_report_line(name_col: str, count_col: str) -> Column:
    """Format a ``name: count`` line without quoting, escaping or trimming."""
    return concat(col(name_col), lit(": "), col(count_col).cast("string")).alias(
        "report_line"
    )


def write_report(report: DataFrame, folder: str) -> str:
    """Write ``report_line`` as UTF-8 text, replacing any earlier report, and return its path."""
    lines = report.select("report_line")
    writer = lines.write.format("text").option("maxRecordsPerFile", _LINES_PER_FILE)
    return CommitFolder(report.sparkSession, folder).publish(writer, full=True)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current report into a ``report_line`` column."""
    live_paths = [commit.path for commit in CommitFolder(spark, folder).live()]
    lines = spark.read.text(live_paths)
    bom_stripped_lines = materialize(_find_bom_stripped_lines(lines))
    if not bom_stripped_lines.isEmpty():
        restored_lines = bom_stripped_lines.select(
            concat(lit(_BYTE_ORDER_MARK), "value")
        )
        lines = lines.exceptAll(bom_stripped_lines).union(restored_lines)
    return lines.toDF("report_line")


def _find_bom_stripped_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file whose leading byte-order mark (BOM) was stripped.

    Spark's text reader drops a leading BOM, which is detected by comparing the bytes read with
    the file size.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    file_stats = (
        lines.select("_metadata.file_path", "_metadata.file_size", position, "value")
        .groupBy("file_path", "file_size")
        .agg(
            F.sum(octet_length("value") + 1).alias("read"),
            min_by("value", "place").alias("value"),
        )
    )
    return file_stats.where("read < file_size").select("value")
