"""Operators on tables of lines (``file_id``, ``line_no``, ``line``) from any number of files.

A file's header is its lowest-numbered line. Fields are split on every separator, with no quote
handling, trimming or casting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    get,
    lit,
    posexplode,
    raise_error,
    shiftright,
    size,
    when,
)

from fieldtally.functions.delimited import field_count, split_fields
from fieldtally.functions.text import split_lines
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.limits import MAX_FILTER_IDS
from fieldtally.scaling.partitioning import ensure_parallelism

COLUMN_KEY = ["file_id", "position"]


def number_lines(files: DataFrame) -> DataFrame:
    """Split whole files (``file_id``, ``body``) into lines numbered from 1."""
    lines = files.select(
        "file_id", posexplode(split_lines(col("body"))).alias("index", "line")
    )
    return lines.select(
        "file_id", (col("index").cast("bigint") + 1).alias("line_no"), "line"
    )


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Apply ``ensure_parallelism`` in blocks of adjacent lines to improve map-side aggregation."""
    is_numbered = {"file_id", "line_no"} <= set(lines.columns)
    return ensure_parallelism(
        lines, *(["file_id", shiftright("line_no", 8)] if is_numbered else [])
    )


def push_down_file_filter(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter by file id if ``files`` has few enough ids; otherwise return ``lines`` unchanged.

    Unlike a join, the predicate is pushed down, so a small batch avoids a full table scan.
    """
    limit = MAX_FILTER_IDS.get(lines.sparkSession)
    id_rows = files.select("file_id").dropna().distinct().take(limit + 1)
    if len(id_rows) > limit:
        return lines
    ids = ", ".join(f"{row.file_id:d}" for row in id_rows)
    return lines.where(f"file_id IN ({ids})" if id_rows else "false")


def filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the lines whose ``file_id`` is in ``files``, for any number of files."""
    filtered = push_down_file_filter(lines, files)
    if filtered is not lines:
        return filtered
    file_lookup = Lookup(files.select("file_id").distinct(), "file_id")
    return file_lookup.attach(lines, "line_no", "left_semi")


def split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate the headers from the data lines.

    A cheap scan of the two id columns finds each file's first line number. Usually all files share
    the same one, and two filters are enough. Otherwise, only files that differ from the most
    common start go into a lookup, so a few outliers do not force a shuffle of the lines.
    """
    line_no = col("line_no")
    file_starts = lines.groupBy("file_id").agg(F.min(line_no).alias("start"))
    top_starts = (
        file_starts.groupBy("start").count().orderBy(desc("count"), "start").take(2)
    )
    start = lit(top_starts[0].start if top_starts else 1)
    source_lines = lines
    if len(top_starts) > 1:
        outlier_lookup = Lookup(file_starts.where(col("start") != start), "file_id")
        start = coalesce("start", start)
        source_lines = outlier_lookup.attach(lines, "line_no", "left")
    headers = source_lines.where(line_no == start)
    data = source_lines.where(line_no > start)
    return headers.select(*lines.columns), data.select(*lines.columns)


def header_lines(lines: DataFrame) -> DataFrame:
    """Return the header line of each file."""
    headers, _ = split_headers(lines)
    return headers


def record_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Return the lines whose text differs from their file's header, with ``header_width`` added.

    This also drops the repeated headers in concatenated files.
    """
    line = col("line")
    headers = header_lines(lines).select(
        "file_id", line.alias("header"), field_count(line, sep).alias("header_width")
    )
    with_header = Lookup(headers, "file_id").attach(repartition_lines(lines), "line_no")
    return with_header.where(line != col("header")).drop("header")


def header_columns(
    headers: DataFrame, sep: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode headers into one row per position, with its ``column_name``.

    A column is ``shadowed`` if a later one has the same name; results keyed by name omit it.
    """
    names = posexplode(split_fields(col("line"), sep)).alias("position", "column_name")
    last_position = F.max("position").over(Window.partitionBy("file_id", "column_name"))
    return headers.select("file_id", *keep, names).withColumn(
        "shadowed", col("position") < last_position
    )


def with_column_names(
    stats: DataFrame, headers: DataFrame, sep: str = ",", how: str = "inner"
) -> DataFrame:
    """Join ``column_name`` onto per-position statistics, dropping positions beyond the header.

    Use ``how="left"`` to keep columns that have no statistics.
    """
    return header_columns(headers, sep).drop("shadowed").join(stats, COLUMN_KEY, how)


def with_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Replace ``line`` with a ``fields`` array and its length, ``n_fields``."""
    parsed = lines.withColumn("fields", split_fields(col("line"), sep)).drop("line")
    return parsed.withColumn("n_fields", size("fields"))


def select_fields(
    df: DataFrame, positions: Mapping[int, str], strict: bool = True
) -> DataFrame:
    """Replace ``fields`` with named columns for the given zero-based positions.

    A missing field fails the query if ``strict`` is set, and becomes null otherwise. The check is
    implemented as a filter, so it runs even if the missing column is never read.
    """
    if not positions or min(positions) < 0:
        raise ValueError("give at least one position, counting from 0")
    fields = col("fields")
    if strict:
        n_fields = size(fields)
        n_required = max(positions) + 1
        error_message = format_string(
            f"a line has %s fields, but {n_required} are needed", n_fields
        )
        df = df.where(
            when(n_fields >= n_required, True).otherwise(raise_error(error_message))
        )
    selected_columns = {
        name: get(fields, position) for position, name in positions.items()
    }
    return df.withColumns(selected_columns).drop("fields")


def cells(
    lines: DataFrame, sep: str = ",", keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode lines into one row per field: the ``keep`` columns, ``position`` and ``cell``."""
    fields = posexplode(split_fields(col("line"), sep)).alias("position", "cell")
    return repartition_lines(lines).select(*keep, fields)


def value_counts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Count the occurrences (``n``) of each ``cell`` value per file and position."""
    return cells(lines, sep).groupBy(*COLUMN_KEY, "cell").agg(count("*").alias("n"))
