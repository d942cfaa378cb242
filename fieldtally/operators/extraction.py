"""Strict CSV parsing that flags malformed input instead of trying to repair it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    reverse,
    size,
    when,
)
from pyspark.sql.types import StructType

from fieldtally.functions.delimited import (
    parse_csv_fields,
    split_csv_records,
    is_csv_document,
    is_csv_record,
)
from fieldtally.functions.missing import null_if_empty
from fieldtally.functions.typed_text import parse_as
from fieldtally.operators.lines import (
    header_lines,
    push_down_file_filter,
    repartition_lines,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.partitioning import ensure_parallelism


def parse_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parse single-line CSV records of any schema, optionally restricted to ``files``.

    Empty lines and repeated headers are skipped. Each remaining line gets a ``kind``: ``header``,
    ``record`` or ``rejected``. Headers and records include the file's ``column_names``, and
    records also include their unquoted ``fields``. A rejected line keeps its raw ``line`` and
    gets a ``reason``. If a header is malformed, the whole file is rejected.
    """
    line, header = col("line"), col("header")
    if files is not None:
        lines = push_down_file_filter(lines, files)
    non_empty_lines = lines.where(line != "").select("file_id", "line_no", "line")
    headers = header_lines(non_empty_lines).toDF("file_id", "header_no", "header")
    if files is not None:
        headers = headers.join(
            files.select("file_id").distinct(), "file_id", "left_semi"
        )
    parsed_headers = headers.withColumn(
        "names", when(is_csv_record(header), parse_csv_fields(header))
    )

    is_header = col("line_no") == col("header_no")
    rejection_reason = when(col("names").isNull(), "malformed_header").when(
        ~is_csv_record(line), "malformed_line"
    )
    is_valid = col("reason").isNull()
    return (
        Lookup(parsed_headers, "file_id")
        .attach(repartition_lines(non_empty_lines), "line_no")
        .where(is_header | (line != header))
        .withColumn("reason", rejection_reason)
        .select(
            "file_id",
            "line_no",
            when(~is_valid, "rejected")
            .when(is_header, "header")
            .otherwise("record")
            .alias("kind"),
            when(is_valid, col("names")).alias("column_names"),
            when(is_valid & ~is_header, parse_csv_fields(line)).alias("fields"),
            when(~is_valid, line).alias("line"),
            "reason",
        )
    )


def record_cell(position: Column | int) -> Column:
    """Return a parsed record's field at ``position``, or null if it is empty or out of range."""
    return null_if_empty(get("fields", position))


def find_malformed_files(files: DataFrame) -> DataFrame:
    """Return the files (``file_id``, ``body``) that violate CSV quoting rules."""
    return files.where(~is_csv_document(col("body")))


def extract_columns(
    files: DataFrame, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse well-formed file bodies with a declared schema and select ``columns``.

    Quoted fields may span lines. Columns are resolved by name from each file's header, using the
    last occurrence of a duplicate name. Missing columns, empty fields and values that cannot be
    parsed as the declared type become null.
    """
    declared_schema = StructType.fromDDL(schema)
    selected_fields = [
        declared_schema[name] for name in columns or declared_schema.names
    ]
    body = col("body")
    records = col("records")
    header_names = col("names")

    def find_last_position(name: str) -> Column:
        from_end = array_position(reverse(header_names), name)
        return when(from_end > 0, size(header_names) - from_end).cast("int")

    # Explode the parsed body instead of filtering on it so Spark parses each body only once.
    parsed = ensure_parallelism(files, "file_id").select(
        "file_id",
        explode(when(is_csv_document(body), array(split_csv_records(body)))).alias(
            "records"
        ),
    )
    rows = (
        parsed.withColumn("names", parse_csv_fields(get(records, 0)))
        .withColumn(
            "positions",
            array(*(find_last_position(field.name) for field in selected_fields)),
        )
        .select(
            "file_id",
            "positions",
            explode(F.slice(records, 2, size(records))).alias("record"),
        )
        .withColumn("fields", parse_csv_fields(col("record")))
    )
    typed_columns = [
        parse_as(record_cell(col("positions")[index]), field.dataType).alias(field.name)
        for index, field in enumerate(selected_fields)
    ]
    return rows.select("file_id", *typed_columns)
