"""Parsing delimited files with their own separators into cells of inferred types."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from fieldtally.functions.delimited import (
    parse_csv_fields,
    csv_tail,
    field_count,
    is_csv_record,
)
from fieldtally.functions.missing import null_if_empty
from fieldtally.functions.typed_text import TYPE_BITS, compatible_type_mask
from fieldtally.operators.lines import (
    COLUMN_KEY,
    header_lines,
    filter_lines_by_files,
    repartition_lines,
)
from fieldtally.scaling.joins import Lookup

SEPARATORS = (",", ";", "\t", "|")
# The SQL type in which the values of each inferred type are held.
VALUE_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "decimal": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def parse_delimited(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Split the lines of some files at the ``separator`` that is commonest in each one's header.

    Empty lines and copies of the header are skipped. A well-formed line gets its unquoted
    ``fields``, and as ``surplus`` the raw text of any beyond the header's. Another keeps its raw
    text as ``rejected``; a malformed header rejects its whole file.
    """
    line, header = col("line"), col("header")
    lines = (
        filter_lines_by_files(lines, files)
        .where(line != "")
        .select("file_id", "line_no", "line")
    )
    widths = array(*(field_count(header, sep) for sep in SEPARATORS))
    commonest = array_position(widths, array_max(widths)).cast("int")
    layouts = (
        header_lines(lines)
        .toDF("file_id", "header_no", "header")
        .withColumn("separator", element_at(lit(list(SEPARATORS)), commonest))
        .withColumn("width", array_size(_parse_fields(header)))
    )
    width, fields = col("width"), col("fields")
    tail = _branch_on_separator(lambda sep: csv_tail(line, width, sep))
    return (
        Lookup(layouts, "file_id")
        .attach(repartition_lines(lines), "line_no")
        .withColumn("is_header", col("line_no") == col("header_no"))
        .where(col("is_header") | (line != header))
        .withColumn("fields", when(width.isNotNull(), _parse_fields(line)))
        .withColumn("surplus", when(array_size(fields) > width, tail))
        .withColumn("rejected", when(fields.isNull(), line))
        .withColumn("fields", F.slice(fields, 1, width))
        .drop("line", "header", "header_no", "width")
    )


def infer_schemas(parsed: DataFrame, min_percent: int = 90) -> DataFrame:
    """Per file, its ``columns``: the ``column_name`` and ``inferred_type`` of each position.

    That is the type which the most non-empty fields fit, if at least ``min_percent`` of them do.
    """
    fits = [count_if(col("fits").bitwiseAND(bit) != 0) for bit in TYPE_BITS.values()]
    most = greatest(*fits)
    best = coalesce(
        *(when(count == most, name) for name, count in zip(TYPE_BITS, fits))
    )
    types = (
        parsed.where("NOT is_header")
        .select("file_id", posexplode("fields").alias("position", "cell"))
        .where(col("cell") != "")
        .withColumn("fits", _compatible_type_mask(col("cell")))
        .groupBy(*COLUMN_KEY)
        .agg(
            when(100 * most >= min_percent * F.count("*"), best).alias("inferred_type")
        )
    )
    names = posexplode("fields").alias("position", "column_name")
    column = struct("position", "column_name", "inferred_type")
    return (
        parsed.where("is_header")
        .select("file_id", names)
        .join(types, COLUMN_KEY, "left")
        .fillna("string", ["inferred_type"])
        .groupBy("file_id")
        .agg(sort_array(collect_list(column)).alias("columns"))
    )


def extract_typed_cells(parsed: DataFrame, layouts: Lookup) -> DataFrame:
    """A row for each well-formed data line and header position, with a value column for each type.

    A field that does not fit its column's type is a ``misfit``, and keeps only its ``raw_text``.
    """
    cell = col("cell")
    kind = col("inferred_type")
    misfit = col("misfit")
    values = [
        when((kind == name) & ~misfit, cell.try_cast(sql_type)).alias(f"{name}_value")
        for name, sql_type in VALUE_TYPES.items()
    ]
    place = "file_id", "line_no", "position", "column_name", "separator"
    return (
        layouts.attach(parsed.where("fields IS NOT NULL AND NOT is_header"), "line_no")
        .select("file_id", "line_no", "separator", "fields", inline("columns"))
        .withColumn("cell", null_if_empty(get("fields", "position")))
        .withColumn("misfit", _is_type_mismatch(cell, kind))
        .select(*place, kind, misfit, *values, when(misfit, cell).alias("raw_text"))
    )


def conform_records(parsed: DataFrame, layouts: Lookup) -> DataFrame:
    """Each well-formed line with its file's ``columns`` and as many ``fields``, if it is data.

    Fields that are absent, empty or misfits are null.
    """

    def fitting(cell: Column, column: Column) -> Column:
        return when(
            (cell != "") & ~_is_type_mismatch(cell, column["inferred_type"]), cell
        )

    fields = when(~col("is_header"), zip_with("fields", "columns", fitting)).alias(
        "fields"
    )
    records = layouts.attach(parsed.where("fields IS NOT NULL"), "line_no")
    return records.select("file_id", "line_no", "columns", fields)


def _is_type_mismatch(cell: Column, kind: Column) -> Column:
    bit = coalesce(*(when(kind == name, bit) for name, bit in TYPE_BITS.items()))
    return (
        cell.isNotNull()
        & (kind != "string")
        & (_compatible_type_mask(cell).bitwiseAND(bit) == 0)
    )


def _compatible_type_mask(cell: Column) -> Column:
    return compatible_type_mask(cell, long_decimals=False)


def _parse_fields(line: Column) -> Column:
    return _branch_on_separator(
        lambda sep: when(is_csv_record(line, sep), parse_csv_fields(line, sep))
    )


def _branch_on_separator(expression: Callable[[str], Column]) -> Column:
    """A branch for each separator, so that every pattern is a constant and is compiled once."""
    return coalesce(
        *(when(col("separator") == sep, expression(sep)) for sep in SEPARATORS)
    )
