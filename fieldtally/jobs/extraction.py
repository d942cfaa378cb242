"""Extraction jobs that load CSV files as tables and quarantine invalid input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from fieldtally.operators.extraction import (
    extract_columns,
    find_malformed_files,
    parse_lines,
    record_cell,
)
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sources.tables import SCHEMAS
from fieldtally.sources.text_files import list_files, read_numbered_lines

_SCHEMA = """
    file_id BIGINT, line_no BIGINT, column_names ARRAY<STRING>, fields ARRAY<STRING>,
    line STRING, reason STRING, kind STRING
"""


class Extracts:
    """Parsed CSV files with arbitrary schemas, stored in ``STORE/extracts``.

    Records and rejected lines go to separate partitions in one atomic write. Each record includes
    its column names, which Parquet dictionary-encodes, so reads need no join.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark,
            f"{store}/extracts",
            _SCHEMA,
            "file_id",
            row_id="line_no",
            partition_by="kind",
            compact_after=None,
        )

    def load(self, lines: DataFrame, files: DataFrame | None = None) -> None:
        """Extract all files in ``lines``, or only ``files``, replacing their earlier extracts."""
        file_ids = (
            (lines if files is None else files).select("file_id").dropna().distinct()
        )
        self.table.replace(parse_lines(lines, files), keys=file_ids)

    def load_location(self, location: str) -> DataFrame:
        """Extract all files at ``location`` and return their ``file_id`` and ``path``."""
        files = list_files(self.table.spark, location)
        self.load(read_numbered_lines(self.table.spark, location), files)
        return files

    def cells(self) -> DataFrame:
        """Return all records in long format, with one row per record and header position."""
        columns = posexplode("column_names").alias("position", "column_name")
        return (
            self._rows("record")
            .select("file_id", "line_no", columns, "fields")
            .withColumn("cell", record_cell(col("position")))
            .drop("fields")
        )

    def as_table(self, file_id: int) -> DataFrame:
        """Return one file's records, with a string column for each name in its header."""
        file_filter = col("file_id") == file_id
        header = self._rows("header").where(file_filter).first()
        if header is None:
            raise KeyError(f"file {file_id} has no extract")
        columns = [
            record_cell(i).alias(name) for i, name in enumerate(header.column_names)
        ]
        return self._rows("record").where(file_filter).select(*columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self._rows("rejected").select("file_id", "line_no", "line", "reason")

    def _rows(self, kind: str) -> DataFrame:
        return self.table.read().where(col("kind") == kind)


def malformed_exports_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the quarantine table for export files that violate the CSV quoting rules."""
    return KeyedTable(
        spark, f"{store}/malformed_exports", SCHEMAS["export_files"], "file_id"
    )


def extract_exports(
    files: DataFrame, store: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Quarantine malformed export files and return typed columns from the valid ones."""
    malformed_exports_table(files.sparkSession, store).replace(
        find_malformed_files(files), keys=files
    )
    return extract_columns(files, schema, columns)
