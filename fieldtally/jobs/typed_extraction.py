"""Extract delimited files into typed Parquet tables and quarantine nonconforming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from fieldtally.operators.typed_extraction import (
    conform_records,
    infer_schemas,
    parse_delimited,
    extract_typed_cells,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.folders import list_names
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sinks.scratch import materialize
from fieldtally.sinks.typed_tables import write_typed_tables
from fieldtally.sources.text_files import list_files, read_numbered_lines

_SCHEMA = "file_id BIGINT, line_no BIGINT, position INT, raw_text STRING, run INT, kind STRING"


class TypedExtracts:
    """One standard Parquet table per input file, stored in ``OUTPUT/tables/RUN/FILE_ID``.

    ``OUTPUT/catalog`` tracks which run holds each file's current table and stores its quarantined
    records. Both are updated in a single commit after the tables are fully written, so a rerun
    replaces only the files it extracts.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._tables = f"{output}/tables"
        self._catalog = KeyedTable(
            spark,
            f"{output}/catalog",
            _SCHEMA,
            "file_id",
            row_id="line_no",
            partition_by="kind",
            compact_after=None,
        )

    def load(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Extract the given files from ``lines`` and return their data as typed cells."""
        files = files.select("file_id").dropna().distinct()
        parsed = materialize(parse_delimited(lines, files))
        schemas = Lookup(infer_schemas(parsed), "file_id")
        cells = extract_typed_cells(parsed, schemas)

        run_number = max(map(int, list_names(self.spark, self._tables)), default=0) + 1
        tables = write_typed_tables(
            conform_records(parsed, schemas), f"{self._tables}/{run_number}"
        )
        entries = tables.distinct().withColumns(
            {"run": lit(run_number), "kind": lit("table")}
        )
        invalid_cells = cells.where("misfit").select(
            "file_id", "line_no", "position", "raw_text"
        )
        parse_errors = parsed.unpivot(
            ["file_id", "line_no"], ["rejected", "surplus"], "kind", "raw_text"
        )
        for quarantined in invalid_cells.withColumn(
            "kind", lit("misfit")
        ), parse_errors.dropna(subset="raw_text"):
            entries = entries.unionByName(quarantined, allowMissingColumns=True)
        self._catalog.replace(entries, keys=files)
        return cells.drop("raw_text")

    def load_location(self, location: str) -> DataFrame:
        """Extract each file at a location, and return its ``file_id``, ``path`` and ``table``."""
        files = list_files(self.spark, location)
        self.load(read_numbered_lines(self.spark, location), files)
        return files.join(self.tables(), "file_id", "left")

    def tables(self) -> DataFrame:
        """Return the current ``table`` path for each file with a well-formed header."""
        table_path = concat_ws("/", lit(self._tables), "run", "file_id").alias("table")
        return (
            self._catalog.read().where("kind = 'table'").select("file_id", table_path)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw text of ``misfit`` values, ``rejected`` lines and ``surplus`` fields."""
        return self._catalog.read().where("kind != 'table'").drop("run")
