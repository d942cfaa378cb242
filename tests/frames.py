"""Helpers for building small test DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.sources.tables import LINES_SCHEMA, SCHEMAS
from tests.awkward_tables import make_line_rows


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a service table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(
    spark: SparkSession, lines_by_file: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with one row per line from a mapping of file IDs to lines."""
    rows = [
        row
        for file_id, lines in lines_by_file.items()
        for row in make_line_rows(file_id, lines)
    ]
    return make_df(spark, LINES_SCHEMA, rows)
