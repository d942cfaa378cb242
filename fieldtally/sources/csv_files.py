"""Read well-formed CSV files that share a schema into a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.text_files import hadoop_location


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str | None = None,
    columns: Sequence[str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header and quotes escaped by doubling, optionally selecting columns.

    ``options`` are passed to Spark's CSV reader, for example ``multiLine=True``. For files that may
    be malformed or differ in schema, use ``operators.extraction``, which quarantines bad input.
    """
    reader_options = {"header": True, "escape": '"', **options}
    df = spark.read.options(**reader_options).csv(
        hadoop_location(location), schema=schema
    )
    return df.select(*columns) if columns else df
