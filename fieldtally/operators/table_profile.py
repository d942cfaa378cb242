"""Row counts and exact distinct counts of typed tables.

Values are compared in their native type. Null and NaN each count as one distinct value, and 0.0
equals -0.0.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, get, lit, when
from pyspark.sql.types import DataType, IntegralType, LongType, StringType

from fieldtally.functions.aggregates import count_distinct_with_null


class _ProfiledColumn(NamedTuple):
    table_name: str
    position: int
    column_name: str
    data_type: DataType


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as ``total_records``."""
    return df.agg(count("*").alias("total_records"))


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the column's distinct count as ``n_distinct``."""
    return df.agg(count_distinct_with_null(col(column)).alias("n_distinct"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column."""
    return df.select(column).distinct()


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``total_records``, ``n_null`` and ``n_distinct`` for each column.

    Columns are identified by ``position`` and ``column_name``. Names may be duplicated or contain
    any character. An empty table produces zero counts.
    """
    unknown = set(columns or ()) - set(df.columns)
    if unknown:
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    return profile_tables({"": df}, columns).drop("table_name")


def profile_tables(
    tables: Mapping[str, DataFrame], columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile multiple tables in one query, labeling each row with its ``table_name``.

    Columns of the same data type are unpivoted into (column ID, value) rows and partially
    aggregated before the shuffle. Each column is scanned once, and there is one such shuffle per
    data type, regardless of the number of tables and columns.
    """
    column_specs = [
        _ProfiledColumn(table_name, position, field.name, _common_type(field.dataType))
        for table_name, table in tables.items()
        for position, field in enumerate(table.schema)
        if columns is None or field.name in columns
    ]
    if not column_specs:
        raise ValueError("there are no columns to profile")

    value_counts = [
        _unpivot_columns(tables, column_specs, data_type)
        .groupBy("id", "value")
        .count()
        .selectExpr("id", "value IS NULL AS is_null", "count AS n")
        for data_type in dict.fromkeys(column.data_type for column in column_specs)
    ]
    column_ids = next(iter(tables.values())).sparkSession.range(
        len(column_specs), numPartitions=1
    )
    zero_counts = column_ids.selectExpr("int(id) AS id", "false AS is_null", "0 AS n")
    # Passing one JSON literal to Spark is much faster than passing a literal for each label.
    labels = from_json(
        lit(json.dumps([c[:3] for c in column_specs])), "array<array<string>>"
    )
    table_name, position, column_name = (get(labels, "id")[i] for i in range(3))
    return (
        reduce(DataFrame.unionByName, value_counts, zero_counts)
        .groupBy("id")
        .agg(
            table_name.alias("table_name"),
            position.cast("int").alias("position"),
            column_name.alias("column_name"),
            F.sum("n").alias("total_records"),
            F.sum(when(col("is_null"), col("n")).otherwise(0)).alias("n_null"),
            count_if(col("n") > 0).alias("n_distinct"),
        )
        .drop("id")
    )


def _common_type(data_type: DataType) -> DataType:
    return LongType() if isinstance(data_type, IntegralType) else data_type


def _unpivot_columns(
    tables: Mapping[str, DataFrame],
    column_specs: Sequence[_ProfiledColumn],
    data_type: DataType,
) -> DataFrame:
    """Unpivot the columns of one data type into rows of column ``id`` and ``value``."""
    # These expressions grow with the number of columns, so pass them to Spark as SQL strings.
    stack_args = defaultdict(list)
    for column_id, column in enumerate(column_specs):
        if column.data_type == data_type:
            value = _compact(f"c{column.position}", data_type)
            stack_args[column.table_name].append(f"{column_id}, {value}")
    dfs = []
    for table_name, args in stack_args.items():
        table = tables[table_name]
        renamed = table.toDF(
            *(f"c{position}" for position in range(len(table.columns)))
        )
        dfs.append(
            renamed.selectExpr(f"stack({len(args)}, {', '.join(args)}) AS (id, value)")
        )
    return reduce(DataFrame.unionByName, dfs)


def _compact(column: str, data_type: DataType) -> str:
    """Build a SQL expression that hashes long strings and casts integers to bigint.

    Long strings are replaced by the SHA-256 digest of their full contents to reduce shuffle size.
    Unhashed strings are shorter than a digest, so they cannot collide with one.
    """
    if data_type == StringType():
        return f"if(octet_length({column}) < 64, {column}, sha2({column}, 256))"
    return f"bigint({column})" if data_type == LongType() else column
