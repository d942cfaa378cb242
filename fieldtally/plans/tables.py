"""Queries that profile typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtally.operators import dependencies, table_profile, unique_keys
from fieldtally.operators.device_report import DEVICE_COLUMNS
from fieldtally.sources.tables import read_table

WAREHOUSE_TABLES = ("customer", "orders", "events", "documents", "embeddings")


def _table_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (ordinal_position - 1)::INT AS position, column_name,
           figures.total_records, figures.n_null, figures.n_distinct
    FROM (
        UNPIVOT (
            SELECT {{'total_records': count(*), 'n_null': count(*) - count(COLUMNS(*)),
                     'n_distinct': count(DISTINCT [COLUMNS(*)])}}
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    ) JOIN information_schema.columns c USING (column_name) WHERE c.table_name = '{table}'
    """


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in ``device_records``."""
    return table_profile.row_count(read_table(spark, data_dir, "device_records"))


ROW_COUNT_SQL = "SELECT count(*) AS total_records FROM device_records"


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of device IDs, counting null as a value."""
    return table_profile.distinct_count(
        read_table(spark, data_dir, "device_records"), "device_id"
    )


DISTINCT_COUNT_SQL = """
SELECT count(*) AS n_distinct FROM (SELECT DISTINCT device_id FROM device_records)
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct device IDs in ``device_records``."""
    return table_profile.distinct_values(
        read_table(spark, data_dir, "device_records"), "device_id"
    )


DISTINCT_VALUES_SQL = "SELECT DISTINCT device_id FROM device_records"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of ``lineitem`` and the exact distinct count of each column."""
    profile = table_profile.profile(read_table(spark, data_dir, "lineitem"))
    return profile.select("position", "column_name", "n_distinct", "total_records")


PROFILE_COLUMNS_SQL = f"""
SELECT position, column_name, n_distinct, total_records FROM ({_table_profile_sql("lineitem")})
"""


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile five warehouse tables in one run, including long text, timestamp and array columns."""
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return table_profile.profile_tables(tables)


WAREHOUSE_PROFILE_SQL = "UNION ALL".join(
    _table_profile_sql(name) for name in WAREHOUSE_TABLES
)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between device columns on deduplicated records."""
    records = read_table(spark, data_dir, "device_records").select(
        "record_id", *DEVICE_COLUMNS
    )
    return dependencies.measure_functional_dependencies(
        records.distinct(), DEVICE_COLUMNS
    )


COLUMN_DEPENDENCIES_SQL = "UNION ALL".join(
    f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS n_groups,
           count(*) FILTER (n_values > 1) AS n_violating,
           coalesce(sum(others), 0)::BIGINT AS n_exceptions, n_exceptions = 0 AS holds
    FROM (
        SELECT count(*) AS n_values, sum(n) - max(n) AS others
        FROM (SELECT {determinant}, count(DISTINCT record_id) AS n FROM device_records GROUP BY {determinant}, {dependent})
        GROUP BY {determinant}
    )
    """
    for determinant in DEVICE_COLUMNS
    for dependent in DEVICE_COLUMNS
    if determinant != dependent
)


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all candidate keys (minimal unique column sets) of ``device_records`` and ``orders``."""
    key_dfs = (
        unique_keys.find_minimal_keys(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("device_records", "orders")
    )
    return reduce(DataFrame.unionByName, key_dfs)
