"""Read and write JSON results partitioned by run ID."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.session import default_settings
from fieldtally.sinks.commits import COMMIT, CommitFolder, list_latest_commits

_RUN_FOLDER = "run_id="
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SAFE_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}")


def check_run_id(run_id: str) -> str:
    """Return ``run_id`` if it is a safe path component, otherwise raise ``ValueError``."""
    if not isinstance(run_id, str) or not _SAFE_ID.fullmatch(run_id):
        raise ValueError(
            f"{run_id!r} is not a usable id: start with a letter or digit, and go on with up to "
            "199 letters, digits, dots, dashes or underscores"
        )
    return run_id


def write_result(df: DataFrame, store: str, run_id: str) -> str:
    """Write a result as JSON Lines to its run's partition and return the output path.

    Reusing a run ID overwrites that run, even with an empty result. Other runs are unaffected.
    """
    run_dir = f"{store.rstrip('/')}/{_RUN_FOLDER}{check_run_id(run_id)}"
    reserved_columns = {"run_id", COMMIT} & {name.lower() for name in df.columns}
    if reserved_columns:
        raise ValueError(
            f"the store uses the column names {sorted(reserved_columns)} itself"
        )
    writer = df.write.format("json").options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    return CommitFolder(df.sparkSession, run_dir).publish(writer, full=True)


def read_result(spark: SparkSession, store: str, run_id: str, schema: str) -> DataFrame:
    """Read one run with the given schema, without listing the other runs."""
    return _read_runs(spark, store, check_run_id(run_id), schema).drop("run_id")


def read_results(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Read all runs in a store, returning ``run_id`` followed by the schema's columns."""
    return _read_runs(spark, store, "*", schema)


def _read_runs(
    spark: SparkSession, store: str, run_id_glob: str, schema: str
) -> DataFrame:
    commit_paths = list_latest_commits(spark, store, f"{_RUN_FOLDER}{run_id_glob}")
    reader = spark.read.schema(f"{schema}, run_id STRING, {COMMIT} BIGINT")
    if commit_paths:
        reader = reader.option("basePath", store)
    quoted_columns = [
        f"`{name.replace('`', '``')}`" for name in StructType.fromDDL(schema).names
    ]
    # Cap listing parallelism; Spark would otherwise launch one task per directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(spark, {_LISTING_TASKS_SETTING: parallelism}):
        return reader.json(commit_paths, mode="FAILFAST").select(
            "run_id", *quoted_columns
        )
