"""Checkpointing and staging on shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.session import default_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_COMPACT_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_TEMPORARY_STAGES: ContextVar[list[str]] = ContextVar("temporary_stages")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, computing it once and truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_and_sum(df: DataFrame, column: Column) -> tuple[DataFrame, int]:
    """Checkpoint with :func:`materialize` and sum an integer column in the same pass."""
    observed_df = df.observe("written", F.sum(column))
    result_df = materialize(observed_df)
    # An ``Observation`` would block on a listener event, which a busy application may drop.
    return (
        result_df,
        observed_df._jdf.queryExecution().observedMetrics().apply("written").get(0)
        or 0,
    )


def stage(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back. Use this in iterative jobs.

    A checkpoint inherits the planner's size estimate, which every join multiplies. Over many
    iterations the estimate grows so large that planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    _TEMPORARY_STAGES.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_compactly(df: DataFrame) -> DataFrame:
    """Run :func:`stage` with zstd compression and shuffle file cleanup, for large tables."""
    with default_settings(df.sparkSession, _COMPACT_STAGING_SETTINGS):
        return stage(df)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block, and delete its staged tables on exit.

    Any DataFrame needed afterwards must be materialized within the block.
    """
    staged_paths: list[str] = []
    token = _TEMPORARY_STAGES.set(staged_paths)
    try:
        with default_settings(spark, _COMPACT_STAGING_SETTINGS):
            yield
    finally:
        _TEMPORARY_STAGES.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, staged_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
    return sc.getCheckpointDir()
