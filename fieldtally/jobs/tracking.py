"""Run tasks and track the status transitions that clients poll for."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    when,
)

from fieldtally.jobs.status_table import StatusTable
from fieldtally.operators.status import FAILED_STATUS, FINISHED, PENDING, STARTED
from fieldtally.sinks.results import check_run_id
from fieldtally.sinks.scratch import materialize
from fieldtally.sources.text_files import hadoop_location, read_lines


class StatusMessages(NamedTuple):
    """Status messages for a job type."""

    started: str
    finished: str
    pending: str = "Spark job pending"


# Clients match on these exact status messages.
PROFILE_MESSAGES = StatusMessages("Started", "Finished")
REPORT_MESSAGES = StatusMessages("Spark job started...", "Spark job finished...")
INTERRUPTED_STATUS = "Interrupted"

TaskProcessor = Callable[[DataFrame], DataFrame]

# A task that reads from a location treats all of its contents as a single file with this ID.
LOCATION_FILE_ID = 0


def get_requested_tasks(requests: DataFrame, job_type: str) -> DataFrame:
    """Return the distinct ``task_id`` and ``file_id`` pairs requested for a job type."""
    return (
        requests.where(col("job_type") == job_type)
        .select("task_id", "file_id")
        .distinct()
    )


def read_location_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines at a location and add the ``file_id`` used by ``run_at_location``."""
    return read_lines(spark, location).withColumn("file_id", lit(LOCATION_FILE_ID))


def run_at_location(
    spark: SparkSession,
    location: str,
    task_id: str,
    store: str,
    messages: StatusMessages,
    processor: TaskProcessor,
) -> DataFrame:
    """Validate the arguments and run a single task. Any processing error marks it as failed."""
    hadoop_location(location)
    task = spark.range(1, numPartitions=1).select(
        lit(check_run_id(task_id)).alias("task_id"),
        lit(LOCATION_FILE_ID).alias("file_id"),
    )
    return run_tracked(task, store, messages, processor, on_error=FAILED_STATUS)


def run_tracked(
    tasks: DataFrame,
    store: str,
    messages: StatusMessages,
    processor: TaskProcessor,
    on_error: str = INTERRUPTED_STATUS,
) -> DataFrame:
    """Mark the tasks as pending, then started, run ``processor``, and return their final records.

    ``processor`` adds a ``result`` column, which is null for failed tasks. An exception cannot be
    attributed to a single task, so by default all are marked as interrupted, a non-terminal status
    that leaves them due for retry. Records of other tasks are never modified.
    """
    status_table = StatusTable(tasks.sparkSession, store)
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    tasks = materialize(tasks.withColumn("start_time", now))

    def write_status(
        df: DataFrame, seq: int, **fields: Column | str | int | None
    ) -> None:
        fields |= {"seq": seq, "total": FINISHED}
        status_table.put(
            df.withColumns({name: lit(value) for name, value in fields.items()})
        )

    write_status(tasks, 1, progress=PENDING, status=messages.pending, result=None)
    write_status(tasks, 2, progress=STARTED, status=messages.started, result="")
    started_version = status_table.table.version()
    succeeded = col("outcome").isNotNull()
    try:
        write_status(
            processor(tasks).withColumnRenamed("result", "outcome"),
            3,
            progress=when(succeeded, FINISHED).otherwise(PENDING),
            status=when(succeeded, messages.finished).otherwise(FAILED_STATUS),
            result=coalesce("outcome", lit("")),
        )
    except Exception:
        write_status(tasks, 3, progress=PENDING, status=on_error, result="")
        raise
    return status_table.written_since(started_version)
