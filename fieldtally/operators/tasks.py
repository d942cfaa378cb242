"""Task lifecycle analysis: request validation, tasks to rerun, and wait and run times.

A request may be delivered more than once; rows with the same ``task_id`` are duplicates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    try_element_at,
    when,
)

from fieldtally.functions.aggregates import last_non_null
from fieldtally.functions.times import hour_start, seconds_between
from fieldtally.operators.status import (
    FAILED_STATUS,
    FINISHED,
    PENDING,
    STARTED,
    build_current_records,
    is_completion,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import exact_percentiles, running_sums, with_row_number
from fieldtally.sinks.scratch import materialize

# Input lines table for each job type.
JOB_INPUTS = {
    "profile": "csv_lines",
    "extraction": "csv_lines",
    "wordcount": "txt_lines",
    "device_report": "device_lines",
}
# Job types that report progress. Extraction jobs do not.
TRACKED_JOBS = ("profile", "wordcount", "device_report")


def input_table() -> Column:
    """Return the input table name for a request's job type, or null if the type is unknown."""
    inputs = map_from_arrays(lit(list(JOB_INPUTS)), lit(list(JOB_INPUTS.values())))
    return try_element_at(inputs, col("job_type"))


def file_sizes(line_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines (``n_lines``) per ``input_table`` and ``file_id``."""
    tagged_dfs = (
        lines.select(lit(name).alias("input_table"), "file_id")
        for name, lines in line_tables.items()
    )
    all_lines = reduce(DataFrame.unionByName, tagged_dfs)
    return all_lines.groupBy("input_table", "file_id").agg(count("*").alias("n_lines"))


def summarize_task_progress(updates: DataFrame) -> DataFrame:
    """Return each task's current progress and status, and its earliest start and finish times."""

    def get_first_sent_at(progress: int) -> Column:
        return F.min(when(col("progress") == progress, col("sent_at")))

    return updates.groupBy("task_id").agg(
        *(
            last_non_null(col(name), col("seq")).alias(name)
            for name in ("progress", "status")
        ),
        get_first_sent_at(STARTED).alias("started_at"),
        get_first_sent_at(FINISHED).alias("finished_at"),
    )


def validate_requests(
    requests: DataFrame, uploads: DataFrame, line_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate and validate requests, adding ``n_deliveries`` and ``verdict``.

    The verdict is ``ok`` or the reason the request cannot run.
    """
    file_tables = (
        file_sizes(line_tables)
        .groupBy("file_id")
        .agg(collect_set("input_table").alias("tables"))
    )
    files = uploads.select("file_id", "uploaded_at").join(
        file_tables, "file_id", "left"
    )
    tasks = requests.groupBy(*requests.columns).agg(count("*").alias("n_deliveries"))
    verdict = (
        when(input_table().isNull(), "unknown_job")
        .when(col("file_id").isNull(), "no_file")
        .when(col("uploaded_at").isNull(), "unknown_file")
        .when(col("submitted_at") < col("uploaded_at"), "too_early")
        .when(array_contains("tables", input_table()), "ok")
        .otherwise("empty_file")
    )
    tasks_with_files = Lookup(files, "file_id").attach(tasks, "task_id", "left")
    return tasks_with_files.select(*tasks.columns, verdict.alias("verdict"))


def find_unfinished_tasks(
    requests: DataFrame, updates: DataFrame, states: DataFrame
) -> DataFrame:
    """Find tracked requests not completed or revoked, with ``reason`` and ``queue_position``."""
    records = build_current_records(updates).withColumn("registered", lit(True))
    reason = (
        when(col("registered").isNull(), "unregistered")
        .when(col("progress") > PENDING, "interrupted")
        .otherwise("pending")
    )
    unfinished_tasks = (
        requests.where(col("job_type").isin(*TRACKED_JOBS))
        .dropDuplicates(["task_id"])
        .join(states.where(col("state") == "REVOKED"), "task_id", "left_anti")
        .join(records, "task_id", "left")
        .where(~is_completion())
        .select(*requests.columns, reason.alias("reason"))
    )
    return with_row_number(
        unfinished_tasks, ["submitted_at", "task_id"], "queue_position"
    )


def daily_outcomes(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate outcomes and exact wait and run time percentiles by submission date and job type.

    Durations are in seconds. Negative durations, caused by clock skew, are excluded.
    """
    keys = ["day", "job_type"]
    tasks = materialize(
        requests.dropDuplicates(["task_id"])
        .join(summarize_task_progress(updates), "task_id", "left")
        .select(
            col("submitted_at").cast("date").alias("day"),
            "job_type",
            (col("progress") == FINISHED).alias("finished"),
            (col("status") == FAILED_STATUS).alias("failed"),
            seconds_between(col("submitted_at"), col("started_at")).alias("wait"),
            seconds_between(col("started_at"), col("finished_at")).alias("run"),
        )
    )
    durations = tasks.unpivot(keys, ["wait", "run"], "phase", "seconds").where(
        "seconds >= 0"
    )
    percentiles = exact_percentiles(durations, [*keys, "phase"], "seconds", [50, 95])

    def pivot_percentile(phase: str, percentile: str) -> Column:
        value = F.max(when(col("phase") == phase, col(percentile)))
        return value.alias(f"{phase}_{percentile}")

    return (
        tasks.unionByName(percentiles, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count_if(col("phase").isNull()).alias("n_tasks"),
            count_if("finished").alias("n_finished"),
            count_if("failed").alias("n_failed"),
            pivot_percentile("wait", "p50"),
            pivot_percentile("run", "p50"),
            pivot_percentile("run", "p95"),
        )
    )


def hourly_backlog(updates: DataFrame) -> DataFrame:
    """Count tasks opened and closed, and the ending and peak backlog, for each hour with activity.

    A task is open from its first patch up to, but not including, its first completion.
    """
    intervals = updates.groupBy("task_id").agg(
        F.min("sent_at").alias("opened"),
        F.min(when(is_completion(), col("sent_at"))).alias("closed"),
    )
    event_counts = (
        intervals.unpivot([], ["opened", "closed"], "event", "time")
        .dropna()
        .groupBy("time")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
    )
    delta = col("opened") - col("closed")
    backlog = col("level")
    hour = col("hour_start")
    # The backlog before an event counts toward the same hour, unless the event is on the hour.
    prev_backlog = when(col("time") > hour, backlog - delta)
    return (
        running_sums(event_counts, ["time"], {"level": delta})
        .withColumn("hour_start", hour_start(col("time")))
        .groupBy(hour)
        .agg(
            F.sum("opened").alias("n_opened"),
            F.sum("closed").alias("n_closed"),
            max_by(backlog, "time").alias("n_open"),
            F.max(greatest(backlog, prev_backlog)).alias("peak_open"),
        )
    )
