"""Task queue queries: request validation, restart recovery and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.intake import requeue_unfinished, validate_and_store_requests
from fieldtally.models.run_times import predict_run_times, measure_runs
from fieldtally.operators import tasks
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_line_tables, read_table
from fieldtally.streaming.tasks import TurnaroundStream


def task_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and store task requests, recording the reason for any rejection."""
    validated_requests = validate_and_store_requests(
        read_table(spark, data_dir, "task_requests"),
        read_table(spark, data_dir, "uploads"),
        read_line_tables(spark, data_dir),
        new_scratch_path(spark, "request-screening"),
    )
    return validated_requests.select(
        "task_id", "job_type", "file_id", "n_deliveries", "verdict"
    )


TASK_REQUEST_VALIDATION_SQL = f"""
WITH {sql.JOB_FILES}
SELECT task_id, job_type, file_id, count(*) AS n_deliveries,
       CASE WHEN job_type NOT IN ('profile', 'extraction', 'wordcount', 'device_report')
                THEN 'unknown_job'
            WHEN file_id IS NULL THEN 'no_file'
            WHEN uploaded_at IS NULL THEN 'unknown_file'
            WHEN submitted_at < uploaded_at THEN 'too_early'
            WHEN n_lines IS NULL THEN 'empty_file'
            ELSE 'ok' END AS verdict
FROM task_requests LEFT JOIN uploads USING (file_id) LEFT JOIN job_files USING (job_type, file_id)
GROUP BY ALL
"""


def unfinished_task_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue tasks left unfinished by a shutdown, preserving their submission order."""
    queue = requeue_unfinished(
        *_read_requests_and_updates(spark, data_dir),
        read_table(spark, data_dir, "task_states"),
        new_scratch_path(spark, "recovery"),
    )
    return queue.drop("submitted_at")


UNFINISHED_TASK_RECOVERY_SQL = f"""
WITH {sql.TASKS}, {sql.STATUS_RECORDS}
SELECT task_id, job_type, file_id,
       CASE WHEN last_seq IS NULL THEN 'unregistered' WHEN progress > 0 THEN 'interrupted'
            ELSE 'pending' END AS reason,
       row_number() OVER (ORDER BY submitted_at, task_id) AS queue_position
FROM tasks LEFT JOIN records USING (task_id) LEFT JOIN task_states USING (task_id)
WHERE job_type IN ('profile', 'wordcount', 'device_report')
  AND (progress = 100 OR status = 'Failed' OR state = 'REVOKED') IS NOT TRUE
"""


def task_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task volume, outcomes, wait time and run time by day and job type."""
    return tasks.daily_outcomes(*_read_requests_and_updates(spark, data_dir))


TASK_OUTCOMES_DAILY_SQL = f"""
WITH {sql.TASKS}, {sql.STATUS_RECORDS}, {sql.RUN_TIMES},
timed AS (
    SELECT *, (started_us - epoch_us(submitted_at)) / 1e6 AS wait,
           (finished_us - started_us) / 1e6 AS run
    FROM tasks LEFT JOIN records USING (task_id) LEFT JOIN run_times USING (task_id)
),
days AS (
    SELECT submitted_at::DATE AS day, job_type, count(*) AS n_tasks,
           count(*) FILTER (progress = 100) AS n_finished,
           count(*) FILTER (status = 'Failed') AS n_failed,
           list(wait ORDER BY wait) FILTER (wait >= 0) AS waits,
           list(run ORDER BY run) FILTER (run >= 0) AS runs
    FROM timed GROUP BY ALL
)
SELECT * EXCLUDE (waits, runs), waits[(len(waits) * 50 + 99) // 100] AS wait_p50,
       runs[(len(runs) * 50 + 99) // 100] AS run_p50, runs[(len(runs) * 95 + 99) // 100] AS run_p95
FROM days
"""


def task_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of open tasks."""
    return tasks.hourly_backlog(read_table(spark, data_dir, "status_updates"))


TASK_BACKLOG_HOURLY_SQL = """
WITH spans AS (
    SELECT min(sent_at) AS opened,
           min(sent_at) FILTER (progress = 100 OR status = 'Failed') AS closed
    FROM status_updates GROUP BY task_id
),
changes AS (
    SELECT opened AS instant, 1 AS step FROM spans
    UNION ALL SELECT closed, -1 FROM spans WHERE closed IS NOT NULL
),
levels AS (
    SELECT *, (sum(step) OVER (ORDER BY instant))::BIGINT AS level
    FROM (FROM changes UNION ALL SELECT DISTINCT date_trunc('hour', instant), 0 FROM changes)
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) FILTER (step = 1) AS n_opened,
       count(*) FILTER (step = -1) AS n_closed, arg_max(level, instant) AS n_open,
       max(level) AS peak_open
FROM levels GROUP BY hour_start
"""


def task_turnaround_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to terminal status updates within 24 hours using a stream-stream join."""
    requests, updates = _read_requests_and_updates(spark, data_dir)
    store_path = new_scratch_path(spark, "turnaround-stream")
    return TurnaroundStream(spark, f"{store_path}/inbox", store_path).backfill(
        task_requests=split_into_batches(requests, "submitted_at"),
        status_updates=split_into_batches(updates, "sent_at"),
    )


TASK_TURNAROUND_SQL = """
SELECT DISTINCT task_id, seq, job_type, if(progress = 100, 'finished', 'failed') AS outcome,
       epoch_us(sent_at) - epoch_us(submitted_at) AS elapsed_us
FROM task_requests JOIN status_updates USING (task_id)
WHERE (progress = 100 OR status = 'Failed')
  AND sent_at BETWEEN submitted_at AND submitted_at + INTERVAL 24 HOURS
"""


def task_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's actual run time and the prediction from its job type and line count."""
    runs = measure_runs(
        *_read_requests_and_updates(spark, data_dir), read_line_tables(spark, data_dir)
    )
    return predict_run_times(runs)


TASK_RUNTIME_MODEL_SQL = f"""
WITH {sql.TASKS}, {sql.RUN_TIMES}, {sql.JOB_FILES},
runs AS (
    SELECT task_id, job_type, n_lines,
           if(finished_us > started_us, (finished_us - started_us) / 1e6, NULL) AS run_seconds
    FROM tasks JOIN job_files USING (job_type, file_id) LEFT JOIN run_times USING (task_id)
    WHERE job_type <> 'extraction'
),
fits AS (
    SELECT job_type, regr_intercept(ln(run_seconds), ln(n_lines)) AS a,
           regr_slope(ln(run_seconds), ln(n_lines)) AS b
    FROM runs WHERE run_seconds IS NOT NULL GROUP BY job_type HAVING count(DISTINCT n_lines) > 1
)
SELECT runs.*, exp(a + b * ln(n_lines)) AS expected_seconds
FROM runs LEFT JOIN fits USING (job_type)
"""


def _read_requests_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "task_requests")
    return requests, read_table(spark, data_dir, "status_updates")
