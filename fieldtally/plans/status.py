"""Queries over task status records and their stored results."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.intake import index_results
from fieldtally.jobs.status_table import StatusTable
from fieldtally.operators import reported_results, status
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.tasks import StatusStream


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all status patches in three batches and return the resulting status table."""
    table = StatusTable(spark, new_scratch_path(spark, "status-table"))
    for batch in split_into_batches(_read_status_updates(spark, data_dir), "sent_at"):
        table.apply(batch)
    return table.read()


def merge_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status table with a streaming query that stops and resumes between batches."""
    store_path = new_scratch_path(spark, "status-stream")
    stream = StatusStream(spark, f"{store_path}/inbox", store_path)
    return stream.backfill(
        status_updates=split_into_batches(
            _read_status_updates(spark, data_dir), "sent_at"
        )
    )


STATUS_TABLE_SQL = f"WITH {sql.STATUS_RECORDS} SELECT * FROM records"


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status record of every polled task."""
    polls = read_table(spark, data_dir, "status_polls")
    return status.lookup_records(
        _read_status_records(spark, data_dir), "task_id", polls
    )


STATE_LOOKUP_SQL = f"""
WITH {sql.STATUS_RECORDS}
SELECT * EXCLUDE (last_seq) FROM records WHERE task_id IN (SELECT task_id FROM status_polls)
"""


def status_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's client-facing status from its queue state and status record."""
    states = read_table(spark, data_dir, "task_states")
    return status.resolve_status(states, _read_status_records(spark, data_dir))


STATUS_RESOLVE_SQL = f"""
WITH {sql.STATUS_RECORDS}
SELECT task_id, state, if(state = 'FAILURE', 1, progress) AS progress,
       if(state = 'FAILURE', 1, total) AS total, if(state = 'FAILURE', info, status) AS status,
       if(state = 'FAILURE', NULL, start_time) AS start_time,
       if(state = 'FAILURE', NULL, result) AS result, last_seq IS NOT NULL AS found
FROM task_states LEFT JOIN records USING (task_id)
"""


def silent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose queue state contradicts their record, e.g. failures reported as successes."""
    states = read_table(spark, data_dir, "task_states")
    return status.find_state_mismatches(states, _read_status_records(spark, data_dir))


SILENT_FAILURES_SQL = f"""
WITH {sql.STATUS_RECORDS}
SELECT task_id, state, progress, status,
       CASE WHEN state = 'FAILURE' THEN 'hidden_result' WHEN status = 'Failed' THEN 'job_failed'
            ELSE 'never_finished' END AS finding
FROM task_states JOIN records USING (task_id)
WHERE state = if(progress = 100, 'FAILURE', 'SUCCESS')
"""


def poll_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task status as of each poll's timestamp."""
    polls = read_table(spark, data_dir, "status_polls")
    return status.get_status_as_of_polls(polls, _read_status_updates(spark, data_dir))


POLL_ANSWERS_SQL = """
SELECT poll_id, p.task_id, count(seq) > 0 AS found,
       arg_max(progress, seq) FILTER (progress IS NOT NULL) AS progress,
       arg_max(status, seq) FILTER (status IS NOT NULL) AS status,
       coalesce(arg_max(result, seq) FILTER (result IS NOT NULL) <> '', false) AS has_result
FROM status_polls p LEFT JOIN status_updates u ON p.task_id = u.task_id AND sent_at <= polled_at
GROUP BY poll_id, p.task_id
"""


def status_patch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose patches were duplicated, lost, backdated or sent after a terminal status."""
    return status.audit_patches(_read_status_updates(spark, data_dir))


STATUS_PATCH_AUDIT_SQL = """
WITH patches AS (
    SELECT *, lag(seq) OVER earlier AS last_seq, max(sent_at) OVER earlier AS last_sent,
           bool_or(progress = 100 OR status = 'Failed') OVER earlier AS ended
    FROM (SELECT *, count(*) AS deliveries FROM status_updates GROUP BY ALL)
    WINDOW earlier AS (
        PARTITION BY task_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT task_id, count(*) AS n_patches, sum(deliveries - 1)::BIGINT AS n_repeated,
       count(*) FILTER (seq > coalesce(last_seq, 0) + 1) AS n_gaps,
       count(*) FILTER (sent_at < last_sent) AS n_backdated, count(*) FILTER (ended) AS n_after_end
FROM patches GROUP BY task_id HAVING n_repeated + n_gaps + n_backdated + n_after_end > 0
"""


_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_MEMBER = (
    r'("(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*")'
    f"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(-?(?:0|[1-9][0-9]*)){_JSON_WHITESPACE}"
)
_JSON_OBJECT = (
    rf"{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}"
    rf"(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*)?\}}{_JSON_WHITESPACE}"
)
_VALID_RESULTS_CTES = f"""{sql.STATUS_RECORDS},
valid AS (
    SELECT task_id, regexp_extract_all(result, '{_JSON_MEMBER}', 1) AS names,
           try_cast(regexp_extract_all(result, '{_JSON_MEMBER}', 2) AS BIGINT[]) AS counts
    FROM records
    WHERE regexp_full_match(result, '{_JSON_OBJECT}') AND list_count(counts) = len(names)
),
entries AS (
    SELECT task_id, json_extract_string(quoted, '$') AS name, arg_max(n, place) AS n
    FROM (SELECT task_id, unnest(names) AS quoted, unnest(counts) AS n,
                 unnest(range(len(names))) AS place
          FROM valid)
    GROUP BY ALL
)"""


def result_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each task's JSON result into one row per key, quarantining malformed results."""
    entries_table = index_results(
        _read_status_records(spark, data_dir), new_scratch_path(spark, "result-entries")
    )
    return entries_table.read().where("valid").select("task_id", "name", "n")


RESULT_ENTRIES_SQL = f"WITH {_VALID_RESULTS_CTES} SELECT * FROM entries"


def result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that changed between consecutive profiles or device reports per file name."""
    return reported_results.find_result_changes(
        read_table(spark, data_dir, "task_requests"),
        read_table(spark, data_dir, "uploads"),
        _read_status_records(spark, data_dir),
    )


RESULT_CHANGES_SQL = f"""
WITH {_VALID_RESULTS_CTES}, {sql.TASKS},
pairs AS (
    SELECT task_id, lag(task_id) OVER (PARTITION BY job_type, file_name
                                       ORDER BY submitted_at, task_id) AS prev_task_id
    FROM tasks JOIN uploads USING (file_id) JOIN valid USING (task_id)
    WHERE job_type IN ('profile', 'device_report') QUALIFY prev_task_id IS NOT NULL
),
newer AS (SELECT * FROM pairs JOIN entries USING (task_id)),
older AS (SELECT p.*, name, n AS prev_n FROM pairs p JOIN entries e ON e.task_id = prev_task_id)
SELECT task_id, prev_task_id, name, prev_n, n
FROM older FULL JOIN newer USING (task_id, prev_task_id, name) WHERE prev_n IS DISTINCT FROM n
"""


def outdated_device_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored device report metrics that differ from values recomputed from the source files."""
    return reported_results.find_stale_metrics(
        read_table(spark, data_dir, "task_requests"),
        _read_status_records(spark, data_dir),
        read_table(spark, data_dir, "device_lines"),
    )


OUTDATED_DEVICE_REPORTS_SQL = f"""
WITH {_VALID_RESULTS_CTES}, {sql.TASKS}, {sql.DEVICE_FILE_REPORTS},
recounts AS (
    SELECT * EXCLUDE (job_type, submitted_at)
    FROM tasks SEMI JOIN valid USING (task_id) LEFT JOIN reports USING (file_id)
    WHERE job_type = 'device_report'
)
SELECT task_id, file_id, name, actual_n, n AS reported_n
FROM (FROM recounts UNPIVOT INCLUDE NULLS (actual_n FOR name IN (* EXCLUDE (task_id, file_id))))
LEFT JOIN entries USING (task_id, name) WHERE n IS DISTINCT FROM actual_n
"""


def _read_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


def _read_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.build_current_records(_read_status_updates(spark, data_dir))
