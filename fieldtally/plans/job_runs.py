"""Queries that run the service's four job types end to end for every request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline_outer

from fieldtally.functions.json_counts import parse_counts
from fieldtally.jobs import column_profile, device_report, word_count
from fieldtally.jobs.extraction import Extracts
from fieldtally.jobs.tracking import get_requested_tasks
from fieldtally.jobs.typed_extraction import TypedExtracts
from fieldtally.operators.device_report import REPORT_SCHEMA
from fieldtally.operators.status import FINISHED, lookup_records
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.tables import read_table


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all profile tasks and return one row per stored result entry or failed task."""
    records = column_profile.run_tasks(
        _read_requested_tasks(spark, data_dir, "profile"),
        read_table(spark, data_dir, "csv_lines"),
        new_scratch_path(spark, "profile-job"),
    )
    entries = inline_outer(parse_counts(col("result")))
    return records.select("task_id", entries, "progress", "status")


COLUMN_PROFILE_JOB_SQL = f"""
WITH {sql.CSV_CELLS}, {sql.TASKS},
sound AS (
    SELECT * FROM file_profiles
    QUALIFY bool_and(n_values = total_records) OVER (PARTITION BY file_id)
),
entries AS (
    SELECT file_id, name, arg_max(n, position) AS n
    FROM (SELECT file_id, position, column_name AS name, n_distinct AS n FROM sound
          UNION SELECT file_id, -1, 'total_records', total_records FROM sound)
    GROUP BY file_id, name
)
SELECT task_id, name, n, if(n IS NULL, 0, 100) AS progress,
       if(n IS NULL, 'Failed', 'Finished') AS status
FROM tasks LEFT JOIN entries USING (file_id) WHERE job_type = 'profile'
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all word count tasks and return the stored counts per task and word."""
    store_path = new_scratch_path(spark, "word-count-job")
    lines = read_table(spark, data_dir, "txt_lines")
    word_count.run_tasks(
        _read_requested_tasks(spark, data_dir, "wordcount"), lines, store_path
    )
    return word_count.counts_table(spark, store_path).read()


WORD_COUNT_JOB_SQL = f"""
WITH {sql.LINE_TOKENS}, {sql.TASKS}
SELECT task_id, word, count(*) AS n
FROM tasks JOIN tokens USING (file_id) WHERE job_type = 'wordcount' GROUP BY ALL
"""


def word_count_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled word count task's queue state with its stored counts or error."""
    store_path = new_scratch_path(spark, "word-count-fetch")
    lines = read_table(spark, data_dir, "txt_lines")
    records = word_count.run_tasks(
        _read_requested_tasks(spark, data_dir, "wordcount"), lines, store_path
    )
    polled_records = lookup_records(
        records, "task_id", read_table(spark, data_dir, "status_polls")
    )
    return word_count.build_task_responses(
        polled_records, read_table(spark, data_dir, "task_states"), store_path
    )


WORD_COUNT_FETCH_SQL = f"""
WITH counts AS ({WORD_COUNT_JOB_SQL}), {sql.TASKS}
SELECT tasks.task_id, state, if(state = 'FAILURE', info, NULL) AS error, word, n
FROM tasks LEFT JOIN task_states USING (task_id)
LEFT JOIN (FROM counts ANTI JOIN (FROM task_states WHERE state = 'FAILURE') USING (task_id))
    USING (task_id)
WHERE job_type = 'wordcount' AND tasks.task_id IN (SELECT task_id FROM status_polls)
"""


def device_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all device report tasks and return each task's success flag and six stored metrics."""
    records = device_report.run_tasks(
        _read_requested_tasks(spark, data_dir, "device_report"),
        read_table(spark, data_dir, "device_lines"),
        new_scratch_path(spark, "device-report-job"),
    )
    return records.withColumn("figures", from_json("result", REPORT_SCHEMA)).select(
        "task_id", (col("progress") == FINISHED).alias("ok"), "figures.*"
    )


DEVICE_REPORT_JOB_SQL = f"""
WITH {sql.TASKS}, {sql.DEVICE_FILE_REPORTS}
SELECT task_id, total_records IS NOT NULL AS ok, reports.* EXCLUDE (file_id)
FROM tasks LEFT JOIN reports ON tasks.file_id = reports.file_id WHERE job_type = 'device_report'
"""


def csv_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each requested CSV file once and return one row per record and header position."""
    extracts = Extracts(spark, new_scratch_path(spark, "extraction-job"))
    extracts.load(
        read_table(spark, data_dir, "csv_lines"),
        _read_requested_tasks(spark, data_dir, "extraction"),
    )
    return extracts.cells()


CSV_EXTRACTION_JOB_SQL = f"""
WITH requested AS (
    SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_id) AS header FROM csv_lines
    WHERE line <> ''
      AND file_id IN (SELECT file_id FROM task_requests WHERE job_type = 'extraction')
),
parsed AS (
    SELECT file_id, line_no, {sql.csv_fields_sql("header")} AS names,
           {sql.csv_fields_sql("line")} AS fields
    FROM requested
    WHERE line <> header
      AND regexp_full_match(header, '{sql.CSV_FIELD_PATTERN}(?:,{sql.CSV_FIELD_PATTERN})*')
      AND regexp_full_match(line, '{sql.CSV_FIELD_PATTERN}(?:,{sql.CSV_FIELD_PATTERN})*')
)
SELECT file_id, line_no, position, names[position + 1] AS column_name,
       nullif(fields[position + 1], '') AS cell
FROM (SELECT *, unnest(range(len(names)))::INT AS position FROM parsed)
"""


def typed_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requested files with inferred types, one row per record and header position."""
    extracts = TypedExtracts(spark, new_scratch_path(spark, "typed-extraction"))
    lines = read_table(spark, data_dir, "csv_lines")
    return extracts.load(lines, _read_requested_tasks(spark, data_dir, "extraction"))


# Swap the file's delimiter with the comma so that one CSV regex works for every file.
_SWAP_SEPARATOR_SQL = "translate({}, separator || ',', ',' || separator)".format
_CSV_RECORD_PATTERN = f"'{sql.CSV_FIELD_PATTERN}(?:,{sql.CSV_FIELD_PATTERN})*'"

TYPED_EXTRACTION_SQL = rf"""
WITH requested AS (
    SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_id) AS header FROM csv_lines
    WHERE line <> ''
      AND file_id IN (SELECT file_id FROM task_requests WHERE job_type = 'extraction')
),
separated AS (
    SELECT *, [',', ';', chr(9), '|'] AS candidates,
           list_transform(candidates, lambda s: len(string_split(header, s))) AS widths,
           candidates[list_position(widths, list_max(widths))] AS separator
    FROM requested WHERE line <> header
),
parsed AS (
    SELECT file_id, line_no, separator, {sql.csv_fields_sql(_SWAP_SEPARATOR_SQL("header"))} AS names,
           {sql.csv_fields_sql(_SWAP_SEPARATOR_SQL("line"))} AS fields
    FROM separated
    WHERE regexp_full_match({_SWAP_SEPARATOR_SQL("header")}, {_CSV_RECORD_PATTERN})
      AND regexp_full_match({_SWAP_SEPARATOR_SQL("line")}, {_CSV_RECORD_PATTERN})
),
cells AS (
    SELECT file_id, line_no, position, {_SWAP_SEPARATOR_SQL("names[position + 1]")} AS column_name, separator,
           nullif({_SWAP_SEPARATOR_SQL("fields[position + 1]")}, '') AS cell
    FROM (SELECT *, unnest(range(len(names)))::INT AS position FROM parsed)
),
tried AS (
    SELECT *, [
        regexp_full_match(cell, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'),
        regexp_full_match(cell, '[+-]?[0-9]{{1,18}}'),
        regexp_full_match(cell, '[+-]?[0-9]{{1,18}}(\.[0-9]+)?'),
        {sql.parse_date_sql("cell")} IS NOT NULL,
        {sql.parse_date_sql("cell[:10]")} IS NOT NULL
            AND regexp_full_match(cell[11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    ] AS fits
    FROM cells
),
choices AS (
    SELECT file_id, position, choice FROM tried, range(1, 6) AS options(choice)
    WHERE cell IS NOT NULL GROUP BY file_id, position, choice
    HAVING 10 * count_if(fits[choice]) >= 9 * count(*)
    QUALIFY row_number() OVER (
        PARTITION BY file_id, position ORDER BY count_if(fits[choice]) DESC, choice) = 1
),
judged AS (
    SELECT *, coalesce(cell IS NOT NULL AND NOT fits[choice], false) AS misfit,
           if(misfit, NULL, cell) AS value
    FROM tried LEFT JOIN choices USING (file_id, position)
)
SELECT file_id, line_no, position, column_name, separator,
       coalesce(['boolean', 'integer', 'decimal', 'date', 'timestamp'][choice], 'string')
           AS inferred_type,
       misfit,
       if(choice = 1, value, NULL)::BOOLEAN AS boolean_value,
       if(choice = 2, value, NULL)::BIGINT AS integer_value,
       if(choice = 3, value, NULL)::DOUBLE AS decimal_value,
       if(choice = 4, value, NULL)::DATE AS date_value,
       if(choice = 5, value, NULL)::TIMESTAMP AS timestamp_value,
       if(choice IS NULL, value, NULL) AS string_value
FROM judged
"""


def _read_requested_tasks(
    spark: SparkSession, data_dir: str, job_type: str
) -> DataFrame:
    return get_requested_tasks(read_table(spark, data_dir, "task_requests"), job_type)
