"""Common table expressions and predicates shared by the SQL definitions of several queries."""

MISSING_HANDLE = "(handle IS NULL OR contains(handle, '-1'))"
KNOWN_HANDLE = "coalesce(handle <> '' AND NOT contains(handle, '-1'), false)"

# The columns and cells of csv_lines. named_columns deduplicates names, keeping the last position.
CSV_CELLS = """
split_lines AS (
    SELECT file_id, line_no, string_split(line, ',') AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM csv_lines
),
file_sizes AS (SELECT file_id, count(*) AS total_records FROM csv_lines GROUP BY file_id),
cells AS (
    SELECT file_id, line_no, is_header, unnest(range(len(fields)))::INT AS position,
           unnest(fields) AS cell
    FROM split_lines
),
header_columns AS (SELECT file_id, position, cell AS column_name FROM cells WHERE is_header),
data_cells AS (SELECT file_id, line_no, position, cell FROM cells WHERE NOT is_header),
named_columns AS (
    SELECT file_id, column_name, max(position) AS position FROM header_columns GROUP BY ALL
),
file_profiles AS (
    SELECT file_id, position, column_name, count(DISTINCT cell) AS n_distinct, total_records,
           count(*) AS n_values
    FROM header_columns JOIN cells USING (file_id, position) JOIN file_sizes USING (file_id)
    GROUP BY ALL
)"""

LINE_TOKENS = """
tokens AS (SELECT file_id, unnest(string_split(line, ' ')) AS word FROM txt_lines)"""

# device_lines split into the field array f, excluding any line equal to its file's header.
DEVICE_FILE_ROWS = """
device_rows AS (
    SELECT file_id, line_no, string_split(line, ',') AS f,
           len(string_split(header, ',')) AS header_width
    FROM (SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_id) AS header FROM device_lines)
    WHERE line <> header
)"""

# Aggregates for the six device report metrics. The input must have the device columns.
REPORT_METRICS = f"""
    count(*) AS total_records,
    count(*) FILTER (NOT {MISSING_HANDLE}) AS num_uniq_handles,
    count(DISTINCT [device_id]) AS num_unique_deviceid,
    count(DISTINCT [device_type]) AS num_unique_devicetypes,
    count(DISTINCT [device_os]) AS num_unique_deviceos,
    count(DISTINCT [country]) AS num_unique_dev_country"""

DEVICE_FILE_REPORTS = f"""
devices AS (
    SELECT file_id, f[1] AS handle, f[2] AS device_id, f[3] AS device_type, f[4] AS device_os,
           f[5] AS country
    FROM (SELECT file_id, string_split(line, ',') AS f FROM device_lines)
),
reports AS (
    SELECT file_id, {REPORT_METRICS}
    FROM devices GROUP BY file_id HAVING count(country) = count(*)
)"""

STATUS_RECORDS = """
records AS (
    SELECT task_id, max(seq) AS last_seq,
           arg_max(progress, seq) FILTER (progress IS NOT NULL) AS progress,
           arg_max(total, seq) FILTER (total IS NOT NULL) AS total,
           arg_max(status, seq) FILTER (status IS NOT NULL) AS status,
           arg_max(start_time, seq) FILTER (start_time IS NOT NULL) AS start_time,
           arg_max(result, seq) FILTER (result IS NOT NULL) AS result
    FROM status_updates GROUP BY task_id
)"""

TASKS = """
tasks AS (SELECT DISTINCT * FROM task_requests)"""

RUN_TIMES = """
run_times AS (
    SELECT task_id, epoch_us(min(sent_at) FILTER (progress = 1)) AS started_us,
           epoch_us(min(sent_at) FILTER (progress = 100)) AS finished_us
    FROM status_updates GROUP BY task_id
)"""

# The input files available to each job type, with their line counts.
JOB_FILES = """
job_files AS (
    SELECT unnest(['profile', 'extraction']) AS job_type, file_id, count(*) AS n_lines
    FROM csv_lines GROUP BY file_id
    UNION ALL SELECT 'wordcount', file_id, count(*) FROM txt_lines GROUP BY file_id
    UNION ALL SELECT 'device_report', file_id, count(*) FROM device_lines GROUP BY file_id
)"""

CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^,"\r\n]*)"""


def csv_fields_sql(record_expr: str) -> str:
    """Build a SQL expression that splits a well-formed CSV record and unquotes its fields."""
    return f"""list_transform(
        regexp_extract_all({record_expr} || ',', '({CSV_FIELD_PATTERN}),', 1),
        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)"""


def parse_date_sql(text_expr: str) -> str:
    """Build a SQL expression that parses a yyyy-MM-dd string to a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND NOT starts_with({text_expr}, '0000') THEN try_cast({text_expr} AS DATE) END"""
