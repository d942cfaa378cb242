"""Queries that compare versions of uploaded files and incrementally refresh their aggregates."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.quality_gate import QualityGate
from fieldtally.jobs.refresh import ProfileStore, WordTotals
from fieldtally.operators import uploads
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table

_CURRENT_FILES_CTE = """
current_files AS (
    SELECT file_name, last(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM uploads GROUP BY file_name
)"""


def _version_pairs_sql(lines: str) -> str:
    return f"""
pairs AS (
    SELECT file_id,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY uploaded_at, file_id) AS prev_file_id
    FROM uploads WHERE file_id IN (SELECT file_id FROM {lines}) QUALIFY prev_file_id IS NOT NULL
)"""


def upload_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema and cardinality drift between consecutive uploads of the same file name."""
    lines = read_table(spark, data_dir, "csv_lines")
    return uploads.detect_profile_drift(read_table(spark, data_dir, "uploads"), lines)


UPLOAD_PROFILE_DRIFT_SQL = f"""
WITH {sql.CSV_CELLS}, {_version_pairs_sql("csv_lines")},
profiles AS (
    SELECT file_id AS profiled, column_name, position, count(DISTINCT cell) AS n
    FROM named_columns LEFT JOIN data_cells USING (file_id, position) GROUP BY ALL
),
older AS (SELECT * FROM pairs JOIN profiles ON profiled = prev_file_id),
newer AS (SELECT * FROM pairs JOIN profiles ON profiled = file_id)
SELECT file_id, prev_file_id, column_name,
       CASE WHEN older.n IS NULL THEN 'added' WHEN newer.n IS NULL THEN 'dropped'
            WHEN older.position <> newer.position THEN 'moved' ELSE 'kept' END AS change,
       older.n AS prev_distinct, newer.n AS n_distinct
FROM older FULL JOIN newer USING (file_id, prev_file_id, column_name)
"""


def upload_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines added and removed in each new device file version, flagging unchanged versions."""
    lines = read_table(spark, data_dir, "device_lines")
    return uploads.diff_version_lines(read_table(spark, data_dir, "uploads"), lines)


UPLOAD_LINE_DIFF_SQL = f"""
WITH {_version_pairs_sql("device_lines")},
texts AS (SELECT file_id AS counted, line, count(*) AS n FROM device_lines GROUP BY ALL),
older AS (SELECT * FROM pairs JOIN texts ON counted = prev_file_id),
newer AS (SELECT * FROM pairs JOIN texts ON counted = file_id)
SELECT file_id, prev_file_id,
       sum(least(coalesce(older.n, 0), coalesce(newer.n, 0)))::BIGINT AS n_kept,
       sum(newer.n)::BIGINT - n_kept AS n_added, sum(older.n)::BIGINT - n_kept AS n_removed,
       n_added = 0 AND n_removed = 0 AS unchanged
FROM older FULL JOIN newer USING (file_id, prev_file_id, line) GROUP BY file_id, prev_file_id
"""


def upload_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's violations of data quality rules inferred from its previous version."""
    quality_gate = QualityGate(spark, new_scratch_path(spark, "quality-gate"))
    lines = read_table(spark, data_dir, "csv_lines")
    return quality_gate.apply(read_table(spark, data_dir, "uploads"), lines)


UPLOAD_QUALITY_GATE_SQL = rf"""
WITH {sql.CSV_CELLS}, {_version_pairs_sql("csv_lines")},
named_values AS (
    SELECT *, regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
           line_no > min(line_no) OVER (PARTITION BY file_id, position, cell) AS is_repeat
    FROM named_columns JOIN data_cells USING (file_id, position) WHERE cell <> ''
),
rules AS (
    SELECT file_id AS prev_file_id, column_name, list(DISTINCT cell)[:10] AS allowed, unnest([
        if(count(*) = any_value(total_records) - 1, 'filled', NULL),
        if(bool_or(is_repeat), NULL, 'unique'),
        if(bool_and(is_number), 'numeric', NULL),
        if(count(DISTINCT cell) <= 10, 'listed', NULL)
    ]) AS rule
    FROM named_values JOIN file_sizes USING (file_id)
    GROUP BY file_id, column_name HAVING count(*) >= 20
),
trials AS (
    SELECT file_id, prev_file_id, column_name, rule, line_no,
           CASE rule WHEN 'filled' THEN cell IS NULL WHEN 'unique' THEN is_repeat
                     WHEN 'numeric' THEN NOT is_number ELSE NOT list_contains(allowed, cell)
           END AS breaks
    FROM pairs JOIN rules USING (prev_file_id)
    LEFT JOIN (SELECT file_id, line_no FROM split_lines WHERE NOT is_header) USING (file_id)
    LEFT JOIN named_values USING (file_id, line_no, column_name)
    WHERE rule IS NOT NULL
)
SELECT file_id, prev_file_id, column_name, rule, count(line_no) FILTER (breaks) AS n_broken,
       min(line_no) FILTER (breaks) AS first_line
FROM trials GROUP BY ALL
"""


def profile_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply uploads in three batches and return the stored profile of each file's latest version."""
    profile_store = ProfileStore(spark, new_scratch_path(spark, "profile-store"))
    lines = read_table(spark, data_dir, "csv_lines")
    for batch in split_into_batches(
        read_table(spark, data_dir, "uploads"), "uploaded_at"
    ):
        profile_store.apply(batch, lines)
    return profile_store.read()


CURRENT_PROFILES_SQL = f"""
WITH {sql.CSV_CELLS}, {_CURRENT_FILES_CTE}
SELECT file_name, position, file_id, column_name, n_distinct, total_records
FROM current_files JOIN file_profiles USING (file_id)
"""


def word_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply uploads in three batches and return word totals across the latest text file versions."""
    word_totals = WordTotals(spark, new_scratch_path(spark, "word-totals"))
    lines = read_table(spark, data_dir, "txt_lines")
    for batch in split_into_batches(
        read_table(spark, data_dir, "uploads"), "uploaded_at"
    ):
        word_totals.apply(batch, lines)
    return word_totals.read()


CURRENT_WORD_TOTALS_SQL = f"""
WITH {sql.LINE_TOKENS}, {_CURRENT_FILES_CTE}
SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files
FROM current_files JOIN tokens USING (file_id) GROUP BY word
"""
