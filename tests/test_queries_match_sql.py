"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldtally.plans import (
    columns,
    devices,
    files,
    handles,
    job_runs,
    status,
    tables,
    tasks,
    uploads,
    words,
)
from tests import awkward_tables
from tests.compare import assert_matches_sql
from tests.random_tables import RandomTables
from tests.settings import LARGE_SCALE_SETTINGS

REFERENCE_SQL = {
    job_runs.column_profile_job: job_runs.COLUMN_PROFILE_JOB_SQL,
    job_runs.word_count_job: job_runs.WORD_COUNT_JOB_SQL,
    job_runs.device_report_job: job_runs.DEVICE_REPORT_JOB_SQL,
    job_runs.csv_extraction_job: job_runs.CSV_EXTRACTION_JOB_SQL,
    job_runs.typed_extraction: job_runs.TYPED_EXTRACTION_SQL,
    job_runs.word_count_fetch: job_runs.WORD_COUNT_FETCH_SQL,
    files.text_lines: files.TEXT_LINES_SQL,
    files.header_columns: files.HEADER_COLUMNS_SQL,
    files.delimited_fields: files.DELIMITED_FIELDS_SQL,
    files.select_fields: files.SELECT_FIELDS_SQL,
    files.csv_extract: files.CSV_EXTRACT_SQL,
    files.csv_shape_check: files.CSV_SHAPE_CHECK_SQL,
    files.separator_detection: files.SEPARATOR_DETECTION_SQL,
    tables.row_count: tables.ROW_COUNT_SQL,
    tables.distinct_count: tables.DISTINCT_COUNT_SQL,
    tables.distinct_values: tables.DISTINCT_VALUES_SQL,
    tables.profile_columns: tables.PROFILE_COLUMNS_SQL,
    tables.warehouse_profile: tables.WAREHOUSE_PROFILE_SQL,
    tables.column_dependencies: tables.COLUMN_DEPENDENCIES_SQL,
    columns.profile_raw: columns.FILE_PROFILES_SQL,
    columns.column_profile_stream: columns.FILE_PROFILES_SQL,
    columns.column_completeness: columns.COLUMN_COMPLETENESS_SQL,
    columns.column_type_inference: columns.COLUMN_TYPE_INFERENCE_SQL,
    columns.column_type_violations: columns.COLUMN_TYPE_VIOLATIONS_SQL,
    columns.column_value_patterns: columns.COLUMN_VALUE_PATTERNS_SQL,
    columns.column_numeric_summary: columns.COLUMN_NUMERIC_SUMMARY_SQL,
    columns.column_histograms: columns.COLUMN_HISTOGRAMS_SQL,
    columns.column_outliers: columns.COLUMN_OUTLIERS_SQL,
    columns.column_correlations: columns.COLUMN_CORRELATIONS_SQL,
    columns.column_top_values: columns.COLUMN_TOP_VALUES_SQL,
    columns.column_uniqueness: columns.COLUMN_UNIQUENESS_SQL,
    columns.dataset_profile_by_name: columns.DATASET_PROFILE_BY_NAME_SQL,
    columns.column_overlap: columns.COLUMN_OVERLAP_SQL,
    words.tokenize: words.TOKENIZE_SQL,
    words.word_count: words.WORD_COUNT_SQL,
    words.word_count_report: words.WORD_COUNT_REPORT_SQL,
    words.word_count_stream: words.LINE_WORD_COUNTS_SQL,
    words.top_words_per_file: words.TOP_WORDS_PER_FILE_SQL,
    words.vocabulary_ranking: words.VOCABULARY_RANKING_SQL,
    words.vocabulary_by_source: words.VOCABULARY_BY_SOURCE_SQL,
    handles.filter_missing: handles.FILTER_MISSING_SQL,
    handles.filter_present: handles.FILTER_PRESENT_SQL,
    handles.missing_counts: handles.MISSING_COUNTS_SQL,
    handles.missing_percent: handles.MISSING_PERCENT_SQL,
    handles.missing_rate_stream: handles.HOURLY_MISSING_RATE_SQL,
    handles.handle_backfill: handles.HANDLE_BACKFILL_SQL,
    devices.device_table_load: devices.DEVICE_TABLE_LOAD_SQL,
    devices.device_report: devices.DEVICE_REPORT_SQL,
    devices.report_json: devices.REPORT_JSON_SQL,
    devices.device_report_stream: devices.DISTINCT_RECORDS_REPORT_SQL,
    devices.counts_json: devices.COUNTS_JSON_SQL,
    devices.device_report_by_segment: devices.DEVICE_REPORT_BY_SEGMENT_SQL,
    devices.devices_per_handle: devices.DEVICES_PER_HANDLE_SQL,
    devices.device_conflicts: devices.DEVICE_CONFLICTS_SQL,
    devices.device_handovers: devices.DEVICE_HANDOVERS_SQL,
    devices.device_spelling_variants: devices.DEVICE_SPELLING_VARIANTS_SQL,
    devices.device_current_upsert: devices.CURRENT_DEVICES_SQL,
    devices.device_source_reconcile: devices.DEVICE_SOURCE_RECONCILE_SQL,
    devices.device_growth_daily: devices.DEVICE_GROWTH_DAILY_SQL,
    status.merge_updates: status.STATUS_TABLE_SQL,
    status.merge_updates_stream: status.STATUS_TABLE_SQL,
    status.state_lookup: status.STATE_LOOKUP_SQL,
    status.status_resolve: status.STATUS_RESOLVE_SQL,
    status.silent_failures: status.SILENT_FAILURES_SQL,
    status.poll_answers: status.POLL_ANSWERS_SQL,
    status.status_patch_audit: status.STATUS_PATCH_AUDIT_SQL,
    status.result_entries: status.RESULT_ENTRIES_SQL,
    status.result_changes: status.RESULT_CHANGES_SQL,
    status.outdated_device_reports: status.OUTDATED_DEVICE_REPORTS_SQL,
    tasks.task_request_validation: tasks.TASK_REQUEST_VALIDATION_SQL,
    tasks.unfinished_task_recovery: tasks.UNFINISHED_TASK_RECOVERY_SQL,
    tasks.task_outcomes_daily: tasks.TASK_OUTCOMES_DAILY_SQL,
    tasks.task_backlog_hourly: tasks.TASK_BACKLOG_HOURLY_SQL,
    tasks.task_turnaround_stream: tasks.TASK_TURNAROUND_SQL,
    tasks.task_runtime_model: tasks.TASK_RUNTIME_MODEL_SQL,
    uploads.upload_profile_drift: uploads.UPLOAD_PROFILE_DRIFT_SQL,
    uploads.upload_line_diff: uploads.UPLOAD_LINE_DIFF_SQL,
    uploads.upload_quality_gate: uploads.UPLOAD_QUALITY_GATE_SQL,
    uploads.profile_store_refresh: uploads.CURRENT_PROFILES_SQL,
    uploads.word_totals_refresh: uploads.CURRENT_WORD_TOTALS_SQL,
}


@pytest.fixture(scope="module")
def datasets(spark, sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    """Map each data directory to its own session. The edge-case tables use large-scale plans."""
    random_dir = awkward_tables.write(
        tmp_path_factory.mktemp("random"), RandomTables(1).rows()
    )
    sessions = {
        d: spark.newSession() for d in (sample_dir, random_dir, empty_dir, awkward_dir)
    }
    for name, value in LARGE_SCALE_SETTINGS.items():
        sessions[awkward_dir].conf.set(name, value)
    return sessions


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(datasets, query):
    def check_dataset(data_dir):
        try:
            assert_matches_sql(
                query(datasets[data_dir], data_dir), data_dir, REFERENCE_SQL[query]
            )
        except Exception as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    # The inputs are too small to use all cores, so check the datasets in parallel.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, datasets))
