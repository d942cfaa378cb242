"""Tests that incremental jobs produce the same tables regardless of batch order, replays or crashes."""

from unittest import mock

import pytest

from fieldtally.cli import main
from fieldtally.jobs.current_devices import CurrentDevices
from fieldtally.jobs.device_sketches import DeviceSketches
from fieldtally.jobs.extraction import (
    Extracts,
    extract_exports,
    malformed_exports_table,
)
from fieldtally.jobs.intake import index_results, requeue_unfinished
from fieldtally.jobs.refresh import ProfileStore, WordTotals
from fieldtally.jobs.status_table import StatusTable
from fieldtally.plans.devices import CURRENT_DEVICES_SQL
from fieldtally.plans.status import STATUS_TABLE_SQL
from fieldtally.plans.tasks import TASK_REQUEST_VALIDATION_SQL
from fieldtally.plans.uploads import CURRENT_PROFILES_SQL, CURRENT_WORD_TOTALS_SQL
from fieldtally.sinks.commits import CommitFolder
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from tests.awkward_tables import timestamp_at
from tests.compare import assert_matches_sql, assert_rows, fetch_sql_rows
from tests.frames import make_df
from tests.stops import SimulatedCrash, stop_before_commit


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_status_table_handles_out_of_order_and_duplicate_patches(
    spark, table, awkward_dir, store
):
    older_df, newer_df = split_into_batches(table("status_updates"), "seq", 2)
    for batch_df in (newer_df, older_df, older_df):
        StatusTable(spark, store).apply(batch_df)
    assert_matches_sql(StatusTable(spark, store).read(), awkward_dir, STATUS_TABLE_SQL)


def test_device_records_count_once_despite_overlapping_batches_and_crash(
    spark, table, awkward_dir, store
):
    records_df = table("device_records")
    devices = CurrentDevices(spark, store)
    devices.apply(records_df.where("record_id >= 5"))
    with stop_before_commit(f"{store}/current_devices"), pytest.raises(SimulatedCrash):
        devices.apply(records_df.where("record_id >= 2"))
    CurrentDevices(spark, store).apply(records_df)
    assert_matches_sql(devices.read(), awkward_dir, CURRENT_DEVICES_SQL)
    assert_rows(devices.quarantine().select("record_id"), zip([8, 9]))


def test_late_uploads_do_not_replace_newer_profiles(spark, table, awkward_dir, store):
    uploads_df = table("uploads")
    for batch_df in (uploads_df.where("file_id IN (1, 40, 6)"), uploads_df, uploads_df):
        ProfileStore(spark, store).apply(batch_df, table("csv_lines"))
    assert_matches_sql(
        ProfileStore(spark, store).read(), awkward_dir, CURRENT_PROFILES_SQL
    )


def test_word_totals_recover_from_crash_between_writes(
    spark, table, awkward_dir, store
):
    uploads_df = table("uploads")
    lines_df = table("txt_lines")
    totals = WordTotals(spark, store)
    totals.apply(uploads_df.where("file_id IN (24, 42)"), lines_df)
    assert_rows(totals.read().where("word = 'gone'"), [("gone", 1, 1)])
    with stop_before_commit(f"{store}/word_totals"), pytest.raises(SimulatedCrash):
        totals.apply(uploads_df, lines_df)
    totals.apply(uploads_df, lines_df)
    # A replay has no changed files, so it must not need any input lines.
    totals.apply(uploads_df, lines_df.limit(0))
    assert_matches_sql(totals.read(), awkward_dir, CURRENT_WORD_TOTALS_SQL)


def test_sketches_handle_late_and_duplicate_records(spark, store):
    def make_records_df(*device_days):
        rows = [
            (0, None, device_id, None, None, None, None, timestamp_at(days=day))
            for device_id, day in device_days
        ]
        return make_df(spark, "device_records", rows)

    sketches = DeviceSketches(spark, store)
    sketches.apply(make_records_df(("a", 0), ("a", 6), ("c", 7)))
    sketches.apply(make_records_df(("a", 0), ("b", 0)))
    expected = [
        (None, timestamp_at(days=day).date(), *n)
        for day, *n in [(0, 2, 2), (6, 1, 2), (7, 1, 2)]
    ]
    assert_rows(sketches.estimates(days=7), expected)


def test_malformed_result_is_quarantined_until_replaced(spark, store):
    schema = "task_id STRING, result STRING"
    # The truncated JSON is deliberate.
    entries_table = index_results(
        make_df(spark, schema, [("t1", '{"a": 1'), ("t2", '{"b": 2}')]), store
    )
    quarantined_df = (
        entries_table.read().where("NOT valid").select("task_id", "raw_result")
    )
    assert_rows(quarantined_df, [("t1", '{"a": 1')])
    index_results(make_df(spark, schema, [("t1", '{"a": 1}'), ("t2", "")]), store)
    assert_rows(entries_table.read(), [("t1", "a", 1, None, True)])


def test_malformed_export_is_quarantined_until_replaced(spark, table, store):
    extract_exports(table("export_files"), store, "note STRING")
    assert_rows(
        malformed_exports_table(spark, store).read().select("file_id"), zip([35, 36])
    )
    corrected_df = extract_exports(
        make_df(spark, "export_files", [(35, "note\nok")]), store, "note STRING"
    )
    assert_rows(corrected_df, [(35, "ok")])
    assert_rows(
        malformed_exports_table(spark, store).read().select("file_id"), zip([36])
    )


def test_requeue_overwrites_previous_unfinished_tasks(spark, table, store):
    requests_df = table("task_requests")
    status_dfs = (table("status_updates"), table("task_states"))
    requeue_unfinished(requests_df, *status_dfs, store)
    requeue_unfinished(requests_df.where("task_id = 'profile-9'"), *status_dfs, store)
    (current_commit,) = CommitFolder(spark, f"{store}/requeued").live()
    expected = [("profile-9", "profile", 40, timestamp_at(80), "interrupted", 1)]
    assert_rows(spark.read.parquet(current_commit.path), expected)


def test_run_requests_resumes_without_rerunning_completed_tasks(
    spark, awkward_dir, store
):
    command = ["run-requests", awkward_dir, "--store", store]
    with stop_before_commit(f"{store}/word_counts"), pytest.raises(SimulatedCrash):
        main(command)
    assert main(command) == 0
    accepted_tasks_sql = f"""
        SELECT task_id FROM ({TASK_REQUEST_VALIDATION_SQL})
        WHERE verdict = 'ok' AND job_type <> 'extraction'
    """
    terminal_status_df = (
        StatusTable(spark, store).written_since(0).where("last_seq = 3")
    )
    assert_rows(
        terminal_status_df.select("task_id"),
        fetch_sql_rows(awkward_dir, accepted_tasks_sql),
    )
    assert_rows(
        Extracts(spark, store).cells().select("file_id").distinct(), zip([1, 2, 4, 7])
    )


def test_transient_error_does_not_permanently_fail_tasks(spark, awkward_dir, store):
    def run_requests(store_dir):
        main(["run-requests", awkward_dir, "--store", store_dir])
        return StatusTable(spark, store_dir).read().drop("start_time")

    injected_error = mock.patch(
        "fieldtally.jobs.column_profile.profile_files", side_effect=RuntimeError
    )
    with injected_error, pytest.raises(RuntimeError):
        run_requests(store)
    assert_rows(
        StatusTable(spark, store).read().select("status").distinct(), [("Interrupted",)]
    )
    assert_rows(run_requests(store), run_requests(f"{store}-clean").collect())


def test_update_command_applies_batch(spark, awkward_dir, store):
    assert main(["update", "word-totals", awkward_dir, "--store", store]) == 0
    assert_matches_sql(
        WordTotals(spark, store).read(), awkward_dir, CURRENT_WORD_TOTALS_SQL
    )
