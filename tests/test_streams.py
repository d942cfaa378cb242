"""Check that streams match batch results with out-of-order data, duplicates, restarts and retries."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.cli import main
from fieldtally.jobs.status_table import StatusTable
from fieldtally.plans.columns import FILE_PROFILES_SQL
from fieldtally.plans.devices import DISTINCT_RECORDS_REPORT_SQL
from fieldtally.plans.handles import HOURLY_MISSING_RATE_SQL
from fieldtally.plans.status import STATUS_TABLE_SQL
from fieldtally.plans.tasks import TASK_TURNAROUND_SQL
from fieldtally.plans.words import LINE_WORD_COUNTS_SQL
from fieldtally.sinks import commits
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.devices import DeviceReportStream, MissingRateStream
from fieldtally.streaming.files import ColumnProfileStream, WordCountStream
from fieldtally.streaming.tasks import StatusStream, TurnaroundStream
from tests.awkward_tables import timestamp_at
from tests.compare import assert_matches_sql, assert_rows
from tests.frames import make_df

pytestmark = pytest.mark.usefixtures("at_scale")


def crash_before_checkpoint_commit(stream, **batches):
    """Process a batch and crash after the sink commit but before the checkpoint commit."""
    create_marker = commits.create_marker

    def create_marker_and_crash(spark, location):
        create_marker(spark, location)
        raise RuntimeError("stopped")

    with mock.patch.object(commits, "create_marker", create_marker_and_crash):
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream.backfill(**batches)


@pytest.mark.parametrize(
    ("job", "table", "order", "definition"),
    [
        (WordCountStream, "txt_lines", "line_no", LINE_WORD_COUNTS_SQL),
        (ColumnProfileStream, "csv_lines", "line_no", FILE_PROFILES_SQL),
        (StatusStream, "status_updates", "seq", STATUS_TABLE_SQL),
        (
            DeviceReportStream,
            "device_records",
            "received_at",
            DISTINCT_RECORDS_REPORT_SQL,
        ),
    ],
    ids=["words", "profiles", "status", "devices"],
)
def test_handles_out_of_order_rows_and_batch_retry(
    spark, awkward_dir, store, job, table, order, definition
):
    older_df, newer_df = split_into_batches(
        read_table(spark, awkward_dir, table), order, 2
    )
    if not table.endswith("_lines"):
        older_df = older_df.union(newer_df)
    crash_before_checkpoint_commit(
        job(spark, f"{store}/in", store), **{table: [newer_df]}
    )
    output = job(spark, f"{store}/in", store).backfill(**{table: [older_df]})
    assert_matches_sql(output, awkward_dir, definition)


def test_missing_rate_stream_deduplicates_and_quarantines_bad_timestamps(
    spark, awkward_dir, store
):
    records = read_table(spark, awkward_dir, "device_records")
    older_df, newer_df = split_into_batches(records, "received_at", 2)
    stream = MissingRateStream(spark, f"{store}/in", store)
    crash_before_checkpoint_commit(stream, device_records=[older_df])
    output = stream.backfill(device_records=[newer_df, records, records])
    assert_matches_sql(output, awkward_dir, HOURLY_MISSING_RATE_SQL)
    assert_rows(stream.quarantine().select("record_id"), zip([3, 5, 7, 9, 11]))


@pytest.mark.parametrize("ahead", ["task_requests", "status_updates"])
def test_turnaround_join_handles_either_side_arriving_first(
    spark, sample_dir, store, ahead
):
    batches = {}
    for table in ("task_requests", "status_updates"):
        df = read_table(spark, sample_dir, table)
        empty_df = df.limit(0)
        batches[table] = (
            [df, df, empty_df] if table == ahead else [empty_df, empty_df, df]
        )
    output = TurnaroundStream(spark, f"{store}/in", store).backfill(**batches)
    assert_matches_sql(output, sample_dir, TASK_TURNAROUND_SQL)


def test_missing_rate_stream_counts_late_and_epoch_records(spark, store):
    def make_record(record_id, seen_at, received_at):
        row = record_id, "-1", "d", None, None, None, seen_at, received_at
        return make_df(spark, "device_records", [row])

    epoch = datetime(1970, 1, 1)
    now = datetime(2024, 3, 9)
    earlier = datetime(2024, 3, 5)
    batches = [
        make_record(1, epoch, epoch).union(make_record(2, now, now)),
        make_record(2, now, now),
    ]
    batches += [
        make_record(3, earlier, earlier)
        .union(make_record(4, None, earlier))
        .union(make_record(1, epoch, epoch))
    ]
    stream = MissingRateStream(spark, f"{store}/in", store)
    expected = [(hour, 1, 1, 100.0) for hour in (epoch, now, earlier)]
    assert_rows(stream.backfill(device_records=batches), expected)
    assert_rows(stream.quarantine().select("record_id"), [(4,)])


def test_turnaround_join_writes_matches_exactly_once_with_late_data(spark, store):
    day_offsets = {"late end": 0, "late request": 0, "prompt": 9}

    def make_requests(*task_ids):
        return make_df(
            spark,
            "task_requests",
            [(t, "profile", 1, timestamp_at(days=day_offsets[t])) for t in task_ids],
        )

    def make_completions(*task_ids):
        rows = [
            (t, 3, timestamp_at(days=day_offsets[t] + 1), 100, None, None, None, None)
            for t in task_ids
        ]
        return make_df(spark, "status_updates", rows)

    stream = TurnaroundStream(spark, f"{store}/in", store)
    first_requests = make_requests("late end", "prompt")
    first_completions = make_completions("late request", "prompt")
    crash_before_checkpoint_commit(
        stream, task_requests=[first_requests], status_updates=[first_completions]
    )
    output = stream.backfill(
        task_requests=[make_requests("prompt"), make_requests(*day_offsets)],
        status_updates=[make_completions(), make_completions(*day_offsets)],
    )
    assert_rows(
        output,
        [
            (task_id, 3, "profile", "finished", 86_400 * 10**6)
            for task_id in day_offsets
        ],
    )


def test_streaming_and_batch_patches_merge_into_same_table(spark, store):
    def make_patch(seq, *fields):
        return make_df(
            spark, "status_updates", [("t", seq, timestamp_at(seq), *fields)]
        )

    statuses = StatusTable(spark, store)
    stream = StatusStream(spark, f"{store}/in", store)
    statuses.apply(make_patch(1, 0, 100, "Pending", timestamp_at(), None))
    statuses.apply(make_patch(3, 100, None, "Finished", None, "{}"))
    first_output = stream.backfill(
        status_updates=[make_patch(2, 1, None, "Started", None, "")]
    )
    assert_rows(first_output, [("t", 3, 100, 100, "Finished", timestamp_at(), "{}")])
    statuses.apply(make_patch(5, None, None, "Archived", None, None))
    second_output = stream.backfill(
        status_updates=[make_patch(4, 1, None, "Started", None, None)]
    )
    assert_rows(second_output, [("t", 5, 1, 100, "Archived", timestamp_at(), "{}")])


def test_stream_runs_from_cli_without_changing_spark_conf(spark, awkward_dir, store):
    input_dir = str(Path(store) / "in")
    read_table(spark, awkward_dir, "txt_lines").write.parquet(f"{input_dir}/txt_lines")
    original_conf = spark.conf.getAll
    assert main(["stream", "word-counts", input_dir, "--store", store]) == 0
    assert spark.conf.getAll == original_conf
    counts = WordCountStream(spark, input_dir, store).read()
    assert_matches_sql(counts, awkward_dir, LINE_WORD_COUNTS_SQL)


def test_running_stream_ingests_new_files(spark, awkward_dir, store):
    input_dir = Path(store) / "in"
    (input_dir / "csv_lines").mkdir(parents=True)
    stream = ColumnProfileStream(spark, str(input_dir), store)
    query = stream.start(processingTime="100 milliseconds")
    try:
        for lines in split_into_batches(
            read_table(spark, awkward_dir, "csv_lines"), "line_no", 2
        ):
            lines.write.mode("append").parquet(str(input_dir / "csv_lines"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(stream.read(), awkward_dir, FILE_PROFILES_SQL)
