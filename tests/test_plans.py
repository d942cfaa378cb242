"""Check that physical plans have the properties needed to scale."""

import re

import pytest

from fieldtally.jobs.current_devices import CurrentDevices
from fieldtally.jobs.status_table import StatusTable
from fieldtally.operators.lines import filter_lines_by_files, split_headers
from fieldtally.plans import columns, devices, files, handles, status, tables, words
from fieldtally.sources.tables import LINES_SCHEMA, read_table
from tests.awkward_tables import timestamp_at, make_line_rows
from tests.compare import assert_rows
from tests.frames import make_df
from tests.settings import changed_settings


def executed_plan(df) -> str:
    """Run the query and return its final physical plan after AQE, without expression IDs."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return re.sub(r"#\d+L?", "", plan)


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        words.word_count,
        words.top_words_per_file,
        devices.device_report,
        devices.device_report_by_segment,
        files.csv_shape_check,
    ],
)
def test_uses_single_scan_and_no_python_udfs(spark, at_scale, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_table_profile_reads_each_column_once(spark, sample_dir):
    plan = executed_plan(tables.profile_columns(spark, sample_dir))
    columns_read = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)).split(",")
    assert sorted(columns_read) == sorted(
        read_table(spark, sample_dir, "lineitem").columns
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "StringContains(handle,-1)" in executed_plan(
        handles.filter_present(spark, sample_dir)
    )
    assert "struct<handle:string>" in executed_plan(
        handles.missing_counts(spark, sample_dir)
    )


def test_small_file_id_filter_is_pushed_down(spark, sample_dir):
    lines = filter_lines_by_files(
        read_table(spark, sample_dir, "csv_lines"), spark.range(50).toDF("file_id")
    )
    plan = executed_plan(lines)
    assert "PushedFilters: [In(file_id" in plan and "Join" not in plan


def test_file_profile_includes_cell_value_in_shuffle_key(spark, at_scale, sample_dir):
    plan = executed_plan(columns.profile_raw(spark, sample_dir))
    assert "file_id, position, cell" in shuffle_keys(plan)


def test_headers_are_removed_without_shuffling_lines(spark, at_scale, sample_dir):
    plan = executed_plan(columns.column_completeness(spark, sample_dir))
    assert "GreaterThan(line_no,1)" in plan
    assert set(shuffle_keys(plan)) == {"file_id, position", "file_id"}


def test_split_headers_avoids_shuffle_with_large_line_offset(spark):
    rows = make_line_rows(1, ["h1", "a"]) + make_line_rows(2, ["h2", "b"], start=10**9)
    headers, data = split_headers(make_df(spark, LINES_SCHEMA, rows))
    assert_rows(headers.select("line"), zip(["h1", "h2"]))
    assert_rows(data.select("line"), zip("ab"))
    assert not shuffle_keys(executed_plan(headers) + executed_plan(data))


def test_small_batch_prunes_buckets_and_pushes_down_keys(spark, sample_dir, store):
    statuses = StatusTable(spark, store)
    patches = read_table(spark, sample_dir, "status_updates")
    for batch in patches.where("seq = 1"), patches:
        statuses.apply(batch)
    stored_df = statuses.table.read_for(patches.orderBy("task_id").limit(1))
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = re.findall("FileScan.*", executed_plan(stored_df))
    assert stored_df.count() == 1 and scans
    for scan in scans:
        assert re.search(
            r"PartitionFilters: .*key_bucket = \d.*Pushed.*EqualTo\(task_id", scan
        )


def test_device_ledger_read_prunes_day_partitions_without_join(
    spark, awkward_dir, store
):
    current_devices = CurrentDevices(spark, store)
    current_devices.apply(read_table(spark, awkward_dir, "device_records"))
    plan = executed_plan(current_devices.ledger.read([timestamp_at().date()]))
    assert re.search(r"PartitionFilters: \[[^]]*day = ", plan) and "Join" not in plan


@pytest.mark.parametrize(
    "query", [columns.column_top_values, files.file_preview_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, at_scale, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, Partial", executed_plan(query(spark, sample_dir))
    )


def test_text_is_tokenized_once_for_all_vocabulary_metrics(spark, at_scale, sample_dir):
    assert (
        executed_plan(words.vocabulary_by_source(spark, sample_dir)).count("Generate")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [status.poll_answers, columns.column_overlap, devices.rolling_devices_approx],
)
def test_range_and_pairwise_queries_avoid_nested_loop_joins(
    spark, at_scale, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop", executed_plan(query(spark, sample_dir))
    )
