from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from fieldtally.functions.aggregates import plus
from fieldtally.scaling.limits import BROADCAST_BYTES, TABLE_BUCKETS
from fieldtally.sinks import commits
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sinks.ledger import DayPartitionedTable
from fieldtally.sinks.reports import read_report, format_report_line, write_report
from fieldtally.sinks.results import read_result, read_results, write_result
from fieldtally.sinks.scratch import new_scratch_path
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows
from tests.frames import make_df
from tests.settings import changed_settings
from tests.stops import SimulatedCrash, stop_before_commit

COUNTS_SCHEMA = "item STRING, n BIGINT"


def test_table_is_empty_before_first_write(spark, store):
    table = KeyedTable(spark, store, COUNTS_SCHEMA, "item")
    assert table.read().dtypes == [("item", "string"), ("n", "bigint")]
    assert table.read().isEmpty() and table.last_batch() is None


def test_replace_removes_all_existing_rows_for_key(spark, at_scale, store):
    table = KeyedTable(spark, store, COUNTS_SCHEMA, "item", row_id="n")
    table.replace(
        make_df(spark, COUNTS_SCHEMA, [(item, n) for item in "abc" for n in range(5)])
    )
    table.replace(
        make_df(spark, COUNTS_SCHEMA, [("a", 9)]),
        keys=make_df(spark, "item STRING", ["a", "b"]),
    )
    assert_rows(table.read(), [("a", 9), *(("c", n) for n in range(5))])


def test_merge_upserts_and_deletes_across_compactions(spark, store):
    table = KeyedTable(spark, store, COUNTS_SCHEMA, "item", compact_after=2)
    batches = [[("a", 1), ("b", 2)], [("a", -1), ("c", 3)], [("b", 5)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        table.merge(
            make_df(spark, COUNTS_SCHEMA, rows), {"n": plus}, col("n") == 0, batch_id
        )
    assert_rows(table.read(), [("a", 4), ("b", 7), ("c", 3)])
    assert table.last_batch() == 3 and len(table.folder.live()) == 2
    active_dirs = {
        str(Path(file.removeprefix("file:")).parent)
        for file in table.read().inputFiles()
    }
    assert table.folder.superseded() and not active_dirs & set(
        table.folder.superseded()
    )


def test_merges_small_batch_into_table_too_large_to_broadcast(spark, store):
    table = KeyedTable(spark, store, COUNTS_SCHEMA, "item")
    table.replace(make_df(spark, COUNTS_SCHEMA, [(str(n), n) for n in range(100)]))
    with changed_settings(spark, {BROADCAST_BYTES.setting: "100"}):
        table.merge(make_df(spark, COUNTS_SCHEMA, [("0", 7), ("new", 1)]), {"n": plus})
        table.merge(make_df(spark, COUNTS_SCHEMA, [("newer", 2)]), {"n": plus})
    unchanged = [(str(n), n) for n in range(1, 100)]
    assert_rows(table.read(), [("0", 7), ("new", 1), ("newer", 2), *unchanged])


def test_compaction_is_incremental_and_preserves_bucket_count(spark, at_scale, store):
    totals = Counter()
    for batch_id in range(8):
        rows = [(str(n), (-1) ** batch_id) for n in range(batch_id, batch_id + 6)]
        totals.update(dict(rows))
        with changed_settings(spark, {TABLE_BUCKETS.setting: str(3 + batch_id)}):
            table = KeyedTable(
                spark, store, COUNTS_SCHEMA, "item", bucketed=True, compact_after=3
            )
            table.merge(make_df(spark, COUNTS_SCHEMA, rows), {"n": plus}, col("n") == 0)
    expected = [total for total in totals.items() if total[1]]
    assert_rows(table.read(), expected)
    assert [c.scope for c in table.folder.history() if c.full] == [
        (n % 3, 3) for n in range(5)
    ]
    assert table.folder.superseded()
    table.compact()
    assert_rows(table.read(), expected)
    assert len(table.folder.live()) == 3


def test_day_partitioned_table_deduplicates_rows_and_prunes_partitions(spark, store):
    schema = "item STRING, time TIMESTAMP_NTZ"
    rows = [
        ("a", timestamp_at()),
        ("b", timestamp_at(days=1)),
        ("c", timestamp_at(days=9)),
    ]
    table = DayPartitionedTable(spark, store, schema, "item", "time")
    for batch in rows[:1] * 2, rows[:2], [], rows[2:]:
        table.add(make_df(spark, schema, batch))
    assert_rows(table.read().select("item", "time"), rows)
    assert_rows(table.written_since(1).select("item"), zip("bc"))
    assert_rows(table.read([timestamp_at(days=1).date()]).select("item"), zip("b"))
    assert len(table.read([timestamp_at(days=9).date()]).inputFiles()) == 1


def test_recent_commits_are_found_without_listing_old_markers(
    spark, store, monkeypatch
):
    monkeypatch.setattr(commits, "_MARKERS_PER_PAGE", 2)
    folder = commits.CommitFolder(spark, store)
    for batch_id in range(1, 22):
        folder.publish(mock.Mock(), full=batch_id == 19, batch=batch_id)
    assert [commit.number for commit in folder.history()] == list(range(1, 22))
    with mock.patch.object(
        commits, "list_names", wraps=commits.list_names
    ) as mock_list_names:
        assert [commit.batch for commit in folder.live()] == [19, 20, 21]
    assert mock_list_names.call_count == 3


def test_interrupted_write_is_invisible_and_can_be_retried(spark, store):
    table = KeyedTable(spark, store, COUNTS_SCHEMA, "item")
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with stop_before_commit(store), pytest.raises(SimulatedCrash):
        table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 2)]))
    assert_rows(table.read(), [("a", 1)])
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 3)]))
    assert_rows(table.read(), [("a", 3)])


def test_result_overwrites_only_its_own_run_even_when_empty(spark, store):
    assert read_results(spark, store, COUNTS_SCHEMA).isEmpty()
    edge_cases = [(None, None), ("", 1), (" a\n\t😀\u2028", 2)]
    for run_id, rows in [
        ("007", [("old", 1)]),
        ("b", [("x", 1)]),
        ("007", edge_cases),
        ("b", []),
    ]:
        write_result(make_df(spark, COUNTS_SCHEMA, rows), store, run_id)
    assert_rows(
        read_results(spark, store, COUNTS_SCHEMA), [("007", *row) for row in edge_cases]
    )
    assert_rows(read_result(spark, store, "007", COUNTS_SCHEMA), edge_cases)
    assert read_result(spark, store, "unknown", COUNTS_SCHEMA).isEmpty()


@pytest.mark.parametrize(
    "run_id", ["", ".", "..", "a/b", "a=b", "_a", "a*", "a\n", "é", None]
)
def test_unsafe_run_ids_are_rejected(spark, store, run_id):
    with pytest.raises(ValueError, match="usable id"):
        write_result(spark.range(1), store, run_id)
    assert not Path(store).exists()


def test_report_is_plain_text_and_overwrites_previous_report(spark, store):
    for rows in ([("old", 1)], [("\ufeffa", 1), ("", 7), ('"q"\\', 1200)]):
        report = (
            make_df(spark, COUNTS_SCHEMA, rows)
            .coalesce(1)
            .select(format_report_line("item", "n"))
        )
        report_dir = write_report(report, store)
    expected_lines = ["\ufeffa: 1", ": 7", '"q"\\: 1200']
    assert_rows(read_report(spark, store), zip(expected_lines))
    assert (
        next(Path(report_dir).glob("part-*")).read_text("utf-8").splitlines()
        == expected_lines
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
