"""Tests for file, device and status patch diagnostics, using hand-computed expected results."""

import json
from itertools import combinations

from fieldtally.operators import column_formats, numeric_columns
from fieldtally.operators.device_owners import find_ownership_changes
from fieldtally.operators.device_report import REPORT_METRICS
from fieldtally.operators.frequencies import find_spelling_variants
from fieldtally.operators.named_columns import find_overlapping_columns
from fieldtally.operators.reported_results import find_stale_metrics
from fieldtally.operators.status import audit_patches
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows
from tests.frames import make_df, make_lines_df


def test_detects_separators(spark):
    files = {
        1: ["a;b,c", "1;2", "3;4", "5,6"],
        2: ["one", "x,y"],
        3: ["a|b|c,d"],
        4: ["a\tb;c"],
    }
    expected = [
        (1, ";", 2, 4, 3),
        (2, None, 1, 2, 2),
        (3, "|", 3, 1, 1),
        (4, ";", 2, 1, 1),
    ]
    assert_rows(column_formats.detect_separators(make_lines_df(spark, files)), expected)


def test_finds_type_violations(spark):
    lines = ["n,day,clean,text", *["1,2024-02-28,2.5,1"] * 8]
    lines += ["n/a,2024-02-29,3,x", "2,2024-02-30,4,y"]
    result_df = column_formats.find_type_violations(make_lines_df(spark, {1: lines}))
    assert_rows(
        result_df, [(1, 0, "n", "integer", 10, 1, 10), (1, 1, "day", "date", 10, 1, 11)]
    )


def test_ranks_top_value_patterns(spark):
    lines = [
        "when",
        "2024-02-05",
        "2024-2-6",
        "5 Feb",
        "7 März",
        "1 May",
        "",
        "-",
        "1999-1-1",
    ]
    result_df = column_formats.top_value_patterns(make_lines_df(spark, {1: lines}))
    expected = [(1, "9 a", 3, 0.375), (2, "9-9-9", 3, 0.375), (3, "", 1, 0.125)]
    assert_rows(result_df.select("place", "pattern", "n", "share"), expected)


def test_histogram_bins_include_lower_bound(spark):
    lines = ["tens,same", *(f"{10 * n},7" for n in range(11)), "text,"]
    result_df = column_formats.compute_histograms(make_lines_df(spark, {1: lines}))
    expected = [("tens", n, 10.0 * n, 10.0 * n, 1) for n in range(9)]
    expected += [("tens", 9, 90.0, 100.0, 2), ("same", 0, 7.0, 7.0, 11)]
    assert_rows(result_df.drop("file_id", "position"), expected)


def test_outliers_are_strictly_outside_iqr_bounds(spark, at_scale):
    numbers = [
        "-0.200001",
        "-0.2",
        "0.1",
        "0.1",
        "0.2",
        "0.2",
        "0.3",
        "0.3",
        "0.6",
        "+0.600001",
    ]
    lines = ["x,flat", *(f"{number},1" for number in numbers), "1e9,999,5"]
    expected = [(2, "-0.200001", 0.1, 0.3, "low"), (11, "+0.600001", 0.1, 0.3, "high")]
    result_df = numeric_columns.find_outliers(make_lines_df(spark, {1: lines}))
    assert_rows(result_df.drop("file_id", "position", "column_name"), expected)


def test_correlations_preserve_differences_below_double_precision(spark, at_scale):
    prefix = "999999999999.00000"
    lines = [
        "a,huge,flat",
        f"1,{prefix}1,5,1",
        f"2,{prefix}3,5,2",
        f"3,{prefix}2,5,3",
        "x,-1,",
    ]
    result_df = numeric_columns.compute_correlations(
        make_lines_df(spark, {1: lines, 2: ["a,b", "1,2"]})
    )
    expected = [
        ("a", "huge", 3, 0.5),
        ("a", "flat", 3, None),
        ("huge", "flat", 3, None),
    ]
    assert_rows(result_df.drop("file_id", "position_a", "position_b"), expected)


def test_shared_value_is_counted_once_per_column_pair(spark, at_scale):
    names = [f"c{n:03d}" for n in range(100)]
    lines = [",".join(names), ",".join(["0"] * 100), ",".join(["1"] * 50)]
    result_df = find_overlapping_columns(make_lines_df(spark, {1: lines})).select(
        "name_a", "name_b", "n_shared"
    )
    assert_rows(
        result_df, [(a, b, 1 + (b < "c050")) for a, b in combinations(names, 2)]
    )


def test_ownership_changes_skip_missing_handles_and_flag_placeholder_ids(spark):
    device_handles = [("d", "ann"), ("d", "-1"), ("d", "bo"), ("d", "bo"), ("d", "ann")]
    device_handles += [("0", "x"), ("0", "y"), ("0", "z"), ("", "p"), ("", "q")]
    rows = [
        (n, handle, device_id, None, None, None, None, timestamp_at(n))
        for n, (device_id, handle) in enumerate(device_handles)
    ]
    result_df = find_ownership_changes(
        make_df(spark, "device_records", rows * 2), max_owners=2
    )
    expected = [
        ("d", 2, timestamp_at(2), "bo", "ann", False),
        ("d", 4, timestamp_at(4), "ann", "bo", False),
    ]
    expected += [
        ("0", 6, timestamp_at(6), "y", "x", True),
        ("0", 7, timestamp_at(7), "z", "y", True),
    ]
    assert_rows(result_df, expected)


def test_canonical_spelling_is_trimmed_and_matches_column_casing(spark):
    ids = ["d1", " d1", "d2", "D2", "D2", "D3", "d3 ", *["d4"] * 9]
    countries = ["US", "us", " DE", " DE", "DE", *["FR"] * 10, None]
    df = make_df(spark, "id STRING, country STRING", zip(ids, countries))
    expected = [(" d1", 1, "d1"), ("D2", 2, "d2"), ("D3", 1, "d3"), ("d3 ", 1, "d3")]
    expected += [("us", 1, "US"), (" DE", 2, "DE")]
    assert_rows(
        find_spelling_variants(df, ["id", "country"]).drop("column_name"), expected
    )


def test_audit_detects_each_anomaly_and_missing_first_patch(spark):
    patches_by_task = {
        "clean": [(1, 0, 0), (2, 1, 1), (3, 2, 100)],
        "headless": [(2, 1, 1), (3, 2, 100)],
        "holed": [(1, 0, 0), (1, 0, 0), (4, 1, 1)],
        "rerun": [(1, 5, 100), (2, 4, 1)],
    }
    rows = [
        (task_id, seq, timestamp_at(minute), progress, None, None, None, None)
        for task_id, patches in patches_by_task.items()
        for seq, minute, progress in patches
    ]
    expected = [
        ("headless", 2, 0, 1, 0, 0),
        ("holed", 2, 1, 1, 0, 0),
        ("rerun", 2, 0, 0, 1, 1),
    ]
    assert_rows(audit_patches(make_df(spark, "status_updates", rows)), expected)


def test_only_metrics_that_differ_from_recomputed_values_are_stale(spark):
    correct_metrics = dict(zip(REPORT_METRICS, [3, 2, 3, 2, 1, 1]))
    stale_metrics = correct_metrics | {"total_records": 2}
    del stale_metrics["num_uniq_handles"]
    task_results = [
        ("fresh", json.dumps(correct_metrics)),
        ("stale", json.dumps(stale_metrics)),
    ]
    result_df = find_stale_metrics(
        make_df(
            spark,
            "task_requests",
            [
                (task_id, "device_report", 1, timestamp_at())
                for task_id, _ in task_results
            ],
        ),
        make_df(spark, "task_id STRING, result STRING", task_results),
        make_lines_df(spark, {1: ["h,d,t,o,c", "-1,d1,tv,o,c", "ann,d2,tv,o,c"]}),
    )
    expected = [
        ("stale", 1, "total_records", 3, 2),
        ("stale", 1, "num_uniq_handles", 2, None),
    ]
    assert_rows(result_df, expected)
