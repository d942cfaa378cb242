"""Tests for operators on small inputs with hand-computed expected results."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from fieldtally.operators.device_report import DEVICE_COLUMNS, device_report
from fieldtally.operators.frequencies import pairs_to_json, row_to_json
from fieldtally.operators.lines import select_fields
from fieldtally.operators.missing import (
    filter_missing,
    filter_present,
    missing_counts,
    missing_percent,
)
from fieldtally.operators.status import lookup_records, merge_updates
from fieldtally.operators.table_profile import distinct_count, profile
from fieldtally.operators.words import word_count
from fieldtally.sources.csv_files import read_csv
from fieldtally.sources.text_files import read_delimited, read_lines
from tests.compare import assert_rows, collect_rows
from tests.frames import make_df

DEVICES_CSV = """handle,device_id,device_type,device_os,country
h1,d1,phone,os_a,US
h1,d2,tablet,os_a,US
-1,d3,phone,os_b,DE
h-12,d4,phone,os_b,
h2,d4,phone,os_a,country
-1,d5,tv,os_c,US
"""


@pytest.fixture
def devices_file(tmp_path):
    (tmp_path / "devices.csv").write_text(DEVICES_CSV)
    return str(tmp_path / "devices.csv")


def distinct_counts(df):
    return [row.n_distinct for row in profile(df).orderBy("position").collect()]


def test_raw_file_counts_header_as_data(spark, devices_file):
    devices_df = select_fields(
        read_delimited(spark, devices_file), dict(enumerate(DEVICE_COLUMNS))
    )
    assert distinct_counts(devices_df) == [5, 6, 4, 4, 4]
    assert_rows(device_report(devices_df), [(7, 4, 6, 4, 4, 4)])
    assert_rows(
        missing_counts(devices_df, "handle"), [("contains", 3, 4), ("equals", 2, 5)]
    )
    assert_rows(missing_percent(devices_df, "handle"), [(7, 3, 42.0, 42.86)])


def test_csv_table_skips_header_and_counts_null_as_distinct(spark, devices_file):
    devices_df = read_csv(spark, devices_file)
    assert distinct_counts(devices_df) == [4, 5, 3, 3, 4]
    assert_rows(device_report(devices_df), [(6, 3, 5, 3, 3, 4)])
    union_df = filter_missing(devices_df, "country").union(
        filter_present(devices_df, "country")
    )
    assert_rows(union_df, collect_rows(devices_df))


def test_percentages_round_half_up_and_are_null_for_empty_input(spark):
    handles_df = spark.range(20_000).select(when(col("id") >= 201, "h").alias("handle"))
    assert_rows(missing_percent(handles_df, "handle"), [(20_000, 201, 1.0, 1.01)])
    assert_rows(missing_percent(handles_df.limit(0), "handle"), [(0, 0, None, None)])


def test_word_counts_match_for_file_and_multiline_value(spark, tmp_path):
    text = "a  b\nA a \n\nx\ty\r\ncafé a,\rb"
    expected = {"": 3, "A": 1, "a": 2, "a,": 1, "b": 2, "café": 1, "x\ty": 1}
    (tmp_path / "a.txt").write_bytes(text.encode())
    assert_rows(word_count(read_lines(spark, str(tmp_path))), expected.items())
    assert_rows(
        word_count(make_df(spark, "line STRING", [[text]]), multiline=True),
        expected.items(),
    )


def test_profile_matches_per_column_distinct_counts(spark):
    schema = (
        "a TINYINT, b DECIMAL(2,2), c BINARY, d BOOLEAN, e STRUCT<x: DOUBLE>, f FLOAT"
    )
    df = make_df(
        spark,
        schema,
        [
            (0, Decimal("0.00"), b"", False, {"x": 0.0}, 0.0),
            (0, Decimal("0.10"), b"\xff", True, {"x": -0.0}, -0.0),
            (1, Decimal("0.1"), b"\xfe", True, {"x": None}, float("nan")),
            (None,) * 6,
        ],
    )
    per_column_counts = [
        distinct_count(df, name).first().n_distinct for name in df.columns
    ]
    assert distinct_counts(df) == per_column_counts == [3, 3, 4, 3, 3, 3]


def test_profile_supports_arbitrary_column_names_and_column_subset(spark):
    df = make_df(spark, "a INT, b INT, c INT", [(1, 1, None), (2, 1, None)]).toDF(
        "k", "k", "a.`b"
    )
    assert_rows(
        profile(df), [(0, "k", 2, 0, 2), (1, "k", 2, 0, 1), (2, "a.`b", 2, 2, 1)]
    )
    assert_rows(profile(df, ["a.`b"]), [(2, "a.`b", 2, 2, 1)])
    with pytest.raises(ValueError, match="no columns"):
        profile(df, ["absent"])


def test_profile_handles_wide_table(spark):
    df = spark.range(100).selectExpr(*(f"id % {n} AS c{n}" for n in range(1, 301)))
    assert distinct_counts(df) == [min(n, 100) for n in range(1, 301)]


def test_json_keeps_last_count_for_duplicate_key(spark):
    pairs_df = make_df(
        spark, "at INT, name STRING, n INT", [(2, "k", 2), (0, "k", 3), (1, "a", None)]
    )
    assert (
        pairs_to_json(pairs_df, "name", "n", order="at").first().result
        == '{"k":2,"a":null}'
    )
    row_json = row_to_json(pairs_df.where("at = 1")).first().result
    assert json.loads(row_json) == {"at": 1, "name": "a", "n": None}


def test_merge_ignores_null_fields_but_overwrites_with_empty_strings(spark):
    patches = [
        ("t1", 3, None, ""),
        ("t1", 1, 0, "old"),
        ("t1", 2, 5, None),
        ("t2", 1, None, None),
    ]
    schema = "id STRING, seq INT, a INT, b STRING"
    merged_df = merge_updates(make_df(spark, schema, patches), "id", "seq")
    assert_rows(merged_df, [("t1", 5, ""), ("t2", None, None)])
    assert_rows(
        lookup_records(merged_df, "id", ["t1", "t1", "unknown"]), [("t1", 5, "")]
    )
    assert_rows(lookup_records(merged_df, "id", []), [])
