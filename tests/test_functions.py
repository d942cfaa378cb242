"""Tests for column expressions, including property-based checks against Python's parsers."""

import csv
import io
import json
import re
import statistics
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, when
from pyspark.sql.types import BinaryType, ByteType, DateType

from fieldtally.functions.aggregates import count_distinct_with_null, integer_stddev
from fieldtally.functions.delimited import (
    parse_csv_fields,
    split_csv_records,
    field_count,
    is_csv_document,
    is_csv_record,
    split_fields,
)
from fieldtally.functions.json_counts import counts_to_json, parse_counts
from fieldtally.functions.missing import is_missing
from fieldtally.functions.text import split_lines, text_tokens
from fieldtally.functions.times import hour_start, micros_between
from fieldtally.functions.typed_text import (
    compatible_type_mask,
    parse_as,
    preferred_type,
)
from tests.frames import make_df

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
csv_rows = st.lists(st.text('a,"\r\n\\ ', max_size=4), min_size=1, max_size=3)


def value():
    return col("text")


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=40)


def evaluate(spark, expression, texts):
    rows = (
        make_df(spark, "text STRING", [(text,) for text in texts])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize("sep", [",", "|", ".", "\t", "\\", "::", "§"])
def test_separators_are_literal(spark, sep):
    lines = ["", sep, f"a{sep}{sep}b{sep}", f'"x{sep}y"']
    assert evaluate(spark, split_fields(value(), sep), lines) == [
        line.split(sep) for line in lines
    ]
    assert evaluate(spark, field_count(value(), sep), lines) == [1, 2, 4, 2]


@hypothesis_settings
@given(batches_of(st.text("a \t\r\n\u2028", max_size=8)))
def test_lines_and_tokens_split_only_on_expected_delimiters(spark, texts):
    expected_lines = [
        [line.decode() for line in text.encode().splitlines()] for text in texts
    ]
    assert evaluate(spark, split_lines(value()), texts) == expected_lines
    expected_tokens = [re.split("\r\n|[\r\n ]", text) for text in texts]
    assert evaluate(spark, text_tokens(value()), texts) == expected_tokens


@hypothesis_settings
@given(batches_of(st.lists(csv_rows, max_size=3)))
def test_csv_written_by_python_round_trips(spark, tables):
    documents = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(table)
        documents.append(buffer.getvalue())
    records = transform(
        split_csv_records(value()), lambda record: parse_csv_fields(record)
    )
    parsed = when(is_csv_document(value()), records)
    assert evaluate(spark, parsed, documents) == tables


def test_detects_malformed_quoting(spark):
    # Synthetic lines that are deliberately malformed.
    malformed_lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"a\\"b"', '"""']
    assert (
        evaluate(
            spark, is_csv_record(value()) | is_csv_document(value()), malformed_lines
        )
        == [False] * 7
    )


@hypothesis_settings
@given(
    batches_of(
        st.dictionaries(
            st.text(max_size=4), st.integers(-(2**63), 2**63 - 1), max_size=3
        )
    )
)
def test_json_written_by_python_round_trips(spark, objects):
    texts = [
        json.dumps(entries, ensure_ascii=index % 2 == 0, indent=index % 3 or None)
        for index, entries in enumerate(objects)
    ]
    parsed = evaluate(spark, parse_counts(value()), texts)
    assert [[tuple(entry) for entry in entries] for entries in parsed] == [
        list(o.items()) for o in objects
    ]


def test_parse_counts_returns_null_unless_input_is_object_of_integers(spark):
    # Synthetic results that are deliberately invalid.
    invalid_results = [
        "",
        "10",
        "[]",
        '{"a": 1',
        '{"a": 1}x',
        '{"a": 1e2}',
        '{"a": "1"}',
        '{"a": +1}',
    ]
    invalid_results += [
        '{"a": {"b": 1}}',
        '{"\\x": 1}',
        '{"a": 9223372036854775808}',
        "{a: 1}",
        None,
    ]
    assert evaluate(spark, parse_counts(value()), invalid_results) == [None] * len(
        invalid_results
    )


def test_json_keys_are_sorted_by_bytes_and_minimally_escaped(spark):
    keys = ["😀", "\uffff", "é/\x7f", '"\\', "\x1f\n\b", ""]
    pairs_df = make_df(spark, "name STRING, n BIGINT", [(key, 1) for key in keys])
    text = pairs_df.agg(counts_to_json(col("name"), col("n"))).first()[0]
    assert text == '{"":1,"\\u001F\\n\\b":1,"\\"\\\\":1,"é/\x7f":1,"\uffff":1,"😀":1}'


def test_types_are_inferred_only_from_canonical_formats(spark):
    samples_by_type = {
        "boolean": ["TrUe"],
        "integer": ["+007", "-" + "9" * 18],
        "decimal": ["9" * 19, "-0.50"],
        "date": ["2024-02-29"],
        "timestamp": ["2024-02-29 23:59:59"],
        "string": [
            "1e3",
            "NaN",
            " 1",
            "1.",
            "١",
            "2023-02-29",
            "2024-2-9",
            "2024-02-29T00:00:00",
        ],
    }
    texts = [text for samples in samples_by_type.values() for text in samples]
    expected_types = [
        type_name for type_name, samples in samples_by_type.items() for _ in samples
    ]
    assert (
        evaluate(spark, preferred_type(compatible_type_mask(value())), texts)
        == expected_types
    )


def test_parse_as_returns_null_on_type_mismatch(spark):
    assert evaluate(spark, parse_as(value(), ByteType()), ["-7", "300", "+1"]) == [
        -7,
        None,
        None,
    ]
    dates = evaluate(spark, parse_as(value(), DateType()), ["2024-01-31", "2024-01"])
    assert dates == [date(2024, 1, 31), None]
    with pytest.raises(ValueError, match="binary"):
        parse_as(value(), BinaryType())


def test_is_missing_matches_sentinel_by_substring_or_equality(spark):
    handles = [None, "-1", "u-12", "u-21", "", " -1"]
    assert evaluate(spark, is_missing(value()), handles) == [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    assert (
        evaluate(spark, is_missing(value(), match="equals"), handles)
        == [True] * 2 + [False] * 4
    )
    with pytest.raises(ValueError, match="match"):
        is_missing(value(), match="like")


def test_distinct_count_includes_null(spark):
    assert evaluate(
        spark, count_distinct_with_null(value()), [None, None, "", "a", "a"]
    ) == [3]


@pytest.mark.parametrize(
    "base", [0, 10**18 - 10**12 - 2, 10**18 - 5 * 10**11 - 2, -(10**18)]
)
def test_stddev_preserves_differences_below_double_precision(spark, base):
    values = [base, base + 1, base + 5]
    actual = (
        make_df(spark, "x BIGINT", zip(values)).agg(integer_stddev(col("x"))).first()[0]
    )
    assert actual == pytest.approx(statistics.stdev(values), rel=1e-4)


def test_timestamps_in_dst_gap_are_not_shifted(spark, at_scale):
    timestamps_df = make_df(
        spark, "t TIMESTAMP_NTZ", [(datetime(2024, 3, 10, 2, 30, 0, 7),)]
    )
    t = col("t")
    hour = hour_start(t)
    result_df = timestamps_df.select(hour, micros_between(hour, t))
    assert tuple(result_df.first()) == (datetime(2024, 3, 10, 2), 1_800_000_007)
