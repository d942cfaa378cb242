"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from fieldtally.operators.file_profile import estimate_file_profiles, sample_file_lines
from fieldtally.operators.named_columns import quantiles_by_name
from fieldtally.operators.words import find_frequent_words, word_count
from fieldtally.plans import columns, devices, files, words
from fieldtally.plans.sql_fragments import CSV_CELLS
from tests.compare import assert_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def generate_lines_df(spark, n_lines, line_expr):
    return spark.range(n_lines).selectExpr(
        "1L AS file_id", "id AS line_no", f"{line_expr} AS line"
    )


def assert_close_counts(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.10 * exact, 5) for error, exact in errors)
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.01 * len(
        errors
    )


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {w for w, n in exact_counts.items() if n >= total / 1000} <= {
        row.word for row in heavy_hitters
    }
    for word, estimate, total_tokens in heavy_hitters:
        assert total_tokens == total
        assert exact_counts[word] >= total / 2000 >= abs(estimate - exact_counts[word])


def test_approx_distinct_counts(spark, data_dir):
    exact = {
        (*row[:3], row[4]): row[3]
        for row in fetch_sql_rows(data_dir, columns.FILE_PROFILES_SQL)
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(columns.column_profile_approx(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        1 <= estimate <= column_key[3] for column_key, estimate in estimated.items()
    )
    assert_close_counts(
        (estimated[column_key], exact[column_key]) for column_key in exact
    )


def test_approx_distinct_counts_on_large_file(spark):
    lines_df = generate_lines_df(spark, 300_000, "concat(id, ',', id % 40000, ',')")
    estimates = estimate_file_profiles(lines_df).orderBy("position").collect()
    assert_close_counts(
        zip((row.approx_distinct for row in estimates), [300_000, 40_000, 1])
    )


def test_rolling_device_counts(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """
        WITH seen AS (SELECT DISTINCT country, received_at::DATE AS day, device_id
                      FROM device_records WHERE device_id <> '')
        SELECT d.country, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT device_id)
        FROM (SELECT DISTINCT country, day FROM seen) d JOIN seen s
          ON s.country IS NOT DISTINCT FROM d.country AND s.day BETWEEN d.day - 6 AND d.day
        GROUP BY d.country, d.day
        """,
    )
    estimated = {
        r[:2]: r[2:]
        for r in collect_rows(devices.rolling_devices_approx(spark, data_dir))
    }
    assert estimated.keys() == {row[:2] for row in exact}
    assert_close_counts(
        pair for row in exact for pair in zip(estimated[row[:2]], row[2:])
    )


def test_frequent_words(spark, data_dir):
    exact_counts = {
        word: n
        for word, n in fetch_sql_rows(data_dir, words.LINE_WORD_COUNTS_SQL)
        if word
    }
    assert_heavy_hitters(
        words.frequent_words_approx(spark, data_dir).collect(), exact_counts
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = generate_lines_df(
        spark, 400_000, "concat('rare', id, ' w', floor(sqrt(id % 100000)))"
    )
    exact_counts = dict(collect_rows(word_count(lines_df).where("n > 1")))
    heavy_hitters = find_frequent_words(lines_df).collect()
    assert_heavy_hitters(
        heavy_hitters, exact_counts | {f"rare{n}": 1 for n in range(400_000)}
    )


def test_approx_quantiles(spark, data_dir):
    numeric_values_sql = rf"""
        WITH {CSV_CELLS}
        SELECT column_name, list_sort(list(cell::DOUBLE))
        FROM named_columns JOIN data_cells USING (file_id, position)
        WHERE regexp_full_match(cell, '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?') GROUP BY column_name
    """
    values_by_column = dict(fetch_sql_rows(data_dir, numeric_values_sql))
    rows = sorted(collect_rows(columns.column_quantiles_approx(spark, data_dir)))
    assert [r[:2] for r in rows] == [
        (n, p) for n in sorted(values_by_column) for p in (1, 25, 50, 75, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for name, pct, n_numeric, estimate in rows:
        values = values_by_column[name]
        assert n_numeric == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) <= (pct + 1) * n_numeric
        assert 100 * bisect_right(values, estimate) >= (pct - 1) * n_numeric


def test_approx_quantiles_on_large_file(spark):
    for row in quantiles_by_name(
        generate_lines_df(spark, 500_001, "string(id)")
    ).collect():
        assert abs(row.estimate / 5000 - row.pct) <= 1


def test_previews_sample_data_lines_uniformly(spark, data_dir):
    data_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT *, count(*) OVER (PARTITION BY file_id) - 1,
               row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS k
        FROM csv_lines QUALIFY k > 0
        """,
    )
    relative_positions = {row[:4]: (row[4] - 0.5) / row[3] for row in data_rows}
    sampled_rows = collect_rows(files.file_preview_sample(spark, data_dir))
    assert (
        len(set(sampled_rows)) == len(sampled_rows)
        and set(sampled_rows) <= relative_positions.keys()
    )
    assert Counter(row[0] for row in sampled_rows) == {
        row[0]: min(20, row[3]) for row in data_rows
    }
    centered_positions = [
        relative_positions[row] - 0.5 for row in sampled_rows if row[3] > 20
    ]
    assert abs(sum(centered_positions)) <= 1.2 * math.sqrt(len(centered_positions))


def test_previews_depend_on_seed_not_row_order(spark):
    lines_df = generate_lines_df(spark, 1000, "'same'")
    baseline_sample = collect_rows(sample_file_lines(lines_df))
    assert_rows(
        sample_file_lines(lines_df.orderBy(desc("line_no")).repartition(5)),
        baseline_sample,
    )
    assert set(collect_rows(sample_file_lines(lines_df, seed=1))) != set(
        baseline_sample
    )
