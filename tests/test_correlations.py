"""Tests correlations computed from matrix products against an exact-arithmetic reference."""

import math
import random
from itertools import combinations
from unittest import mock

import pytest

from fieldtally.operators import numeric_columns
from tests.frames import make_lines_df


def exact_correlation(rows: list[list], a: int, b: int) -> tuple[int, float | None]:
    pairs = [(row[a], row[b]) for row in rows if "" not in (row[a], row[b])]

    def scaled_covariance(i: int, j: int) -> int:
        sums = [sum(pair[index] for pair in pairs) for index in (i, j)]
        return len(pairs) * sum(pair[i] * pair[j] for pair in pairs) - sums[0] * sums[1]

    variance_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
    return len(pairs), (
        scaled_covariance(0, 1) / math.sqrt(variance_product)
        if variance_product
        else None
    )


def test_correlates_wide_partitioned_file_without_exploding_column_pairs(spark):
    rng = random.Random(0)
    large_value = 999_999_999_990
    n_cols = 260
    # The first two columns are far from their medians in rows where the third is non-empty.
    rows = [
        (
            [large_value + n % 7, -large_value, n]
            if n % 4 == 0
            else [n, rng.randint(0, 9), ""]
        )
        for n in range(36)
    ]
    for row in rows:
        row += [
            rng.choice(["", "", 1, rng.randint(-5, 5), large_value])
            for _ in range(n_cols - 3)
        ]
    lines = [",".join(map(str, row)) for row in [range(n_cols), *rows]]
    lines_df = make_lines_df(
        spark, {1: lines, 2: ["a,b", "x,y"], 3: ["a"]}
    ).repartition(3)
    original_fn = numeric_columns.pairwise_correlations
    with mock.patch.object(
        numeric_columns, "pairwise_correlations", wraps=original_fn
    ) as spy:
        actual = {
            row[1:3]: row[5:]
            for row in numeric_columns.compute_correlations(lines_df).collect()
        }
    assert spy.call_args.args[0].count() == len(rows) + 1

    expected = {
        pair: exact_correlation(rows, *pair) for pair in combinations(range(n_cols), 2)
    }
    assert actual.keys() == {pair for pair, (n, _) in expected.items() if n >= 2}
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-9) for pair in actual
    )
