"""Filter and count rows with missing values in any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from fieldtally.functions.missing import MATCH_RULES, SENTINEL, is_missing


def filter_missing(
    df: DataFrame, column: str, sentinel: str = SENTINEL, match: str = "contains"
) -> DataFrame:
    """Return rows where ``column`` is null or matches the sentinel."""
    return df.where(is_missing(col(column), sentinel, match))


def filter_present(
    df: DataFrame, column: str, sentinel: str = SENTINEL, match: str = "contains"
) -> DataFrame:
    """Return rows where ``column`` is present, the exact complement of ``filter_missing``."""
    return df.where(~is_missing(col(column), sentinel, match))


def missing_counts(
    df: DataFrame,
    column: str,
    sentinel: str = SENTINEL,
    rules: Sequence[str] = MATCH_RULES,
) -> DataFrame:
    """Compute ``n_missing`` and ``n_present`` for each ``match_rule`` in a single pass."""
    rule_counts = []
    for rule in rules:
        n_missing = count_if(is_missing(col(column), sentinel, rule))
        rule_counts.append(
            struct(
                lit(rule).alias("match_rule"),
                n_missing.alias("n_missing"),
                (count("*") - n_missing).alias("n_present"),
            )
        )
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))


def missing_percent(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    sentinel: str = SENTINEL,
    match: str = "contains",
) -> DataFrame:
    """Compute the percentage of missing values per group, or null if there are no rows.

    ``pct_floor`` is rounded down to a whole number, and ``pct`` is rounded half up to two decimal
    places. Both use integer arithmetic to avoid floating-point rounding errors.
    """
    counts = df.groupBy(*by).agg(
        count("*").alias("total_records"),
        count_if(is_missing(col(column), sentinel, match)).alias("n_missing"),
    )
    pct_floor = expr("100 * n_missing div nullif(total_records, 0)")
    basis_points = expr(
        "(20000 * n_missing + total_records) div nullif(2 * total_records, 0)"
    )
    return counts.withColumns(
        {"pct_floor": pct_floor.cast("double"), "pct": basis_points / 100}
    )
