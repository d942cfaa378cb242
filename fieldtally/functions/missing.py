"""Missing-value handling. The predicates never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Placeholder that source systems write for unknown values.
SENTINEL = "-1"
MATCH_RULES = ("contains", "equals")


def is_missing(
    value: Column, sentinel: str = SENTINEL, match: str = "contains"
) -> Column:
    """Check whether a value is null or matches the sentinel.

    ``contains`` is a substring match, so ``u-12`` also counts as missing. The device report
    metrics are defined that way; ``equals`` requires an exact match.
    """
    if match not in MATCH_RULES:
        raise ValueError(f"match must be one of {MATCH_RULES}, not {match!r}")
    return value.isNull() | (
        value.contains(sentinel) if match == "contains" else value == sentinel
    )


def is_non_empty(value: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return value.isNotNull() & (value != "")


def null_if_empty(value: Column) -> Column:
    """Replace empty strings with null."""
    return when(value != "", value)


def is_known_handle(handle: Column) -> Column:
    """Check whether a handle identifies an owner, meaning it is neither empty nor missing."""
    return is_non_empty(handle) & ~is_missing(handle)


def known_handle_or_null(handle: Column) -> Column:
    """Replace empty or missing handles with null."""
    return when(is_known_handle(handle), handle)
