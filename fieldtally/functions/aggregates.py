"""Custom aggregates, composed of Spark built-ins that support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    count_if,
    max_by,
    pmod,
    stddev_samp,
    struct,
    when,
)

# Offsets within a range of this size are well within the exact integer range of a double.
_MAX_EXACT_RANGE = 10**12


def count_distinct_with_null(value: Column) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(value) + (count_if(value.isNull()) > 0).cast("bigint")


def last_non_null(value: Column, order: Column) -> Column:
    """Return the non-null value with the greatest ``order``, or null if there is none."""
    return max_by(value, when(value.isNotNull(), order))


def versioned_value(value: Column, *order: Column) -> Column:
    """Return ``struct(*order, value)``, or null if the value is null.

    The maximum of these structs holds the latest non-null value. It retains the ordering columns,
    so it can be merged with late or out-of-order values.
    """
    return when(value.isNotNull(), struct(*order, value.alias("value")))


def plus(left: Column, right: Column) -> Column:
    """Add two partial totals. If either is null, return the other."""
    return coalesce(left + right, left, right)


def integer_stddev(value: Column) -> Column:
    """Return the sample standard deviation of 64-bit integers, avoiding precision loss.

    Large, closely spaced values differ only in digits that a double cannot represent. If all
    values fall in one fixed-width bucket, their offsets within that bucket are used instead.
    Buckets shifted by half a width are also tried, for values that straddle a boundary.
    """
    min_value, max_value = F.min(value), F.max(value)
    offset_stddevs = [
        when(
            pmod(min_value + shift, _MAX_EXACT_RANGE) + (max_value - min_value)
            < _MAX_EXACT_RANGE,
            stddev_samp(pmod(value + shift, _MAX_EXACT_RANGE)),
        )
        for shift in (0, _MAX_EXACT_RANGE // 2)
    ]
    return coalesce(*offset_stddevs, stddev_samp(value))
