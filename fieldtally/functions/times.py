"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert to a zoned timestamp, which
shifts times that fall in a daylight-saving gap. These expressions stay in UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))
