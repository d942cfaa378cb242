"""The six-metric device report, computed for a table, per raw file or by market segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    stack,
    when,
)

from fieldtally.functions.aggregates import count_distinct_with_null
from fieldtally.functions.missing import is_missing
from fieldtally.operators.lines import (
    record_lines,
    select_fields,
    repartition_lines,
    with_fields,
)

# The first five fields of a device file, in order, regardless of their header names.
DEVICE_COLUMNS = ("handle", "device_id", "device_type", "device_os", "country")

# Maps each distinct-count metric to its source column.
DISTINCT_METRICS = {
    "num_unique_deviceid": "device_id",
    "num_unique_devicetypes": "device_type",
    "num_unique_deviceos": "device_os",
    "num_unique_dev_country": "country",
}
REPORT_METRICS = ("total_records", "num_uniq_handles", *DISTINCT_METRICS)
REPORT_SCHEMA = ", ".join(f"{metric} BIGINT" for metric in REPORT_METRICS)


def device_report(devices: DataFrame) -> DataFrame:
    """Build a single-row report from a table with the ``DEVICE_COLUMNS``.

    ``num_uniq_handles`` counts rows that have a handle and is not a distinct count. The name is
    kept because downstream consumers depend on it.
    """
    return devices.agg(*_report_aggregations())


def build_file_reports(lines: DataFrame) -> DataFrame:
    """Build a report per raw file with at least five fields on each line. Headers count as data."""
    reports = (
        parse_device_fields(repartition_lines(lines))
        .groupBy("file_id")
        .agg(*_report_aggregations(), F.min("n_fields").alias("narrowest"))
    )
    return reports.where(col("narrowest") >= len(DEVICE_COLUMNS)).drop("narrowest")


def build_segment_report(devices: DataFrame) -> DataFrame:
    """Compute exact counts by country and device type, by each dimension alone, and overall.

    Values are deduplicated at the finest grain and then repartitioned by value, with at most one
    row per value and segment. Rolling up to coarser levels needs no further shuffle of values.
    """
    dimensions = ["country", "device_type"]
    handle_or_null = when(~is_missing(col("handle")), col("handle"))
    counted_fields = array(handle_or_null, "device_id", "device_os")
    counts = (
        devices.select(*dimensions, posexplode(counted_fields).alias("field", "value"))
        .groupBy(*dimensions, "field", "value")
        .agg(count("*").alias("n"))
        .repartition("field", "value")
    )
    grouping_sets = {
        "country_type": dimensions,
        "country": ["country"],
        "type": ["device_type"],
        "all": [],
    }
    stack_args = [
        arg
        for level, group_cols in grouping_sets.items()
        for arg in (
            lit(level),
            *(name if name in group_cols else lit(None) for name in dimensions),
        )
    ]
    segment_keys = stack(lit(len(grouping_sets)), *stack_args).alias(
        "segment", *dimensions
    )
    is_handle, is_device, is_os = (col("field") == index for index in range(3))
    is_null = col("value").isNull()
    total_records = F.sum(when(is_handle, col("n")))
    n_missing = F.sum(when(is_handle & is_null, col("n")).otherwise(0))
    return (
        counts.select(segment_keys, "field", "value", "n")
        .groupBy("segment", *dimensions, "field", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("segment", *dimensions)
        .agg(
            total_records.alias("total_records"),
            n_missing.alias("n_missing"),
            (100 * n_missing / total_records).alias("pct_missing"),
            count_if(is_handle & ~is_null).alias("n_handles"),
            count_if(is_device).alias("n_devices"),
            count_if(is_os).alias("n_systems"),
        )
    )


def parse_device_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``n_fields`` and the ``DEVICE_COLUMNS``; missing fields are null."""
    return select_fields(
        with_fields(lines), dict(enumerate(DEVICE_COLUMNS)), strict=False
    )


def validate_device_lines(lines: DataFrame) -> DataFrame:
    """Mark non-header lines ``accepted`` if they match the header's field count (at least five).

    Accepted lines populate the ``DEVICE_COLUMNS``; rejected lines keep their ``raw_line`` instead.
    """
    parsed = parse_device_fields(
        record_lines(lines).withColumn("raw_line", col("line"))
    )
    n_fields = col("n_fields")
    is_accepted = col("accepted")
    has_valid_width = (n_fields >= len(DEVICE_COLUMNS)) & (
        n_fields == col("header_width")
    )
    return parsed.withColumn("accepted", has_valid_width).select(
        "file_id",
        "line_no",
        is_accepted,
        *(when(is_accepted, col(name)).alias(name) for name in DEVICE_COLUMNS),
        when(~is_accepted, col("raw_line")).alias("raw_line"),
    )


def _report_aggregations() -> list[Column]:
    return [
        count("*").alias("total_records"),
        count_if(~is_missing(col("handle"))).alias("num_uniq_handles"),
        *(
            count_distinct_with_null(col(column)).alias(metric)
            for metric, column in DISTINCT_METRICS.items()
        ),
    ]
