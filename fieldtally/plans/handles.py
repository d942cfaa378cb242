"""Queries that detect, measure, model and backfill missing handles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.functions.delimited import field_at
from fieldtally.models.missing_handles import score_held_out
from fieldtally.operators import missing
from fieldtally.operators.device_owners import backfill_handles
from fieldtally.operators.device_report import DEVICE_COLUMNS
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.devices import MissingRateStream


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device records whose handle is missing."""
    records = _read_device_records(spark, data_dir).select("record_id", *DEVICE_COLUMNS)
    return missing.filter_missing(records, "handle")


FILTER_MISSING_SQL = f"""
SELECT * EXCLUDE (seen_at, received_at) FROM device_records WHERE {sql.MISSING_HANDLE}
"""


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device records whose handle is present."""
    records = _read_device_records(spark, data_dir).select("record_id", *DEVICE_COLUMNS)
    return missing.filter_present(records, "handle")


FILTER_PRESENT_SQL = f"""
SELECT * EXCLUDE (seen_at, received_at) FROM device_records WHERE NOT {sql.MISSING_HANDLE}
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with and without a handle, under both substring and exact sentinel matching."""
    return missing.missing_counts(_read_device_records(spark, data_dir), "handle")


MISSING_COUNTS_SQL = f"""
SELECT 'contains' AS match_rule, count(*) FILTER ({sql.MISSING_HANDLE}) AS n_missing,
       count(*) FILTER (NOT {sql.MISSING_HANDLE}) AS n_present
FROM device_records
UNION ALL
SELECT 'equals', count(*) FILTER (handle IS NULL OR handle = '-1'), count(*) FILTER (handle <> '-1')
FROM device_records
"""


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device file's percentage of lines whose first field is a missing handle."""
    lines = read_table(spark, data_dir, "device_lines")
    handles = lines.withColumn("handle", field_at(col("line"), 0))
    return missing.missing_percent(handles, "handle", by=["file_id"])


MISSING_PERCENT_SQL = """
SELECT file_id, count(*) AS total_records,
       count(*) FILTER (contains(split_part(line, ',', 1), '-1')) AS n_missing,
       (100 * n_missing // total_records)::DOUBLE AS pct_floor,
       ((100000 * n_missing // total_records + 5) // 10) / 100 AS pct
FROM device_lines GROUP BY file_id
"""


def missing_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly missing-handle rate in a stream, excluding late and future-dated records."""
    store_path = new_scratch_path(spark, "missing-rate-stream")
    stream = MissingRateStream(spark, f"{store_path}/inbox", store_path)
    return stream.backfill(
        device_records=split_into_batches(
            _read_device_records(spark, data_dir), "received_at"
        )
    )


HOURLY_MISSING_RATE_SQL = f"""
SELECT date_trunc('hour', seen_at) AS hour_start, count(*) AS total_records,
       count(*) FILTER ({sql.MISSING_HANDLE}) AS n_missing,
       100 * n_missing / total_records AS pct_missing
FROM (SELECT DISTINCT * FROM device_records)
WHERE seen_at BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS
GROUP BY hour_start
"""


def handle_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing handles from the device's other records when it has exactly one owner."""
    return backfill_handles(_read_device_records(spark, data_dir))


HANDLE_BACKFILL_SQL = f"""
WITH owners AS (
    SELECT device_id, count(DISTINCT handle) AS n, min(handle) AS owner
    FROM device_records WHERE device_id <> '' AND {sql.KNOWN_HANDLE} GROUP BY device_id
)
SELECT DISTINCT record_id, device_id, coalesce(n, 0) AS n_candidates,
       if(n = 1, owner, NULL) AS filled_handle
FROM device_records LEFT JOIN owners USING (device_id) WHERE NOT {sql.KNOWN_HANDLE}
"""


def missing_handle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a missing handle for each held-out device record."""
    return score_held_out(_read_device_records(spark, data_dir))


def _read_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_records")
