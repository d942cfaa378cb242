"""Device reports built from the uploaded device files and the device event feed."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.current_devices import CurrentDevices
from fieldtally.jobs.device_load import DeviceTable
from fieldtally.jobs.device_sketches import DeviceSketches
from fieldtally.models.device_types import impute_types
from fieldtally.operators import device_activity, device_owners, frequencies
from fieldtally.operators import device_report as reports
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.devices import DeviceReportStream


def device_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw device files and return the stored table, including quarantined rows."""
    devices = DeviceTable(spark, new_scratch_path(spark, "device-load"))
    devices.load(read_table(spark, data_dir, "device_lines"))
    return devices.table.read().drop("raw_line")


DEVICE_TABLE_LOAD_SQL = f"""
WITH {sql.DEVICE_FILE_ROWS}
SELECT file_id, line_no, len(f) >= 5 AND len(f) = header_width AS accepted,
       if(accepted, f[1], NULL) AS handle, if(accepted, f[2], NULL) AS device_id,
       if(accepted, f[3], NULL) AS device_type, if(accepted, f[4], NULL) AS device_os,
       if(accepted, f[5], NULL) AS country
FROM device_rows
"""


def device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six device report metrics over every row of the feed."""
    return reports.device_report(_read_device_records(spark, data_dir))


DEVICE_REPORT_SQL = f"SELECT {sql.REPORT_METRICS} FROM device_records"


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's device report as a single JSON document."""
    return frequencies.row_to_json(device_report(spark, data_dir))


REPORT_JSON_SQL = (
    f"SELECT to_json(report)::VARCHAR AS result FROM ({DEVICE_REPORT_SQL}) report"
)


def device_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device report with a stream that deduplicates records."""
    store_path = new_scratch_path(spark, "device-report-stream")
    stream = DeviceReportStream(spark, f"{store_path}/inbox", store_path)
    return stream.backfill(
        device_records=split_into_batches(
            _read_device_records(spark, data_dir), "received_at"
        )
    )


DISTINCT_RECORDS_REPORT_SQL = f"""
SELECT {sql.REPORT_METRICS} FROM (SELECT DISTINCT * FROM device_records)
"""


def counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON object per country, mapping operating systems to record counts."""
    os_records = _read_device_records(spark, data_dir).dropna(subset="device_os")
    counts = frequencies.count_by(os_records, "country", "device_os")
    return frequencies.pairs_to_json(counts, "device_os", "n", by=["country"])


COUNTS_JSON_SQL = """
SELECT country, '{' || string_agg(to_json(device_os) || ':' || n, ',' ORDER BY device_os) || '}'
       AS result
FROM (SELECT country, device_os, count(*) AS n
      FROM device_records WHERE device_os IS NOT NULL GROUP BY ALL)
GROUP BY country
"""


def device_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, missing handles and distinct values by country and type, with subtotals."""
    return reports.build_segment_report(_read_device_records(spark, data_dir))


DEVICE_REPORT_BY_SEGMENT_SQL = f"""
SELECT ['country_type', 'country', 'type', 'all'][grouping(country, device_type) + 1] AS segment,
       country, device_type, count(*) AS total_records,
       count(*) FILTER ({sql.MISSING_HANDLE}) AS n_missing,
       100 * n_missing / total_records AS pct_missing,
       count(DISTINCT handle) FILTER (NOT {sql.MISSING_HANDLE}) AS n_handles,
       count(DISTINCT [device_id]) AS n_devices, count(DISTINCT [device_os]) AS n_systems
FROM device_records GROUP BY CUBE (country, device_type) HAVING count(*) > 0
"""


def devices_per_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of devices per owner, counting owners with multiple device types."""
    return device_owners.devices_per_handle(_read_device_records(spark, data_dir))


DEVICES_PER_HANDLE_SQL = f"""
SELECT n_devices, count(*) AS n_handles, count(*) FILTER (n_types > 1) AS n_multi_type
FROM (
    SELECT count(DISTINCT device_id) AS n_devices,
           count(DISTINCT nullif(device_type, '')) AS n_types
    FROM device_records WHERE device_id <> '' AND {sql.KNOWN_HANDLE} GROUP BY handle
)
GROUP BY n_devices
"""


def device_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with conflicting owner, type or country values."""
    return device_owners.find_conflicting_devices(_read_device_records(spark, data_dir))


DEVICE_CONFLICTS_SQL = f"""
SELECT device_id, count(DISTINCT record_id) AS n_records,
       count(DISTINCT handle) FILTER ({sql.KNOWN_HANDLE}) AS n_handles,
       count(DISTINCT nullif(device_type, '')) AS n_types,
       count(DISTINCT nullif(country, '')) AS n_countries
FROM device_records WHERE device_id <> ''
GROUP BY device_id HAVING n_handles > 1 OR n_types > 1 OR n_countries > 1
"""


def device_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device ownership change, with the first record showing the new owner."""
    return device_owners.find_ownership_changes(_read_device_records(spark, data_dir))


DEVICE_HANDOVERS_SQL = f"""
SELECT device_id, record_id, coalesce(seen_at, received_at) AS changed_at, handle,
       lag(handle) OVER (PARTITION BY device_id ORDER BY changed_at, record_id) AS prev_handle,
       count(DISTINCT handle) OVER (PARTITION BY device_id) > 20 AS placeholder
FROM (SELECT DISTINCT * FROM device_records WHERE device_id <> '' AND {sql.KNOWN_HANDLE})
QUALIFY prev_handle <> handle
"""


def device_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whitespace and case variants that inflate report counts, with their canonical form."""
    return frequencies.find_spelling_variants(
        _read_device_records(spark, data_dir), reports.DEVICE_COLUMNS
    )


DEVICE_SPELLING_VARIANTS_SQL = """
WITH counts AS (
    SELECT column_name, value, count(*) AS n, trim(value, ' ') AS spelling,
           CASE spelling WHEN lower(spelling) THEN 1 WHEN upper(spelling) THEN 2 END AS casing
    FROM (UNPIVOT device_records ON handle, device_id, device_type, device_os, country
          INTO NAME column_name VALUE value)
    GROUP BY column_name, value
),
weighted AS (
    SELECT *, sum(n) OVER (PARTITION BY column_name, spelling)
              * sum(n) OVER (PARTITION BY column_name, casing) AS weight
    FROM counts
)
SELECT column_name, value, n, first(spelling) OVER alike AS usual_value FROM weighted
WINDOW alike AS (PARTITION BY column_name, lower(spelling) ORDER BY weight DESC, spelling)
QUALIFY value <> usual_value
"""


def device_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in three batches and return the current row for each device."""
    devices = CurrentDevices(spark, new_scratch_path(spark, "current-devices"))
    for batch in split_into_batches(
        _read_device_records(spark, data_dir), "received_at"
    ):
        devices.apply(batch)
    return devices.read()


CURRENT_DEVICES_SQL = f"""
SELECT device_id,
       last(handle ORDER BY seen, record_id) FILTER ({sql.KNOWN_HANDLE}) AS handle,
       last(device_type ORDER BY seen, record_id) FILTER (device_type IS NOT NULL) AS device_type,
       last(device_os ORDER BY seen, record_id) FILTER (device_os IS NOT NULL) AS device_os,
       last(country ORDER BY seen, record_id) FILTER (country IS NOT NULL) AS country,
       min(seen) AS first_seen, max(seen) AS last_seen, count(DISTINCT record_id) AS n_records
FROM (SELECT *, coalesce(seen_at, received_at) AS seen FROM device_records WHERE device_id <> '')
GROUP BY device_id
"""


def device_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile device presence and ownership between the files and the feed."""
    lines = read_table(spark, data_dir, "device_lines")
    return device_owners.reconcile_sources(lines, _read_device_records(spark, data_dir))


DEVICE_SOURCE_RECONCILE_SQL = f"""
WITH {sql.DEVICE_FILE_ROWS},
files AS (
    SELECT device_id, count(*) AS n, list(DISTINCT handle) FILTER ({sql.KNOWN_HANDLE}) AS owners
    FROM (SELECT f[1] AS handle, f[2] AS device_id FROM device_rows WHERE len(f) >= 5)
    WHERE device_id <> '' GROUP BY device_id
),
feed AS (
    SELECT device_id, count(DISTINCT record_id) AS n,
           list(DISTINCT handle) FILTER ({sql.KNOWN_HANDLE}) AS owners
    FROM device_records WHERE device_id <> '' GROUP BY device_id
)
SELECT device_id, coalesce(files.n, 0) AS n_lines, coalesce(feed.n, 0) AS n_records,
       CASE WHEN feed.n IS NULL THEN 'files' WHEN files.n IS NULL THEN 'feed' ELSE 'both' END
           AS presence,
       list_has_any(files.owners, feed.owners) AS handles_agree
FROM files FULL JOIN feed USING (device_id)
"""


def device_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and cumulative distinct devices per day."""
    return device_activity.daily_growth(_read_device_records(spark, data_dir))


DEVICE_GROWTH_DAILY_SQL = """
WITH sightings AS (
    SELECT device_id, coalesce(seen_at, received_at)::DATE AS day,
           min(day) OVER (PARTITION BY device_id) AS first_day
    FROM device_records WHERE device_id <> ''
)
SELECT day, count(DISTINCT device_id) AS n_active,
       count(DISTINCT device_id) FILTER (day = first_day) AS n_new,
       (SELECT count(DISTINCT device_id) FROM sightings earlier WHERE earlier.day <= s.day)
           AS n_total
FROM sightings s GROUP BY day
"""


def rolling_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct devices per country from stored daily sketches."""
    sketches = DeviceSketches(spark, new_scratch_path(spark, "device-sketches"))
    sketches.apply(_read_device_records(spark, data_dir))
    return sketches.estimates(days=7).withColumnRenamed("approx_period", "approx_week")


def device_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group handles into connected components via shared devices, to count distinct owners."""
    return device_owners.group_linked_handles(_read_device_records(spark, data_dir))


def device_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing device types, and predict types on a holdout set for evaluation."""
    return impute_types(_read_device_records(spark, data_dir))


def _read_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_records")
