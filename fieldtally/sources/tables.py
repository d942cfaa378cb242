"""Schemas and readers for the service's tables, stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"

SCHEMAS = {
    "uploads": "file_id BIGINT, file_name STRING, file_type STRING, uploaded_at TIMESTAMP_NTZ",
    "csv_lines": LINES_SCHEMA,
    "device_lines": LINES_SCHEMA,
    "txt_lines": LINES_SCHEMA,
    "export_files": "file_id BIGINT, body STRING",
    "device_records": (
        "record_id BIGINT, handle STRING, device_id STRING, device_type STRING, "
        "device_os STRING, country STRING, seen_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "task_requests": "task_id STRING, job_type STRING, file_id BIGINT, submitted_at TIMESTAMP_NTZ",
    "status_updates": (
        "task_id STRING, seq BIGINT, sent_at TIMESTAMP_NTZ, progress INT, total INT, "
        "status STRING, start_time TIMESTAMP_NTZ, result STRING"
    ),
    "task_states": "task_id STRING, state STRING, info STRING",
    "status_polls": "poll_id BIGINT, task_id STRING, polled_at TIMESTAMP_NTZ",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its schema from ``SCHEMAS``, or infer one if it is not listed."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_line_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all tables that use ``LINES_SCHEMA``, keyed by table name."""
    table_names = [name for name, schema in SCHEMAS.items() if schema == LINES_SCHEMA]
    return {name: read_table(spark, data_dir, name) for name in table_names}


def read_inbox(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``INBOX/NAME``, using that service table's schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{inbox}/{name}")
