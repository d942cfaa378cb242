"""Current-state table with one row per device, updated incrementally from device sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from fieldtally.functions.aggregates import plus, versioned_value
from fieldtally.functions.missing import is_non_empty, known_handle_or_null
from fieldtally.operators.device_owners import event_time
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sinks.ledger import DayPartitionedTable
from fieldtally.sources.tables import SCHEMAS

_LATEST_FIELDS = ("handle", "device_type", "device_os", "country")
_VERSIONED_VALUE_TYPE = "STRUCT<time: TIMESTAMP_NTZ, record_id: BIGINT, value: STRING>"
_SCHEMA = (
    f"device_id STRING, {', '.join(f'{name} {_VERSIONED_VALUE_TYPE}' for name in _LATEST_FIELDS)}, "
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, n_records BIGINT"
)


def sightings_ledger(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the deduplicated ledger, partitioned by first arrival day and ``quarantined``."""
    schema = f"{SCHEMAS['device_records']}, quarantined BOOLEAN"
    return DayPartitionedTable(
        spark, path, schema, "record_id", "received_at", partition_by="quarantined"
    )


def read_quarantined_sightings(ledger: DayPartitionedTable) -> DataFrame:
    """Read the sightings in a ledger's quarantine partitions."""
    return (
        ledger.read().where("quarantined").select(*ledger.columns).drop("quarantined")
    )


class CurrentDevices:
    """The device table in ``STORE/current_devices``, and the ledger of sightings behind it.

    A batch is first reduced to the records the ledger lacks, and those are added to the ledger.
    The device table then takes in whatever the ledger gained since its own last write. A record
    is thus counted once, whether it is delivered again or the job stops between the two writes.
    """

    def __init__(self, spark: SparkSession, store: str):
        path = f"{store}/current_devices"
        self.devices = KeyedTable(spark, path, _SCHEMA, "device_id", bucketed=True)
        self.ledger = sightings_ledger(spark, f"{store}/sightings")

    def apply(self, records: DataFrame) -> None:
        """Upsert a batch of sightings, which may include late or duplicate records."""
        self.ledger.add(
            records.withColumn("quarantined", ~is_non_empty(col("device_id")))
        )

        pending = self.ledger.written_since(self.devices.last_batch()).where(
            "NOT quarantined"
        )
        merge_funcs = dict.fromkeys([*_LATEST_FIELDS, "last_seen"], greatest)
        merge_funcs |= {"first_seen": least, "n_records": plus}
        self.devices.merge(
            _aggregate_by_device(pending), merge_funcs, batch=self.ledger.version()
        )

    def read(self) -> DataFrame:
        """Return each device's latest known values, first and last seen times, and record count."""
        return self.devices.read().withColumns(
            {n: col(n)["value"] for n in _LATEST_FIELDS}
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated records that have no device ID."""
        return read_quarantined_sightings(self.ledger)


def _aggregate_by_device(records: DataFrame) -> DataFrame:
    order = col("time"), col("record_id")
    return (
        records.withColumns(
            {"time": event_time(), "handle": known_handle_or_null(col("handle"))}
        )
        .groupBy("device_id")
        .agg(
            *(
                F.max(versioned_value(col(name), *order)).alias(name)
                for name in _LATEST_FIELDS
            ),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            count("*").alias("n_records"),
        )
    )
