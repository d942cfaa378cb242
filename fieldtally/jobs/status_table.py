"""Persistent table of task status records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from fieldtally.functions.aggregates import versioned_value
from fieldtally.operators.status import STATUS_FIELDS, lookup_records
from fieldtally.sinks.keyed_table import KeyedTable

_SCHEMA = """
    task_id STRING,
    last_seq BIGINT,
    progress STRUCT<seq: BIGINT, value: INT>,
    total STRUCT<seq: BIGINT, value: INT>,
    status STRUCT<seq: BIGINT, value: STRING>,
    start_time STRUCT<seq: BIGINT, value: TIMESTAMP_NTZ>,
    result STRUCT<seq: BIGINT, value: STRING>
"""


def merge_patches(patches: DataFrame) -> DataFrame:
    """Aggregate patches into one row per task, matching the table's storage schema."""
    latest_fields = (
        F.max(versioned_value(col(name), col("seq"))).alias(name)
        for name in STATUS_FIELDS
    )
    return patches.groupBy("task_id").agg(
        F.max("seq").alias("last_seq"), *latest_fields
    )


class StatusTable:
    """Table with one status record per task, stored in ``STORE/status``.

    Each field is versioned with the ``seq`` of the patch that set it. A late-arriving patch
    therefore only updates fields that no newer patch has set, and applying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark, f"{store}/status", _SCHEMA, "task_id", bucketed=True
        )

    def apply(self, patches: DataFrame) -> None:
        """Upsert a batch of patches, inserting new tasks and updating existing ones."""
        merge_functions = dict.fromkeys(["last_seq", *STATUS_FIELDS], greatest)
        self.table.merge(merge_patches(patches), merge_functions)

    def put(self, records: DataFrame) -> None:
        """Overwrite entire records unconditionally. Expects one patch per task."""
        fields = {
            name: versioned_value(col(name), col("seq")) for name in STATUS_FIELDS
        }
        self.table.replace(records.withColumns({"last_seq": col("seq"), **fields}))

    def read(self) -> DataFrame:
        """Return the current records, with the highest applied ``seq`` in ``last_seq``."""
        return _strip_versions(self.table.read())

    def read_for(self, tasks: DataFrame) -> DataFrame:
        """Return the records for the given tasks, scanning only their buckets."""
        return lookup_records(
            _strip_versions(self.table.read_for(tasks)), "task_id", tasks
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the records written after a table version, without scanning older ones."""
        return _strip_versions(self.table.written_since(version))


def _strip_versions(versioned_df: DataFrame) -> DataFrame:
    return versioned_df.withColumns(
        {name: col(name)["value"] for name in STATUS_FIELDS}
    )
