"""Task queue jobs that validate requests, requeue unfinished tasks and index results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldtally.operators.reported_results import unpack_results
from fieldtally.operators.tasks import find_unfinished_tasks, validate_requests
from fieldtally.sinks.commits import CommitFolder
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sources.tables import SCHEMAS


def validate_and_store_requests(
    requests: DataFrame,
    uploads: DataFrame,
    line_tables: Mapping[str, DataFrame],
    store: str,
) -> DataFrame:
    """Deduplicate and validate requests, upsert them into ``STORE/requests``, and return the rows.

    Valid requests go to the ``accepted=true`` partition; the other partition is the quarantine.
    """
    schema = f"{SCHEMAS['task_requests']}, n_deliveries BIGINT, verdict STRING, accepted BOOLEAN"
    table = KeyedTable(
        requests.sparkSession,
        f"{store}/requests",
        schema,
        "task_id",
        partition_by="accepted",
    )
    validated = validate_requests(requests, uploads, line_tables)
    previous_version = table.version()
    table.replace(validated.withColumn("accepted", col("verdict") == "ok"))
    return table.written_since(previous_version)


def requeue_unfinished(
    requests: DataFrame, updates: DataFrame, states: DataFrame, store: str
) -> DataFrame:
    """Write the requests that need a retry to ``STORE/requeued`` and return them.

    Each call overwrites the previous list.
    """
    spark = requests.sparkSession
    unfinished = find_unfinished_tasks(requests, updates, states)
    path = CommitFolder(spark, f"{store}/requeued").publish(
        unfinished.write.format("parquet"), True
    )
    return spark.read.schema(unfinished.schema).parquet(path)


def index_results(records: DataFrame, store: str) -> KeyedTable:
    """Explode each status record's JSON result into rows in ``STORE/result_entries``.

    Entries go to the ``valid=true`` partition; the other partition quarantines malformed results.
    """
    schema = "task_id STRING, name STRING, n BIGINT, raw_result STRING, valid BOOLEAN"
    table = KeyedTable(
        records.sparkSession,
        f"{store}/result_entries",
        schema,
        "task_id",
        partition_by="valid",
    )
    table.replace(unpack_results(records), keys=records)
    return table
