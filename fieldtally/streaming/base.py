"""Shared streaming logic: startup, checkpoint recovery, backfills and new-key detection."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldtally.session import default_settings
from fieldtally.sinks.folders import is_mounted
from fieldtally.sinks.keyed_table import KeyedTable

_STREAMING = "spark.sql.streaming"
_SPARK_CLASSES = "org.apache.spark.sql.execution.streaming"


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``INBOX/TABLE`` to tables under ``store``.

    The checkpoint is also kept under ``store``, so a new job using the same directories resumes
    where the previous one stopped.
    """

    name: str

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        self.spark = spark
        self.inbox = inbox
        self.store = store

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer and configure its sink, without starting the query."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        checkpoint_dir = f"{self.store}/checkpoints/{self.name}"
        writer = self._writer().option("checkpointLocation", checkpoint_dir)
        settings = _default_stream_settings(
            self.spark, checkpoint_dir, runs_once="availableNow" in trigger
        )
        # A streaming query copies the session config when it starts.
        with default_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, **batches_by_table: Sequence[DataFrame]) -> DataFrame:
        """Replay each input table's history batch by batch and return the committed output."""
        for batch_dfs in zip(*batches_by_table.values(), strict=True):
            for table_name, batch_df in zip(batches_by_table, batch_dfs):
                batch_df.write.mode("append").parquet(f"{self.inbox}/{table_name}")
            self.catch_up()
        return self.read()


def aggregate_key_updates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each micro-batch's keys with ``is_new`` and running aggregates, in update mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side first. A key is new if its first and latest micro-batch are the same.
    The current timestamp identifies a micro-batch and is restored on retry.
    """
    is_new = (F.min("_batch") == F.max("_batch")).alias("is_new")
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )


def foreach_batch_idempotent(
    updates_df: DataFrame, table: KeyedTable, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_fn`` for each micro-batch, skipping retries already committed to ``table``.

    As its last step, ``write_fn`` must commit to that table with the batch ID it receives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.last_batch()
        if last_batch_id is None or batch_id > last_batch_id:
            write_fn(batch_df, batch_id)
        else:
            # The state store advances only if the batch is evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _default_stream_settings(
    spark: SparkSession, checkpoint_dir: str, runs_once: bool
) -> dict[str, str]:
    """Return the default streaming settings, which apply unless the session overrides them."""
    # Exact counts keep state for every value ever seen, so use RocksDB rather than the heap.
    # No-data micro-batches are disabled: no job emits rows when only the watermark advances.
    rocksdb_provider = f"{_SPARK_CLASSES}.state.RocksDBStateStoreProvider"
    settings = {
        f"{_STREAMING}.stateStore.providerClass": rocksdb_provider,
        f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        f"{_STREAMING}.noDataMicroBatches.enabled": "false",
    }
    if runs_once:
        # Open state stores hold native memory, and their background work can crash an exiting JVM.
        settings[f"{_STREAMING}.stateStore.unloadOnCommit"] = "true"
    if is_mounted(spark, checkpoint_dir):
        # Renames are atomic on a mounted filesystem, and the default manager forks for each one.
        manager_class = (
            f"{_SPARK_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings[f"{_STREAMING}.checkpointFileManagerClass"] = manager_class
    if spark.sparkContext.master.startswith("local"):
        # Each partition gets its own state store, and Spark's default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
