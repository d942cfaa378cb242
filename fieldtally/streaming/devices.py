"""Streaming metrics over device sightings, whose source may deliver duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, when
from pyspark.sql.streaming import DataStreamWriter

from fieldtally.functions.aggregates import plus
from fieldtally.functions.missing import is_missing
from fieldtally.functions.times import hour_start
from fieldtally.jobs.current_devices import read_quarantined_sightings, sightings_ledger
from fieldtally.operators.device_report import (
    DISTINCT_METRICS,
    REPORT_METRICS,
    REPORT_SCHEMA,
)
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sources.tables import read_inbox
from fieldtally.streaming.base import (
    StreamJob,
    aggregate_key_updates,
    foreach_batch_idempotent,
)


class DeviceReportStream(StreamJob):
    """Maintains the six-metric report over ``device_records``, deduplicated by record ID.

    Structured Streaming does not support distinct counts. Instead, all six metrics count first
    occurrences of a record ID or column value, so they share one stateful aggregation. State
    never expires, because a record may be redelivered at any time.
    """

    name = "live_device_report"

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        schema = f"report STRING, {REPORT_SCHEMA}"
        self.table = KeyedTable(spark, f"{store}/{self.name}", schema, "report")

    def read(self) -> DataFrame:
        return self.table.read().select(*REPORT_METRICS)

    def _writer(self) -> DataStreamWriter:
        record_kind = when(is_missing(col("handle")), "unowned").otherwise("owned")
        stack_args = [record_kind, col("record_id").cast("string")]
        for column in DISTINCT_METRICS.values():
            stack_args += [lit(column), col(column)]
        unpivoted_df = read_inbox(self.spark, self.inbox, "device_records").select(
            stack(lit(len(stack_args) // 2), *stack_args).alias("kind", "value")
        )
        return foreach_batch_idempotent(
            aggregate_key_updates(unpivoted_df, ["kind", "value"]),
            self.table,
            self._store,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        kinds = {"total_records": ["owned", "unowned"], "num_uniq_handles": ["owned"]}
        kinds |= {metric: [column] for metric, column in DISTINCT_METRICS.items()}
        increments_df = batch_df.where("is_new").agg(
            lit(self.name).alias("report"),
            *(
                count_if(col("kind").isin(kinds[name])).alias(name)
                for name in REPORT_METRICS
            ),
        )
        self.table.merge(
            increments_df, dict.fromkeys(REPORT_METRICS, plus), batch=batch_id
        )


class MissingRateStream(StreamJob):
    """Maintains the percentage of ``device_records`` missing a handle, per event-time hour.

    Records whose ``seen_at`` is null or more than ``max_clock_skew`` from ``received_at`` are
    quarantined. Deduplication uses a ledger partitioned by first arrival date instead of a
    watermark, so every record is counted or quarantined however late it arrives. The metrics are
    updated from ledger rows written since their own last commit, which makes retries idempotent.
    """

    name = "live_missing_rates"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        max_clock_skew: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, inbox, store)
        self.max_clock_gap = max_clock_skew
        schema = "hour_start TIMESTAMP_NTZ, total_records BIGINT, n_missing BIGINT"
        self.table = KeyedTable(spark, f"{store}/{self.name}", schema, "hour_start")
        self.ledger = sightings_ledger(spark, f"{store}/rated_sightings")

    def read(self) -> DataFrame:
        pct_missing = 100 * col("n_missing") / col("total_records")
        return self.table.read().withColumn("pct_missing", pct_missing)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, deduplicated."""
        return read_quarantined_sightings(self.ledger)

    def _writer(self) -> DataStreamWriter:
        seen_at = col("seen_at")
        received_at = col("received_at")
        has_valid_time = seen_at.isNotNull() & (
            F.abs(seen_at - received_at) <= self.max_clock_gap
        )
        records_df = read_inbox(self.spark, self.inbox, "device_records")
        records_df = records_df.withColumn("quarantined", ~has_valid_time)
        return records_df.writeStream.foreachBatch(
            lambda batch_df, _: self._store(batch_df)
        )

    def _store(self, batch_df: DataFrame) -> None:
        self.ledger.add(batch_df)
        n_missing = count_if(is_missing(col("handle"))).alias("n_missing")
        increments_df = (
            self.ledger.written_since(self.table.last_batch())
            .where("NOT quarantined")
            .groupBy(hour_start(col("seen_at")).alias("hour_start"))
            .agg(count("*").alias("total_records"), n_missing)
        )
        merge_fns = {"total_records": plus, "n_missing": plus}
        self.table.merge(increments_df, merge_fns, batch=self.ledger.version())
