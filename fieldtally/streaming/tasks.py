"""Streaming jobs that update task status and turnaround times as requests and patches arrive."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from fieldtally.functions.times import micros_between
from fieldtally.jobs.status_table import StatusTable
from fieldtally.operators.status import FINISHED, is_completion
from fieldtally.sinks.commits import COMMIT, CommitFolder
from fieldtally.sinks.ledger import DayPartitionedTable
from fieldtally.sources.tables import read_inbox
from fieldtally.streaming.base import StreamJob


class StatusStream(StreamJob):
    """Upserts each micro-batch of ``status_updates`` into the status table alongside other writers.

    The table tracks which patch set each field, so the stream is stateless, patches apply however
    late they arrive, and retries are idempotent.
    """

    name = "live_status"

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        self.statuses = StatusTable(spark, store)

    def read(self) -> DataFrame:
        return self.statuses.read()

    def _writer(self) -> DataStreamWriter:
        patches_df = read_inbox(self.spark, self.inbox, "status_updates")
        return patches_df.writeStream.foreachBatch(
            lambda batch_df, _: self.statuses.apply(batch_df)
        )


class TurnaroundStream(StreamJob):
    """Joins ``task_requests`` to ``status_updates`` completions sent up to ``deadline`` later.

    Both sides are persisted in an event table instead of watermarked state, so either may arrive
    at any time. Events written since the last output commit are joined with the surrounding date
    partitions. Each match is therefore appended exactly once, when its second row arrives.
    """

    name = "turnarounds"
    _EVENTS = (
        "event STRUCT<task_id: STRING, seq: BIGINT>, detail STRING, time TIMESTAMP_NTZ"
    )
    _MATCHES = (
        "task_id STRING, seq BIGINT, job_type STRING, outcome STRING, elapsed_us BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        store: str,
        deadline: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, inbox, store)
        self.deadline = deadline
        self.events = DayPartitionedTable(
            spark, f"{store}/task_events", self._EVENTS, "event", "time"
        )
        self.matches = CommitFolder(spark, f"{store}/{self.name}")

    def read(self) -> DataFrame:
        return self.matches.scan(self.matches.history(), self._MATCHES).drop(COMMIT)

    def _writer(self) -> DataStreamWriter:
        null_seq = lit(None).cast("bigint").alias("seq")
        requests_df = read_inbox(self.spark, self.inbox, "task_requests")
        requests_df = requests_df.select(
            struct("task_id", null_seq), "job_type", "submitted_at"
        )
        outcome = when(col("progress") == FINISHED, "finished").otherwise("failed")
        completions_df = read_inbox(self.spark, self.inbox, "status_updates").where(
            is_completion()
        )
        completions_df = completions_df.select(
            struct("task_id", "seq"), outcome, "sent_at"
        )
        events_df = requests_df.union(completions_df).toDF(*self.events.columns)
        return events_df.writeStream.foreachBatch(
            lambda batch_df, _: self._store(batch_df)
        )

    def _store(self, batch_df: DataFrame) -> None:
        self.events.add(batch_df)
        processed_version = self.matches.last_batch() or 0
        updated_days = self.events.days_of(self.events.written_since(processed_version))
        if not updated_days:
            return
        events_df = self.events.read(self._within_reach(updated_days))
        events_df = events_df.select(
            "event.*", "detail", "time", col(COMMIT) > processed_version
        )
        requests_df = events_df.where("seq IS NULL").drop("seq")
        requests_df = requests_df.toDF(
            "task_id", "job_type", "submitted_at", "new_request"
        )
        completions_df = events_df.where("seq IS NOT NULL")
        completions_df = completions_df.toDF(
            "task_id", "seq", "outcome", "sent_at", "new_completion"
        )
        elapsed_us = micros_between(col("submitted_at"), col("sent_at"))
        # Both sides come directly from a scan, so AQE can split partitions skewed by a hot task_id.
        matches_df = (
            requests_df.join(completions_df, "task_id")
            .where("new_request OR new_completion")
            .where(elapsed_us.between(0, self.deadline // timedelta(microseconds=1)))
            .select(
                "task_id", "seq", "job_type", "outcome", elapsed_us.alias("elapsed_us")
            )
        )
        self.matches.publish(
            matches_df.write.format("parquet"), False, self.events.version()
        )

    def _within_reach(self, days: set[date]) -> set[date]:
        max_offset = math.ceil(self.deadline / timedelta(days=1))
        ordinals = {
            day.toordinal() + offset
            for day in days
            for offset in range(-max_offset, max_offset + 1)
        }
        return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
