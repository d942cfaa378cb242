"""Streaming word counts and column profiles for files whose lines may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from fieldtally.functions.aggregates import plus
from fieldtally.operators.lines import COLUMN_KEY, cells
from fieldtally.operators.words import word_count
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sources.tables import read_inbox
from fieldtally.streaming.base import (
    StreamJob,
    aggregate_key_updates,
    foreach_batch_idempotent,
)


class WordCountStream(StreamJob):
    """Counts words in ``txt_lines``. Each micro-batch upserts the running totals of its words."""

    name = "live_word_counts"

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        self.table = KeyedTable(
            spark, f"{store}/{self.name}", "word STRING, n BIGINT", "word"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        counts_df = word_count(read_inbox(self.spark, self.inbox, "txt_lines"))
        return foreach_batch_idempotent(counts_df, self.table, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df, batch=batch_id)


class ColumnProfileStream(StreamJob):
    """Maintains an exact column profile for every file in ``csv_lines``.

    The state store tracks every value, so a micro-batch adds only unseen values to the distinct
    counts. Each column position is stored with the cell from its lowest line number so far,
    because a late-arriving header may change the column names or the column count.
    """

    name = "live_profiles"
    _SCHEMA = """
        column STRUCT<file_id: BIGINT, position: INT>, n_distinct BIGINT, commonest BIGINT,
        earliest STRUCT<line_no: BIGINT, cell: STRING>
    """

    def __init__(self, spark: SparkSession, inbox: str, store: str):
        super().__init__(spark, inbox, store)
        path = f"{store}/{self.name}"
        self.table = KeyedTable(spark, path, self._SCHEMA, "column", bucketed=True)

    def read(self) -> DataFrame:
        file_window = Window.partitionBy("column.file_id")
        return (
            self.table.read()
            .withColumn("total_records", F.max("commonest").over(file_window))
            .withColumn("header_no", F.min("earliest.line_no").over(file_window))
            .where("column.position >= 0 AND earliest.line_no = header_no")
            .withColumn("column_name", col("earliest.cell"))
            .select("column.*", "column_name", "n_distinct", "total_records")
        )

    def _writer(self) -> DataStreamWriter:
        # Prepend an empty sentinel field to each line at position -1. Its count is the line count.
        lines_df = read_inbox(self.spark, self.inbox, "csv_lines")
        padded_df = lines_df.withColumn("line", concat(lit(","), "line"))
        cells_df = cells(padded_df, keep=["file_id", "line_no"])
        value_counts_df = aggregate_key_updates(
            cells_df.withColumn("position", col("position") - 1),
            [*COLUMN_KEY, "cell"],
            count("*").alias("n"),
            F.min("line_no").alias("line_no"),
        )
        return foreach_batch_idempotent(value_counts_df, self.table, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy(struct(*COLUMN_KEY).alias("column")).agg(
            count_if("is_new").alias("n_distinct"),
            F.max("n").alias("commonest"),
            F.min(struct("line_no", "cell")).alias("earliest"),
        )
        merge_fns = {"n_distinct": plus, "commonest": greatest, "earliest": least}
        self.table.merge(updates_df, merge_fns, batch=batch_id)
