"""Word count job: count the occurrences of each space-separated token in a text file.

Vocabulary size is unbounded, so counts are stored as one JSON line per word rather than as a single
document. The task's status record holds the total token count, the distinct word count, and the
store-relative paths of the ``counts`` and the text ``report``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)

from fieldtally.jobs.tracking import (
    REPORT_MESSAGES,
    read_location_lines,
    run_at_location,
    run_tracked,
)
from fieldtally.operators.lines import filter_lines_by_files
from fieldtally.operators.status import resolve_status
from fieldtally.operators.words import word_count
from fieldtally.scaling.joins import Lookup, many_to_many_join
from fieldtally.sinks.commits import COMMIT, CommitFolder
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sinks.reports import format_report_line, write_report
from fieldtally.sinks.scratch import materialize

_COUNTS_SCHEMA = "task_id STRING, word STRING, n BIGINT"
_RESULT_SCHEMA = (
    "total_tokens BIGINT, distinct_words BIGINT, counts STRING, report STRING"
)


def counts_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the per-task counts table, stored as uncompressed JSON Lines for splittable reads."""
    path = f"{store}/word_counts"
    return KeyedTable(
        spark,
        path,
        _COUNTS_SCHEMA,
        "task_id",
        row_id="word",
        file_format="json",
        compact_after=None,
    )


def run_tasks(tasks: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Run a batch of tasks over ``lines`` and return their stored status records.

    Each file is counted once and gets a single report, shared by all tasks that reference it.
    Files with no lines get no report. A task fails only if its ``file_id`` is null.
    """

    def write_reports(reports: DataFrame) -> Column:
        spark = reports.sparkSession
        # Range partitioning keeps a small report in one file and splits a large one across tasks.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        reports = reports.repartitionByRange(num_partitions, *reports.columns)
        writer = reports.write.format("text").partitionBy("file_id")
        folder = CommitFolder(spark, f"{store}/word_reports").publish(writer, False)
        report_path = concat(
            _relative_path(store, f"{folder}/file_id="), col("file_id")
        )
        return when(col("distinct_words") > 0, report_path)

    def process_tasks(tasks: DataFrame) -> DataFrame:
        return _count_and_store(
            tasks, filter_lines_by_files(lines, tasks), store, write_reports
        )

    return run_tracked(tasks, store, REPORT_MESSAGES, process_tasks)


def run_file(spark: SparkSession, location: str, task_id: str, store: str) -> DataFrame:
    """Run one task over the text at a location, writing its report to ``STORE/reports/TASK_ID``."""

    def write_task_report(report: DataFrame) -> Column:
        return _relative_path(store, write_report(report, f"{store}/reports/{task_id}"))

    def process_task(task: DataFrame) -> DataFrame:
        return _count_and_store(
            task, read_location_lines(spark, location), store, write_task_report
        )

    return run_at_location(
        spark, location, task_id, store, REPORT_MESSAGES, process_task
    )


def fetch_counts(records: DataFrame, store: str) -> DataFrame:
    """Join each status record to the ``word`` and ``n`` rows referenced by its result.

    Only the referenced commit folders are scanned, at most one per run.
    """
    folder = counts_table(records.sparkSession, store).folder
    commit_number = substring_index(_parse_result()["counts"], "=", -1).try_cast(
        "bigint"
    )
    record_lookup = Lookup(
        records.withColumn("wanted", commit_number).dropna(subset="wanted"), "task_id"
    )
    commit_numbers = {
        row.wanted for row in record_lookup.rows.select("wanted").distinct().collect()
    }
    counts = folder.scan(
        [c for c in folder.history() if c.number in commit_numbers],
        _COUNTS_SCHEMA,
        "json",
    )
    joined = record_lookup.attach(counts.dropna(subset="n"), "word").where(
        f"{COMMIT} = wanted"
    )
    return joined.select(*records.columns, "word", "n")


def export_counts(record: DataFrame, store: str, destination: str) -> None:
    """Export the counts referenced by a task's status record to a new folder as JSON Lines."""
    if record.where(_parse_result()["counts"].isNotNull()).isEmpty():
        raise ValueError("the task is not a finished word count")
    fetch_counts(record, store).select("word", "n").write.json(destination)


def build_task_responses(
    records: DataFrame, states: DataFrame, store: str
) -> DataFrame:
    """Build each task's client response: the queue ``state`` plus counts or an ``error``.

    Counts are omitted on ``FAILURE``. A task without counts gets a single row with a null word.
    """
    task_states = records.select("task_id").join(states, "task_id", "left")
    error = when(col("state") == "FAILURE", col("status")).alias("error")
    resolved = resolve_status(task_states, records)
    responses = materialize(resolved.select("task_id", "state", error, "result"))
    without_counts = responses.where(
        coalesce(_parse_result()["distinct_words"], lit(0)) == 0
    )
    return (
        fetch_counts(responses, store).unionByName(without_counts, True).drop("result")
    )


def _count_and_store(
    tasks: DataFrame,
    lines: DataFrame,
    store: str,
    write_reports: Callable[[DataFrame], Column],
) -> DataFrame:
    counts_by_file = materialize(word_count(lines, by=["file_id"]))
    counts_by_task = many_to_many_join(
        tasks.select("task_id", "file_id"), counts_by_file, "file_id", "task_id", "word"
    )
    counts_path = _relative_path(
        store,
        counts_table(tasks.sparkSession, store).replace(counts_by_task, keys=tasks),
    )
    report_path = write_reports(
        counts_by_file.select("file_id", format_report_line("word", "n"))
    )

    metric_cols = ["total_tokens", "distinct_words"]
    file_metrics = (
        counts_by_file.groupBy("file_id")
        .agg(F.sum("n"), count("*"))
        .toDF("file_id", *metric_cols)
    )
    summaries = (
        Lookup(file_metrics, "file_id")
        .attach(tasks, "task_id", "left")
        .fillna(0, metric_cols)
    )
    result = to_json(
        struct(*metric_cols, counts_path.alias("counts"), report_path.alias("report"))
    )
    return summaries.withColumn("result", when(col("file_id").isNotNull(), result))


def _parse_result() -> Column:
    return from_json("result", _RESULT_SCHEMA)


def _relative_path(store: str, path: str) -> Column:
    """Return the path relative to the store, so it remains valid if the store is moved."""
    return lit(path.removeprefix(f"{store}/"))
