"""Device report job that computes six metrics for a raw device file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from fieldtally.jobs.tracking import (
    REPORT_MESSAGES,
    read_location_lines,
    run_at_location,
    run_tracked,
)
from fieldtally.operators.device_report import REPORT_METRICS, build_file_reports
from fieldtally.operators.lines import filter_lines_by_files
from fieldtally.scaling.joins import Lookup


def run_tasks(tasks: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Run a batch of tasks over a table of lines and return their stored status records.

    Each file is read once, even if several tasks reference it. A task fails without affecting
    the others if its file is empty or has a line with fewer than five fields.
    """

    def compute_results(tasks: DataFrame) -> DataFrame:
        return _attach_results(tasks, filter_lines_by_files(lines, tasks))

    return run_tracked(tasks, store, REPORT_MESSAGES, compute_results)


def run_file(spark: SparkSession, location: str, task_id: str, store: str) -> DataFrame:
    """Run one task over the text at ``location`` and return its stored status record."""

    def compute_results(task: DataFrame) -> DataFrame:
        return _attach_results(task, read_location_lines(spark, location))

    return run_at_location(
        spark, location, task_id, store, REPORT_MESSAGES, compute_results
    )


def _attach_results(tasks: DataFrame, lines: DataFrame) -> DataFrame:
    result_json = to_json(struct(*REPORT_METRICS)).alias("result")
    results = Lookup(
        build_file_reports(lines).select("file_id", result_json), "file_id"
    )
    return results.attach(tasks, "task_id", "left")
