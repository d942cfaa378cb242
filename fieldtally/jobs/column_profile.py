"""Profiling job that computes a file's line count and exact distinct count per column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtally.jobs.tracking import (
    LOCATION_FILE_ID,
    PROFILE_MESSAGES,
    read_location_lines,
    run_at_location,
    run_tracked,
)
from fieldtally.operators.file_profile import profiles_to_json, profile_files
from fieldtally.operators.lines import filter_lines_by_files
from fieldtally.scaling.joins import Lookup
from fieldtally.sources.text_files import read_first_line


def run_tasks(tasks: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Run a batch of tasks over a table of lines and return their stored status records.

    Each file is profiled once, even if several tasks reference it. A task fails without affecting
    the others if its file is empty or has a line with fewer fields than the header.
    """

    def compute_results(tasks: DataFrame) -> DataFrame:
        return _attach_results(
            tasks, profile_files(filter_lines_by_files(lines, tasks))
        )

    return run_tracked(tasks, store, PROFILE_MESSAGES, compute_results)


def run_file(spark: SparkSession, location: str, task_id: str, store: str) -> DataFrame:
    """Run one task over the text at ``location`` and return its stored status record."""

    def compute_results(task: DataFrame) -> DataFrame:
        return _attach_results(task, profile_location(spark, location))

    return run_at_location(
        spark, location, task_id, store, PROFILE_MESSAGES, compute_results
    )


def profile_location(spark: SparkSession, location: str) -> DataFrame:
    """Profile all files at ``location`` as one dataset, using the first file's header."""
    header = {
        "file_id": lit(LOCATION_FILE_ID),
        "line": lit(read_first_line(spark, location)),
    }
    headers = spark.range(1, numPartitions=1).withColumns(header)
    return profile_files(read_location_lines(spark, location), headers)


def _attach_results(tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    return Lookup(profiles_to_json(profiles), "file_id").attach(
        tasks, "task_id", "left"
    )
