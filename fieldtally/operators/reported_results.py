"""Parse the JSON results reported by tasks into rows that can be queried and compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    try_element_at,
    when,
)

from fieldtally.functions.json_counts import parse_counts
from fieldtally.functions.missing import is_non_empty
from fieldtally.operators.device_report import REPORT_METRICS, build_file_reports
from fieldtally.operators.lines import filter_lines_by_files
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import with_previous
from fieldtally.sinks.scratch import materialize

# Job types whose results have a small, stable set of keys and can be compared metric by metric.
COMPARABLE_JOBS = ("profile", "device_report")


def unpack_results(records: DataFrame) -> DataFrame:
    """Parse each task's non-empty ``result``.

    A ``valid`` result produces one row per JSON member, with ``name`` and ``n``; duplicate keys
    keep their last value. A malformed result produces one row with its text in ``raw_result``.
    """
    members = col("members")
    parsed = records.where(is_non_empty(col("result"))).withColumn(
        "members", parse_counts(col("result"))
    )
    exploded = parsed.select(
        "task_id",
        members.isNotNull().alias("valid"),
        when(members.isNull(), col("result")).alias("raw_result"),
        posexplode_outer(members).alias("place", "member"),
    )
    return (
        exploded.where(col("place").isNotNull() | ~col("valid"))
        .groupBy("task_id", "valid", "raw_result", col("member.name").alias("name"))
        .agg(max_by("member.n", "place").alias("n"))
    )


def find_result_changes(
    requests: DataFrame, uploads: DataFrame, records: DataFrame
) -> DataFrame:
    """Find metrics that changed between consecutive valid results per job type and file name.

    ``prev_n`` is null for an added metric, and ``n`` is null for a removed one.
    """
    results = _valid_results(requests, records, COMPARABLE_JOBS)
    with_file_names = Lookup(uploads.select("file_id", "file_name"), "file_id").attach(
        results.drop("members"), "task_id"
    )
    task_pairs = with_previous(
        with_file_names,
        ["job_type", "file_name"],
        ["submitted_at", "task_id"],
        "prev_task_id",
    ).dropna(subset="prev_task_id")

    sides = task_pairs.select(
        "task_id",
        "prev_task_id",
        explode(array("task_id", "prev_task_id")).alias("side"),
    )
    metrics = sides.join(
        results.select(col("task_id").alias("side"), "members"), "side"
    ).select(*sides.columns, posexplode("members").alias("place", "member"))

    def get_reported_value(task_id_col: str) -> Column:
        return max_by("member.n", when(col("side") == col(task_id_col), col("place")))

    comparison = metrics.groupBy(
        "task_id", "prev_task_id", col("member.name").alias("name")
    ).agg(
        get_reported_value("prev_task_id").alias("prev_n"),
        get_reported_value("task_id").alias("n"),
    )
    return comparison.where(~col("prev_n").eqNullSafe(col("n")))


def find_stale_metrics(
    requests: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find stored device report metrics that differ from values recomputed from their files.

    ``reported_n`` is null if the result lacks the metric, and ``actual_n`` is null if no report can
    be built for the file. Each file is processed once, however many tasks reference it.
    """
    results = _valid_results(requests, records, ["device_report"])
    recomputed = Lookup(
        build_file_reports(filter_lines_by_files(lines, results)), "file_id"
    )
    metrics = recomputed.attach(results, "task_id", "left").unpivot(
        ["task_id", "file_id", "members"], list(REPORT_METRICS), "name", "actual_n"
    )
    matches = F.filter("members", lambda member: member["name"] == col("name"))
    comparison = metrics.withColumn("reported_n", try_element_at(matches["n"], lit(-1)))
    return comparison.where(~col("reported_n").eqNullSafe(col("actual_n"))).drop(
        "members"
    )


def _valid_results(
    requests: DataFrame, records: DataFrame, job_types: Sequence[str]
) -> DataFrame:
    """Return requests of the given job types that have a valid result, parsed into ``members``."""
    parsed = (
        requests.where(col("job_type").isin(*job_types))
        .dropDuplicates(["task_id"])
        .join(records, "task_id")
        .select(*requests.columns, parse_counts(col("result")).alias("members"))
    )
    return materialize(parsed).where(col("members").isNotNull())
