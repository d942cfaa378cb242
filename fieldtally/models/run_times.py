"""Model run time as a power law of file size, fitted per job type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    ln,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from fieldtally.functions.times import seconds_between
from fieldtally.operators.tasks import (
    TRACKED_JOBS,
    file_sizes,
    input_table,
    summarize_task_progress,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize


def measure_runs(
    requests: DataFrame, updates: DataFrame, line_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``n_lines`` and ``run_seconds`` for each tracked task whose input file has lines.

    ``run_seconds`` is null unless the task has a positive duration.
    """
    join_key = struct("input_table", "file_id").alias("input")
    sizes = file_sizes(line_tables).select(join_key, "n_lines")
    tasks = (
        requests.where(col("job_type").isin(*TRACKED_JOBS))
        .withColumn("input_table", input_table())
        .select("task_id", "job_type", join_key)
    )
    seconds = seconds_between(col("started_at"), col("finished_at"))
    return (
        Lookup(sizes, "input")
        .attach(tasks.distinct(), "task_id")
        .join(summarize_task_progress(updates), "task_id", "left")
        .select(
            "task_id",
            "job_type",
            "n_lines",
            when(seconds > 0, seconds).alias("run_seconds"),
        )
    )


def fit_power_laws(runs: DataFrame) -> DataFrame:
    """Fit the least-squares ``intercept`` and ``slope`` of log time on log size per job type.

    Job types without timed runs on at least two distinct file sizes are omitted.
    """
    log_time = ln("run_seconds")
    log_size = ln("n_lines")
    coefficients = (
        runs.where(col("run_seconds").isNotNull())
        .groupBy("job_type")
        .agg(
            regr_intercept(log_time, log_size).alias("intercept"),
            regr_slope(log_time, log_size).alias("slope"),
            (F.min("n_lines") < F.max("n_lines")).alias("determined"),
        )
    )
    return coefficients.where("determined").drop("determined")


def predict_run_times(runs: DataFrame) -> DataFrame:
    """Fit on the timed runs and add ``expected_seconds`` to every run."""
    runs = materialize(runs)
    # The filter limits the broadcast to one row per tracked job type.
    coefficients = broadcast(
        fit_power_laws(runs.where(col("job_type").isin(*TRACKED_JOBS)))
    )
    expected_seconds = exp(col("intercept") + col("slope") * ln("n_lines"))
    return runs.join(coefficients, "job_type", "left").select(
        *runs.columns, expected_seconds.alias("expected_seconds")
    )
