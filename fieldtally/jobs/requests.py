"""Process a table of task requests in one batch per job type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fieldtally.jobs import column_profile, device_report, word_count
from fieldtally.jobs.extraction import Extracts
from fieldtally.jobs.intake import validate_and_store_requests
from fieldtally.jobs.status_table import StatusTable
from fieldtally.jobs.tracking import get_requested_tasks
from fieldtally.operators.status import is_completion
from fieldtally.operators.tasks import JOB_INPUTS
from fieldtally.sinks.scratch import materialize

_TRACKED_JOB_RUNNERS = {
    "profile": column_profile.run_tasks,
    "wordcount": word_count.run_tasks,
    "device_report": device_report.run_tasks,
}


def run_requests(
    requests: DataFrame,
    uploads: DataFrame,
    line_tables: Mapping[str, DataFrame],
    store: str,
) -> None:
    """Validate the requests and run the accepted ones whose task has not finished.

    Rerunning after an interruption processes only the remaining tasks. Extractions do not track
    status, so they always rerun and overwrite their own output.
    """
    spark = requests.sparkSession
    validated = validate_and_store_requests(requests, uploads, line_tables, store)
    finished = StatusTable(spark, store).read().where(is_completion())
    pending = materialize(
        validated.where("accepted").join(finished, "task_id", "left_anti")
    )

    for job_type, table_name in JOB_INPUTS.items():
        tasks = get_requested_tasks(pending, job_type)
        lines = line_tables[table_name]
        if tasks.isEmpty():
            continue
        if job_type in _TRACKED_JOB_RUNNERS:
            _TRACKED_JOB_RUNNERS[job_type](tasks, lines, store)
        else:
            Extracts(spark, store).load(lines, tasks)
