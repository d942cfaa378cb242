"""Build and audit task status records from partial updates (patches).

A patch sets some fields and leaves the others null; an empty string counts as a value. A task's
patches are applied in ``seq`` order, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from fieldtally.functions.aggregates import last_non_null, versioned_value
from fieldtally.scaling.ordering import running_max

STATUS_FIELDS = ("progress", "total", "status", "start_time", "result")

# Progress and status values with a fixed meaning for clients.
PENDING, STARTED, FINISHED = 0, 1, 100
FAILED_STATUS = "Failed"


def is_completion() -> Column:
    """Check whether a patch or record marks the end of a run, successful or not."""
    return col("progress").eqNullSafe(FINISHED) | col("status").eqNullSafe(
        FAILED_STATUS
    )


def merge_updates(
    patches: DataFrame, key: str, order_col: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Merge patches into one record per key, keeping the last non-null value of each field."""
    fields = fields or [
        name for name in patches.columns if name not in (key, order_col)
    ]
    latest_values = (
        last_non_null(col(name), col(order_col)).alias(name) for name in fields
    )
    return patches.groupBy(key).agg(*latest_values)


def build_current_records(updates: DataFrame) -> DataFrame:
    """Build each task's current status record by applying all of its patches."""
    return merge_updates(updates, "task_id", "seq", STATUS_FIELDS)


def lookup_records(
    records: DataFrame, key: str, ids: DataFrame | Sequence
) -> DataFrame:
    """Look up records by a list of IDs or a DataFrame of any size. Unknown IDs are ignored."""
    if isinstance(ids, DataFrame):
        return records.join(ids.select(key).distinct(), key, "left_semi")
    return records.where(col(key).isin(*ids))


def resolve_status(states: DataFrame, records: DataFrame) -> DataFrame:
    """Return the client-facing status of each task known to the queue.

    Combines the queue's ``state`` with the stored record. After a ``FAILURE`` the record is
    unreliable, so progress is reported as 1 of 1 with the queue's error message as the status.
    """
    overrides = {"progress": lit(1), "total": lit(1), "status": col("info")}
    is_failed = col("state") == "FAILURE"
    joined = states.join(records.withColumn("found", lit(True)), "task_id", "left")
    return joined.select(
        "task_id",
        "state",
        *(
            when(is_failed, overrides.get(f)).otherwise(col(f)).alias(f)
            for f in STATUS_FIELDS
        ),
        col("found").isNotNull().alias("found"),
    )


def find_state_mismatches(states: DataFrame, records: DataFrame) -> DataFrame:
    """Find tasks whose queue state and status record disagree about whether they finished."""
    state = col("state")
    is_finished = col("progress").eqNullSafe(FINISHED)
    finding = (
        when(state == "FAILURE", "hidden_result")
        .when(col("status") == FAILED_STATUS, "job_failed")
        .otherwise("never_finished")
    )
    return (
        states.join(records, "task_id")
        .where(
            ((state == "SUCCESS") & ~is_finished) | ((state == "FAILURE") & is_finished)
        )
        .select("task_id", "state", "progress", "status", finding.alias("finding"))
    )


def get_status_as_of_polls(polls: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the task status as of each poll, based on the patches sent up to that time.

    Polls and patches are unioned into one timeline per task, and each poll reads the running
    aggregate. Avoiding a join keeps the cost per task at polls + patches, not polls * patches.
    """
    seq = col("seq")
    fields = {
        "found": lit(True),
        "progress": col("progress"),
        "status": col("status"),
        "has_result": col("result") != "",
    }
    patch_events = updates.select(
        "task_id",
        col("sent_at").alias("time"),
        seq,
        *(value.alias(f"new_{name}") for name, value in fields.items()),
    )
    poll_events = polls.select("task_id", col("polled_at").alias("time"), "poll_id")
    timeline = patch_events.unionByName(
        poll_events, allowMissingColumns=True
    ).distinct()
    # Patches have a null poll_id and nulls sort first, so polls include same-timestamp patches.
    snapshots = running_max(
        timeline,
        ["time", "poll_id", "seq"],
        {name: versioned_value(col(f"new_{name}"), seq) for name in fields},
        by=["task_id"],
    )
    return (
        snapshots.where(col("poll_id").isNotNull())
        .select(
            "poll_id", "task_id", *(col(name)["value"].alias(name) for name in fields)
        )
        .fillna(False, ["found", "has_result"])
    )


def audit_patches(updates: DataFrame, first_seq: int = 1) -> DataFrame:
    """Find tasks with duplicate, missing or out-of-order patches.

    ``n_repeated`` counts duplicate deliveries, and ``n_gaps`` counts gaps in ``seq``, including a
    start after ``first_seq``. ``n_backdated`` counts patches sent before one with a lower ``seq``,
    and ``n_after_end`` counts patches that follow a completion.
    """
    patches = updates.groupBy(
        "task_id", "seq", "sent_at", is_completion().alias("ends")
    ).count()
    prior_state = {
        "last_seq": col("seq"),
        "last_sent": col("sent_at"),
        "ended": col("ends"),
    }
    anomalies = {
        "n_repeated": F.sum("count") - count("*"),
        "n_gaps": count_if(coalesce(col("last_seq") + 1, lit(first_seq)) < col("seq")),
        "n_backdated": count_if(col("sent_at") < col("last_sent")),
        "n_after_end": count_if("ended"),
    }
    return (
        running_max(
            patches, ["seq"], prior_state, by=["task_id"], include_current=False
        )
        .groupBy("task_id")
        .agg(
            count("*").alias("n_patches"),
            *(n.alias(name) for name, n in anomalies.items()),
        )
        .where(greatest(*anomalies) > 0)
    )
