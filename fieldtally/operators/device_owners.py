"""Device ownership derived from the device event feed.

The feed may redeliver records; rows with the same ``record_id`` are duplicates. A handle is
known unless it is null, empty or contains the sentinel. Records without a device id are not
attributed to any device.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from fieldtally.functions.delimited import field_at, field_count
from fieldtally.functions.missing import (
    null_if_empty,
    is_non_empty,
    is_known_handle,
    known_handle_or_null,
)
from fieldtally.operators.device_report import DEVICE_COLUMNS
from fieldtally.operators.lines import record_lines
from fieldtally.scaling.components import connected_components
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import with_previous
from fieldtally.sinks.scratch import materialize


def filter_with_device_id(records: DataFrame) -> DataFrame:
    """Return the rows with a non-empty device id."""
    return records.where(is_non_empty(col("device_id")))


def event_time() -> Column:
    """Return the device-reported timestamp, falling back to the arrival time."""
    return coalesce("seen_at", "received_at")


def devices_per_handle(records: DataFrame) -> DataFrame:
    """Count handles by number of devices, including how many have multiple device types."""
    handle_stats = (
        _filter_with_known_owner(records)
        .groupBy("handle")
        .agg(
            count_distinct("device_id").alias("n_devices"),
            count_distinct(null_if_empty(col("device_type"))).alias("n_types"),
        )
    )
    return handle_stats.groupBy("n_devices").agg(
        count("*").alias("n_handles"),
        count_if(col("n_types") > 1).alias("n_multi_type"),
    )


def find_conflicting_devices(records: DataFrame) -> DataFrame:
    """Find devices associated with more than one owner, type or country."""
    device_stats = (
        filter_with_device_id(records)
        .groupBy("device_id")
        .agg(
            count_distinct("record_id").alias("n_records"),
            count_distinct(known_handle_or_null(col("handle"))).alias("n_handles"),
            count_distinct(null_if_empty(col("device_type"))).alias("n_types"),
            count_distinct(null_if_empty(col("country"))).alias("n_countries"),
        )
    )
    return device_stats.where(greatest("n_handles", "n_types", "n_countries") > 1)


def backfill_handles(records: DataFrame) -> DataFrame:
    """Return records with no known handle, backfilled where the device has exactly one owner."""
    candidates = (
        _distinct_device_owners(records)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_candidates"),
            when(count("*") == 1, F.min("handle")).alias("filled_handle"),
        )
    )
    without_handle = records.where(~is_known_handle(col("handle"))).select(
        "record_id", "device_id"
    )
    return (
        Lookup(candidates, "device_id")
        .attach(without_handle.distinct(), "record_id", "left")
        .fillna(0, ["n_candidates"])
        .select("record_id", "device_id", "n_candidates", "filled_handle")
    )


def find_ownership_changes(records: DataFrame, max_owners: int = 20) -> DataFrame:
    """Find records where a device's owner differs from its previous known owner.

    An id with more than ``max_owners`` owners is flagged as a ``placeholder``: it is shared by
    many devices, so its ownership changes are spurious.
    """
    events = _filter_with_known_owner(records).select(
        "device_id", "record_id", event_time().alias("changed_at"), "handle"
    )
    with_prev_handle = with_previous(
        events.distinct(),
        ["device_id"],
        ["changed_at", "record_id", "handle"],
        "prev_handle",
    )
    changes = with_prev_handle.where(col("handle") != col("prev_handle"))
    placeholder_ids = (
        _distinct_device_owners(records)
        .groupBy("device_id")
        .count()
        .where(col("count") > max_owners)
    )
    flagged = Lookup(placeholder_ids, "device_id").attach(changes, "record_id", "left")
    return flagged.withColumn("placeholder", col("count").isNotNull()).drop("count")


def reconcile_sources(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether each device is in the files, the feed or both, and whether any owner matches.

    The sources are unioned and aggregated, first by device and owner, rather than joined. This
    avoids join fan-out for devices with many owners in both sources.
    """
    handle = known_handle_or_null(col("handle")).alias("handle")
    fields = {
        name: field_at(col("line"), position)
        for position, name in enumerate(DEVICE_COLUMNS)
    }
    complete_lines = (
        record_lines(lines)
        .where(field_count(col("line")) >= len(DEVICE_COLUMNS))
        .withColumns(fields)
    )
    from_files = filter_with_device_id(complete_lines).select(
        "device_id", handle, lit(True).alias("in_file")
    )
    from_feed = (
        filter_with_device_id(records)
        .select("record_id", "device_id", handle)
        .distinct()
        .select("device_id", "handle", lit(False).alias("in_file"))
    )
    source_counts = (
        from_files.unionByName(from_feed)
        .groupBy("device_id", "handle")
        .agg(
            count_if("in_file").alias("n_lines"),
            count_if(~col("in_file")).alias("n_records"),
        )
    )
    has_owner = col("handle").isNotNull()
    owner_in_files = has_owner & (col("n_lines") > 0)
    owner_in_feed = has_owner & (col("n_records") > 0)
    n_lines = F.sum("n_lines")
    n_records = F.sum("n_records")
    presence = (
        when(n_records == 0, "files").when(n_lines == 0, "feed").otherwise("both")
    )
    handles_agree = when(
        bool_or(owner_in_files) & bool_or(owner_in_feed),
        bool_or(owner_in_files & owner_in_feed),
    )
    return source_counts.groupBy("device_id").agg(
        n_lines.alias("n_lines"),
        n_records.alias("n_records"),
        presence.alias("presence"),
        handles_agree.alias("handles_agree"),
    )


def group_linked_handles(records: DataFrame) -> DataFrame:
    """Group handles into connected components by shared device, keyed by the smallest handle.

    Each handle is linked only to the smallest handle on each of its devices, so the edge count
    is linear rather than quadratic in the number of owners per device.
    """
    device_owners = materialize(_distinct_device_owners(records))
    first_owners = device_owners.groupBy("device_id").agg(
        when(count("*") > 1, F.min("handle")).alias("first_owner")
    )
    with_first_owner = Lookup(first_owners.dropna(), "device_id").attach(
        device_owners, "handle", "left"
    )
    components = connected_components(
        with_first_owner.select("handle", "first_owner").dropna()
    )

    # Attribute a shared device only to its first owner to avoid double counting within a group.
    is_first_owner = coalesce("first_owner", "handle") == col("handle")
    handles = materialize(
        with_first_owner.groupBy("handle")
        .agg(count_if(is_first_owner).alias("own_devices"))
        .join(components.toDF("handle", "component"), "handle", "left")
    )
    group_stats = handles.groupBy("component").agg(
        F.min("handle").alias("group_id"),
        count("*").alias("n_handles"),
        F.sum("own_devices").alias("n_devices"),
    )
    with_group_stats = Lookup(group_stats.dropna(), "component").attach(
        handles, "handle", "left"
    )
    singleton_defaults = {
        "group_id": "handle",
        "n_handles": lit(1),
        "n_devices": "own_devices",
    }
    return with_group_stats.select(
        "handle",
        *(
            coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        )
    )


def _filter_with_known_owner(records: DataFrame) -> DataFrame:
    return filter_with_device_id(records).where(is_known_handle(col("handle")))


def _distinct_device_owners(records: DataFrame) -> DataFrame:
    return _filter_with_known_owner(records).select("device_id", "handle").distinct()
