"""Daily active device metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from fieldtally.operators.device_owners import filter_with_device_id, event_time
from fieldtally.scaling.sketches import HLL_BITS


def daily_growth(records: DataFrame) -> DataFrame:
    """Compute exact active, new and cumulative device counts for each day with events."""
    device_days = filter_with_device_id(records).select(
        "device_id", event_time().cast("date").alias("day")
    )
    # After deduplication, partitions in both windows have at most one row per calendar day.
    first_day = F.min("day").over(Window.partitionBy("device_id"))
    return (
        device_days.distinct()
        .withColumn("is_new", col("day") == first_day)
        .groupBy("day")
        .agg(count("*").alias("n_active"), count_if("is_new").alias("n_new"))
        .withColumn("n_total", F.sum("n_new").over(Window.orderBy("day")))
    )


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of device ids per ``country`` and arrival ``day``."""
    return (
        filter_with_device_id(records)
        .groupBy("country", col("received_at").cast("date").alias("day"))
        .agg(hll_sketch_agg("device_id", HLL_BITS).alias("sketch"))
    )


def estimate_rolling_device_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices for each day with a sketch and its trailing ``days``-day window."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    rolling_counts = exploded.groupBy(
        "country", date_add("day", "age").alias("day")
    ).agg(
        F.max(daily_estimate).alias("approx_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_period"),
    )
    return rolling_counts.where(col("approx_day").isNotNull())
