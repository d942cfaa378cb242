"""Helpers to build sketches without sorting and merge them without a single-task bottleneck."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from fieldtally.session import default_settings
from fieldtally.sinks.scratch import materialize

# 2^13 HyperLogLog registers give a standard error of about 1.2% in at most 8 KB.
HLL_BITS = 13

_MERGE_SALT_BUCKETS = 256
_HASH_AGG_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def build_sketches(agg_df: DataFrame, per_task: int) -> DataFrame:
    """Materialize a sketch aggregation, with up to ``per_task`` sketches in each task's memory.

    By default Spark falls back from hash to sort-based aggregation after 128 groups per task,
    which makes a sketch more expensive than an exact count.
    """
    with default_settings(
        agg_df.sparkSession, {_HASH_AGG_FALLBACK_SETTING: str(per_task)}
    ):
        return materialize(agg_df)


def merge_salt() -> Column:
    """Return a salt column for merging sketches in two stages.

    Grouping by the salt first still yields one sketch per scan task, but spreads the merge across
    many tasks. The second stage then merges a bounded number of sketches for any input size.
    """
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
