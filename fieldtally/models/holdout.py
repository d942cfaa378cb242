"""Helpers for the train/holdout split and for model scoring."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from fieldtally.scaling.joins import Lookup


def is_held_out(modulus: int = 5) -> Column:
    """Return whether a record is in the holdout set. Duplicates are always in the same split."""
    return col("record_id") % modulus == 0


def score_by_combination(
    records: DataFrame,
    features: Sequence[str],
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score each distinct feature combination once, and join the results back to the records.

    Identical features therefore get identical scores, and the records are joined only once.
    """
    join_key = struct(*features)
    scored = score_fn(records.select(*features).distinct()).withColumn(
        "features", join_key
    )
    lookup = Lookup(scored.drop(*features), "features")
    return lookup.attach(records.withColumn("features", join_key), "record_id").drop(
        "features"
    )
