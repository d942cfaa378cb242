"""Discover a table's candidate keys (minimal unique column combinations).

Testing all subsets would take exponentially many aggregations. Instead, each pass validates only
the minimal sets not yet pruned, against all rows. Two rows that violate uniqueness often agree on
other columns too, which prunes every subset of that agree set at once. The search ends when all
remaining candidates are validated. See Papenbrock and Naumann, "A Hybrid Approach for Efficient
Unique Column Combination Discovery" (2017).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
)

from fieldtally.scaling.ordering import top_per_group
from fieldtally.sinks.scratch import materialize

# Columns are identified by index and renamed to c0, c1, ... during the search.
ColumnSet = frozenset[int]

# These limits only affect performance: anything a pass leaves unresolved is checked exactly later.
_CANDIDATES_PER_PASS = 16
_COLLISION_BUCKETS = 32
_COLLISIONS_PER_BUCKET = 32
_LARGEST_CLASH_EXAMINED = 1000

_COLLISION_KEY = ["candidate", "hash", "second_hash"]


def find_minimal_keys(df: DataFrame) -> DataFrame:
    """Return every minimal column set that is unique across distinct rows. Nulls compare equal."""
    names = df.columns
    distinct_df = materialize(
        df.toDF(*(f"c{index}" for index in range(len(names)))).distinct()
    )
    candidates = {frozenset([index]) for index in range(len(names))}
    validated: set[ColumnSet] = set()
    while batch := sorted(candidates - validated, key=sorted)[:_CANDIDATES_PER_PASS]:
        for agree_set in _find_counterexamples(distinct_df, dict(enumerate(batch))):
            candidates = _extend_candidates(candidates, agree_set, len(names))
        validated |= candidates.intersection(batch)

    keys = [
        [names[index] for index in sorted(key)]
        for key in sorted(candidates, key=sorted)
    ]
    keys_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(keys)).alias("key")
    )
    return keys_df.select(
        array_join("key", ",").alias("key_columns"), size("key").alias("n_columns")
    )


def _find_counterexamples(
    df: DataFrame, candidates: Mapping[int, ColumnSet]
) -> list[ColumnSet]:
    """Return column sets on which two rows agree, covering every candidate that is not a key.

    Only hashes are shuffled, since different hashes imply different values. Equal hashes may be
    false positives, so a candidate is rejected only after comparing actual rows.
    """
    groups = (
        df.select(_hash_candidates(candidates))
        .groupBy(*_COLLISION_KEY)
        .count()
        .where("count > 1")
    )
    bucketed = groups.withColumn("bucket", pmod("hash", _COLLISION_BUCKETS))
    collisions = materialize(
        top_per_group(
            bucketed, ["candidate", "bucket"], ["count", "hash"], _COLLISIONS_PER_BUCKET
        )
    )
    to_verify = {
        n: candidates[n] for n in collisions.agg(collect_set("candidate")).first()[0]
    }
    agree_sets = _find_agree_sets(df, to_verify, collisions) if to_verify else []
    for key in to_verify.values():
        if not any(key <= agree_set for agree_set in agree_sets) and _has_duplicates(
            df, key
        ):
            agree_sets.append(key)
    return sorted(agree_sets, key=len, reverse=True)


def _find_agree_sets(
    df: DataFrame, candidates: Mapping[int, ColumnSet], collisions: DataFrame
) -> list[ColumnSet]:
    """Return the column sets on which the min and max rows of a hash collision group agree."""
    # Both the broadcast and the collected result have a bounded number of rows per candidate.
    sampled = collisions.where(
        (col("count") <= _LARGEST_CLASH_EXAMINED) | (col("place") == 1)
    )
    equality_flags = array(
        *(expr(f"low.{name} <=> high.{name}") for name in df.columns)
    )
    masks = (
        df.select("*", _hash_candidates(candidates))
        .join(broadcast(sampled), "hash", "left_semi")
        .withColumn("row", struct(*df.columns))
        .groupBy(*_COLLISION_KEY)
        .agg(F.min("row").alias("low"), F.max("row").alias("high"))
        .where("low != high")
        .agg(collect_set(equality_flags))
        .first()[0]
    )
    return [
        frozenset(index for index, is_equal in enumerate(mask) if is_equal)
        for mask in masks
    ]


def _has_duplicates(df: DataFrame, candidate: ColumnSet) -> bool:
    groups = df.groupBy(*(f"c{index}" for index in candidate)).count()
    return not groups.where("count > 1").isEmpty()


def _hash_candidates(candidates: Mapping[int, ColumnSet]) -> Column:
    stack_args = (
        f"{index}, {_fingerprint(columns)}" for index, columns in candidates.items()
    )
    return expr(f"stack({len(candidates)}, {', '.join(stack_args)})").alias(
        *_COLLISION_KEY
    )


def _fingerprint(candidate: ColumnSet) -> str:
    """Return SQL for two hashes (96 bits in total), keeping collisions rare at trillions of rows."""
    # Spark's hash functions skip nulls, so include indexes to distinguish (null, x) from (x, null).
    hash_args = ", ".join(f"{index}, c{index}" for index in sorted(candidate))
    return f"xxhash64({hash_args}), hash({hash_args})"


def _extend_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, n_cols: int
) -> set[ColumnSet]:
    """Extend each candidate within ``agree_set`` by one column outside it, keeping minimal sets."""
    retained = {candidate for candidate in candidates if not candidate <= agree_set}
    extended = {
        candidate | {index}
        for candidate in candidates - retained
        for index in range(n_cols)
        if index not in agree_set
    }
    return retained | {
        cols for cols in extended if not any(key <= cols for key in retained)
    }
