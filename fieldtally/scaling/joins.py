"""Skew-aware joins for hot keys, such as a long-lived file or a placeholder device id.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle and nothing downstream reuses the partitioning. A join against an aggregate does not
qualify, so these joins handle skew explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from fieldtally.scaling.limits import BROADCAST_BYTES, ROWS_PER_SLICE
from fieldtally.sinks.scratch import materialize_and_sum

_FIELD_OVERHEAD_BYTES = 16
_MAX_SALTED_KEYS = 50_000
_MAX_SALT_BUCKETS = 100_000


class Lookup:
    """A lookup table with one row per key, for joining to large, skewed tables.

    The table is materialized once and its size is estimated in the same pass. A small lookup is
    broadcast, which avoids shuffling the large table. Otherwise the large table's hot keys are
    salted, and only the lookup rows for those keys are replicated. A join against an empty lookup
    is optimized away.
    """

    def __init__(self, df: DataFrame, key: str):
        df, size_bytes = materialize_and_sum(df, _estimate_row_bytes(df))
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= BROADCAST_BYTES.get(df.sparkSession)
        if self.is_empty:
            df = df.limit(0)
        elif self.is_small:
            # Coalesce so that each use does not cost one task per upstream shuffle partition.
            df = df.coalesce(max(2, df.sparkSession.sparkContext.defaultParallelism))
        self.rows = df
        self.key = key

    def attach(
        self, facts: DataFrame, row_id: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` with this lookup table.

        ``row_id`` is the column hashed for the salt, and should vary among rows with the same
        join key. Omit it when the key cannot be skewed, to skip the hot key detection pass.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be the preserved side of a {how} join")
        if self.is_small:
            return facts.join(broadcast(self.rows), self.key, how)
        if row_id is None:
            return facts.join(self.rows, self.key, how)
        salt_counts = _compute_salt_counts(
            facts, self.key, ROWS_PER_SLICE.get(facts.sparkSession)
        )
        salted_facts = _assign_salt(facts, self.key, salt_counts, row_id, "_slice")
        replicated_lookup = _replicate_across_salts(
            self.rows, self.key, salt_counts, "_slice"
        )
        return salted_facts.join(replicated_lookup, [self.key, "_slice"], how).drop(
            "_slice"
        )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Hot keys are salted on each side, which spreads a key's output across tasks by salt pair. Both
    inputs are read twice and should be materialized.
    """
    rows_per_salt = max(1, int(ROWS_PER_SLICE.get(left.sparkSession) ** 0.5))
    left_salt_counts, right_salt_counts = (
        _compute_salt_counts(df, key, rows_per_salt) for df in (left, right)
    )
    left = _replicate_across_salts(
        _assign_salt(left, key, left_salt_counts, left_id, "_row"),
        key,
        right_salt_counts,
        "_col",
    )
    right = _replicate_across_salts(
        _assign_salt(right, key, right_salt_counts, right_id, "_col"),
        key,
        left_salt_counts,
        "_row",
    )
    join_keys = [key, "_row", "_col"]
    # Pin the partition count, because AQE would size tasks by their small input, not their output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_col")


def _compute_salt_counts(df: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    """Compute the number of salt buckets for each hot key.

    Limiting and hashing the keys bounds the broadcast to two numbers for each of at most
    ``_MAX_SALTED_KEYS`` keys. A hot key beyond that limit is joined unsalted, and accounts for at
    most ``1 / _MAX_SALTED_KEYS`` of the rows.
    """
    hot_keys = (
        df.groupBy(xxhash64(key).alias("_key_hash"))
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
    )
    salt_count = least(ceil(col("count") / rows_per_salt), lit(_MAX_SALT_BUCKETS))
    return broadcast(hot_keys.select("_key_hash", salt_count.alias("_slices")))


def _with_salt_count(df: DataFrame, key: str, salt_counts: DataFrame) -> DataFrame:
    hashed = df.withColumn("_key_hash", xxhash64(key))
    return (
        hashed.join(salt_counts, "_key_hash", "left")
        .fillna({"_slices": 1})
        .drop("_key_hash")
    )


def _assign_salt(
    df: DataFrame, key: str, salt_counts: DataFrame, row_id: str, salt_col: str
) -> DataFrame:
    salt = pmod(xxhash64(row_id), col("_slices"))
    return (
        _with_salt_count(df, key, salt_counts)
        .withColumn(salt_col, salt)
        .drop("_slices")
    )


def _replicate_across_salts(
    df: DataFrame, key: str, salt_counts: DataFrame, salt_col: str
) -> DataFrame:
    salts = explode(sequence(lit(0), col("_slices") - 1))
    return (
        _with_salt_count(df, key, salt_counts)
        .withColumn(salt_col, salts)
        .drop("_slices")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size as string length plus overhead per field and array element."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    num_elements = sum(coalesce(array_size(name), lit(0)) for name in array_cols)
    return octet_length(row_text) + _FIELD_OVERHEAD_BYTES * (
        len(df.columns) + num_elements
    )
