"""64-bit SimHash fingerprints and a similarity self-join on Hamming distance.

Fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks, so
only those that share a block need to be compared (Manku, Jain and Das Sarma, 2007). Oversized
buckets are split recursively in the same way on their remaining bits. This keeps the join exact
and bucket sizes bounded, regardless of data volume or skew.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fieldtally.llm.families import (
    find_linked_components,
    local_components,
    iter_pairs_in_runs,
)
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.workers import Batches, align_batches_to_groups, map_batches
from fieldtally.scaling.joins import Lookup

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_simhashes(features: RaggedArray) -> np.ndarray:
    """Compute each row's SimHash as the bitwise majority of its 64-bit feature hashes."""
    # Each sum packs eight one-byte counters, so chunks are capped at 255 hashes to avoid overflow.
    starts = np.union1d(features.offsets, np.arange(0, len(features.values), 255))
    chunks = RaggedArray(features.values, starts)
    lanes = [
        features.values >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE for bit in range(8)
    ]
    sums = [
        chunks.with_values(lane).reduce(np.add, np.uint64).view(np.uint8)
        for lane in lanes
    ]
    counts = np.stack(sums, axis=1).reshape(len(chunks), 64)
    votes = RaggedArray(counts, starts.searchsorted(features.offsets)).reduce(
        np.add, np.int32
    )

    # Break ties with the sum of the row's hashes; otherwise short rows would be biased towards 0.
    tie_breaker = np.unpackbits(
        features.reduce(np.add, np.uint64).view(np.uint8), bitorder="little"
    )
    majority_bits = 2 * votes + tie_breaker.reshape(-1, 64) > features.lengths[:, None]
    return np.packbits(majority_bits, bitorder="little").view(np.int64)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign a cluster id (``family``) to each ``fingerprint`` within ``max_distance`` bits of another.

    Clusters are the connected components of the matching pairs. Input fingerprints must be distinct.
    """
    n_blocks = max_distance + 1
    if max_distance < 1 or bucket_size < 2**max_distance:
        raise ValueError(
            "the distance must be positive, and buckets hold at least 2**distance"
        )
    df = fingerprints.withColumns({"bucket": lit(0), "rest": col("fingerprint")})
    remaining_bits, finalized_dfs = 64, []
    while True:
        df = _split_into_buckets(df, n_blocks, remaining_bits // n_blocks)
        remaining_bits -= remaining_bits // n_blocks
        sizes = df.groupBy("bucket").count()
        oversized = Lookup(
            sizes.where(col("count") > bucket_size).select("bucket"), "bucket"
        )
        if oversized.is_empty:
            break
        finalized_dfs.append(oversized.attach(df, "fingerprint", "left_anti"))
        df = oversized.attach(df, "fingerprint", "left_semi")

    buckets = reduce(DataFrame.unionByName, finalized_dfs, df).select(
        "bucket", "fingerprint"
    )
    sorted_df = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    edges = map_batches(
        sorted_df,
        partial(_compare_within_buckets, max_distance),
        "fingerprint LONG, root LONG",
    )
    return find_linked_components(edges).toDF("fingerprint", "family")


def _split_into_buckets(df: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Explode each row into one bucket per bit block of ``rest``, removing that block from ``rest``."""
    rest, bucket_structs = col("rest"), []
    for block in range(n_blocks):
        shift = block * width
        block_value = shiftrightunsigned(rest, shift).bitwiseAND((1 << width) - 1)
        high_bits = shiftleft(
            shiftrightunsigned(shiftrightunsigned(rest, shift), width), shift
        )
        remainder = high_bits.bitwiseOR(rest.bitwiseAND((1 << shift) - 1))
        bucket = xxhash64("bucket", lit(block), block_value)
        bucket_structs.append(struct(bucket.alias("bucket"), remainder.alias("rest")))
    return df.select("fingerprint", inline(array(*bucket_structs)))


def _compare_within_buckets(max_distance: int, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        pairs = [np.zeros((2, 0), np.int64)]
        for left, right in iter_pairs_in_runs(buckets[1:] == buckets[:-1]):
            matches = np.flatnonzero(
                np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            )
            pairs.append([left[matches], right[matches]])
        roots = fingerprints[
            local_components(len(batch), *np.concatenate(pairs, axis=1))
        ]
        yield pa.record_batch({"fingerprint": fingerprints, "root": roots}).filter(
            roots != fingerprints
        )
