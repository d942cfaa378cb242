"""Pairwise correlations of a file's columns, without exploding each line into column pairs.

Each task computes pairwise moments for chunks of lines using matrix products, and Spark merges the
partial results. Values are integers and are centered on a nearby origin before conversion to
double, which preserves precision for large values that are close together.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide, when

from fieldtally.session import distribute_package

Batches = Iterator[pa.RecordBatch]

_PAIR_KEY = ["file_id", "position_a", "position_b"]
# Means are relative to their origin. Sums of squares and products use deviations from the mean.
_MOMENTS_SCHEMA = (
    "file_id LONG, position_a INT, position_b INT, n LONG, products DOUBLE, "
    "origin_a LONG, mean_a DOUBLE, squares_a DOUBLE, origin_b LONG, mean_b DOUBLE, squares_b DOUBLE"
)
_MOMENT_COLUMNS = [column.split()[0] for column in _MOMENTS_SCHEMA.split(",")]
# Number of cells buffered per chunk, and number of columns per matrix multiplication block.
_RUN_CELLS, _STEP_COLUMNS = 2**20, 256
# Cancellation loses too much precision when the mean square exceeds the variance by this factor.
_MAX_CANCELLATION = 10**4


def pairwise_correlations(lines: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per ``file_id`` and pair of positions in ``numbers``.

    Each pair uses the lines where both values are non-null. Its correlation is null if either
    column is constant.
    """
    distribute_package()
    rows = lines.select(col("file_id").cast("long"), "numbers")
    partials = rows.mapInArrow(_moments, _MOMENTS_SCHEMA)
    window = Window.partitionBy(*_PAIR_KEY)
    n = col("n")
    origin_offsets = {
        s: col(f"origin_{s}") - F.min(f"origin_{s}").over(window) for s in "ab"
    }
    partials = partials.withColumns(
        {s: origin_offsets[s] + col(f"mean_{s}") for s in "ab"}
    )
    pooled_means = {
        s: F.sum(n * col(s)).over(window) / F.sum(n).over(window) for s in "ab"
    }
    partials = partials.withColumns({s: col(s) - pooled_means[s] for s in "ab"})

    sum_squares = [F.sum(col(f"squares_{s}") + n * col(s) * col(s)) for s in "ab"]
    sum_products = F.sum(col("products") + n * col("a") * col("b"))
    raw_corr = try_divide(sum_products, sqrt(sum_squares[0] * sum_squares[1]))
    corr = when(least(*sum_squares) > 0, greatest(lit(-1.0), least(lit(1.0), raw_corr)))
    merged = partials.groupBy(*_PAIR_KEY).agg(
        F.sum(n).alias("n_pairs"), corr.alias("correlation")
    )
    return merged.withColumn(
        "file_id", col("file_id").cast(lines.schema["file_id"].dataType)
    )


def _moments(batches: Batches) -> Batches:
    for lines in _coalesce_batches(
        batches, lambda batch: len(batch) + len(batch["numbers"].values)
    ):
        partials = _moments_by_file(lines.drop_null().sort_by("file_id"))
        yield from _coalesce_batches(
            partials, lambda batch: len(batch) * batch.num_columns
        )


def _coalesce_batches(
    batches: Batches, count_cells: Callable[[pa.RecordBatch], int]
) -> Batches:
    """Concatenate batches, flushing whenever the buffer reaches ``_RUN_CELLS`` cells."""
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += count_cells(batch)
        if n_cells >= _RUN_CELLS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_cells = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _moments_by_file(lines: pa.RecordBatch) -> Batches:
    file_ids = lines["file_id"].to_numpy()
    fields = lines["numbers"].flatten()
    valid_idx = np.flatnonzero(fields.is_valid().to_numpy(zero_copy_only=False))
    rows = lines["numbers"].value_parent_indices().to_numpy()[valid_idx]
    positions = (valid_idx - lines["numbers"].offsets.to_numpy()[rows]).astype(np.int32)
    numbers = fields.drop_null().to_numpy()
    bounds = np.append(np.unique(file_ids, return_index=True)[1], len(file_ids))
    for (first, last), (start, stop) in zip(
        pairwise(bounds), pairwise(rows.searchsorted(bounds))
    ):
        columns = np.flatnonzero(np.bincount(positions[start:stop])).astype(np.int32)
        if len(columns) < 2:
            continue
        for row_start, row_end in pairwise(
            [*range(first, last, _RUN_CELLS // len(columns) + 1), last]
        ):
            chunk = slice(*rows.searchsorted([row_start, row_end]))
            cell_idx = columns.searchsorted(positions[chunk]), rows[chunk] - row_start
            values = np.zeros((len(columns), row_end - row_start), np.int64)
            present = np.zeros(values.shape, bool)
            values[cell_idx], present[cell_idx] = numbers[chunk], True
            for a, b, *moments in _pair_moments(values, present):
                pair_keys = np.full(len(a), file_ids[first]), columns[a], columns[b]
                yield pa.record_batch([*pair_keys, *moments], _MOMENT_COLUMNS)


def _pair_moments(
    values: np.ndarray, present: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield overlapping pairs of matrix rows and their moments over the cells present in both."""
    sorted_values = np.sort(np.where(present, values, np.iinfo(np.int64).max))
    medians = sorted_values[np.arange(len(values)), present.sum(axis=1) // 2]
    offsets = np.subtract(
        values, medians[:, None], np.zeros_like(values), where=present
    )
    mask, offsets = present.astype(float), offsets.astype(float)
    squared = offsets * offsets
    for i, j in combinations_with_replacement(range(0, len(values), _STEP_COLUMNS), 2):
        left, right = slice(i, i + _STEP_COLUMNS), slice(j, j + _STEP_COLUMNS)
        counts = mask[left] @ mask[right].T
        pair_idx = np.nonzero(np.triu(counts, 1) if i == j else counts)
        a = i + pair_idx[0]
        b = j + pair_idx[1]
        n = counts[pair_idx]
        sum_a, raw_ss_a = (
            (power[left] @ mask[right].T)[pair_idx] for power in (offsets, squared)
        )
        sum_b, raw_ss_b = (
            (mask[left] @ power[right].T)[pair_idx] for power in (offsets, squared)
        )
        sum_products = (offsets[left] @ offsets[right].T)[pair_idx] - sum_a * sum_b / n
        ss_a = raw_ss_a - sum_a * sum_a / n
        ss_b = raw_ss_b - sum_b * sum_b / n
        moments = [
            sum_products,
            medians[a],
            sum_a / n,
            ss_a,
            medians[b],
            sum_b / n,
            ss_b,
        ]

        is_stable = (ss_a * _MAX_CANCELLATION >= raw_ss_a) & (
            ss_b * _MAX_CANCELLATION >= raw_ss_b
        )
        unstable_idx = np.flatnonzero(~is_stable)
        batch_size = _RUN_CELLS // values.shape[1] + 1
        for start in range(0, len(unstable_idx), batch_size):
            idx = unstable_idx[start : start + batch_size]
            for moment, recomputed in zip(
                moments, _recentered_pair_moments(values, present, a[idx], b[idx])
            ):
                moment[idx] = recomputed
        yield [a, b, n.astype(np.int64), *moments]


def _recentered_pair_moments(
    values: np.ndarray, present: np.ndarray, a: np.ndarray, b: np.ndarray
) -> list:
    """Recompute moments with per-pair origins for pairs whose values are far from their medians."""
    both_present = present[a] & present[b]
    deviations, moments = [], []
    for side in a, b:
        origins = values[side, both_present.argmax(axis=1)]
        offsets = ((values[side] - origins[:, None]) * both_present).astype(float)
        means = offsets.sum(axis=1) / both_present.sum(axis=1)
        deviations.append((offsets - means[:, None]) * both_present)
        moments += [origins, means, np.square(deviations[-1]).sum(axis=1)]
    return [np.multiply(*deviations).sum(axis=1), *moments]
