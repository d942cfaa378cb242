"""Run vectorized Python functions on the executors, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fieldtally.llm.ragged import lengths_to_offsets, run_offsets
from fieldtally.session import distribute_package

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so keep batches small.
TARGET_BATCH_BYTES = 2**21


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and their allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    distribute_package()
    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per row."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slices_by_size(texts)]
        )

    distribute_package()
    return arrow_udf(apply_in_chunks, return_type)(text)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches by row, so that each holds about ``TARGET_BATCH_BYTES`` or one long text."""
    return (
        batch[chunk] for batch in batches for chunk in _slices_by_size(batch[column])
    )


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch rows that are sorted by integer keys, so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = get_group_slices(batch, *keys)[-1].start
        if last_group_start or (
            pending and any(pending[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def get_group_slices(batch: pa.RecordBatch, *keys: str) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal integer keys."""
    return _bounds_to_slices(
        np.unique(np.concatenate([run_offsets(batch[key].to_numpy()) for key in keys]))
    )


def _slices_by_size(texts: pa.Array) -> list[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return _bounds_to_slices(run_offsets(starts // TARGET_BATCH_BYTES))


def _bounds_to_slices(bounds: np.ndarray) -> list[slice]:
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]
