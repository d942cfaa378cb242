"""Find candidate pairs of lines that share a bucket and have similar lengths and sketches.

A line's sketch is replicated to each of its buckets, so the bucket entries are many times larger
than the line itself. Buckets are therefore processed in multiple passes that each shuffle a
fraction of the entries, packed into arrays with one row per destination task. Very large buckets
are split into tiles without losing any pairs.

Every pass reads every line, so lines are staged as chunks: rows holding the arrays of thousands of
lines, with a separate bucket column for each pass.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, max_by, xxhash64

from fieldtally.llm.families import iter_pairs_in_runs
from fieldtally.llm.hashing import mix64
from fieldtally.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from fieldtally.llm.workers import Batches, map_batches
from fieldtally.session import default_settings
from fieldtally.sinks.scratch import materialize, stage

SKETCH_COLUMNS = [f"sketch_{n}" for n in range(4)]
# Sample one in N lines to estimate bucket sizes. The estimates affect tiling, never the matches.
_SAMPLING_STRIDE = 32

Entries = dict[str, np.ndarray]
Pairs = Iterable[tuple[np.ndarray, np.ndarray]]

# ``moved`` is member XOR component, and ``renamed`` is tile id XOR bucket id. Both are usually 0,
# so they compress very well.
_ENTRY_DTYPES = {
    "bucket": "<u4",
    "side": "i1",
    "member": "<i8",
    "moved": "<i8",
    "length": "<i4",
}
_ENTRY_DTYPES |= {
    "renamed": "<u4",
    "max_bits": "u1",
    **dict.fromkeys(SKETCH_COLUMNS, "<u8"),
}
_LINE_COLUMNS = ("member", "moved", "length", "max_bits", *SKETCH_COLUMNS)
_LINES_PER_CHUNK = 10_000
_CHUNK_WRITE_CONF = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**24),
}
_CHUNK_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
}
_PACKETS_SCHEMA = "task INT, " + ", ".join(f"{name} BINARY" for name in _ENTRY_DTYPES)
_PAIRS_SCHEMA = "member LONG, root LONG, length INT"
_DENSE_GROUP_FIELDS = {
    "bucket": pa.int64(),
    "crowd": pa.int64(),
    "component": pa.int64(),
}
_PAIRS_AND_DENSE_GROUPS_SCHEMA = (
    f"{_PAIRS_SCHEMA}, bucket LONG, crowd LONG, component LONG"
)
_SAMPLE = ("bucket", "component")
_SIZED = "bucket LONG, component LONG"
_ENTRIES_PER_TASK = 2**20
# A line with more than this many close matches in a bucket belongs to that bucket's dense group.
_PARTNER_THRESHOLD = 4
# Only the N largest buckets can be tiled. Any other is compared whole and has at most 1/N of entries.
_MAX_TILED_BUCKETS = 50_000
# Buckets larger than _SMALL_BUCKET are compared one at a time, in matrices of _STEP_CELLS cells.
_SMALL_BUCKET, _STEP_CELLS = 96, 2**15


def close_pairs(
    signatures_df: DataFrame,
    entries: int,
    passes: int,
    min_percent: int,
    block_lines: int,
    output_mode: Literal["pairs", "stars", "crowds"] = "pairs",
    prepare: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return pairs of a ``member`` and a ``root`` in another component, with the root's ``length``.

    ``signatures_df`` is read once and passed through ``prepare``, which must yield each line's
    ``member``, ``component``, ``length``, sketch, ``max_bits`` (the maximum Hamming distance) and
    ``buckets`` (an array of 32-bit integers, or its little-endian bytes). ``entries`` is the
    approximate total number of bucket entries.

    The result may contain duplicate pairs. The ``pairs`` mode can be quadratic in bucket size,
    which the other two modes avoid. ``stars`` only returns pairs that include the first member of
    each bucket or block. ``crowds`` represents all pairs, but replaces those within a dense group
    with one row per line: a null ``root``, the line's own ``length`` and ``component``, the
    ``bucket``, and a group id in ``crowd``. The id is a MinHash of the group's lines, so groups
    from two buckets share it with probability equal to their Jaccard similarity.
    """
    spark = signatures_df.sparkSession
    chunks_df = _stage_chunks(signatures_df, prepare, passes)
    with default_settings(spark, _CHUNK_READ_CONF):
        tiling = _plan_tiling(chunks_df, block_lines)
    report, schema = {
        "pairs": (_emit_all_pairs, _PAIRS_SCHEMA),
        "stars": (_emit_star_pairs, _PAIRS_SCHEMA),
        "crowds": (
            partial(_emit_pairs_and_dense_groups, tiling),
            _PAIRS_AND_DENSE_GROUPS_SCHEMA,
        ),
    }[output_mode]
    cores = spark.sparkContext.defaultParallelism
    tasks = cores * (entries // (passes * cores * _ENTRIES_PER_TASK) + 1)
    tile = partial(_assign_tiles, tiling, output_mode != "stars")
    pass_results = []
    for pass_id in range(passes):
        pass_cols = (
            col(f"{name}_{pass_id}").alias(name) for name in ("buckets", "counts")
        )
        lines_df = chunks_df.select(*_LINE_COLUMNS, *pass_cols).coalesce(tasks)
        packets_df = map_batches(
            lines_df, partial(_pack_entries, tile, tasks), _PACKETS_SCHEMA
        )
        shuffled_df = packets_df.repartitionById(tasks, "task")
        pairs_df = map_batches(
            shuffled_df, partial(_compare_entries, report, min_percent), schema
        )
        with default_settings(spark, _CHUNK_READ_CONF):
            pass_results.append(materialize(pairs_df))
    return reduce(DataFrame.union, pass_results).coalesce(tasks)


def find_close_entry_pairs(entries: Entries, min_percent: int) -> Pairs:
    """Yield the indices of close pairs. Entries must be sorted by bucket, with unsigned sketches."""
    entries = _with_min_lengths(entries, min_percent)
    for left, right in _filter_close_pairs(entries, _generate_bucket_pairs(entries)):
        for start in range(0, len(left), _STEP_CELLS):
            yield left[start : start + _STEP_CELLS], right[start : start + _STEP_CELLS]


def batch_pairs(pairs: Pairs, min_size: int) -> Iterator[np.ndarray]:
    """Batch pairs into two-row matrices, all but the last with at least ``min_size`` columns."""
    buffer, n_buffered = [], 0
    for endpoints in pairs:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= min_size:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)


def _stage_chunks(
    signatures_df: DataFrame, prepare: Callable, passes: int
) -> DataFrame:
    pass_cols = [
        f"{name}_{pass_id}"
        for pass_id in range(passes)
        for name in ("buckets", "counts")
    ]
    schema = ", ".join(
        f"{name} BINARY" for name in (*_LINE_COLUMNS, *_SAMPLE, *pass_cols)
    )
    with default_settings(signatures_df.sparkSession, _CHUNK_WRITE_CONF):
        return stage(
            map_batches(signatures_df, partial(_build_chunks, prepare, passes), schema)
        )


def _build_chunks(prepare: Callable, passes: int, batches: Batches) -> Batches:
    buffer, n_buffered = [], 0
    for batch in prepare(batches):
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _LINES_PER_CHUNK:
            yield _serialize_chunk(pa.concat_batches(buffer), passes)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _serialize_chunk(pa.concat_batches(buffer), passes)


def _serialize_chunk(signatures: pa.RecordBatch, passes: int) -> pa.RecordBatch:
    """Pack the lines, sampled entries, and each pass's buckets and per-line counts into one row."""
    members = signatures["member"].to_numpy()
    components = signatures["component"].to_numpy()
    lines = signatures.append_column("moved", pa.array(members ^ components))
    arrays = {
        name: lines[name].to_numpy().astype(_ENTRY_DTYPES[name])
        for name in _LINE_COLUMNS
    }

    buckets = _buckets(signatures)
    is_sampled = mix64(~members.view(np.uint64)) % _SAMPLING_STRIDE == 0
    sample = buckets.where(np.repeat(is_sampled, buckets.lengths))
    arrays["bucket"] = sample.values.astype("<i8")
    arrays["component"] = np.repeat(components, sample.lengths).astype("<i8")

    pass_ids = buckets.values - buckets.values // passes * passes
    for pass_id in range(passes):
        subset = buckets.where(pass_ids == pass_id)
        arrays |= {
            f"buckets_{pass_id}": subset.values,
            f"counts_{pass_id}": subset.lengths.astype("<i4"),
        }
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _plan_tiling(chunks_df: DataFrame, block_lines: int) -> np.ndarray:
    """Return a tiling plan with one column per oversized bucket, sorted by bucket id.

    The rows are the bucket id, its largest component, the block counts outside and inside that
    component, and the dense group id.
    """

    def estimate_blocks(sample_count: Column) -> Column:
        return greatest(ceil(sample_count * _SAMPLING_STRIDE / block_lines), lit(1))

    sample_df = map_batches(chunks_df.select(*_SAMPLE), _unpack_samples, _SIZED)
    counts_df = sample_df.groupBy("bucket", "component").count()
    n, n_largest = col("n"), col("most")
    sizes_df = counts_df.groupBy("bucket").agg(
        F.sum("count").alias("n"),
        F.max("count").alias("most"),
        max_by("component", "count").alias("largest"),
        F.min(xxhash64("component")).alias("crowd"),
    )
    oversized_df = (
        sizes_df.where(estimate_blocks(n) > 1)
        .orderBy(n.desc(), "bucket")
        .limit(_MAX_TILED_BUCKETS)
    )
    rows = oversized_df.select(
        "bucket",
        "largest",
        estimate_blocks(n - n_largest),
        estimate_blocks(n_largest),
        "crowd",
    ).collect()
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def _buckets(signatures: pa.RecordBatch) -> RaggedArray:
    column = signatures["buckets"]
    if not pa.types.is_nested(column.type):
        return RaggedArray.from_arrow(column, "<u4")
    return RaggedArray.from_lengths(
        column.flatten().to_numpy().view("<u4"), column.value_lengths()
    )


def _cells(batches: Batches) -> Iterator[dict[str, pa.Buffer]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row].as_buffer() for name in batch.schema.names}


def _unpack_samples(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {n: RaggedArray.from_arrow(batch[n], "<i8").values for n in _SAMPLE}
        )


def _pack_entries(tile: Callable, tasks: int, batches: Batches) -> Batches:
    for chunk in _cells(batches):
        counts = np.frombuffer(chunk["counts"], "<i4")
        pass_buckets = RaggedArray.from_lengths(
            np.frombuffer(chunk["buckets"], "<u4"), counts
        )
        rows = pass_buckets.row_numbers()
        lines = {
            name: np.frombuffer(chunk[name], _ENTRY_DTYPES[name])
            for name in _LINE_COLUMNS
        }
        members = lines["member"]
        components = lines["member"] ^ lines["moved"]
        source_idx, buckets, sides = tile(
            pass_buckets.values, members[rows], components[rows]
        )

        task_ids = (buckets.astype(np.int64) * tasks >> 32).astype(
            np.min_scalar_type(tasks)
        )
        order = np.argsort(task_ids, kind="stable")
        rows, offsets = rows[source_idx[order]], run_offsets(task_ids[order])
        entries = {name: values.take(rows) for name, values in lines.items()}
        entries |= {"bucket": buckets[order], "side": sides[order]}
        entries["renamed"] = (buckets ^ pass_buckets.values[source_idx])[order]
        packets = {
            name: RaggedArray(entries[name], offsets).to_arrow()
            for name in _ENTRY_DTYPES
        }
        yield pa.record_batch(
            {"task": task_ids[order[offsets[:-1]]].astype(np.int32), **packets}
        )


def _assign_tiles(
    tiling: np.ndarray,
    across_blocks: bool,
    buckets: np.ndarray,
    members: np.ndarray,
    components: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replicate entries to one tile per block pair, skipping pairs within the largest component.

    Returns each copy's source entry index, destination bucket or tile, and side of the tile. If
    ``across_blocks`` is false, each entry is assigned only to its own block.
    """
    # A lookup table on the low 16 bits filters out nearly all buckets without sorting them.
    low_bits_filter = np.zeros(2**16, bool)
    low_bits_filter[tiling[0].astype(np.uint16)] = True
    is_tiled = low_bits_filter[buckets.astype(np.uint16)]
    is_tiled[is_tiled] = np.isin(buckets[is_tiled], tiling[0])
    untiled_idx = np.flatnonzero(~is_tiled)
    tiled_idx = np.flatnonzero(is_tiled)
    _, largest_component, n_outside, n_inside, _ = tiling[
        :, np.searchsorted(tiling[0], buckets[tiled_idx])
    ]
    salt = (mix64(members[tiled_idx].view(np.uint64) + buckets[tiled_idx]) >> 1).view(
        np.int64
    )
    in_largest = components[tiled_idx] == largest_component
    n_copies = (
        np.where(in_largest, n_outside, n_outside + n_inside)
        if across_blocks
        else np.ones_like(n_outside)
    )
    own_block = other_block = np.repeat(
        np.where(in_largest, n_outside + salt % n_inside, salt % n_outside), n_copies
    )
    if across_blocks:
        other_block = np.arange(len(own_block)) - np.repeat(
            lengths_to_offsets(n_copies)[:-1], n_copies
        )
    source_idx = np.repeat(tiled_idx, n_copies)
    block_pairs = (
        np.minimum(own_block, other_block) << 32 | np.maximum(own_block, other_block)
    ).view(np.uint64)
    tile_ids = mix64(mix64(block_pairs) + buckets[source_idx]).astype(np.uint32)
    sides = np.append(
        np.zeros(len(untiled_idx), np.int8),
        np.sign(own_block - other_block).astype(np.int8),
    )
    return (
        np.append(untiled_idx, source_idx),
        np.append(buckets[untiled_idx], tile_ids),
        sides,
    )


def _compare_entries(
    report: Callable[[Entries], Batches], min_percent: int, batches: Batches
) -> Batches:
    entries = _drop_singleton_buckets(list(batches))
    entries["component"] = entries["member"] ^ entries.pop("moved")
    yield from report(_with_min_lengths(entries, min_percent))


def _with_min_lengths(entries: Entries, min_percent: int) -> Entries:
    return entries | {
        "least": (entries["length"] * np.int64(min_percent) // 100).astype(np.int32)
    }


def _emit_all_pairs(entries: Entries) -> Batches:
    return _pairs_to_batches(
        entries, _filter_close_pairs(entries, _generate_bucket_pairs(entries))
    )


def _emit_star_pairs(entries: Entries) -> Batches:
    offsets = run_offsets(entries["bucket"])
    order = np.lexsort((entries["member"], entries["bucket"]))
    centers = np.repeat(order[offsets[:-1]], np.diff(offsets))
    return _pairs_to_batches(entries, _filter_close_pairs(entries, [(order, centers)]))


def _emit_pairs_and_dense_groups(tiling: np.ndarray, entries: Entries) -> Batches:
    def drop_dense_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_sparse = np.minimum(degrees[left], degrees[right]) <= _PARTNER_THRESHOLD
        return left[is_sparse], right[is_sparse]

    degrees = np.zeros(len(entries["member"]), np.int64)
    pairs = []
    for endpoints in _filter_close_pairs(entries, _generate_bucket_pairs(entries)):
        np.add.at(degrees, np.concatenate(endpoints), 1)
        pairs.append(drop_dense_pairs(*endpoints))
    for pair_batch in _pairs_to_batches(
        entries, (drop_dense_pairs(*endpoints) for endpoints in pairs)
    ):
        null_cols = {
            name: pa.nulls(len(pair_batch), dtype)
            for name, dtype in _DENSE_GROUP_FIELDS.items()
        }
        yield pa.record_batch(
            dict(zip(pair_batch.schema.names, pair_batch.columns)) | null_cols
        )

    rows = np.flatnonzero(degrees > _PARTNER_THRESHOLD)
    groups = {name: entries[name][rows] for name in ("member", "length", "component")}
    groups["bucket"] = (entries["bucket"][rows] ^ entries["renamed"][rows]).astype(
        np.int64
    )
    hashes = RaggedArray(
        mix64(groups["member"].view(np.uint64)), run_offsets(groups["bucket"])
    )
    groups["crowd"] = np.repeat(
        hashes.reduce(np.minimum, np.uint64), hashes.lengths
    ).view(np.int64)
    # A tile holds only part of its bucket, so use the group id computed in the tiling plan.
    is_tiled = np.isin(groups["bucket"], tiling[0])
    groups["crowd"][is_tiled] = tiling[
        -1, np.searchsorted(tiling[0], groups["bucket"][is_tiled])
    ]
    for batch in _distinct(
        pa.table(groups).select(["member", "length", *_DENSE_GROUP_FIELDS])
    ):
        yield batch.add_column(1, "root", pa.nulls(len(batch), pa.int64()))


def _filter_close_pairs(entries: Entries, candidates: Pairs) -> Pairs:
    lengths = entries["length"]
    min_lengths = entries["least"]
    components = entries["component"]
    for left, right in candidates:
        distances = np.zeros(len(left), np.int16)
        for name in SKETCH_COLUMNS:
            distances += np.bitwise_count(
                entries[name].take(left) ^ entries[name].take(right)
            )
        close_idx = np.flatnonzero(distances <= entries["max_bits"].take(left))
        left, right = left[close_idx], right[close_idx]
        is_match = (lengths[left] >= min_lengths[right]) & (
            lengths[right] >= min_lengths[left]
        )
        is_match &= components[left] != components[right]
        if is_match.any():
            yield left[is_match], right[is_match]


def _pairs_to_batches(entries: Entries, pairs: Pairs) -> Batches:
    members = entries["member"]
    lengths = entries["length"]
    for endpoints in batch_pairs(pairs, _ENTRIES_PER_TASK):
        member_idx, root_idx = np.where(
            members[endpoints[0]] > members[endpoints[1]], endpoints, endpoints[::-1]
        )
        table = pa.table(
            {
                "member": members[member_idx],
                "root": members[root_idx],
                "length": lengths[root_idx],
            }
        )
        yield from _distinct(table)


def _distinct(table: pa.Table) -> list[pa.RecordBatch]:
    return (
        table.group_by(table.column_names, use_threads=False).aggregate([]).to_batches()
    )


def _drop_singleton_buckets(packets: list[pa.RecordBatch]) -> Entries:
    """Return the entries that share a bucket with another entry, sorted by bucket."""

    def read_column(name: str) -> np.ndarray:
        parts = [
            RaggedArray.from_arrow(batch[name], _ENTRY_DTYPES[name]).values
            for batch in packets
        ]
        return np.concatenate([np.zeros(0, _ENTRY_DTYPES[name]), *parts])

    buckets = read_column("bucket").astype(np.int64)
    sorted_keys = np.sort(buckets << 31 | np.arange(len(buckets)))
    sizes = np.diff(run_offsets(sorted_keys >> 31))
    order = sorted_keys[np.repeat(sizes > 1, sizes)] & (2**31 - 1)
    return {name: read_column(name).take(order) for name in _ENTRY_DTYPES}


def _generate_bucket_pairs(entries: Entries) -> Pairs:
    """Yield candidate pairs within each bucket, including all close pairs across components."""
    buckets = entries["bucket"]
    offsets = run_offsets(buckets)
    sizes = np.diff(offsets)
    is_small = sizes <= _SMALL_BUCKET
    yield from iter_pairs_in_runs(
        (buckets[1:] == buckets[:-1]) & np.repeat(is_small, sizes)[1:]
    )
    for start, stop in zip(offsets[:-1][~is_small], offsets[1:][~is_small]):
        rows = start + np.argsort(entries["length"][start:stop])
        left, block, right = (
            rows[entries["side"][rows] == side] for side in (-1, 0, 1)
        )
        yield from _prefilter_pairs(entries, left, right)
        if len(block):
            components = entries["component"][block]
            component_ids, counts = np.unique(components, return_counts=True)
            in_largest = (components == component_ids[counts.argmax()]) & (
                counts.max() > _SMALL_BUCKET
            )
            others = block[~in_largest]
            yield from _prefilter_pairs(entries, others, others)
            yield from _prefilter_pairs(entries, others, block[in_largest])


def _prefilter_pairs(entries: Entries, left: np.ndarray, right: np.ndarray) -> Pairs:
    """Compare sketches within compatible length ranges. Both sides must be sorted by length."""
    if not len(left) or not len(right):
        return
    sketches = [
        (entries[name][left, None], entries[name][right]) for name in SKETCH_COLUMNS
    ]
    lengths = entries["length"]
    min_lengths = entries["least"]
    starts = (
        np.arange(len(left))
        if left is right
        else lengths[right].searchsorted(min_lengths[left])
    )
    stops = min_lengths[right].searchsorted(lengths[left], "right")
    max_bits = entries["max_bits"][left].max()
    step = _STEP_CELLS // len(right) + 1
    buffer, n_buffered = [], 0
    for offset in range(0, len(left), step):
        rows = slice(offset, offset + step)
        cols = slice(starts[offset], stops[rows][-1])
        distances = reduce(
            np.add, (np.bitwise_count(a[rows] ^ b[cols]) for a, b in sketches)
        )
        if len(close_idx := np.flatnonzero(distances <= max_bits)):
            row_idx, col_idx = np.divmod(close_idx, distances.shape[1])
            if left is right:
                row_idx, col_idx = (
                    row_idx[col_idx > row_idx],
                    col_idx[col_idx > row_idx],
                )
            buffer.append((left[offset + row_idx], right[cols.start + col_idx]))
            n_buffered += len(close_idx)
        if buffer and (n_buffered > _STEP_CELLS or rows.stop >= len(left)):
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
