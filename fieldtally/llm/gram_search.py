"""Find similar lines by character n-grams, regardless of word count or how many words differ.

MinHash LSH over character n-grams assigns each line to about a hundred buckets, one per band.
Lines that share a bucket are filtered by length and by a 256-bit sketch, then verified by edit
similarity. There are no false positives, but false negatives are possible, especially when
single-character edits are spread throughout a line.

The lines in each bucket are first compared with one representative, which resolves any number of
near-duplicates in linear time. All pairs that are still unconnected are then compared in tiles of
bounded size. Pairs are not enumerated for a dense group (``crowd``) of mutually close lines, such
as lines quoting the same passage. A dense group appears in most bands, so its buckets are merged.
It is then sent to a task, whole or in tiles, and only a spanning set of links is returned.

The bucket entries for all lines would be several times larger than the text. For a large corpus
they are therefore computed for a subset of the bands at a time and deleted before the next subset.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.edit_distance import are_similar
from fieldtally.llm.families import local_components
from fieldtally.llm.hashing import mix64, window_hashes
from fieldtally.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from fieldtally.llm.sketch_join import (
    SKETCH_COLUMNS,
    Pairs,
    find_close_entry_pairs,
    close_pairs,
    batch_pairs,
)
from fieldtally.llm.workers import Batches, map_batches
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.limits import SHUFFLE_BYTES_PER_PASS
from fieldtally.sinks.scratch import materialize, stage, temporary_scratch


class _Banding(NamedTuple):
    """LSH parameters for pairs whose longer line has ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: int
    gram_length: int
    band_length: int
    bands: int
    sketch_gram_length: int
    max_bits: int

    def takes(
        self, lengths: np.ndarray | Column, min_percent: int
    ) -> np.ndarray | Column:
        """Return whether each line is in this length range, or long enough to match one that is."""
        return (lengths <= self.longest) & (
            100 * lengths >= min_percent * self.shortest
        )


# N-gram size grows with line length: an edit changes a larger fraction of a short line's n-grams,
# and even unrelated long lines share short n-grams.
_BANDINGS = (
    _Banding(
        1, 19, gram_length=2, band_length=4, bands=96, sketch_gram_length=2, max_bits=84
    ),
    _Banding(
        20,
        47,
        gram_length=4,
        band_length=3,
        bands=128,
        sketch_gram_length=3,
        max_bits=92,
    ),
    _Banding(
        48,
        127,
        gram_length=6,
        band_length=2,
        bands=80,
        sketch_gram_length=4,
        max_bits=92,
    ),
    _Banding(
        128,
        511,
        gram_length=8,
        band_length=2,
        bands=80,
        sketch_gram_length=5,
        max_bits=96,
    ),
    _Banding(
        512,
        2**62,
        gram_length=8,
        band_length=2,
        bands=80,
        sketch_gram_length=6,
        max_bits=99,
    ),
)
_SKETCH_BITS = 64 * len(SKETCH_COLUMNS)
# Columns added by ``with_sketches``: the line length and one sketch per applicable banding.
_SKETCH_COLUMN_BY_BANDING = {
    banding: f"sketch_from_{banding.shortest}" for banding in _BANDINGS
}
SKETCH_SCHEMA = "length INT, " + ", ".join(
    f"{name} BINARY" for name in _SKETCH_COLUMN_BY_BANDING.values()
)
_LINKS_SCHEMA = "member LONG, root LONG"
# Chunk sizes for batching and hashing, chosen to fit in the CPU cache.
_STEP_CHARACTERS = 2**18
_STEP_GRAMS = 2**16
_STEP_WINDOWS = 2**13
# Maximum number of band subsets, and of shuffle passes per subset.
_MAX_BAND_SETS, _MAX_PASSES = 3, 7
_SHUFFLED_ENTRY_BYTES = 44
# Near-duplicates share most buckets, so every nth band is enough to link them to a representative.
_CENTRAL_BAND_STEP = 8
# Ratio of a block's capacity in sketches to its capacity in lines.
_SKETCHES_PER_LINE = 16
# Target sizes of a verification task and of a dense group block, and the overhead per line.
_TASK_BYTES = 2**26
_CROWD_BLOCK_BYTES = 2**21
_LINE_BYTES = 128
# For parallelism, split a dense group into up to this many blocks of this many lines, even if it
# would fit in fewer.
_SHARED_BLOCKS, _SHARED_LINES = 4, 512
# Dense group pairs are compared in chunks of this size, skipping those connected by earlier chunks.
_PAIRS_PER_CHUNK = 2**14


class GramSearch:
    """Finds ``member``/``root`` links among materialized lines produced by ``with_sketches``."""

    def __init__(self, lines: DataFrame, min_percent: int, block_lines: int):
        self._lines = lines.select(
            "member", "content", "length", *_SKETCH_COLUMN_BY_BANDING.values()
        )
        self._min_percent = min_percent
        self._block_lines = block_lines
        length = col("length").cast("long")
        num_bands = sum(
            b.takes(length, min_percent).cast("long") * b.bands for b in _BANDINGS
        )
        self._entries = lines.agg(F.sum(num_bands)).first()[0] or 0
        shuffle_bytes = self._entries * _SHUFFLED_ENTRY_BYTES
        min_pass_bytes = ceil(shuffle_bytes / (_MAX_BAND_SETS * _MAX_PASSES))
        self._pass_bytes = max(
            SHUFFLE_BYTES_PER_PASS.get(lines.sparkSession), min_pass_bytes, 1
        )
        self._passes = max(1, ceil(shuffle_bytes / self._pass_bytes))

    def central_links(self) -> DataFrame:
        """Return verified links between each bucket's members and its representative."""
        lines = self._lines.withColumn("component", col("member"))
        return self._verified(
            _pair_requests(self._joined(lines, 0, _CENTRAL_BAND_STEP, "stars"))
        )

    def links_between(self, components: DataFrame) -> DataFrame:
        """Return links that connect similar members not yet in the same ``component``."""
        lines = Lookup(components, "member").attach(self._lines, how="left")
        lines = lines.withColumn("component", coalesce("component", "member"))
        num_sets = ceil(self._passes / _MAX_PASSES)
        candidate_dfs = [
            self._joined(lines, first_band, num_sets, "crowds")
            for first_band in range(num_sets)
        ]
        candidates = reduce(DataFrame.union, candidate_dfs)
        pairs = candidates.where("root IS NOT NULL")
        dense_groups = candidates.where("root IS NULL")
        requests = _pair_requests(pairs)
        with temporary_scratch(candidates.sparkSession):
            if not dense_groups.isEmpty():
                requests = requests.unionByName(
                    _dense_group_requests(dense_groups), allowMissingColumns=True
                )
            return self._verified(requests)

    def _joined(
        self, lines: DataFrame, first_band: int, band_step: int, mode: str
    ) -> DataFrame:
        num_entries = self._entries // band_step
        num_passes = ceil(self._passes / band_step)
        block_size = self._block_lines * _SKETCHES_PER_LINE
        signature_fn = partial(
            _compute_signatures, self._min_percent, slice(first_band, None, band_step)
        )
        with temporary_scratch(lines.sparkSession):
            return close_pairs(
                lines,
                num_entries,
                num_passes,
                self._min_percent,
                block_size,
                mode,
                signature_fn,
            )

    def _verified(self, requests: DataFrame) -> DataFrame:
        """Return verified links. Runs in passes, sending a line once to each task that needs it."""
        spark = requests.sparkSession
        with temporary_scratch(spark):
            requests, parallelism = (
                stage(requests),
                spark.sparkContext.defaultParallelism,
            )
            total_bytes = requests.agg(F.sum("size")).first()[0]
            if total_bytes is None:
                return spark.createDataFrame([], _LINKS_SCHEMA).limit(0)
            num_passes = total_bytes // self._pass_bytes + 1
            num_tasks = parallelism * (
                total_bytes // (num_passes * parallelism * _TASK_BYTES) + 1
            )

            lines = stage(self._addressed(requests, num_passes * num_tasks))
            return reduce(
                DataFrame.union,
                [self._similar(lines, i, num_tasks) for i in range(num_passes)],
            )

    def _addressed(self, requests: DataFrame, num_tasks: int) -> DataFrame:
        """Return each requested line with its comparisons grouped by ``task`` in ``errands``."""
        requests = requests.withColumn("task", pmod("tile", lit(num_tasks)))
        roots = requests.where("root IS NOT NULL").select(
            "task", col("root").alias("member")
        )
        requests = requests.unionByName(roots, allowMissingColumns=True)
        request_cols = [name for name in ("root", "seat") if name in requests.columns]
        agg_exprs = (collect_list(name).alias(f"{name}s") for name in request_cols)
        by_task = (
            requests.repartition("member").groupBy("member", "task").agg(*agg_exprs)
        )
        assignments = collect_list(struct(*by_task.drop("member").columns)).alias(
            "errands"
        )
        requested_members = Lookup(requests.select("member").distinct(), "member")
        lines = requested_members.attach(self._lines, how="left_semi")
        return (
            by_task.groupBy("member")
            .agg(assignments)
            .join(lines.hint("merge"), "member")
        )

    def _similar(self, lines: DataFrame, pass_index: int, num_tasks: int) -> DataFrame:
        pass_assignments = F.filter(
            "errands", lambda x: floor(x["task"] / num_tasks) == pass_index
        )
        rows = lines.select(*self._lines.columns, inline(pass_assignments))
        partitioned = rows.repartitionById(
            num_tasks, (col("task") % num_tasks).cast("int")
        )
        return materialize(
            map_batches(
                partitioned,
                partial(_verify_candidates, self._min_percent),
                _LINKS_SCHEMA,
            )
        )


def _pair_requests(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, adding a ``tile`` keyed by root and an estimated ``size`` per line."""
    size = col("length").cast("long") + _LINE_BYTES
    distinct_pairs = pairs.select("member", "root", size.alias("size")).distinct()
    return distinct_pairs.withColumn("tile", xxhash64("root"))


def _dense_group_requests(crowds: DataFrame) -> DataFrame:
    """Split merged dense groups into blocks and assign each line to one ``tile`` per block.

    The ``seat`` column holds the assignment. Lines in a group's largest component get dedicated
    blocks and are compared only with lines from other components.
    """

    def count_blocks(size: Column, lines: Column) -> Column:
        min_blocks = least(F.ceil(lines / _SHARED_LINES), lit(_SHARED_BLOCKS))
        return least(greatest(F.ceil(size / _CROWD_BLOCK_BYTES), min_blocks), lines)

    lines = stage(_merged(crowds))
    agg_exprs = F.sum("size").alias("size"), count("*").alias("n")
    component_stats = lines.groupBy("crowd", "component").agg(*agg_exprs)
    largest = F.max(struct("size", "n", "component"))
    layouts = component_stats.groupBy("crowd").agg(
        largest["component"].alias("largest"),
        count_blocks(F.sum("size") - largest["size"], F.sum("n") - largest["n"]).alias(
            "mixed"
        ),
        count_blocks(largest["size"], largest["n"]).alias("pure"),
        (count_blocks(F.sum("size"), F.sum("n")) == 1).alias("whole"),
    )
    num_mixed, num_pure, is_single_block, own_block, other_block = map(
        col, ("mixed", "pure", "whole", "own", "other")
    )
    in_largest = col("component") == col("largest")
    member_hash = xxhash64("member")
    block = when(is_single_block, 0).when(
        in_largest, num_mixed + pmod(member_hash, num_pure)
    )
    num_tiles = (
        when(is_single_block, 1)
        .when(in_largest, num_mixed)
        .otherwise(num_mixed + num_pure)
    )
    tile = xxhash64(
        "crowd", least(own_block, other_block), greatest(own_block, other_block)
    )
    side = signum(own_block - other_block).cast("byte").alias("half")
    assignment = struct("tile", side, "component", "buckets").alias("seat")
    return (
        Lookup(layouts.where(num_mixed > 0), "crowd")
        .attach(lines, "member")
        .withColumn("own", block.otherwise(pmod(member_hash, num_mixed)))
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumn("tile", tile)
        .select("member", "size", "tile", assignment)
    )


def _merged(crowds: DataFrame) -> DataFrame:
    """Aggregate to one row per ``crowd`` and line, with the line's ``size`` and ``buckets``."""
    size = (col("length").cast("long") + _LINE_BYTES).alias("size")
    buckets = collect_set("bucket").alias("buckets")
    return crowds.groupBy("crowd", "member", "component", size).agg(buckets)


def with_sketches(lines: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Append the ``SKETCH_SCHEMA`` columns, computed from each line's ``content``."""
    lines = lines.append_column(
        "length", pc.utf8_length(lines["content"]).cast(pa.int32())
    )
    for banding, name in _SKETCH_COLUMN_BY_BANDING.items():
        sizes = np.zeros(len(lines), np.int64)
        sketches = [np.zeros(0, np.uint8)]
        for rows in _iter_banding_chunks(lines, banding, min_percent):
            contents = lines["content"].take(rows)
            seeds = np.arange(_SKETCH_BITS)
            minhashes = _min_hashes(contents, banding.sketch_gram_length, seeds)
            sketches.append(np.packbits((np.bitwise_count(minhashes) & 1).T))
            sizes[rows] = _SKETCH_BITS // 8
        column = RaggedArray.from_lengths(np.concatenate(sketches), sizes).to_arrow()
        lines = lines.append_column(name, column)
    return lines


def _iter_banding_chunks(
    lines: pa.RecordBatch, banding: _Banding, min_percent: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the rows that ``banding`` applies to, in chunks."""
    lengths = lines["length"].to_numpy().astype(np.int64)
    rows = np.flatnonzero(banding.takes(lengths, min_percent))
    bounds = run_offsets(np.cumsum(lengths[rows]) // _STEP_CHARACTERS).tolist()
    return (rows[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _compute_signatures(min_percent: int, bands: slice, batches: Batches) -> Batches:
    """Yield each line's buckets and sketch for its banding and those of possible longer matches."""
    for batch in batches:
        for banding in _BANDINGS:
            for rows in _iter_banding_chunks(batch, banding, min_percent):
                lines = batch.take(rows)
                signatures = _build_signature_batch(
                    lines, banding, np.arange(banding.bands)[bands]
                )
                yield signatures.append_column("component", lines["component"])


def _build_signature_batch(
    lines: pa.RecordBatch, banding: _Banding, bands: np.ndarray
) -> pa.RecordBatch:
    seeds = np.add.outer(np.arange(banding.band_length) * banding.bands, bands).ravel()
    minhashes = _min_hashes(lines["content"], banding.gram_length, seeds)
    buckets = mix64(bands.astype(np.uint64) + (banding.shortest << 32))[:, None]
    for band_row in np.split(minhashes, banding.band_length):
        buckets = mix64(buckets + band_row)
    sketches = RaggedArray.from_arrow(
        lines[_SKETCH_COLUMN_BY_BANDING[banding]], "<i8"
    ).values
    offsets = np.arange(len(lines) + 1) * len(bands)
    return pa.record_batch(
        {
            "member": lines["member"],
            "length": lines["length"],
            "max_bits": np.full(len(lines), banding.max_bits, np.int32),
            # Collisions between truncated 32-bit keys merge buckets, which only adds comparisons.
            "buckets": RaggedArray(buckets.astype("<u4").T.ravel(), offsets).to_arrow(),
            **dict(
                zip(
                    SKETCH_COLUMNS,
                    np.ascontiguousarray(sketches.reshape(len(lines), -1).T),
                )
            ),
        }
    )


def _min_hashes(contents: pa.Array, gram_length: int, seeds: np.ndarray) -> np.ndarray:
    """Return one column of MinHashes per line. Padding weights a line's ends like its middle."""
    ngrams = _hash_ngrams(contents, gram_length)
    multipliers = mix64(seeds.astype(np.uint64) + 1).astype(np.uint32) | np.uint32(1)
    # Odd multipliers are invertible mod 2**32, so each hash function's values can be computed in
    # place from the previous function's.
    ratios = [
        np.uint32(b * pow(a, -1, 2**32) % 2**32)
        for a, b in pairwise([1, *multipliers.tolist()])
    ]
    minhashes = np.empty((len(multipliers), len(ngrams)), np.uint32)
    for start, stop in pairwise(
        run_offsets(ngrams.offsets[:-1] // _STEP_GRAMS).tolist()
    ):
        hashes = ngrams.values[ngrams.offsets[start] : ngrams.offsets[stop]]
        line_starts = ngrams.offsets[start:stop] - ngrams.offsets[start]
        for ratio, row in zip(ratios, minhashes[:, start:stop]):
            np.minimum.reduceat(
                np.multiply(hashes, ratio, hashes), line_starts, out=row
            )
    return minhashes


def _hash_ngrams(contents: pa.Array, gram_length: int) -> RaggedArray:
    """Return the 32-bit hashes of each line's n-grams, right-padded with the line's first hash."""
    padding = "\n" * (gram_length // 2)
    texts = _to_string_list(contents)
    joined = padding + (2 * padding).join(texts) + 3 * padding
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64) + 2 * len(padding)
    )
    hashes = np.empty(offsets[-1], np.uint32)
    for start in range(0, len(hashes), _STEP_WINDOWS):
        chunk = hashes[start : start + _STEP_WINDOWS]
        chunk_code_points = code_points[start : start + len(chunk) + gram_length - 1]
        chunk[:] = window_hashes(chunk_code_points.astype(np.uint64), gram_length)
    hashes[offsets[1:, None] - np.arange(1, gram_length)] = hashes[offsets[:-1, None]]
    return RaggedArray(hashes, offsets)


def _verify_candidates(min_percent: int, batches: Batches) -> Batches:
    """Compare a task's lines with their ``roots`` and within their assigned tiles (``seats``)."""
    if not (buffered := list(batches)):
        return
    lines = pa.concat_batches(buffered)
    buffered.clear()
    members = lines["member"]
    left = lines["roots"].value_parent_indices().to_numpy()
    right = pc.index_in(lines["roots"].flatten(), members).to_numpy()
    left, right = _filter_similar_pairs(
        _to_string_list(lines["content"]), left, right, min_percent
    )
    yield pa.record_batch({"member": members.take(left), "root": members.take(right)})
    if "seats" in lines.schema.names:
        yield _link_dense_groups(
            lines.filter(lines["seats"].value_lengths().to_numpy() > 0), min_percent
        )


def _link_dense_groups(lines: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Return one link for each component found to be connected to an earlier one."""
    assignments = lines["seats"]
    members = lines["member"]
    texts = _to_string_list(lines["content"])
    components = pc.list_element(assignments, 0).field("component").to_numpy()
    _, first_rows, inverse = np.unique(
        components, return_index=True, return_inverse=True
    )
    roots = first_rows[inverse]
    for banding in _BANDINGS:
        for left, right in batch_pairs(
            _dense_group_pairs(lines, banding, min_percent), _PAIRS_PER_CHUNK
        ):
            unmerged = roots[left] != roots[right]
            left, right = _filter_similar_pairs(
                texts, left[unmerged], right[unmerged], min_percent
            )
            roots = local_components(len(roots), roots[left], roots[right])[roots]
    merged_rows = first_rows[roots[first_rows] != first_rows]
    return pa.record_batch(
        {"member": members.take(merged_rows), "root": members.take(roots[merged_rows])}
    )


def _dense_group_pairs(
    lines: pa.RecordBatch, banding: _Banding, min_percent: int
) -> Pairs:
    """Yield the candidate row pairs in each tile, assigning each pair to only one shared bucket."""
    bands = np.arange(banding.bands)
    if not (chunks := list(_iter_banding_chunks(lines, banding, min_percent))):
        return
    signatures = pa.concat_batches(
        [_build_signature_batch(lines.take(rows), banding, bands) for rows in chunks]
    )
    buckets = RaggedArray.from_arrow(signatures["buckets"], "<u4").values.reshape(
        -1, len(bands)
    )
    rows = np.concatenate(chunks)
    assignments = lines["seats"].take(rows)
    order = np.argsort(assignments.flatten().field("tile").to_numpy())
    parent_indices = assignments.value_parent_indices().to_numpy()[order]
    sorted_assignments = assignments.flatten().take(order)
    fields = {
        name: sorted_assignments.field(name).to_numpy()
        for name in ("tile", "half", "component")
    }
    merged_buckets = sorted_assignments.field("buckets")
    owned_keys = (
        fields["tile"][merged_buckets.value_parent_indices().to_numpy()]
        ^ merged_buckets.flatten().to_numpy()
    )
    owned_keys = np.unique(owned_keys)
    entries = {
        name: signatures[name].to_numpy()[parent_indices]
        for name in ("length", "max_bits")
    }
    entries |= {
        name: signatures[name].to_numpy().view(np.uint64)[parent_indices]
        for name in SKETCH_COLUMNS
    }
    entries |= {
        "bucket": fields["tile"],
        "side": fields["half"],
        "component": fields["component"],
    }

    # Rotate the band priority per pair to balance a dense group's work across all its buckets.
    band_ranks = (np.add.outer(bands, bands) % len(bands) + 1).astype(np.uint8)
    member_hashes = mix64(signatures["member"].to_numpy().view(np.uint64))
    for left, right in find_close_entry_pairs(entries, min_percent):
        left_rows = parent_indices[left]
        right_rows = parent_indices[right]
        same_bucket = buckets[left_rows] == buckets[right_rows]
        band = (
            same_bucket
            * band_ranks[
                (member_hashes[left_rows] + member_hashes[right_rows]) % len(bands)
            ]
        ).argmax(axis=1)
        pair_keys = fields["tile"][left] ^ buckets[left_rows, band]
        keep = (
            owned_keys.take(owned_keys.searchsorted(pair_keys), mode="clip")
            == pair_keys
        )
        keep &= buckets[left_rows, band] == buckets[right_rows, band]
        keep &= fields["half"][left] == -fields["half"][right]
        yield rows[left_rows[keep]], rows[right_rows[keep]]


def _filter_similar_pairs(
    texts: list[str], left: np.ndarray, right: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = [(texts[a], texts[b]) for a, b in zip(left.tolist(), right.tolist())]
    similar = are_similar(pairs, min_percent)
    return left[similar], right[similar]


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()
