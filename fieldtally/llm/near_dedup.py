"""Near-duplicate detection using MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different band of their MinHash signatures, so documents with a
long common prefix are adjacent. The required prefix length adapts to local density: ``min_depth``
values in sparse regions, and as many as needed to limit a leaf to ``leaf_size`` documents in dense
ones. A leaf that is still oversized at ``max_depth`` is passed on in full, never truncated. The
false negative probability for a pair with similarity s is therefore between
``(1 - s**min_depth) ** trees`` and ``(1 - s**max_depth) ** trees``, plus at most 1e-6 from the
sketch that prefilters candidate pairs.

Connected components of candidate pairs form families. Within each family, matches are verified
against the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
    substring,
)

from fieldtally.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    unwrap_rows,
    wrap_rows,
)
from fieldtally.llm.families import (
    find_linked_components,
    local_components,
    iter_pairs_in_runs,
    find_family_components,
)
from fieldtally.llm.hashing import Words, row_digests, mix64, hash_shingles
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    map_texts,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import stage, temporary_scratch

_SIGNATURE_SCHEMA = (
    "doc_id LONG, n_shingles LONG, digest BINARY, signature BINARY, sketch BINARY"
)
_CANDIDATE_SCHEMA = (
    "doc_id LONG, root LONG, neighbours LONG, path BINARY, sketch BINARY"
)
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6
_SHINGLES_IN_CACHE = 2**16
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH forest parameters for near-duplicate detection."""

    min_percent: int = 80
    shingle_words: int = 5
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 64
    # Approximate block size within a family: in shingles, or in documents if they are short.
    block_shingles: int = 2**20
    block_documents: int = 64

    @property
    def hashes(self) -> int:
        return self.trees * self.max_depth

    def sketch_tolerance(self) -> int:
        """Return the Hamming distance allowed between 1-bit sketches of a pair at the threshold."""
        n = self.hashes
        p = (1 - self.min_percent / 100) / 2
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, prob in enumerate(cdf) if prob > 1 - _SKETCH_FALSE_NEGATIVE_RATE
        )


def find_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each document is represented by its set of word shingles, ASCII-lowercased and hashed to 64
    bits. A text shorter than the shingle size is a single shingle. Two documents match if their
    Jaccard similarity is at least ``min_percent`` percent. The smallest id in each connected
    component is the component id, and that document is kept.

    Text that is null or has no words has no shingles and no matches. Rows are deduplicated by id,
    keeping the maximum text. Rows with a null id are kept and never match. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _assign_components(select_id_and_text(deduplicate_by_id(docs)), forest)


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all input columns."""
    docs = deduplicate_by_id(docs)
    with temporary_scratch(docs.sparkSession):
        components = _assign_components(select_id_and_text(docs), forest)
        duplicates = Lookup(components.where(~col("kept")).select("doc_id"), "doc_id")
    return unwrap_rows(
        duplicates.attach(wrap_rows(docs, doc_id=col("doc_id")), how="left_anti")
    )


def _assign_components(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    signatures = stage(
        map_batches(docs, partial(_compute_signatures, forest), _SIGNATURE_SCHEMA)
    )

    # Deduplicate identical shingle sets so each is indexed once, under its smallest doc id.
    valid = signatures.where(col("digest").isNotNull())
    digest_groups = valid.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicate_digests = Lookup(digest_groups.where(col("n") > 1).drop("n"), "digest")
    signatures = duplicate_digests.attach(signatures, "doc_id", "left")
    signatures = signatures.withColumn("member", coalesce("first", "doc_id"))
    distinct = signatures.where(
        col("digest").isNotNull() & (col("member") == col("doc_id"))
    )

    candidates = Lookup(_find_candidate_families(distinct, forest), "doc_id").attach(
        docs
    )
    shingles = map_texts(
        col("text"), partial(_shingle_sets_to_arrow, forest), "array<long>"
    ).alias("content")
    members = candidates.select(
        "family", col("doc_id").alias("member"), "centrality", shingles
    )
    min_weight = lit(max(1, forest.block_shingles // forest.block_documents))
    members = members.withColumn("weight", greatest(size("content"), min_weight))
    link_tile = partial(_link_sets, forest)
    regroup = partial(_regroup_by_prefix_filter, forest)
    components = find_family_components(
        members, link_tile, forest.block_shingles, regroup
    )

    min_ids = Lookup(
        components.groupBy("component").agg(F.min("member").alias("least")), "component"
    )
    labels = Lookup(
        min_ids.attach(components, "member").select("member", "least"), "member"
    )
    component_id = coalesce("least", "member")
    return labels.attach(
        signatures.select("doc_id", "n_shingles", "member"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_candidate_families(
    signatures: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return the ``family`` and ``centrality`` of each document with a neighbour in any tree."""
    band_bytes = 2 * forest.max_depth
    paths = [
        concat(
            lit(tree.to_bytes(2, "big")),
            substring("signature", tree * band_bytes + 1, band_bytes),
        )
        for tree in range(forest.trees)
    ]
    entries = signatures.select(
        "doc_id", explode(array(*paths)).alias("path"), "sketch"
    )

    # Range partitioning avoids skew even when many documents share a path. Leaves split across
    # partitions are reconnected in a small second pass over the boundary rows.
    partitioned = entries.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    candidates = stage(
        map_batches(partitioned, partial(_search, forest, True), _CANDIDATE_SCHEMA)
    )
    boundary_rows = candidates.where(col("path").isNotNull()).select(*entries.columns)
    boundaries = boundary_rows.repartition(
        substring("path", 1, 2 + 2 * forest.min_depth)
    )
    boundaries = boundaries.sortWithinPartitions("path", "doc_id")
    candidates = candidates.union(
        stage(
            map_batches(boundaries, partial(_search, forest, False), _CANDIDATE_SCHEMA)
        )
    )

    edges = candidates.where(col("root").isNotNull())
    centrality = edges.groupBy("doc_id").agg(F.sum("neighbours").alias("centrality"))
    families = find_linked_components(edges.select("doc_id", "root")).toDF(
        "doc_id", "family"
    )
    return families.join(centrality, "doc_id")


def _regroup_by_prefix_filter(forest: LshForestConfig, members: DataFrame) -> DataFrame:
    """Regroup families with a prefix filter to separate documents that share only boilerplate.

    Each set's shingles are ranked by descending frequency. If two sets share at least k shingles,
    the rarest shared one has rank k or higher in both, so documents can only match if they share
    such a shingle.
    """
    with_size = members.withColumn("size", size("content").cast("long"))
    min_sizes = Lookup(
        with_size.groupBy("family").agg(F.min("size").alias("smallest")), "family"
    )
    postings = min_sizes.attach(with_size, "member").select(
        "member", "size", "smallest", explode("content").alias("shingle")
    )
    shared_shingles = Lookup(
        postings.groupBy("shingle").count().where(col("count") > 1), "shingle"
    )
    # The rank of the rarest shared shingle is an upper bound on the overlap.
    overlap = row_number().over(
        Window.partitionBy("member").orderBy(desc("count"), "shingle")
    )
    union_size = col("size") + greatest(col("smallest") - col("overlap"), lit(0))
    ranked = shared_shingles.attach(postings, "member").withColumn(
        "overlap", overlap.cast("long")
    )
    prefix_postings = ranked.where(
        100 * col("overlap") >= forest.min_percent * union_size
    )
    prefix_postings = stage(prefix_postings.select("member", "shingle"))

    min_ids = Lookup(
        prefix_postings.groupBy("shingle").agg(F.min("member").alias("first")),
        "shingle",
    )
    components = find_linked_components(
        min_ids.attach(prefix_postings, "member").select("member", "first")
    )
    return members.drop("family").join(components.toDF("member", "family"), "member")


def _shingle_sets(forest: LshForestConfig, texts: pa.Array) -> RaggedArray:
    words = Words.of(pc.ascii_lower(texts))
    return hash_shingles(words.hashes(), forest.shingle_words).counted()[0]


def _shingle_sets_to_arrow(forest: LshForestConfig, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(forest, texts)
    return pa.ListArray.from_arrays(sets.offsets, sets.values.view(np.int64))


def _compute_signatures(forest: LshForestConfig, batches: Batches) -> Batches:
    for docs in split_batches_by_size(batches):
        sets = _shingle_sets(forest, docs["text"])
        hashes = mix64(_min_hashes(sets, forest.hashes).astype(np.uint64))
        sketch_bits = np.pad(
            hashes >> np.uint64(63), [(0, 0), (0, -forest.hashes % 64)]
        )
        is_eligible = (sets.lengths > 0) & np.asarray(docs["doc_id"].is_valid())
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sets.lengths,
                "digest": pc.if_else(is_eligible, row_digests(sets), None),
                "signature": _as_binary(hashes.astype(np.uint16)),
                "sketch": _as_binary(np.packbits(sketch_bits.astype(bool), axis=1)),
            }
        )


def _min_hashes(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per set, using odd multipliers as permutations."""
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minima = np.full((n_hashes, len(sets)), 2**32 - 1, np.uint32)
    for start in range(0, len(sets.values), _SHINGLES_IN_CACHE):
        values = sets.values[start : start + _SHINGLES_IN_CACHE].astype(np.uint32) | 1
        bounds = np.clip(sets.offsets - start, 0, len(values))
        rows = np.flatnonzero(np.diff(bounds))
        row_starts, permuted = bounds[rows], np.empty_like(values)
        chunk_minima = [
            np.minimum.reduceat(np.multiply(values, m, permuted), row_starts)
            for m in multipliers
        ]
        minima[:, rows] = np.minimum(minima[:, rows], chunk_minima)
    return minima.T


def _search(forest: LshForestConfig, report_ends: bool, batches: Batches) -> Batches:
    """Scan a sorted partition for candidates, overlapping batches so that no leaf is split."""
    head = tail = None
    row_count = 0
    for batch in batches:
        entries = batch if tail is None else pa.concat_batches([tail, batch])
        roots = _neighbour_groups(forest, entries)
        sizes = np.bincount(roots)[roots]
        ids = entries["doc_id"]
        nulls = pa.nulls(len(entries), pa.binary())
        yield _build_candidate_batch(
            ids, ids.take(roots), sizes - 1, nulls, nulls
        ).filter(sizes > 1)
        head = entries[: forest.leaf_size] if row_count < forest.leaf_size else head
        tail = entries[-forest.leaf_size :]
        row_count = row_count + len(batch)
    if report_ends and row_count:
        for boundary in head, tail[max(0, len(head) + len(tail) - row_count) :]:
            nulls = pa.nulls(len(boundary), pa.int64())
            yield _build_candidate_batch(
                boundary["doc_id"], nulls, nulls, boundary["path"], boundary["sketch"]
            )


def _build_candidate_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["doc_id", "root", "neighbours", "path", "sketch"]
    )


def _neighbour_groups(forest: LshForestConfig, entries: pa.RecordBatch) -> np.ndarray:
    """Group sorted entries that share a leaf, filtering pairs by sketch Hamming distance."""
    paths = RaggedArray.from_arrow(entries["path"], "u2").values.reshape(
        len(entries), -1
    )
    sketches = RaggedArray.from_arrow(entries["sketch"], "u8").values.reshape(
        len(entries), -1
    )
    # Common prefix length of adjacent entries, excluding the tree index.
    prefix_lengths = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(1, dtype=np.int8)
        - 1
    )
    depths = _leaf_depths(forest, prefix_lengths)

    oversized = np.flatnonzero(depths > forest.max_depth)
    left_indices = [oversized]
    right_indices = [oversized + 1]
    tolerance = forest.sketch_tolerance()
    for left, right in iter_pairs_in_runs(prefix_lengths >= depths):
        is_candidate = (
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(1) <= tolerance
        )
        left_indices.append(left[is_candidate])
        right_indices.append(right[is_candidate])
    return local_components(
        len(entries), np.concatenate(left_indices), np.concatenate(right_indices)
    )


def _leaf_depths(forest: LshForestConfig, prefix_lengths: np.ndarray) -> np.ndarray:
    """For each adjacent pair, return the minimum depth at which its subtree fits in a leaf."""
    if len(prefix_lengths) < forest.leaf_size:
        return np.full(len(prefix_lengths), forest.min_depth)
    overflow_depths = sliding_window_view(
        prefix_lengths, len(prefix_lengths) - forest.leaf_size + 1
    ).min(0)
    max_overflow_depths = sliding_window_view(
        np.pad(overflow_depths, forest.leaf_size - 1), len(prefix_lengths)
    ).max(0)
    return np.maximum(max_overflow_depths + 1, forest.min_depth)


def _link_sets(
    forest: LshForestConfig, contents: pa.Array, connected: np.ndarray
) -> np.ndarray:
    sets = RaggedArray.from_lengths(
        contents.flatten().to_numpy(), np.diff(contents.offsets)
    )
    pending_rows = np.flatnonzero(~connected)
    connected_rows = np.flatnonzero(connected)
    intersection_sizes = _intersection_sizes(sets, pending_rows)
    union_sizes = sets.lengths[pending_rows, None] + sets.lengths - intersection_sizes
    left, right = np.nonzero(
        100 * intersection_sizes >= forest.min_percent * union_sizes
    )
    left = np.append(pending_rows[left], connected_rows[:-1])
    right = np.append(right, connected_rows[1:])
    return local_components(len(sets), left, right)


def _intersection_sizes(sets: RaggedArray, rows: np.ndarray) -> np.ndarray:
    """Count the shingles each set in ``rows`` shares with every other set, via a matrix product."""
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[1:] | is_repeat[:-1]
    set_indices = sets.row_numbers()[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    sizes = np.zeros((len(rows), len(sets)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(sets))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        sizes += (incidence[rows] @ incidence.T).astype(np.int64)
    return sizes


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
