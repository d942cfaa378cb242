"""Pack lexically similar documents together into training sequences.

Placing related documents in one context window improves a model's use of its context (Staniszewski
et al., "Structured packing in LLM training improves long context utilization", 2023). Each
document is linked to its nearest BM25 neighbour in the whole corpus, scored over token ids, and the
resulting connected components are assigned to shards of bounded size. A window starts with a seed
document and is filled with the shard's unused documents that score highest against it. The last
document is split at the window boundary and its remainder seeds the next window, so only the final
window of each shard needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.bm25 import Bm25Index, CorpusStatistics
from fieldtally.llm.documents import select_id_and_text
from fieldtally.llm.neighbours import search_corpus, tokenize_corpus
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.tokenizer import TOKEN_ID_DTYPE, read_tokenizer_json
from fieldtally.llm.workers import (
    Batches,
    get_group_slices,
    split_batches_by_size,
    align_batches_to_groups,
    map_batches,
)
from fieldtally.scaling.components import connected_components
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import running_sums
from fieldtally.sinks.scratch import stage

# Per-row overhead added to the text size, to limit the number of short documents in a shard.
_ROW_BYTES = 512
_PIECES_SCHEMA = (
    "doc_id LONG, copy LONG, start LONG, length LONG, doc_tokens LONG, "
    "sequence_id LONG, offset LONG, ids BINARY"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, shard size and number of query terms per seed document."""

    window: int = 4096
    shard_bytes: int = 2**23
    query_terms: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece.

    Each document is tokenized in full and terminated with ``end_id``, for a total of ``doc_tokens``
    tokens. Every token belongs to exactly one piece. A piece holds ``length`` tokens beginning at
    ``start``, stored as little-endian uint32 ``ids``, and is placed at ``offset`` in
    ``sequence_id``. The result is independent of input partitioning.

    Every row is packed, even if its id is duplicated or null; ``copy`` is a zero-based index over
    rows with the same id and text. Copies go to different shards where possible, and share a window
    only if no other documents remain. Null or empty text yields just the end id. Ties are broken by
    the smallest id in the shard. Other columns are ignored, and empty input produces an empty
    result.
    """
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_shards = total_bytes // packing.shard_bytes + 1
    rows = _distinct_rows(texts)
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    if n_shards == 1:
        corpus = tokenize_corpus(rows, tokenizer_json, end_id)
        assigned = corpus.rows.withColumn("home", lit(0).cast("long"))
    else:
        edges, corpus = search_corpus(
            rows, tokenizer_json, end_id, packing.query_terms, n_shards
        )
        assigned = Lookup(
            _assign_home_shards(corpus.rows, edges, n_shards), "key"
        ).attach(corpus.rows)
    sharded = _partition_by_shard(assigned, n_shards).sortWithinPartitions(
        "shard", "doc_id", "copy", "version"
    )
    pack = partial(_pack_shards, corpus.id_type, packing, corpus.statistics)
    return map_batches(sharded.drop("version"), pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids``, padded to the window size.

    ``boundaries`` lists each piece's end offset, for masking cross-document attention or padding.
    A sequence whose length is a power of two can be batched as is and is not padded.
    """
    end = (col("offset") + col("length")).alias("end")
    sorted_pieces = sort_array(collect_list(struct(end, "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(packing.window)
    padded = rpad(ids, (len(padding) * length).cast("int"), lit(padding)).alias("ids")
    return sequences.select(
        "sequence_id", padded, col("pieces.end").alias("boundaries")
    )


def _distinct_rows(texts: DataFrame) -> DataFrame:
    """Deduplicate by id and text, adding the copy ``count``, total ``size`` and a hash ``key``.

    For duplicate ids, ``version`` holds the text and serves as a sort tiebreaker.
    """
    texts = texts.withColumn("id_hash", xxhash64("doc_id"))
    id_counts = texts.groupBy("id_hash").count()
    duplicate_ids = Lookup(
        id_counts.where(col("count") > 1).select("id_hash"), "id_hash"
    )
    rows = texts.selectExpr("*", "1L AS count", "CAST(NULL AS STRING) AS version")
    if not duplicate_ids.is_empty:
        deduped = (
            duplicate_ids.attach(texts, "text", "left_semi")
            .groupBy(*texts.columns)
            .count()
        )
        deduped = deduped.withColumn("version", col("text"))
        rows = duplicate_ids.attach(rows, "text", "left_anti").unionByName(deduped)
    size = (octet_length("text") + _ROW_BYTES) * col("count")
    return rows.drop("id_hash").withColumns(
        {"key": xxhash64("doc_id", "text"), "size": size}
    )


def _assign_home_shards(rows: DataFrame, edges: DataFrame, n_shards: int) -> DataFrame:
    """Assign each ``key`` a ``home`` shard by sorting on component and splitting evenly by size.

    Within a component, rows with the same neighbour are adjacent, but a shard boundary may separate
    them from that neighbour.
    """
    size = F.sum("size").alias("size")
    components = connected_components(edges).toDF("key", "component")
    sizes = stage(
        rows.groupBy("key").agg(size).join(edges.join(components, "key"), "key", "left")
    )
    cumulative_sizes = running_sums(
        sizes, ["component", "neighbour", "key"], {"end": col("size")}
    )
    home_shard = floor((col("end") - col("size")) / col("end_total") * n_shards)
    return cumulative_sizes.select("key", home_shard.alias("home"))


def _partition_by_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    """Partition rows by ``shard``, distributing copies round-robin starting from ``home``."""
    # Shuffle each row once per destination shard, and explode its copies only after the shuffle.
    last_copy = col("count") - 1
    shard_offsets = explode(sequence(lit(0), least(last_copy, lit(n_shards - 1))))
    shard = (col("home") + col("turn")) % n_shards
    copies = explode(sequence("turn", last_copy, lit(n_shards)))
    n_partitions = min(
        n_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        rows.withColumn("turn", shard_offsets)
        .withColumn("shard", shard)
        .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
        .select("shard", "doc_id", copies.alias("copy"), "version", "ids")
    )


def _pack_shards(
    id_type: str,
    packing: PackingConfig,
    stats: CorpusStatistics | None,
    batches: Batches,
) -> Batches:
    for batch in align_batches_to_groups(
        split_batches_by_size(batches, "ids"), "shard"
    ):
        for shard_slice in get_group_slices(batch, "shard"):
            shard = batch[shard_slice]
            ids = RaggedArray.from_arrow(shard["ids"], id_type)
            tokens = ids.with_values(ids.values.astype(TOKEN_ID_DTYPE))
            yield _pack_shard(shard, tokens, Bm25Index(tokens, stats), packing)


def _pack_shard(
    shard: pa.RecordBatch, tokens: RaggedArray, index: Bm25Index, packing: PackingConfig
) -> pa.RecordBatch:
    doc_id_codes = np.asarray(
        shard["doc_id"].dictionary_encode(null_encoding="encode").indices
    )
    rows, starts, lengths = np.array(
        list(_fill_windows(tokens, index, doc_id_codes, packing))
    ).T
    ids = np.concatenate(
        [tokens[row][start : start + n] for row, start, n in zip(rows, starts, lengths)]
    )
    pieces = RaggedArray.from_lengths(ids, lengths)
    windows, offsets = np.divmod(pieces.offsets[:-1], packing.window)
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(rows),
            "copy": shard["copy"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": tokens.lengths[rows],
            "sequence_id": (shard["shard"][0].as_py() << 32) + windows,
            "offset": offsets,
            "ids": pieces.to_arrow(),
        }
    )


def _fill_windows(
    tokens: RaggedArray,
    index: Bm25Index,
    doc_id_codes: np.ndarray,
    packing: PackingConfig,
) -> Iterator[tuple]:
    """Fill windows greedily, yielding ``(row, start, length)`` for each piece in packing order."""
    sizes = tokens.lengths.tolist()
    unused = np.ones(len(sizes), bool)
    row = 0
    start = 0
    remaining = packing.window
    scores = None
    while True:
        length = min(sizes[row] - start, remaining)
        yield row, start, length
        unused[row], start, remaining = False, start + length, remaining - length
        if remaining == 0:
            remaining, scores = packing.window, None
        if start < sizes[row]:
            continue
        if not unused.any():
            return
        if scores is None:
            scores = np.where(unused, index.scores(row, packing.query_terms), -np.inf)
        # Rank other copies of documents already in this window last.
        scores[unused & (doc_id_codes == doc_id_codes[row])] = -1
        scores[row] = -np.inf
        row, start = int(scores.argmax()), 0
        if remaining == packing.window:
            scores = None
