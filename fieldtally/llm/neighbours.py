"""Find each document's nearest BM25 neighbour across the whole corpus.

Term weights are computed from corpus-wide statistics, then documents are sorted by topic and size
and stored in blocks of bounded size. A query searches its own block first, which usually yields a
good hit. It then runs against every block and the hits are merged, so the search is exact. Score
bounds prune nearly all scoring, but the cost of evaluating them is quadratic in the number of
blocks. Each task holds one block and one query bundle at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    min_by,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from fieldtally.llm.best_hits import TopKSearch
from fieldtally.llm.bm25 import Bm25Index, CorpusStatistics, Postings, TermIndex
from fieldtally.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from fieldtally.llm.tokenizer import TOKEN_ID_DTYPE, library_encoder
from fieldtally.llm.topics import SAMPLE_DOCUMENTS, SAMPLE_TERMS, TopicOrder
from fieldtally.llm.workers import Batches, split_batches_by_size, map_batches
from fieldtally.scaling.partitioning import ensure_parallelism
from fieldtally.session import default_settings
from fieldtally.sinks.scratch import (
    materialize,
    stage,
    stage_compactly,
    temporary_scratch,
)

# A block is stored as one row, with a serialized array in each column.
_QUERY_DTYPES = {"seeds": "<i8", "terms": TOKEN_ID_DTYPE, "term_offsets": "<i8"}
_QUERY_DTYPES |= {"neighbours": "<i8", "scores": "<f8"}
_POSTING_DTYPES = {
    "keys": "<i8",
    "owners": "<i4",
    "owner_offsets": "<i8",
    "weights": "<f4",
}
# A block is limited by document count or total term count, whichever is reached first.
_BLOCK_DOCUMENTS, _BLOCK_TERMS = 2**11, 2**20
# Queries from several blocks are bundled to amortize the cost of preparing each searched block.
_TERMS_PER_BUNDLE = 2**21
_BLOCKS_PER_TASK = 128
_TERM_WEIGHTS_SCHEMA = "key LONG, terms BINARY, weights BINARY, query BINARY"
_HITS_SCHEMA = "key LONG, neighbour LONG, score DOUBLE"
_SINGLE_BLOCK_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**24),
}


class TokenizedCorpus(NamedTuple):
    """Rows with the text replaced by ``ids``, a serialized token id array of dtype ``id_type``."""

    rows: DataFrame
    id_type: str
    statistics: CorpusStatistics | None = None


def tokenize_corpus(texts: DataFrame, definition: str, end_id: int) -> TokenizedCorpus:
    """Replace ``text`` with its token ids plus ``end_id``, as uint16 if the vocabulary fits."""
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else TOKEN_ID_DTYPE
    schema = texts.drop("text").schema.toDDL() + ", ids BINARY"
    tokenize = partial(_tokenize, definition, end_id, id_type)
    return TokenizedCorpus(map_batches(texts, tokenize, schema), id_type)


def search_corpus(
    texts: DataFrame, definition: str, end_id: int, query_terms: int, n_blocks: int
) -> tuple[DataFrame, TokenizedCorpus]:
    """Return the best ``neighbour`` for each ``key`` that has one, and the staged corpus.

    Ties are broken by smallest key. ``n_blocks`` is the approximate number of text blocks and
    determines the number of tasks.
    """
    spark = texts.sparkSession
    tokens, id_type, _ = tokenize_corpus(
        ensure_parallelism(texts, "key"), definition, end_id
    )
    with default_settings(spark, _SINGLE_BLOCK_READ_CONF):
        staged = stage_compactly(tokens)
    tokens = staged.select("key", "ids")
    with default_settings(spark, _SINGLE_BLOCK_READ_CONF), temporary_scratch(spark):
        statistics = _collect_corpus_statistics(tokens, id_type)
        ordered = _partition_by_topic(
            tokens, statistics, query_terms, id_type, n_blocks
        )
        build_index = partial(_index_blocks, len(statistics.holders), id_type)
        indexed = stage(
            map_batches(ordered, build_index, _schema(_QUERY_DTYPES | _POSTING_DTYPES))
        )
        hits = map_batches(
            _build_search_tiles(indexed, n_blocks), _find_best_hits, _HITS_SCHEMA
        )
        best_hit = min_by("neighbour", struct(-col("score"), "neighbour")).alias(
            "neighbour"
        )
        return materialize(hits.groupBy("key").agg(best_hit)), TokenizedCorpus(
            staged, id_type, statistics
        )


def _partition_by_topic(
    tokens: DataFrame,
    corpus: CorpusStatistics,
    query_terms: int,
    id_type: str,
    n_blocks: int,
) -> DataFrame:
    """Compute term weights and range-partition the documents in topic order.

    Collects a bounded sample of queries to the driver.
    """
    weigh = partial(_compute_term_weights, corpus, query_terms, id_type)
    spark = tokens.sparkSession
    sample = tokens.where(
        xxhash64("key") % (corpus.n_documents // SAMPLE_DOCUMENTS + 1) == 0
    )
    sample = map_batches(
        sample.coalesce(spark.sparkContext.defaultParallelism),
        weigh,
        _TERM_WEIGHTS_SCHEMA,
    )
    id_bytes = np.dtype(id_type).itemsize
    query_prefix = substring("query", 1, SAMPLE_TERMS * id_bytes).alias("query")
    sample_table = (
        sample.select("key", query_prefix, length("terms").alias("bytes"))
        .toArrow()
        .sort_by("key")
    )
    queries = RaggedArray.from_arrow(sample_table["query"].combine_chunks(), id_type)
    sizes = sample_table["bytes"].to_numpy().astype(np.int64) // id_bytes
    order = TopicOrder(queries, sizes, len(corpus.holders))

    tasks = min(n_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rank = partial(_rank, weigh, order, tasks, id_type)
    ranked = map_batches(tokens, rank, f"{_TERM_WEIGHTS_SCHEMA}, rank LONG, task INT")
    return (
        ranked.repartitionById(tasks, "task")
        .sortWithinPartitions("rank")
        .drop("rank", "task")
    )


def _build_search_tiles(indexed: DataFrame, n_blocks: int) -> DataFrame:
    """Cross join the index blocks with the query bundles.

    Each task processes many blocks, because it emits a hit per query and searches slowly until it
    has found a good one. Only a task's first block carries the full bundle; the rest carry just
    its ``seeds``.
    """
    parallelism = indexed.sparkSession.sparkContext.defaultParallelism
    queries = indexed.select(*_QUERY_DTYPES).coalesce(parallelism)
    bundles = stage(map_batches(queries, _bundle_queries, _schema(_QUERY_DTYPES)))
    n_bundles = max(bundles.count(), 1)
    bundles = materialize(bundles.repartitionByRange(n_bundles, xxhash64("seeds")))
    postings = indexed.select(*_POSTING_DTYPES).coalesce(
        max(n_blocks // _BLOCKS_PER_TASK + 1, parallelism // n_bundles)
    )
    postings = postings.withColumn("first", monotonically_increasing_id() % 2**33 == 0)
    first_block_cols = {
        name: when(col("first"), col(name)) for name in _QUERY_DTYPES if name != "seeds"
    }
    tiles = postings.crossJoin(bundles.hint("shuffle_replicate_nl"))
    return tiles.withColumns(
        {name: value.otherwise(b"") for name, value in first_block_cols.items()}
    )


def _collect_corpus_statistics(tokens: DataFrame, id_type: str) -> CorpusStatistics:
    """Compute BM25 corpus statistics, collecting one row per token id to the driver."""
    count_terms = partial(_count_terms, id_type)
    counts = map_batches(
        tokens.select("ids"), count_terms, "term LONG, holders LONG, uses LONG"
    )
    totals = counts.groupBy("term").agg(F.sum("holders"), F.sum("uses")).collect()
    terms, doc_freqs, term_counts = np.array(totals).T
    # Every document contains the end id, so the maximum document frequency is the document count.
    n_documents = int(doc_freqs.max())
    return CorpusStatistics(
        np.bincount(terms, doc_freqs), n_documents, term_counts.sum() / n_documents
    )


def _tokenize(definition: str, end_id: int, id_type: str, batches: Batches) -> Batches:
    for docs in split_batches_by_size(batches):
        ids = library_encoder(definition).encode(docs["text"]).append(end_id)
        yield docs.drop_columns("text").append_column(
            "ids", _as_type(ids, id_type).to_arrow()
        )


def _count_terms(id_type: str, batches: Batches) -> Batches:
    for docs in split_batches_by_size(batches, "ids"):
        ids = RaggedArray.from_arrow(docs["ids"], id_type)
        doc_freqs = np.bincount(_as_type(ids, TOKEN_ID_DTYPE).counted()[0].values)
        terms = np.flatnonzero(doc_freqs)
        term_counts = np.bincount(ids.values)[terms]
        yield pa.record_batch(
            {"term": terms, "holders": doc_freqs[terms], "uses": term_counts}
        )


def _compute_term_weights(
    corpus: CorpusStatistics, query_terms: int, id_type: str, batches: Batches
) -> Batches:
    for docs in split_batches_by_size(batches, "ids"):
        ids = RaggedArray.from_arrow(docs["ids"], id_type)
        index = Bm25Index(_as_type(ids, TOKEN_ID_DTYPE), corpus)
        yield pa.record_batch(
            {
                "key": docs["key"],
                "terms": _as_type(index.terms, id_type).to_arrow(),
                "weights": _as_type(index.weights, "<f4").to_arrow(),
                "query": _as_type(index.queries(query_terms), id_type).to_arrow(),
            }
        )


def _rank(
    weigh: Callable, order: TopicOrder, tasks: int, id_type: str, batches: Batches
) -> Batches:
    for docs in weigh(batches):
        queries, terms = (
            RaggedArray.from_arrow(docs[name], id_type) for name in ("query", "terms")
        )
        ranks = order.ranks(queries, terms.lengths, docs["key"].to_numpy())
        partition_ids = order.ranges(ranks, tasks).astype(np.int32)
        yield docs.append_column("rank", pa.array(ranks)).append_column(
            "task", pa.array(partition_ids)
        )


def _rebatch_into_blocks(batches: Batches) -> Batches:
    pending, offset = [], 0
    for docs in batches:
        sizes = RaggedArray.from_arrow(docs["weights"], "<f4").lengths
        starts = offset + lengths_to_offsets(
            np.maximum(sizes, _BLOCK_TERMS // _BLOCK_DOCUMENTS)
        )
        block_ids = starts // _BLOCK_TERMS
        offset = starts[-1]
        for start, stop in pairwise(run_offsets(block_ids[:-1]).tolist()):
            pending.append(docs[start:stop])
            if block_ids[stop] > block_ids[start]:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _index_blocks(vocabulary: int, id_type: str, batches: Batches) -> Batches:
    """Yield one row per block with its queries, their best in-block hits, and its postings."""
    for block in _rebatch_into_blocks(batches):
        queries, terms = (
            RaggedArray.from_arrow(block[name], id_type) for name in ("query", "terms")
        )
        index = TermIndex(
            terms, RaggedArray.from_arrow(block["weights"], "<f4").values, vocabulary
        )
        keys, (doc_indices, weights, _) = block["key"].to_numpy(), index.postings
        search = TopKSearch(keys, queries)
        search.meet(keys, index.postings)
        query_arrays = (
            keys,
            queries.values,
            queries.offsets,
            search.neighbours,
            search.scores,
        )
        yield _serialize_arrays(
            _QUERY_DTYPES | _POSTING_DTYPES,
            *query_arrays,
            keys,
            doc_indices.values,
            doc_indices.offsets,
            weights,
        )


def _bundle_queries(batches: Batches) -> Batches:
    def concat_blocks(blocks: list[list[np.ndarray]]) -> pa.RecordBatch:
        seeds, values, offsets, *hits = zip(*blocks)
        terms = RaggedArray.concatenate(list(map(RaggedArray, values, offsets)))
        seeds, *hits = map(np.concatenate, (seeds, *hits))
        return _serialize_arrays(
            _QUERY_DTYPES, seeds, terms.values, terms.offsets, *hits
        )

    blocks, n_terms = [], 0
    for seeds, terms, *rest in _deserialize_arrays(batches, _QUERY_DTYPES):
        blocks.append([seeds, terms, *rest])
        n_terms += len(terms)
        if n_terms >= _TERMS_PER_BUNDLE:
            yield concat_blocks(blocks)
            blocks, n_terms = [], 0
    if blocks:
        yield concat_blocks(blocks)


def _find_best_hits(batches: Batches) -> Batches:
    """Yield each query's best hit across its own block and the blocks searched by this task."""
    searches: dict[int, TopKSearch] = {}
    for *bundle, keys, doc_indices, offsets, weights in _deserialize_arrays(
        batches, _QUERY_DTYPES | _POSTING_DTYPES
    ):
        seeds, *terms, neighbours, scores = bundle
        if seeds[0] not in searches:
            search = searches[seeds[0]] = TopKSearch(seeds, RaggedArray(*terms))
            search.neighbours[:], search.scores[:] = neighbours, scores
        searches[seeds[0]].meet(
            keys, Postings(RaggedArray(doc_indices, offsets), weights, len(keys))
        )
    for search in searches.values():
        hits = {
            "key": search.seeds,
            "neighbour": search.neighbours,
            "score": search.scores,
        }
        yield pa.record_batch(hits).filter(search.scores > 0)


def _as_type(rows: RaggedArray, dtype: str) -> RaggedArray:
    return rows.with_values(rows.values.astype(dtype, copy=False))


def _schema(dtypes: dict) -> str:
    return ", ".join(f"{name} BINARY" for name in dtypes)


def _serialize_arrays(dtypes: dict, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [
        [np.asarray(array, dtype).tobytes()]
        for array, dtype in zip(arrays, dtypes.values())
    ]
    return pa.record_batch(dict(zip(dtypes, columns)))


def _deserialize_arrays(batches: Batches, dtypes: dict) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield [
                np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in dtypes.items()
            ]
