"""Tests that sequence packing preserves all tokens, fills sequences and groups related documents."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from fieldtally.llm import bm25, queries
from fieldtally.llm.neighbours import search_corpus
from fieldtally.llm.packing import PackingConfig, assemble_sequences, pack_documents
from fieldtally.llm.queries import WORD_TOKENIZER
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.tokenizer import read_tokenizer_json, tokenizer_path
from fieldtally.sources.tables import read_table
from tests.compare import assert_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    load_sample_texts,
    unpack_token_ids,
)


def packed(docs, **config_kwargs):
    return pack_documents(
        docs, tokenizer_path(WORD_TOKENIZER), 2, PackingConfig(**config_kwargs)
    )


def group_into_sequences(pieces) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def assert_valid_packing(pieces, rows, window: int, most_unfilled: int):
    """Assert that every input token is in exactly one piece and that sequences have no gaps."""
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    tokenized_docs = [
        (row[0], [*reference_token_ids(WORD_TOKENIZER, row[1]), 2]) for row in rows
    ]
    assert actual == Counter(
        (n, len(ids), *token) for n, ids in tokenized_docs for token in enumerate(ids)
    )
    sizes = []
    for sequence in group_into_sequences(pieces):
        assert all(4 * piece.length == len(piece.ids) > 0 for piece in sequence)
        *offsets, size = 0, *accumulate(piece.length for piece in sequence)
        assert [piece.offset for piece in sequence] == offsets and size <= window
        sizes.append(size)
    assert sum(size < window for size in sizes) <= most_unfilled


def test_bm25_scores_match_reference_formula():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 30, n).tolist() for n in rng.integers(1, 40, 25)]
    avg_length = np.mean([len(text) for text in texts])

    def score(term, text):
        doc_freq = sum(term in other for other in texts)
        term_freq = text.count(term)
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(text) / avg_length)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * (bm25.K1 + 1) / (term_freq + length_norm)

    index = bm25.Bm25Index(
        RaggedArray.from_lengths(np.concatenate(texts), list(map(len, texts)))
    )
    expected = [sum(score(term, text) for term in set(texts[0])) for text in texts[1:]]
    assert index.scores(0, query_terms=30)[1:] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_sharded_packing_of_edge_cases_is_independent_of_partitioning(
    spark, at_scale, rows
):
    docs = documents(spark, rows)
    pieces = packed(docs, window=100, shard_bytes=60_000).collect()
    assert_valid_packing(pieces, rows, window=100, most_unfilled=4)
    assert_rows(packed(docs.repartition(2), window=100, shard_bytes=60_000), pieces)


def test_same_topic_documents_share_a_sequence(spark):
    topics = [
        "cat dog horse",
        "red green blue",
        "north south east",
        "bread milk cheese",
    ]
    rows = [(n, f"the {topics[n % 4]}") for n in range(20)]
    sequences = group_into_sequences(
        packed(documents(spark, rows), window=25).collect()
    )
    assert [{piece.doc_id % 4 for piece in sequence} for sequence in sequences] == [
        {0},
        {1},
        {2},
        {3},
    ]


def test_neighbours_are_found_across_the_corpus(spark):
    rows = [(n, prose(n // 2, 30)) for n in range(120)]
    pieces = packed(documents(spark, rows), shard_bytes=15_000).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shard_by_doc.values())) == 6
    # A pair can only be split at one of the five shard boundaries.
    assert sum(shard_by_doc[n] != shard_by_doc[n + 1] for n in range(0, 120, 2)) <= 5


def test_blockwise_search_matches_single_index_search(spark):
    texts = [prose(n, 20 + n) for n in range(60)]
    ids = [[*reference_token_ids(WORD_TOKENIZER, text), 2] for text in texts]
    index = bm25.Bm25Index(
        RaggedArray.from_lengths(np.concatenate(ids), list(map(len, ids)))
    )
    scores = np.array([index.scores(n, 32) for n in range(60)])
    np.fill_diagonal(scores, 0)
    df = make_df(spark, "key BIGINT, text STRING", enumerate(texts))
    edges, _ = search_corpus(
        df, read_tokenizer_json(tokenizer_path(WORD_TOKENIZER)), 2, 32, 7
    )
    assert_rows(edges, enumerate(scores.argmax(axis=1).tolist()))


@pytest.mark.parametrize("end_id", [2, 2**16 - 1, 2**16])
def test_search_retains_token_ids_for_packing(spark, end_id):
    texts = [prose(n, 20) for n in range(6)]
    df = make_df(spark, "key BIGINT, text STRING", enumerate(texts))
    _, corpus = search_corpus(
        df, read_tokenizer_json(tokenizer_path(WORD_TOKENIZER)), end_id, 32, 2
    )
    actual = {
        r.key: np.frombuffer(r.ids, corpus.id_type).tolist()
        for r in corpus.rows.collect()
    }
    assert actual == {
        n: [*reference_token_ids(WORD_TOKENIZER, text), end_id]
        for n, text in enumerate(texts)
    }


def test_duplicates_are_numbered_and_packed_into_separate_sequences(spark):
    rows = [(0, prose(0, 10))] * 3 + [(n, prose(n, 10)) for n in range(1, 40)]
    duplicates = (
        packed(documents(spark, rows), window=150)
        .where("doc_id = 0 AND start = 0")
        .collect()
    )
    assert sorted(piece.copy for piece in duplicates) == [0, 1, 2]
    assert len({piece.sequence_id for piece in duplicates}) == 3


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    pieces = packed(documents(spark, [(1, "same")] * 100), shard_bytes=5200).collect()
    assert sorted(piece.copy for piece in pieces) == list(range(100))
    assert [len(sequence) for sequence in group_into_sequences(pieces)] == [10] * 10


@pytest.mark.parametrize(("n_words", "padding"), [(9, []), (10, [7, 7, 7, 7, 7])])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, n_words, padding
):
    (cat_id,) = reference_token_ids(WORD_TOKENIZER, "cat")
    pieces = packed(
        documents(spark, [(1, None), (2, "cat " * (n_words - 1))]), window=8
    )
    sequences = sorted(assemble_sequences(pieces, 7, PackingConfig(window=8)).collect())
    assert [
        (unpack_token_ids(sequence.ids), sequence.boundaries) for sequence in sequences
    ] == [
        ([2, *[cat_id] * 7], [1, 8]),
        ([*[cat_id] * (n_words - 8), 2, *padding], [n_words - 7]),
    ]


def test_sample_packing_is_valid(spark, sample_dir):
    pieces = queries.packed_sequences(
        read_table(spark, sample_dir, "documents")
    ).collect()
    assert_valid_packing(
        pieces, load_sample_texts(sample_dir).items(), window=4096, most_unfilled=1
    )
    assert_rows(
        queries.packed_pieces(spark, sample_dir), [piece[:-1] for piece in pieces]
    )
