"""Tests that chunked tokenization and vectorized BPE exactly match the tokenizers library."""

import json
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import queries, tokenizer
from fieldtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.token_counts import BpeMerger, count_tokens, merging_encoder
from fieldtally.llm.tokenizer import (
    library_encoder,
    read_tokenizer_json,
    tokenizer_path,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    load_sample_texts,
)

FRAGMENTS = [*" \n\t\r.,'aZ7é|#\u00a0\u3000\u2003\x85\u0301Σ’"]
FRAGMENTS += ["  ", "'s", "aaa", " word", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def name(request):
    return request.param


@pytest.fixture(scope="module", params=[library_encoder, merging_encoder])
def encoder(request, name):
    return request.param(read_tokenizer_json(tokenizer_path(name)))


def encode_texts(encoder, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    return [ids[row].tolist() for row in range(len(ids))]


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS)
def test_arbitrary_text_matches_reference_ids(encoder, name, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_overflow_does_not_change_ids(encoder, name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_CHUNKS", 50)
    for text in map(prose, [1, 2, 1, 3]):
        assert encode_texts(encoder, [text]) == [reference_token_ids(name, text)]


def test_unicode_words_match_reference_ids(encoder, name):
    texts = [
        f"a {c} {c}{c}\n{c}n e{c} ÉR{c}és {c}\u0301" for c in map(chr, range(0x500))
    ]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_latin_words_are_not_normalised_individually():
    encoder = library_encoder.__wrapped__(
        read_tokenizer_json(tokenizer_path(WORD_TOKENIZER))
    )
    text = "1 Größe\nÉté mañana Łódź plain"
    original_encode_each = tokenizer._BatchTokenizer.encode_each
    with mock.patch.object(
        tokenizer._BatchTokenizer, "encode_each", autospec=True
    ) as slow_path_spy:
        slow_path_spy.side_effect = original_encode_each
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(WORD_TOKENIZER, text)
        ]
    assert (
        "".join("".join(call.args[1]) for call in slow_path_spy.call_args_list) == "1"
    )


def test_encodes_batches_with_only_words_or_no_words(name):
    encoder = library_encoder.__wrapped__(read_tokenizer_json(tokenizer_path(name)))
    for text in "", " only words", "42", " only words", " ", "":
        assert encode_texts(encoder, [text]) == [reference_token_ids(name, text)]


def test_chunking_is_disabled_for_context_dependent_tokenizer():
    config = json.loads(read_tokenizer_json(tokenizer_path(BYTE_TOKENIZER)))
    assert tokenizer.supports_chunked_encoding(config)
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = reference_token_ids(BYTE_TOKENIZER, " one.\ntwo")
    for make_encoder in library_encoder, merging_encoder:
        assert encode_texts(make_encoder(json.dumps(config)), ["one.\ntwo"]) == [
            expected
        ]


@pytest.mark.parametrize(
    ("merges", "symbols", "expected"),
    [
        ([(0, 0, 1), (1, 1, 2)], [0] * 7, [2, 1, 0]),
        # The rank-1 merge enables the rank-0 merge, which then takes priority over the next rank-1 match.
        ([(2, 0, 3), (0, 1, 2)], [0, 1, 0, 1], [3, 1]),
    ],
)
def test_bpe_merges_lowest_rank_first_then_left_to_right(merges, symbols, expected):
    batch = RaggedArray.from_lengths(
        np.array(symbols * 2), np.array([len(symbols)] * 2)
    )
    merged = BpeMerger(np.array(merges)).merge(batch)
    assert merged[0].tolist() == merged[1].tolist() == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_counts_tokens_for_every_row(spark, rows):
    docs = documents(spark, rows)
    counts_df = count_tokens(
        docs.withColumn("n_tokens", docs.text), tokenizer_path(WORD_TOKENIZER)
    )
    assert counts_df.columns == [*docs.columns, "n_tokens"]
    expected = [
        (doc_id, len(reference_token_ids(WORD_TOKENIZER, text)))
        for doc_id, text, _ in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    config = json.loads(read_tokenizer_json(tokenizer_path(BYTE_TOKENIZER)))
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), str(tmp_path / "changed.json"))


def test_sample_token_counts_match_reference(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    counts = {
        doc_id: len(reference_token_ids(WORD_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 2048)
        for doc_id, n in counts.items()
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)
