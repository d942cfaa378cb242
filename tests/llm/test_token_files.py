"""Tests that token IDs round-trip through token files losslessly and in order."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import queries, simple8b
from fieldtally.llm.queries import BYTE_TOKENIZER
from fieldtally.llm.token_files import Segment, read_token_files, write_token_files
from fieldtally.llm.tokenizer import tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    load_sample_texts,
    unpack_token_ids,
)

BOUNDARY_IDS = sorted(
    {2**bits + delta for bits in range(33) for delta in (-2, -1, 0)} - {-1, 2**32}
)
LENGTHS = st.sampled_from([1, 2, 7, 130, 700])
RUNS = st.lists(st.tuples(st.sampled_from(BOUNDARY_IDS), LENGTHS), max_size=12)


@settings(deadline=None)
@given(RUNS, st.data())
def test_simple8b_round_trips_arbitrary_ids_and_ranges(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], "<u4")
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = simple8b.encode(ids)
    assert simple8b.decode(packed).tolist() == ids.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_large_id_is_escaped_without_increasing_bit_width():
    packed = simple8b.encode(np.array([5] * 10 + [50_000] + [6] * 9, "<u4"))
    slots = [int(packed.words[0]) >> 3 * slot & 7 for slot in range(20)]
    assert len(packed.words) == 1 and slots == [5] * 10 + [7] + [6] * 9
    assert packed.escapes.tolist() == [50_000]


def test_zeros_use_no_bits_and_blocks_are_word_aligned():
    packed = simple8b.encode(np.zeros(simple8b.BLOCK_IDS + 240, "<u4"))
    assert packed.words[packed.word_offsets[1] :].tolist() == [0]


def test_segment_supports_random_access_and_detects_corruption():
    ids = np.arange(5000, dtype="<u4")
    data = Segment(
        pa.array([None, 7]), np.array([3000, 2000]), simple8b.encode(ids)
    ).to_bytes()
    segment = Segment.from_bytes(data)
    assert segment.doc_ids.to_pylist() == [None, 7]
    assert segment.document(1).tolist() == list(range(3000, 5000))
    # These inputs are deliberately corrupted.
    for corrupted in data[:-1], data[:100] + b"\xff" + data[101:], b"":
        with pytest.raises(ValueError, match="segment"):
            Segment.from_bytes(corrupted)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_all_rows_round_trip_in_order(spark, at_scale, store, rows):
    output_dir = f"{store}/odd name 100%"
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path(BYTE_TOKENIZER), end_id=9
    )
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 9])
        for doc_id, text, _ in rows
    ]
    actual = [(row.doc_id, unpack_token_ids(row.ids)) for row in stored]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]
    assert len(list(Path(output_dir).glob("*.s8b"))) == (3 if rows else 0)


def test_file_holds_multiple_segments(spark, store):
    rows = [(doc_id, " word" * 300_000) for doc_id in range(4)]
    write_token_files(
        documents(spark, rows), store, tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert spark.read.parquet(f"{store}/_index").where("position > 0").count() > 0
    expected = [(doc_id, doc_id * 300_001, 300_001) for doc_id in range(4)]
    assert_rows(read_token_files(spark, store).drop("ids"), expected)
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), store, tokenizer_path(BYTE_TOKENIZER), end_id=2
        )


def test_sample_digests_match_reference(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows(queries.token_file_digests(spark, sample_dir), expected)
