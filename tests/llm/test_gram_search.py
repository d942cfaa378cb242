"""Groups of lines are linked in full, with rows in proportion to their size."""

import random
import struct
from itertools import combinations
from string import ascii_lowercase
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from fieldtally.llm import gram_search
from fieldtally.llm.hashing import mix64, hash_shingles
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.sketch_join import SKETCH_COLUMNS, close_pairs
from fieldtally.sinks.scratch import stage
from tests.compare import assert_rows
from tests.frames import make_df
from tests.graphs import components_of


def make_gram_search(
    spark, texts: list[str], block_lines: int = 256
) -> gram_search.GramSearch:
    lines = pa.record_batch({"member": range(len(texts)), "content": texts})
    table = pa.Table.from_batches([gram_search.with_sketches(lines, 80)])
    return gram_search.GramSearch(stage(spark.createDataFrame(table)), 80, block_lines)


def random_letters(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(ascii_lowercase, k=length))


def sorted_components(links) -> list[list[int]]:
    return sorted(map(sorted, components_of(links)))


@pytest.mark.parametrize("gram_length", [2, 3, 4, 5, 6, 8])
def test_min_hashes_in_small_steps_are_those_of_each_line_alone(gram_length):
    texts = ["é", "😀 a", *(random_letters(n, n) for n in range(1, 90))]
    margin = "\n" * (gram_length // 2)
    factors = mix64(np.arange(1, 21, dtype=np.uint64)).astype(np.uint32) | 1

    def plain(text: str) -> list[int]:
        codes = np.array([ord(letter) for letter in margin + text + margin], np.uint64)
        grams = hash_shingles(
            RaggedArray.from_lengths(codes, [len(codes)]), gram_length
        ).values
        return np.multiply.outer(factors, grams.astype(np.uint32)).min(axis=1).tolist()

    with mock.patch.multiple(gram_search, _STEP_GRAMS=64, _STEP_WINDOWS=7):
        found = gram_search._min_hashes(pa.array(texts), gram_length, np.arange(20))
    assert found.T.tolist() == list(map(plain, texts))


def test_buckets_as_bytes_give_the_pairs_of_buckets_as_arrays(spark):
    def pairs(kind: str, encode):
        rows = [
            (n, n, 60, 92, encode([-1, n % 7][n % 2 :]), 0, 0, 0, 0) for n in range(120)
        ]
        columns = (
            f"member LONG, component LONG, length INT, max_bits INT, buckets {kind}"
        )
        outlines = make_df(
            spark,
            ", ".join([columns, *(f"{name} LONG" for name in SKETCH_COLUMNS)]),
            rows,
        )
        return close_pairs(outlines, 180, 1, 80, block_lines=20).distinct()

    meeting = [
        (b, a)
        for a, b in combinations(range(120), 2)
        if a % 7 == b % 7 or (a | b) % 2 == 0
    ]
    expected = [(*pair, 60) for pair in meeting]
    assert_rows(
        pairs("BINARY", lambda names: struct.pack(f"<{len(names)}i", *names)), expected
    )
    assert_rows(pairs("ARRAY<INT>", list), expected)


def test_near_copies_are_settled_by_a_few_links_each(spark):
    texts = [
        random_letters(n // 50, 200) + random_letters(100 + n, 8) for n in range(150)
    ]
    links = make_gram_search(spark, texts).central_links().collect()
    assert sorted_components(links) == [list(range(at, at + 50)) for at in (0, 50, 100)]
    assert len(links) < 4 * len(texts)


@pytest.mark.parametrize(
    ("block_lines", "block_bytes", "rows_a_line"), [(256, 2**21, 80), (12, 2**15, 160)]
)
def test_lines_that_quote_one_passage_are_not_listed_in_pairs(
    spark, block_lines, block_bytes, rows_a_line
):
    # Made-up lines. Each has a corrupted twin, with which it shares no n-gram but the passage's.
    passage, texts, found = random_letters(1000, 150), [], []
    for seed in range(200):
        own, noise = random_letters(seed, 60), random_letters(500 + seed, 60).upper()
        twin = "".join(noise[at] if at % 3 == 2 else own[at] for at in range(60))
        texts += [passage + own, passage + twin]

    def recorded(*arguments):
        found.append(close_pairs(*arguments))
        return found[-1]

    unlinked = spark.range(0).selectExpr("id AS member", "id AS component")
    with mock.patch.multiple(
        gram_search, close_pairs=recorded, _CROWD_BLOCK_BYTES=block_bytes
    ):
        links = (
            make_gram_search(spark, texts, block_lines)
            .links_between(unlinked)
            .collect()
        )
    assert sorted_components(links) == [[n, n + 1] for n in range(0, len(texts), 2)]
    assert sum(rows.count() for rows in found) < rows_a_line * len(texts)


def find_dense_bucket_rows(spark, lines: int, bands: int, block_lines: int):
    rows = [(n, n, 384, 92, list(range(bands)), 0, 0, 0, 0) for n in range(lines)]
    columns = (
        "member LONG, component LONG, length INT, max_bits INT, buckets ARRAY<INT>"
    )
    outlines = make_df(
        spark, ", ".join([columns, *(f"{name} LONG" for name in SKETCH_COLUMNS)]), rows
    )
    return close_pairs(outlines, lines * bands, 1, 80, block_lines, "crowds").where(
        "root IS NULL"
    )


@pytest.mark.parametrize("block_lines", [4096, 64], ids=["whole", "tiled"])
def test_a_crowd_that_fills_many_buckets_is_sent_once(spark, at_scale, block_lines):
    assert (
        gram_search._dense_group_requests(
            find_dense_bucket_rows(spark, 300, 40, block_lines)
        ).count()
        == 300
    )


@pytest.mark.parametrize("lines", [20_000, 80_000])
def test_linked_lines_meet_only_the_rest_of_their_crowd(spark, lines):
    columns = "id AS member", "LEAST(id, 10) AS component", "384 AS length"
    crowd = spark.range(lines).selectExpr(*columns, "0L AS bucket", "0L AS crowd")
    requests = gram_search._dense_group_requests(crowd)
    assert requests.count() < 1.02 * lines
    strangers = requests.where("member < 10").selectExpr("tile", "member AS stranger")
    meetings = requests.join(strangers, "tile").select("member", "stranger")
    assert meetings.distinct().count() == 10 * lines
