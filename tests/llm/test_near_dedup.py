"""Tests that the LSH forest finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fieldtally.llm import families, near_dedup, queries
from fieldtally.llm.near_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_rows
from tests.graphs import components_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    load_sample_texts,
)
from tests.settings import changed_settings


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts: dict, threshold_percent: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        return (overlap := len(a & b)) and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    component_ids = {
        doc_id: min(component)
        for component in components_of(edges)
        for doc_id in component
    }
    return [
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in shingles
    ]


def test_sample_matches_brute_force(spark, larger_dir):
    expected = brute_force_near_dedup(load_sample_texts(larger_dir), 85)
    assert_rows(queries.near_duplicates(spark, larger_dir), expected)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += ["Few Words", "few\nwords", "few words more", "É", "é"]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "component_id"),
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]),
    )


def test_oversized_leaves_and_split_families_lose_no_edges(spark, at_scale):
    rng = random.Random(0)
    base = prose(1, 150)
    passage = prose(2, 100)
    # Variants above and below the threshold; some match only the original or only each other.
    texts = [
        replace_words(base, *rng.sample(range(150), n % 6), word=f"w{n}")
        for n in range(90)
    ]
    texts += [replace_words(text, 70) for text in texts[4::6]]
    texts += [f"{passage} {prose(n, 3 * n)}" for n in range(25)]
    texts += [
        " ".join(prose(3, 200).split()[start : start + 100])
        for start in range(0, 100, 8)
    ]
    rng.shuffle(texts)
    config = LshForestConfig(leaf_size=4, block_documents=16)
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
    assert_rows(result_df, brute_force_near_dedup(dict(enumerate(texts)), 80))


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    texts = {n: f"{prose(0, 120)} {prose(n, 40)}" for n in range(1, 81)}
    texts |= {100 + n: replace_words(texts[n], 150) for n in range(1, 21)}
    tiled_row_counts = []
    original_link_tiles = families._link_tiles

    def link_tiles_spy(df, link_tile):
        tiled_row_counts.append(df.count())
        return original_link_tiles(df, link_tile)

    monkeypatch.setattr(families, "_link_tiles", link_tiles_spy)
    config = LshForestConfig(leaf_size=4, block_documents=8)
    result_df = find_near_duplicates(documents(spark, texts.items()), config)
    assert_rows(result_df, brute_force_near_dedup(texts, 80))
    assert tiled_row_counts[0] > 80 and sum(tiled_row_counts) < 2 * len(texts)


def test_dense_regions_need_longer_prefixes():
    common_prefix_lengths = np.array([4, 0, 5, 5, 7, 5, 0, 8, 8, 8])
    depths = near_dedup._leaf_depths(
        LshForestConfig(leaf_size=3), common_prefix_lengths
    )
    assert depths.tolist() == [4, 4, 6, 6, 6, 6, 4, 9, 9, 9]


def test_deduplicates_edge_case_rows(spark):
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: row[1] or "")
    texts = {doc_id: text for doc_id, text, _ in sorted_rows if doc_id is not None}
    null_id_rows = [
        (None, len(shingle_set(text)), None, True)
        for n, text, _ in EDGE_CASE_ROWS
        if n is None
    ]
    expected = brute_force_near_dedup(texts, 80) + null_id_rows
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_rows(find_near_duplicates(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_duplicates(spark, rows):
    assert_rows(
        find_near_duplicates(documents(spark, rows)),
        brute_force_near_dedup(dict(rows), 80),
    )
