"""Fuzzy line removal against comparing all pairs, and each of its parts against a plain form."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import queries, simhash
from fieldtally.llm.edit_distance import (
    _banded_distances,
    are_similar,
    edit_distance,
    is_similar,
)
from fieldtally.llm.families import find_linked_components
from fieldtally.llm.line_dedup import LineMatchConfig, remove_repeated_lines
from fieldtally.llm.ragged import RaggedArray
from tests.compare import assert_rows
from tests.frames import make_df
from tests.graphs import components_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    load_sample_texts,
)


def cluster_by_hamming_distance(fingerprints: dict, distance: int = 3) -> list[set]:
    pairs = combinations(fingerprints.items(), 2)
    return components_of(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= distance
    )


def find_similar_pairs(lines: list[str]) -> list[tuple]:
    """All pairs at 80%. An edit takes away one letter and two pairs of letters at most."""
    grams = {line: (Counter(line), Counter(pairwise(line))) for line in lines}

    def may_be_similar(shorter: str, longer: str) -> bool:
        lost = (
            (grams[longer][n] - grams[shorter][n]).total() / (n + 1) for n in (0, 1)
        )
        return 5 * len(shorter) >= 4 * len(longer) and all(
            5 * n <= len(longer) for n in lost
        )

    pairs = combinations(sorted(lines, key=len), 2)
    return [pair for pair in pairs if may_be_similar(*pair) and is_similar(*pair, 80)]


def brute_force_line_dedup(texts: dict) -> list[tuple]:
    def normalised(line: str) -> str:
        return " ".join(re.findall("[a-z0-9\x80-\U0010ffff]+", line.lower()))

    lines = {doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())}
    first = {}
    for doc_id, own in lines.items():
        for line_no, line in enumerate(own):
            first.setdefault(normalised(line), (doc_id, line_no))
    first.pop("", None)
    for group in components_of(find_similar_pairs(list(first))):
        first |= dict.fromkeys(group, min(first[line] for line in group))

    expected = []
    for doc_id, own in lines.items():
        places = [
            first.get(normalised(line), (doc_id, n)) for n, line in enumerate(own)
        ]
        removed = [n for n, place in enumerate(places) if place != (doc_id, n)]
        rest = "\n".join(line for n, line in enumerate(own) if n not in removed)
        expected.append((doc_id, rest if removed else texts[doc_id], removed))
    return expected


def run_line_dedup(spark, rows, matching=LineMatchConfig()):
    docs = documents(spark, rows)
    result = remove_repeated_lines(docs, matching)
    assert result.columns == [*docs.columns, "removed_lines"]
    return result.select("doc_id", "text", "removed_lines")


@settings(deadline=None)
@given(st.text("abé😀", max_size=40), st.text("abé😀", max_size=40))
def test_edit_distance_is_that_of_the_full_table(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        above, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(above[j] + (a != b), above[j + 1] + 1, row[j] + 1))
    assert edit_distance(first, second) == row[-1]
    assert is_similar(first, second, 50) == (
        2 * row[-1] <= max(len(first), len(second))
    )
    with mock.patch.multiple(
        "fieldtally.llm.edit_distance", _PIECE_LENGTH=8, _ANCHOR_LENGTH=2
    ):
        assert is_similar(first, second, 50) == (
            2 * row[-1] <= max(len(first), len(second))
        )


@pytest.mark.parametrize("percent", [50, 80])
def test_many_pairs_are_compared_at_once_and_exactly(percent):
    draw, pairs = random.Random(0), []
    # Made-up lines, edited or shifted by about as much as is allowed.
    for length in [0, 9, 64, 130, 400] * 30:
        line = "".join(draw.choices("abcdefg é😀", k=length))
        edits = min(length, length * (100 - percent) // 100 + draw.randint(0, 1))
        places, cut = draw.sample(range(length), edits), draw.randint(
            edits // 2 + edits % 2, edits
        )
        pairs.append(
            (line, "".join("漢" if n in places else old for n, old in enumerate(line)))
        )
        pairs.append((line[cut:] + "x" * (edits - cut), line))
        pairs.append((line, "x" * (edits - cut) + line[: length - cut]))
    expected = [is_similar(*pair, percent) for pair in pairs]
    assert 100 < sum(expected) < 400
    with mock.patch(
        "fieldtally.llm.edit_distance.is_similar", side_effect=AssertionError
    ):
        assert are_similar(pairs, percent).tolist() == expected


def test_common_ends_count_as_similar_without_being_compared():
    head, tail = "h" * 100, "t" * 60
    middles = [
        ("a" * 40, "b" * 40),
        ("a" * 41, "b" * 41),
        ("", "h" * 40),
        ("t" * 41, ""),
        ("", ""),
    ]
    pairs = [
        (head + first + tail, head + second + tail) for first, second in middles
    ] * 24
    name = "fieldtally.llm.edit_distance._banded_distances"
    with mock.patch(name, wraps=_banded_distances) as table:
        assert are_similar(pairs, 80).tolist() == [True, False, True, False, True] * 24
    assert (
        max(len(first) for call in table.call_args_list for first, _ in call.args[0])
        == 41
    )


def test_long_chains_of_links_become_groups(spark):
    links = spark.range(-500, 500).selectExpr("id", "IF(id = -1, id, id + 1)")
    assert_rows(
        find_linked_components(links),
        [(n, -500 if n < 0 else 0) for n in range(-500, 501)],
    )


def test_very_long_lines_with_scattered_edits_are_compared_in_pieces():
    line = prose(0, 200_000)
    assert is_similar(line, "moved along " + line.replace("gorgor", "X"), 80)


def test_a_fingerprint_holds_the_majority_of_each_bit():
    lengths = np.array([1, 3, 255, 257, 1001])
    hashes = np.random.default_rng(0).integers(0, 2**64, lengths.sum(), np.uint64)
    rows = RaggedArray.from_lengths(hashes | np.uint64(1), lengths)
    for row, found in enumerate(
        simhash.compute_simhashes(rows).view(np.uint64).tolist()
    ):
        votes = [sum(int(h) >> bit & 1 for h in rows[row]) for bit in range(64)]
        assert found == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > lengths[row]
        )


def test_the_pigeonhole_join_stays_exact_when_buckets_are_divided(spark):
    draw = random.Random(0)
    # All agree in their lowest 36 bits, so those blocks are crowded several levels deep.
    values = {draw.getrandbits(28) << 36 for _ in range(60)}
    values |= {
        v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
        for v in values
    }
    signed = dict(
        zip(np.array(list(values), np.uint64).view(np.int64).tolist(), values)
    )
    found = {}
    table = make_df(spark, "fingerprint BIGINT", zip(signed))
    for fingerprint, family in simhash.cluster_fingerprints(
        table, 3, bucket_size=16
    ).collect():
        found.setdefault(family, []).append(fingerprint)
    assert sorted(map(sorted, found.values())) == sorted(
        map(sorted, cluster_by_hamming_distance(signed))
    )


def test_the_first_of_each_group_stays(spark):
    footer = "Copyright {} by the Example Press, all rights reserved."
    backwards = " ".join(reversed(prose(1).split()))
    rows = [
        (2, f"Own words\n\n{footer.format(2021).upper()}\r\n---\n{backwards}\n10 | 21"),
        (1, f"{footer.format(1999)}\n\n---\n{prose(1)}\nTwice\ntwice!\n10 | 20"),
        (3, footer.format(1999)),
    ]
    expected = [
        (2, f"Own words\n\n---\n{backwards}", [2, 5]),
        (1, f"{footer.format(1999)}\n\n---\n{prose(1)}\nTwice\n10 | 20", [5]),
        (3, "", [0]),
    ]
    assert_rows(run_line_dedup(spark, rows), expected)


def test_one_word_replaced_added_or_removed_is_found_at_every_place(spark):
    rows, expected, draw = [], [], random.Random(0)
    for length in 8, 9, 15, 16, 23, 24:
        for at in range(length):
            for new, old in (["new"], 1), ([], 1), (["new"], 0):
                # Random words, so that the lines of different rows are not similar too.
                words = [f"w{draw.getrandbits(16):04x}" for _ in range(length)]
                line = " ".join(words)
                variant = " ".join(words[:at] + new + words[at + old :])
                expected.append((len(rows), line, [1]))
                rows.append((len(rows), f"{line}\n{variant}"))
    assert_rows(run_line_dedup(spark, rows), expected)


def test_short_lines_and_several_changed_words_are_found(spark):
    pairs = [
        ("the third gate is now open", "the third gate is now shut"),
        ("Colour", "color"),
    ]
    for seed, n_words in enumerate([4, 6, 12, 20, 40, 80] * 5):
        line = prose(seed, n_words)
        pairs.append((line, replace_words(line, *range(1, n_words, 7), word="other")))
        line = prose(100 + seed, n_words)
        pairs.append((line, re.sub("(.{14}).", r"\1x", line)))
    texts = dict(enumerate(map("\n".join, pairs)))
    expected = brute_force_line_dedup(texts)
    assert [removed for _, _, removed in expected[:2]] == [[1], [1]]
    assert sum(1 in removed for _, _, removed in expected) >= 50
    assert_rows(run_line_dedup(spark, texts.items()), expected)


def test_lines_stay_if_they_share_only_a_part(spark):
    texts = [
        "the gate is open\nthe gate is shut",
        "a b c d e f g extraordinarily\na b c d e f g uncommonplace",
        f"{prose(1, 20)} {prose(2, 20)}\n{prose(1, 20)} {'quite unlike ' * 10}",
    ]
    assert_rows(
        run_line_dedup(spark, enumerate(texts)),
        [(n, text, []) for n, text in enumerate(texts)],
    )


def test_a_template_filled_with_many_names_stays_once(spark, at_scale):
    line = "This page was last changed by user{} and has not been checked since"
    rows = [(n, line.format(n)) for n in range(500)]
    assert_rows(
        run_line_dedup(spark, rows),
        [(*rows[0], []), *((n, "", [0]) for n, _ in rows[1:])],
    )


def test_a_large_family_of_lines_and_a_hot_line(spark, at_scale):
    line = prose(1, 150)
    variants = [replace_words(line, n, word=f"w{n}") for n in range(40)]
    variants += [" ".join(reversed(variant.split())) for variant in variants[:10]]
    texts = {n: f"Menu\n{variant}\n{prose(n, 9)}" for n, variant in enumerate(variants)}
    expected = brute_force_line_dedup(texts)
    assert sum(1 in removed for _, _, removed in expected) >= 30
    assert_rows(
        run_line_dedup(spark, texts.items(), LineMatchConfig(block_lines=8)), expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_odd_rows(spark, rows):
    in_order = sorted(rows, key=lambda row: row[1] or "")
    texts = {doc_id: text for doc_id, text, _ in in_order if doc_id is not None}
    unnamed = [(None, text, []) for doc_id, text, _ in rows if doc_id is None]
    assert_rows(run_line_dedup(spark, rows), brute_force_line_dedup(texts) + unnamed)


def test_the_sample(spark, sample_dir):
    expected = brute_force_line_dedup(load_sample_texts(sample_dir))
    assert_rows(queries.deduplicated_lines(spark, sample_dir), expected)
