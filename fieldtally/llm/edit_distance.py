"""Bit-parallel Levenshtein distance, with DP matrix columns stored as bit vectors (Myers, 1999)."""

from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate, starmap

import numpy as np

from fieldtally.llm.ragged import RaggedArray

_PIECE_LENGTH = 1024
_ANCHOR_LENGTH = 16
# Minimum number of similar-length pairs, and maximum text length, for vectorized comparison.
_LEAST_PAIRS, _MAX_LENGTH = 24, 4096
_CHUNK_CELLS = 2**20


def is_similar(first: str, second: str, min_percent: int) -> bool:
    """Return whether edit similarity, relative to the longer text, is at least ``min_percent``.

    The exact distance takes quadratic time, so cheaper upper and lower bounds are checked first.
    """
    max_edits = max(len(first), len(second)) * (100 - min_percent) // 100
    if abs(len(first) - len(second)) > max_edits:
        return False
    segments = list(_differing_segments(first, second))
    if sum(max(map(len, segment)) for segment in segments) <= max_edits:
        return True
    if all(
        edits <= max_edits for edits in accumulate(starmap(edit_distance, segments))
    ):
        return True
    if max(len(first), len(second)) <= _PIECE_LENGTH:
        return False
    # Trimming equal-length suffixes from both texts never increases their distance.
    trim_lengths = 2 * min(len(first), len(second)) // 3, 0
    prefixes = (
        (first[: len(first) - trim], second[: len(second) - trim])
        for trim in trim_lengths
    )
    return all(edit_distance(*pair) <= max_edits for pair in prefixes)


def are_similar(pairs: list[tuple[str, str]], min_percent: int) -> np.ndarray:
    """Evaluate :func:`is_similar` for a batch of pairs, vectorized to reduce the cost per pair."""
    pairs = [sorted(pair, key=len, reverse=True) for pair in pairs]
    longer_lengths, shorter_lengths = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    max_edits = longer_lengths * (100 - min_percent) // 100
    similar = longer_lengths - shorter_lengths <= max_edits
    length_buckets = (2 * np.log2(longer_lengths + 1)).astype(np.int64)
    trimmed_pairs = list(starmap(_strip_common_affixes, pairs))
    affix_lengths = longer_lengths - np.array(
        [len(first) for first, _ in trimmed_pairs], np.int64
    )
    longer_lengths = longer_lengths - affix_lengths
    shorter_lengths = shorter_lengths - affix_lengths
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(similar & (length_buckets == bucket))
        if len(indices) < _LEAST_PAIRS or longer_lengths[indices].max() > _MAX_LENGTH:
            similar[indices] = [is_similar(*pairs[i], min_percent) for i in indices]
            continue
        indices = indices[np.argsort(shorter_lengths[indices])]
        for chunk in np.array_split(
            indices, longer_lengths[indices].sum() // _CHUNK_CELLS + 1
        ):
            distances = _banded_distances(
                [trimmed_pairs[i] for i in chunk], int(max_edits[chunk].max())
            )
            similar[chunk] = distances <= max_edits[chunk]
    return similar


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two texts, measured in code points."""
    code_points = _code_points(first)
    match_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(second)
    }
    all_ones = (1 << len(first)) - 1
    # Vertical deltas: bit i marks a +1 (vp) or -1 (vn) change from row i to i + 1 in this column.
    vp, vn = all_ones, 0
    for char in second:
        matches = match_masks[char] | vn
        diag_zero = ((matches & vp) + vp ^ vp | matches) & all_ones
        hp = (vn | all_ones ^ (diag_zero | vp)) << 1 | 1
        vp = ((vp & diag_zero) << 1 | ~(diag_zero | hp)) & all_ones
        vn = hp & diag_zero
    return len(second) + vp.bit_count() - vn.bit_count()


def _banded_distances(pairs: list[tuple[str, str]], limit: int) -> np.ndarray:
    """Return the banded edit distance for each ``(longer, shorter)`` pair.

    Distances above ``limit`` may be overestimated. Each DP column is split into 64-bit words, each
    lagging the word above it by one character, so all can be updated in a single wavefront step.
    Words outside the diagonal band are skipped (Hyyrö, 2003).
    """
    # Padding both texts with the same suffix preserves their distance and equalizes matrix widths.
    width = max(len(second) for _, second in pairs)
    patterns = [first + " " * (width - len(second)) for first, second in pairs]
    rows = RaggedArray.from_lengths(
        _code_points("".join(patterns)), list(map(len, patterns))
    )
    columns = _code_points("".join(second.ljust(width) for _, second in pairs))
    present = np.bincount(rows.values, minlength=columns.max(initial=0) + 1) > 0
    char_ids = np.cumsum(present) * present
    alphabet_size = present.sum() + 1
    num_words = max(map(len, patterns)) // 64 + 1
    if len(pairs) > 1 and len(pairs) * alphabet_size * num_words > 4 * _CHUNK_CELLS:
        halves = pairs[: len(pairs) // 2], pairs[len(pairs) // 2 :]
        return np.concatenate([_banded_distances(half, limit) for half in halves])

    pair_indices = rows.row_numbers()
    one = np.uint64(1)
    positions = np.arange(len(pair_indices)) - rows.offsets[pair_indices]
    match_masks = np.zeros(num_words * len(pairs) * alphabet_size, np.uint64)
    mask_indices = (
        (positions >> 6) * len(pairs) + pair_indices
    ) * alphabet_size + char_ids[rows.values]
    np.add.at(match_masks, mask_indices, one << (positions & 63).astype(np.uint64))
    text_indices = (
        char_ids[columns].reshape(len(pairs), width).T.copy()
        + np.arange(len(pairs)) * alphabet_size
    )
    word_offsets = np.arange(num_words)[:, None] * len(pairs) * alphabet_size

    vn_words, hn_carry = np.zeros((2, num_words + 1, len(pairs)), np.uint64)
    vp_words, hp_carry = ~vn_words, hn_carry + one
    for step in range(width + num_words):
        start = max(0, step - width + 1, (step - limit // 2) // 65)
        end = min(num_words, step + 1, (step + limit) // 65 + 1)
        if start >= end:
            continue
        band = slice(start, end)
        carry_band = slice(start + 1, end + 1)
        matches = match_masks.take(
            text_indices[step - end + 1 : step - start + 1][::-1] + word_offsets[band]
        )
        vp, vn = vp_words[band], vn_words[band]
        xv = matches | vn
        matches |= hn_carry[band]
        xh = (matches & vp) + vp ^ vp | matches
        hp, hn = vn | ~(xh | vp), vp & xh
        hp_shifted = hp << one | hp_carry[band]
        hn_shifted = hn << one | hn_carry[band]
        hp_carry[carry_band], hn_carry[carry_band], hp_carry[start], hn_carry[start] = (
            hp >> 63,
            hn >> 63,
            1,
            0,
        )
        vp_words[band], vn_words[band] = (
            hn_shifted | ~(xv | hp_shifted),
            hp_shifted & xv,
        )
    valid_bits = np.clip(rows.lengths - 64 * np.arange(num_words + 1)[:, None], 0, 64)
    masks = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)[valid_bits]
    vp_count, vn_count = (
        np.bitwise_count(bits & masks).sum(0, np.int64) for bits in (vp_words, vn_words)
    )
    return width + vp_count - vn_count


def _differing_segments(first: str, second: str) -> Iterator[tuple[str, str]]:
    """Yield short segment pairs whose distances sum to an upper bound on the full edit distance."""
    first, second = sorted(_strip_common_affixes(first, second), key=len, reverse=True)
    if len(first) <= _PIECE_LENGTH:
        yield first, second
    else:
        first_pos, second_pos = _find_middle_anchor(first, second)
        yield from _differing_segments(first[:first_pos], second[:second_pos])
        yield from _differing_segments(first[first_pos:], second[second_pos:])


def _find_middle_anchor(first: str, second: str) -> tuple[int, int]:
    """Return the offsets of a common substring near the middle, falling back to the midpoints."""
    first_mid = len(first) // 2
    second_mid = len(second) // 2
    for first_pos in range(first_mid, first_mid + _PIECE_LENGTH // 4, _ANCHOR_LENGTH):
        anchor, expected_pos = (
            first[first_pos : first_pos + _ANCHOR_LENGTH],
            second_mid + first_pos - first_mid,
        )
        matches = {
            second.find(anchor, expected_pos),
            second.rfind(anchor, 0, expected_pos + len(anchor)),
        }
        if matches := matches - {-1}:
            return first_pos, min(matches, key=lambda pos: abs(pos - expected_pos))
    return first_mid, second_mid


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    prefix_len = _common_prefix_length(first, second)
    suffix_len = _common_prefix_length(
        first[prefix_len:][::-1], second[prefix_len:][::-1]
    )
    return (
        first[prefix_len : len(first) - suffix_len],
        second[prefix_len : len(second) - suffix_len],
    )


def _common_prefix_length(first: str, second: str) -> int:
    if first[:1] != second[:1]:
        return 0
    return bisect(
        range(len(first)), False, key=lambda i: not second.startswith(first[: i + 1])
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
