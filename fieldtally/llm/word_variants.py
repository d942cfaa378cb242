"""Find near-duplicate lines that differ by one word, which SimHash misses for short lines.

This applies the pigeonhole principle to words instead of bits: one edit leaves either the first or
the last half of a line unchanged. Only lines that share such a half are candidates. Each candidate
gets one key per wildcard position (a word or a gap between words) in its other half, and lines with
a common key are linked. There are no pairwise comparisons, so the cost is linear in the candidates'
word count regardless of how many lines are similar.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, posexplode, when

from fieldtally.llm.hashing import Words, mix64
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.workers import Batches, split_batches_by_size, map_batches
from fieldtally.scaling.joins import Lookup

# In shorter lines, a single word carries too much of the meaning.
MIN_WORDS = 8
HALF_KEYS = ("head", "tail", "longer_head", "longer_tail")
# Bit flags in ``sharing``: which halves match other lines, and whether any of those is longer.
_HEAD, _TAIL, _WITH_LONGER = 1, 2, 4


class PrefixSuffixHasher:
    """Hashes word-level prefixes and suffixes of lines using cumulative sums."""

    def __init__(self, word_hashes: RaggedArray):
        self._starts = word_hashes.offsets[:-1]
        self._stops = word_hashes.offsets[1:]
        self._forward = _hash_prefix_sums(word_hashes, self._starts)
        self._backward = _hash_prefix_sums(word_hashes, self._stops)

    def head(
        self, n_words: np.ndarray, line_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        starts = self._starts[line_ids]
        return self._forward[starts + n_words] - self._forward[starts]

    def tail(
        self, n_words: np.ndarray, line_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        stops = self._stops[line_ids]
        return self._backward[stops] - self._backward[stops - n_words]

    def halves(self) -> dict[str, pa.Array]:
        """Return each line's ``HALF_KEYS`` hashes, sized for itself and for a line one word longer.

        Half lengths are rounded down, so both sizes usually match. The longer pair is then null.
        """
        lengths, hashes = self._stops - self._starts, []
        half_len = _half_length(lengths)
        longer_half_len = _half_length(lengths + 1)
        for n_words, null_mask in (half_len, half_len == 0), (
            longer_half_len,
            longer_half_len == half_len,
        ):
            hashes += [
                pa.array(hash_fn(n_words), mask=null_mask)
                for hash_fn in (self.head, self.tail)
            ]
        return dict(zip(HALF_KEYS, hashes))


def find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return each ``line`` that shares a ``HALF_KEYS`` hash with another, and its ``sharing`` flags."""
    exploded = posexplode(array(*HALF_KEYS)).alias("which", "half")
    halves = distinct_lines.select("line", "n_words", exploded).where(
        col("half").isNotNull()
    )
    half_stats = halves.groupBy("half").agg(
        count("*").alias("n"), F.max("n_words").alias("most")
    )
    shared_halves = Lookup(half_stats.where(col("n") > 1).drop("n"), "half")
    side_flag = when(col("which") % 2 == 0, _HEAD).otherwise(_TAIL)
    flags = side_flag + when(col("most") > col("n_words"), _WITH_LONGER).otherwise(0)
    return (
        shared_halves.attach(halves, "line")
        .groupBy("line")
        .agg(bit_or(flags).alias("sharing"))
    )


def link_one_word_variants(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return (``member``, ``root``) edges connecting lines whose ``content`` differs by one word.

    The word may be substituted, inserted or deleted. Each line containing it must have at least
    ``MIN_WORDS`` words and retain ``min_percent`` of its characters without it, which guarantees
    that edit similarity. ``lines`` must also have the ``sharing`` column. It is read more than once
    and should be materialized.
    """
    lines = lines.select("member", "content", "sharing")
    wildcards = map_batches(
        lines,
        partial(_generate_wildcard_hashes, min_percent),
        "member LONG, blank LONG",
    )
    buckets = wildcards.groupBy("blank").agg(
        F.min("member").alias("root"), count("*").alias("n")
    )
    roots = Lookup(buckets.where(col("n") > 1).drop("n"), "blank")
    return roots.attach(wildcards, "member").select("member", "root")


def _generate_wildcard_hashes(min_percent: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "content"):
        words = Words.of(batch["content"])
        hashes = words.hashes()
        hasher = PrefixSuffixHasher(hashes)
        line_ids = hashes.row_numbers()
        n_before = np.arange(len(line_ids)) - hashes.offsets[line_ids]
        n_after = hashes.lengths[line_ids] - n_before - 1
        max_edits = (
            pc.utf8_length(batch["content"]).to_numpy()
            * np.int64(100 - min_percent)
            // 100
        )
        is_minor_edit = words.map(pc.utf8_length).values + 1 <= max_edits[line_ids]
        is_minor_edit &= hashes.lengths[line_ids] >= MIN_WORDS

        flags, half_len = (
            batch["sharing"].to_numpy(),
            _half_length(hashes.lengths)[line_ids],
        )
        shares_head, shares_tail, matches_longer = (
            flags & flag > 0 for flag in (_HEAD, _TAIL, _WITH_LONGER)
        )
        may_differ = shares_head[line_ids] & (n_before >= half_len) | shares_tail[
            line_ids
        ] & (n_after + 1 >= half_len)

        members = batch["member"].to_numpy()
        prefix_hashes = hasher.head(n_before, line_ids)
        word_wildcards = (
            members[line_ids],
            prefix_hashes + hasher.tail(n_after, line_ids),
            may_differ & is_minor_edit,
        )
        gap_wildcards = (
            members[line_ids],
            prefix_hashes + hasher.tail(n_after + 1, line_ids),
            may_differ & matches_longer[line_ids],
        )
        end_wildcards = members, hasher.head(hashes.lengths), matches_longer
        for member_ids, keys, mask in word_wildcards, gap_wildcards, end_wildcards:
            yield pa.record_batch({"member": member_ids[mask], "blank": keys[mask]})


def _half_length(n_words: np.ndarray) -> np.ndarray:
    return n_words // MIN_WORDS * (MIN_WORDS // 2)


def _hash_prefix_sums(word_hashes: RaggedArray, origins: np.ndarray) -> np.ndarray:
    """Return prefix sums of word hashes, each mixed with its offset from its line's origin."""
    relative_offsets = np.arange(len(word_hashes.values)) - np.repeat(
        origins, word_hashes.lengths
    )
    sums = np.zeros(len(relative_offsets) + 1, np.uint64)
    np.cumsum(
        mix64(word_hashes.values + relative_offsets.view(np.uint64)), out=sums[1:]
    )
    return sums.view(np.int64)
