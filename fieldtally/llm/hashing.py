"""Tokenise batches of text and hash their words and shingles."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldtally.llm.ragged import RaggedArray

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts; ``places`` indexes into ``vocabulary``."""

    places: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        indices = RaggedArray.from_lengths(
            encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )
        empty_index = encoded.dictionary.index("").as_py()
        return cls(indices.where(indices.values != empty_index), encoded.dictionary)

    def map(self, func: Callable[[pa.Array], np.ndarray]) -> RaggedArray:
        """Map every word to a value, computing it only once per distinct word."""
        return self.places.with_values(
            np.asarray(func(self.vocabulary))[self.places.values]
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash for every word."""
        return self.map(_hash_strings)

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        words = self.vocabulary.cast(pa.string()).take(self.places.values)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.places.offsets, words), " "
        )


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. Shorter texts have one shingle, empty texts none."""
    lengths = word_hashes.lengths
    values = word_hashes.values
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(word_hashes.offsets[1:], padding), 0)
    hashes = values.astype(np.uint64)
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes[:-offset] += values[offset:]
    is_shingle_start = np.ones(len(hashes), bool)
    row_ends = np.cumsum(lengths + padding)[lengths > 0]
    is_shingle_start[row_ends[:, None] - np.arange(1, width)] = False
    shingle_counts = np.maximum(lengths + padding - width + 1, 0)
    return RaggedArray.from_lengths(mix64(hashes[is_shingle_start]), shingle_counts)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute :func:`hash_shingles` for one row of at least ``width`` values by window doubling."""
    hashes, window_size = values, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-window_size] * np.uint64(
            pow(int(_GOLDEN_GAMMA), window_size, 2**64)
        )
        doubled += hashes[window_size:]
        hashes, window_size = doubled, 2 * window_size
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= _GOLDEN_GAMMA
            hashes += values[window_size:]
            window_size += 1
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def row_digests(rows: RaggedArray) -> pa.Array:
    """Return a 128-bit hash of each row. Collisions are negligible even across trillions of rows."""
    return pa.array(
        map(xxhash.xxh3_128_digest, to_byte_strings(rows.to_arrow())), pa.binary()
    )


def to_byte_strings(strings: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list of bytes, several times faster than ``to_pylist``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_byte_strings(strings)), np.uint64
    )
