"""Document-level text statistics, each transformed to be roughly normally distributed for prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm.hashing import Words, hash_shingles
from fieldtally.llm.ragged import RaggedArray

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>=+_~^\\{}[]",
    "line_ends": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "byte_entropy",
    *_CHARACTER_CLASSES,
    "short_words",
    "plain_words",
    "distinct_words",
    "commonest_word",
    "repeated_runs",
)

_CHARACTER_CLASS_MASK = np.array(
    [[chr(b) in c for c in _CHARACTER_CLASSES.values()] for b in range(256)]
)
_MAX_SHORT_WORD_LENGTH = 3
_SHINGLE_WORDS = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text.

    Sizes are log-transformed. Proportions use the arcsine square root transform, which stabilizes
    the variance across small and large values.
    """
    text_bytes = RaggedArray.from_arrow(texts)
    words = Words.of(texts)
    histograms = np.array(
        [np.bincount(text_bytes[row], minlength=256) for row in range(len(text_bytes))]
    )
    byte_freqs = histograms / np.maximum(text_bytes.lengths, 1)[:, None]
    entropy = -(byte_freqs * np.log(np.where(histograms, byte_freqs, 1))).sum(1)

    lengths = words.map(pc.utf8_length)
    n_words = np.maximum(words.places.lengths, 1)
    distinct, counts = words.places.counted()
    shingles = hash_shingles(
        words.places.with_values(words.places.values.astype(np.uint64)), _SHINGLE_WORDS
    )
    word_counts = [
        lengths.with_values(lengths.values <= _MAX_SHORT_WORD_LENGTH).reduce(
            np.add, np.int64
        ),
        words.map(pc.utf8_is_alpha).reduce(np.add, np.int64),
        distinct.lengths,
        np.maximum(distinct.with_values(counts).reduce(np.maximum, np.int64) - 1, 0),
        shingles.lengths - shingles.counted()[0].lengths,
    ]
    proportions = np.column_stack(
        [byte_freqs @ _CHARACTER_CLASS_MASK, *(n / n_words for n in word_counts)]
    )
    sizes = [words.places.lengths, lengths.reduce(np.add, np.int64) / n_words]
    return np.column_stack(
        [*np.log1p(sizes), entropy, np.arcsin(np.sqrt(proportions.clip(0, 1)))]
    )
