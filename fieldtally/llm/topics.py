"""A document sort order that co-locates documents with similar vocabulary and size.

Topics are spherical k-means clusters of queries, fitted on a sample of bounded size. They affect
only search performance, never the results.
"""

import numpy as np

from fieldtally.llm.hashing import mix64
from fieldtally.llm.ragged import RaggedArray

SAMPLE_DOCUMENTS, SAMPLE_TERMS = 8192, 32
_TOPICS, _ITERATIONS = 16, 12


class TopicOrder:
    """A sort order fitted on sample ``queries`` and ``sizes``, with term IDs below ``vocab_size``."""

    def __init__(self, queries: RaggedArray, sizes: np.ndarray, vocab_size: int):
        in_sample = np.bincount(queries.values, minlength=vocab_size) > 0
        self._rows = (np.cumsum(in_sample) * in_sample).astype(np.int32)
        term_offsets = self._rows[queries.values] * _TOPICS
        query_ids = queries.row_numbers()
        topics = np.arange(len(queries)) % _TOPICS
        for _ in range(_ITERATIONS):
            counts = np.bincount(
                term_offsets + topics[query_ids],
                minlength=(in_sample.sum() + 1) * _TOPICS,
            )
            counts = counts.reshape(-1, _TOPICS)
            self._centres = np.sqrt(counts / np.maximum(counts.sum(axis=0), 1)).astype(
                np.float32
            )
            topics = self._topics(queries)
        self._sample = np.sort(self.ranks(queries, sizes, np.arange(len(queries))))

    def ranks(
        self, queries: RaggedArray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return ranks that sort by topic, then by descending size.

        ``keys`` break ties, so duplicate documents can be split across partitions.
        """
        inverted_sizes = np.maximum(2**24 - 1 - sizes, 0)
        tiebreakers = (mix64(keys.view(np.uint64)) >> 32).view(np.int64)
        return self._topics(queries) << 56 | inverted_sizes << 32 | tiebreakers

    def ranges(self, ranks: np.ndarray, n_ranges: int) -> np.ndarray:
        """Assign each rank to one of ``n_ranges`` ranges with roughly equal document counts."""
        return self._sample.searchsorted(ranks) * n_ranges // (len(self._sample) + 1)

    def _topics(self, queries: RaggedArray) -> np.ndarray:
        similarity = np.zeros((len(queries), _TOPICS), np.float32)
        rows = self._rows[queries.values]
        starts = queries.offsets[:-1]
        for position in range(SAMPLE_TERMS):
            terms = rows.take(starts + position, mode="clip") * (
                position < queries.lengths
            )
            similarity += self._centres.take(terms, axis=0)
        return similarity.argmax(axis=1)
