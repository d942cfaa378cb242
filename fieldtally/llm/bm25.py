"""Array-backed BM25 inverted index over one shard of documents."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from fieldtally.llm.ragged import RaggedArray

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics that make scores comparable across shards.

    ``holders`` contains the document frequency of each term.
    """

    holders: np.ndarray
    n_documents: int
    mean_length: float


class Postings(NamedTuple):
    """Posting lists: the documents containing each term, and the term's weight in each."""

    owners: RaggedArray
    weights: np.ndarray
    n_documents: int

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score every document against the query terms."""
        starts = self.owners.offsets[query]
        stops = self.owners.offsets[query + 1]
        ends = np.cumsum(stops - starts)
        posting_indices = np.arange(ends[-1]) + np.repeat(stops - ends, stops - starts)
        return np.bincount(
            self.owners.values[posting_indices],
            self.weights[posting_indices],
            self.n_documents,
        )

    def between(self, start: int, stop: int) -> "Postings":
        """Return the postings for documents in ``[start, stop)``, reindexed from zero."""
        in_range = (self.owners.values >= start) & (self.owners.values < stop)
        doc_indices = self.owners.with_values(self.owners.values - start).where(
            in_range
        )
        return Postings(
            doc_indices, self.weights[in_range], min(stop, self.n_documents) - start
        )


class TermIndex:
    """Index of each document's distinct ``terms`` and their weights.

    Term IDs must be less than ``vocab_size``.
    """

    def __init__(self, terms: RaggedArray, weights: np.ndarray, vocab_size: int):
        self.terms = terms
        self.weights = terms.with_values(weights)
        self._vocabulary = vocab_size

    @cached_property
    def postings(self) -> Postings:
        terms = self.terms.values
        doc_indices = self.terms.row_numbers().astype(np.int32)
        term_order = np.argsort(
            terms.astype(np.min_scalar_type(self._vocabulary)), kind="stable"
        )
        doc_freqs = np.bincount(terms, minlength=self._vocabulary)
        doc_indices = RaggedArray.from_lengths(doc_indices[term_order], doc_freqs)
        return Postings(doc_indices, self.weights.values[term_order], len(self.terms))

    def query(self, doc_index: int, query_terms: int) -> np.ndarray:
        """Return a document's top ``query_terms`` terms by weight, including ties at the cutoff."""
        weights = self.weights[doc_index]
        terms = self.terms[doc_index]
        if len(terms) <= query_terms:
            return terms
        return terms[weights >= np.partition(weights, -query_terms)[-query_terms]]

    def queries(self, query_terms: int) -> RaggedArray:
        """Return the :meth:`query` for every document."""
        queries = [
            self.query(doc_index, query_terms) for doc_index in range(len(self.terms))
        ]
        return RaggedArray.from_lengths(
            np.concatenate(queries), list(map(len, queries))
        )

    def scores(self, doc_index: int, query_terms: int) -> np.ndarray:
        """Score every document against the given document's top ``query_terms`` terms by weight."""
        return self.postings.scores(self.query(doc_index, query_terms))


class Bm25Index(TermIndex):
    """BM25 index for document-to-document scoring within a shard. Terms are small integer IDs.

    If ``corpus_stats`` is omitted, the statistics are computed from this shard alone.
    """

    def __init__(
        self, documents: RaggedArray, corpus_stats: CorpusStatistics | None = None
    ):
        terms, term_freqs = documents.counted()
        if corpus_stats is None:
            corpus_stats = (
                np.bincount(terms.values),
                len(documents),
                documents.lengths.mean(),
            )
        doc_freqs, num_docs, mean_length = corpus_stats
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        relative_lengths = (documents.lengths / mean_length).astype(np.float32)
        length_norm = np.repeat(K1 * (1 - B + B * relative_lengths), terms.lengths)
        term_freqs = term_freqs.astype(np.float32)
        # A term that occurs in only one document cannot match any other document.
        idf[doc_freqs == 1] = 0
        weights = (
            idf.take(terms.values) * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        )
        super().__init__(terms, weights, len(doc_freqs))
