"""Batched exact top-1 BM25 search with upper-bound pruning.

Weights are quantized to 16 bits, rounding up, so summing a few rows gives an upper bound on a
query's score for every document or group of documents. Each query uses the largest groups that its
current best score is likely to prune, so blocks of unrelated documents are very cheap to search.
"""

from functools import cached_property

import numpy as np

from fieldtally.llm.bm25 import Postings
from fieldtally.llm.ragged import RaggedArray, run_offsets

# Each group at a given level contains 2 ** level documents.
_MAX_QUANTIZED_LEVEL = 7
# Approximate maximum number of cells in a term-document weight table.
_TABLE_CELLS = 2**23
# Bounds computed per chunk, and bytes summed at a time to fit in the CPU cache.
_STEP_CELLS, _CACHED_BYTES = 2**19, 2**18
# Expanding a group costs about one bound per document, plus this many as fixed overhead.
_BOUNDS_PER_GROUP = 24
# Few bounds exceed their mean by more than this many standard deviations.
_DEVIATIONS = 2.3


class _TermWeightTable:
    """Term-document weights and quantized upper bounds.

    Up to ``most_terms`` bounds can be summed without overflow.
    """

    def __init__(self, keys: np.ndarray, postings: Postings, max_terms: int):
        self.keys = keys
        self.most_terms = max_terms
        self._weights = postings.weights
        self.width = len(keys) + -len(keys) % 2**_MAX_QUANTIZED_LEVEL
        doc_freqs = np.append(postings.owners.lengths, 0)
        # Row 0 is all zeros, reserved for query padding and terms absent from these documents.
        self.term_rows = np.cumsum(doc_freqs > 0) * (doc_freqs > 0)
        self._cells = (
            np.repeat(self.term_rows * self.width, doc_freqs) + postings.owners.values
        )

        self._kind = np.uint16 if max_terms <= 2**8 else np.uint32
        max_scale = (np.iinfo(self._kind).max // max_terms - 1) / float(
            self._weights.max(initial=1)
        )
        # Scale by a power of two to avoid floating-point rounding error.
        self._scale = 2.0 ** int(np.floor(np.log2(max_scale)))
        upper_bounds = np.zeros(
            (np.count_nonzero(doc_freqs) + 1) * self.width, self._kind
        )
        upper_bounds[self._cells] = np.ceil(self._weights * self._scale)
        self.bounds = [upper_bounds.reshape(-1, self.width)]
        for level in range(1, _MAX_QUANTIZED_LEVEL + 1):
            upper_bounds = np.maximum(upper_bounds[::2], upper_bounds[1::2])
            self.bounds.append(upper_bounds.reshape(-1, self.width >> level))

    def needed(self, scores: np.ndarray) -> np.ndarray:
        """Return the pruning threshold for each score: the minimum bound that could match it."""
        thresholds = np.ceil(scores * self._scale)
        return thresholds.clip(1, np.iinfo(self._kind).max).astype(self._kind)

    def promising_levels(self, rows: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's highest level where few groups are likely to reach its threshold."""
        means, variances = (
            _row_sums(self._moments, rows)
            .T.copy()
            .reshape(2, _MAX_QUANTIZED_LEVEL + 1, -1)
        )
        estimated_bounds = means + _DEVIATIONS * np.sqrt(variances)
        return (estimated_bounds[1:] < thresholds).sum(axis=0, dtype=np.int8)

    def scores(self, rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Sum each document's exact term weights for the query in its column of ``rows``."""
        scores = np.zeros(len(documents))
        for weights in self._exact.take(rows * self.width + documents):
            scores += weights
        return scores

    @cached_property
    def _exact(self) -> np.ndarray:
        weights = np.zeros(self.bounds[0].size, np.float32)
        weights[self._cells] = self._weights
        return weights

    @cached_property
    def _moments(self) -> np.ndarray:
        moments = np.zeros(
            (len(self.bounds[0]), 2, _MAX_QUANTIZED_LEVEL + 1), np.float32
        )
        for level, bounds in enumerate(self.bounds[1:], 1):
            sample = bounds[:, :: bounds.shape[1] // 64 + 1].astype(np.float32)
            moments[:, 0, level], moments[:, 1, level] = sample.mean(
                axis=1
            ), sample.var(axis=1)
        return moments.reshape(len(moments), -1)


class TopKSearch:
    """Track the best ``neighbours`` and ``scores`` for ``seeds`` across the blocks searched so far.

    Self-matches are excluded, ties go to the smallest key, and a score of 0 means no hit.
    """

    def __init__(self, seeds: np.ndarray, queries: RaggedArray):
        self.seeds = seeds.copy()
        self.neighbours = np.zeros_like(seeds)
        self.scores = np.zeros(len(seeds))
        # Bucket queries of similar length into matrices padded with -1.
        widths = 2 ** np.ceil(np.log2(np.maximum(queries.lengths, 32))).astype(np.int64)
        self._matrices = []
        for width in np.unique(widths).tolist():
            in_bucket = widths == width
            terms = np.full((in_bucket.sum(), width), -1, np.int32)
            term_mask = np.arange(width) < queries.lengths[in_bucket, None]
            terms[term_mask] = queries.values[np.repeat(in_bucket, queries.lengths)]
            self._matrices.append(
                (np.flatnonzero(in_bucket), np.ascontiguousarray(terms.T))
            )

    def meet(self, keys: np.ndarray, postings: Postings) -> None:
        """Search one block of documents and update the best hits."""
        num_parts = (
            len(keys) * np.count_nonzero(postings.owners.lengths) // _TABLE_CELLS + 1
        )
        part_size = -(-len(keys) // num_parts)
        for start in range(0, len(keys), part_size):
            part = (
                postings
                if num_parts == 1
                else postings.between(start, start + part_size)
            )
            table = None
            for query_ids, matrix in self._matrices:
                if table is None or table.most_terms < len(matrix):
                    table = _TermWeightTable(
                        keys[start : start + part_size], part, max(len(matrix), 64)
                    )
                for chunk in _chunk_slices(len(query_ids), len(matrix)):
                    self._search(
                        table, query_ids[chunk], table.term_rows.take(matrix[:, chunk])
                    )

    def _search(
        self, table: _TermWeightTable, query_ids: np.ndarray, rows: np.ndarray
    ) -> None:
        levels = table.promising_levels(rows, table.needed(self.scores[query_ids]))
        for level in range(_MAX_QUANTIZED_LEVEL, -1, -1):
            pending = np.flatnonzero(levels == level)
            for indices in (
                pending[chunk]
                for chunk in _chunk_slices(len(pending), table.width >> level)
            ):
                batch = query_ids[indices], rows.take(indices, axis=1)
                if level:
                    levels[indices[self._search_groups(table, level, *batch)]] = max(
                        level - 2, 0
                    )
                else:
                    self._search_documents(table, *batch)

    def _search_groups(
        self,
        table: _TermWeightTable,
        level: int,
        query_ids: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Search one level and return a mask of queries that need smaller groups to prune well."""
        num_groups = table.width >> level
        group_size = 2**level
        thresholds = table.needed(self.scores[query_ids])
        query_pos, group_ids = _find_candidates(
            _row_sums(table.bounds[level], rows), thresholds
        )
        costs = np.bincount(query_pos, minlength=len(query_ids)) * (
            _BOUNDS_PER_GROUP + group_size
        )
        needs_refinement = costs > min(4, group_size) * num_groups
        query_pos, group_ids = (
            query_pos[~needs_refinement[query_pos]],
            group_ids[~needs_refinement[query_pos]],
        )
        bounds_by_group = table.bounds[0].reshape(-1, group_size)
        bounds = _row_sums(
            bounds_by_group, rows.take(query_pos, axis=1) * num_groups + group_ids
        )
        hits, doc_offsets = _find_candidates(bounds, thresholds[query_pos])
        self._score(
            table,
            query_ids,
            rows,
            query_pos[hits],
            group_ids[hits] * group_size + doc_offsets,
        )
        return needs_refinement

    def _search_documents(
        self, table: _TermWeightTable, query_ids: np.ndarray, rows: np.ndarray
    ) -> None:
        bounds = _row_sums(table.bounds[0], rows)
        active = np.flatnonzero(
            bounds.max(axis=1) >= table.needed(self.scores[query_ids])
        )
        query_ids = query_ids[active]
        rows = rows.take(active, axis=1)
        bounds = bounds[active]
        query_pos = np.arange(len(query_ids))
        top_docs = bounds.argmax(axis=1)
        self_matches = np.flatnonzero(table.keys[top_docs] == self.seeds[query_ids])
        bounds[self_matches, top_docs[self_matches]] = 0
        top_docs[self_matches] = bounds[self_matches].argmax(axis=1)
        self._score(table, query_ids, rows, query_pos, top_docs)
        bounds[query_pos, top_docs] = 0
        self._score(
            table,
            query_ids,
            rows,
            *_find_candidates(bounds, table.needed(self.scores[query_ids]))
        )

    def _score(
        self,
        table: _TermWeightTable,
        query_ids: np.ndarray,
        rows: np.ndarray,
        at: np.ndarray,
        hits: np.ndarray,
    ) -> None:
        for chunk in _chunk_slices(len(at), len(rows)):
            scores = table.scores(rows.take(at[chunk], axis=1), hits[chunk])
            self._offer(query_ids[at[chunk]], table.keys[hits[chunk]], scores)

    def _offer(
        self, query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> None:
        best_scores = self.scores[query_ids]
        is_better = (scores > best_scores) | (scores == best_scores) & (
            keys < self.neighbours[query_ids]
        )
        hits = np.flatnonzero(is_better & (keys != self.seeds[query_ids]))
        hits = hits[np.lexsort((keys[hits], -scores[hits], query_ids[hits]))]
        hits = hits[run_offsets(query_ids[hits])[:-1]]
        self.neighbours[query_ids[hits]], self.scores[query_ids[hits]] = (
            keys[hits],
            scores[hits],
        )


def _find_candidates(
    bounds: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of bounds that meet their row's threshold."""
    return np.divmod(np.flatnonzero(bounds >= thresholds[:, None]), bounds.shape[1])


def _row_sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the table rows indexed by each column of ``rows``."""
    sums = np.empty((rows.shape[1], table.shape[1]), table.dtype)
    chunk_size = _CACHED_BYTES // (len(rows) * table[0].nbytes) + 1
    for start in range(0, len(sums), chunk_size):
        np.add.reduce(
            table.take(rows[:, start : start + chunk_size], axis=0),
            out=sums[start : start + chunk_size],
        )
    return sums


def _chunk_slices(count: int, cells_per_item: int) -> list[slice]:
    chunk_size = _STEP_CELLS // cells_per_item + 1
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]
