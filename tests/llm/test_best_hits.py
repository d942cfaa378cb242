"""Tests that upper-bound pruning skips most scoring without missing the top hit."""

from unittest import mock

import numpy as np
import pytest

from fieldtally.llm import best_hits
from fieldtally.llm.bm25 import Bm25Index, CorpusStatistics
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.topics import TopicOrder


def make_ragged(rows) -> RaggedArray:
    return RaggedArray.from_lengths(np.concatenate(rows), list(map(len, rows)))


@pytest.mark.parametrize("table_cells", [2**23, 2**17])
def test_top_hit_is_exact_and_most_documents_are_pruned(table_cells):
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 900, n) for n in rng.integers(1, 120, 990)]
    # Cover tied duplicates, a very long query with equal weights, and a unique term with no hits.
    texts += [*texts[:3] * 2, *[np.arange(1000, 1400)] * 3, np.array([2000])]
    token_ids = make_ragged(texts)
    keys = rng.permutation(1000) - 500
    stats = CorpusStatistics(
        np.bincount(token_ids.counted()[0].values), 1000, token_ids.lengths.mean()
    )
    full_index = Bm25Index(token_ids, stats)
    scores = np.array([full_index.scores(n, 32) for n in range(1000)])
    np.fill_diagonal(scores, 0)

    search = best_hits.TopKSearch(
        keys, make_ragged([full_index.query(n, 32) for n in range(1000)])
    )
    with (
        mock.patch.object(best_hits, "_TABLE_CELLS", table_cells),
        mock.patch.object(search, "_offer", wraps=search._offer) as offer_spy,
    ):
        for i in range(0, 1000, 333):
            search.meet(
                keys[i : i + 333],
                Bm25Index(make_ragged(texts[i : i + 333]), stats).postings,
            )
    assert search.scores.tolist() == scores.max(axis=1).tolist()
    expected = [keys[row == row.max()].min() for row in scores if row.any()]
    assert search.neighbours[search.scores > 0].tolist() == expected
    assert (
        sum(len(call.args[0]) for call in offer_spy.call_args_list) < scores.size / 20
    )


def make_topic_token_ids(topics: np.ndarray) -> list[np.ndarray]:
    """Generate synthetic token IDs from a disjoint vocabulary for each topic."""
    rng = np.random.default_rng(0)
    return [rng.integers(0, 200, 60) + 200 * topic for topic in topics]


def test_off_topic_block_needs_few_bound_computations():
    texts = make_topic_token_ids(np.arange(2048) // 1024)
    keys = np.arange(2048)
    stats = CorpusStatistics(
        np.bincount(make_ragged(texts).counted()[0].values), 2048, 60
    )
    on_topic, off_topic = (
        Bm25Index(make_ragged(half), stats) for half in (texts[:1024], texts[1024:])
    )
    search = best_hits.TopKSearch(
        keys[:1024], make_ragged([on_topic.query(n, 32) for n in range(1024)])
    )
    search.meet(keys[:1024], on_topic.postings)
    with mock.patch.object(
        best_hits, "_row_sums", wraps=best_hits._row_sums
    ) as row_sums_spy:
        search.meet(keys[1024:], off_topic.postings)
    assert search.scores.all() and search.neighbours.max() < 1024
    n_bounds = sum(
        call.args[0].shape[1] * call.args[1].shape[1]
        for call in row_sums_spy.call_args_list
    )
    assert n_bounds < 1024 * 1024 / 32


def test_topic_order_clusters_topics_and_partitions_duplicates_evenly():
    topics = np.arange(3000) % 3
    keys = np.arange(3000)
    texts = make_topic_token_ids(topics)
    texts[::3] = [texts[0]] * 1000
    index = Bm25Index(make_ragged(texts))
    queries = index.queries(32)
    sizes = index.terms.lengths
    order = TopicOrder(queries, sizes, 600)
    ranks = order.ranks(queries, sizes, keys)
    assert np.count_nonzero(np.diff(topics[np.argsort(ranks)])) < 16
    assert np.bincount(order.ranges(ranks, 10)).tolist() == pytest.approx(
        [300] * 10, abs=30
    )
