"""Property-based tests comparing the array helpers with plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm.families import local_components
from fieldtally.llm.hashing import Words
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.workers import align_batches_to_groups
from tests.graphs import components_of
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5))))
def test_ragged_array_value_counts_and_row_sums(rows):
    ragged = RaggedArray.from_lengths(
        np.array(sum(rows, []), np.int64), list(map(len, rows))
    )
    distinct, counts = ragged.counted()
    actual = [
        dict(zip(distinct[n], distinct.with_values(counts)[n]))
        for n in range(len(rows))
    ]
    assert actual == list(map(Counter, rows))
    assert ragged.append(10).reduce(np.add, np.int64).tolist() == [
        sum(row) + 10 for row in rows
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\u00a0")))
def test_words_split_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert Words.of(sliced).joined().to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_components_match_reference(edges):
    min_vertex = {
        vertex: min(group) for group in components_of(edges) for vertex in group
    }
    roots = local_components(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert roots.tolist() == [min_vertex.get(vertex, vertex) for vertex in range(20)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_batch_alignment_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == keys and all(aligned)
    assert sum(len(set(batch_keys)) for batch_keys in aligned) == len(set(keys))
