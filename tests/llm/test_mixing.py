import math
from collections import Counter

import pytest

from fieldtally.llm import queries
from fieldtally.llm.mixing import SourceMixer, cyclic_weights, named_weights
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words


def make_corpus(spark, **documents_per_source):
    sources = [source for source, n in documents_per_source.items() for _ in range(n)]
    return documents(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    docs = make_corpus(spark, a=1, b=10, c=45, d=44)
    sources = SourceMixer(docs, named_weights({}, default=1)).sources()
    # Source b reaches its cap only after the excess from source a is redistributed.
    expected = [("a", 30.0), ("b", 300.0), ("c", 335.0), ("d", 335.0)]
    assert_rows(sources.select("source", "target"), expected)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, at_scale):
    order = ["", "B", "a", "\uffff", "😀", None]
    docs = documents(
        spark, [(n, "word", source) for n, source in enumerate(reversed(order))]
    )
    sources = SourceMixer(docs, cyclic_weights([1, 2, 3])).sources()
    assert_rows(sources.select("source", "weight"), zip(order, [1.0, 2.0, 3.0] * 2))


def test_copy_counts_are_stochastically_rounded_sampling_rates(spark):
    docs = make_corpus(spark, large=3000, small=1000, unwanted=400)
    mixer = SourceMixer(docs, named_weights({"large": 1, "small": 1}), draws=1)
    counts = mixer.counts().collect()
    for source, rate in {"large": 2200 / 3000, "small": 2.2, "unwanted": 0}.items():
        copies = [row.copies for row in counts if row.source == source]
        assert set(copies) == {math.floor(rate), math.ceil(rate)}
        assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.04)
    repartitioned_mixer = SourceMixer(
        docs.repartition(5), named_weights({"large": 1, "small": 1}), draws=1
    )
    assert_rows(repartitioned_mixer.counts(), counts)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None, None)], []], ids=["odd", "blank", "none"]
)
def test_output_documents_match_copy_counts(spark, at_scale, rows):
    docs = documents(spark, rows)
    mixer = SourceMixer(docs, cyclic_weights([1, 2, 3]))
    assert_rows(
        mixer.counts().select("doc_id", "size"),
        [(r[0], len(split_words(r[1]))) for r in rows],
    )
    expected = [
        (r.doc_id, r.source) for r in mixer.counts().collect() for _ in range(r.copies)
    ]
    assert mixer.documents().columns == docs.columns
    assert_rows(mixer.documents().select("doc_id", "source"), expected)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"a": -1})


def test_sampled_sizes_approximate_targets_even_for_small_sources(spark, larger_dir):
    mixed_df = queries.source_mix(spark, larger_dir)
    sizes_df = mixed_df.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes_df, larger_dir, queries.SOURCE_SIZES_SQL)
    rows = mixed_df.collect()
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    assert max(row.copies for row in rows) <= 3
