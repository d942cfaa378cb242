from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from fieldtally.llm import queries
from fieldtally.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words

# Exercise each comparison stage with texts that differ in length, in prefix, or only at the end.
SIMILAR_TEXTS = [
    "a b",
    "ab",
    "a\u00a0b",
    "b a",
    " a\tb\n",
    "A b",
    prose(5) + "x",
    prose(5) + "y",
    "a  b ",
]


def reference_duplicate_groups(rows) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for members in map(sorted, groups.values()):
        expected += [
            (m[2], members[0][2], len(members), i == 0) for i, m in enumerate(members)
        ]
    return expected


@pytest.mark.parametrize("empty", [False, True])
def test_duplicate_groups_match_full_text_comparison(spark, at_scale, empty):
    hot_key_rows = [(doc_id, "many copies") for doc_id in range(2000, 2060)]
    rows = (
        []
        if empty
        else [
            *EDGE_CASE_ROWS,
            (None, "alone"),
            *enumerate(SIMILAR_TEXTS, 1000),
            *hot_key_rows,
        ]
    )
    assert_rows(
        find_exact_duplicates(documents(spark, rows)), reference_duplicate_groups(rows)
    )


def test_hashes_only_texts_with_matching_length_and_prefix(spark, monkeypatch):
    sha2 = F.sha2

    def guarded_sha2(column, bits):
        return when(col(column).startswith("same"), sha2(column, bits)).otherwise(
            raise_error("hashed needlessly")
        )

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    rows = list(enumerate(["same 1", "same1", "same 2", "other", "longer than those"]))
    result_df = find_exact_duplicates(documents(spark, rows), prefix_characters=4)
    assert_rows(result_df, reference_duplicate_groups(rows))


def test_passthrough_columns_are_preserved_and_validated(spark):
    docs = documents(spark, [(1, "a", "x"), (2, "a ", "y"), (3, "b", None)])
    result_df = find_exact_duplicates(docs, carry=["source", "digest"])
    expected = [(1, "x", "extra"), (2, "y", "extra"), (3, None, "extra")]
    assert_rows(result_df.select("doc_id", "source", "digest"), expected)
    with pytest.raises(ValueError, match="carried"):
        find_exact_duplicates(docs, carry=["kept"])


def test_matches_reference_sql_on_sample_data(spark, larger_dir):
    result_df = queries.exact_duplicates(spark, larger_dir)
    assert_matches_sql(result_df, larger_dir, queries.EXACT_DUPLICATES_SQL)
