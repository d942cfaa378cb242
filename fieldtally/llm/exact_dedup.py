"""Exact duplicates by progressive refinement, in built-in expressions only.

Documents are grouped by length, those that share one by a hash of their beginning, and only those
that share both are read again and hashed in full. No text is shuffled on account of its group,
and each group is reduced before its shuffle, so one text may be copied any number of times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from fieldtally.llm.documents import WHITESPACE, sanitize_text
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import stage

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def remove_whitespace(text: Column) -> Column:
    """A text with all ASCII white space deleted. Null counts as empty."""
    return regexp_replace(sanitize_text(text), WHITESPACE, "")


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_characters: int = 256
) -> DataFrame:
    """Each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns in ``carry``.

    Texts are equal if they differ only in ASCII white space, so null, empty and blank ones form
    one group. Of a group, the row with the most code points stays, then that with the smallest id,
    a null id last. Rows that are repeated all count, and just one of them can be kept. Columns not
    in ``carry`` are ignored, and an empty table gives an empty result.
    """
    if {name.lower() for name in carry} & set(_RESULT_COLUMNS):
        raise ValueError(
            f"the carried columns cannot be among {', '.join(_RESULT_COLUMNS)}"
        )
    texts = docs.select(struct("doc_id", *carry).alias("row"), "text")
    content = remove_whitespace(col("text"))
    outline = struct(
        octet_length("content").alias("length"),
        xxhash64(left("content", lit(prefix_characters))).alias("prefix"),
    ).alias("outline")
    rows = stage(texts.withColumn("content", content).select("row", outline))
    rows = rows.withColumn("length", col("outline.length"))

    same_length = _find_duplicate_keys(rows, "length").attach(rows, "row", "left_semi")
    contested = _find_duplicate_keys(same_length, "outline")
    alone = contested.attach(rows, "row", "left_anti")

    # The hash finds a row again even if its id is null, and the outline then tells it from others.
    id_hash = xxhash64("row.doc_id").alias("id_hash")
    survivors = contested.attach(rows, "row", "left_semi").select(id_hash).distinct()
    reread = Lookup(survivors, "id_hash").attach(
        texts.select("*", id_hash), how="left_semi"
    )
    hashed = reread.withColumn("content", content).select(
        "row",
        outline,
        length(sanitize_text()).alias("code_points"),
        sha2("content", 256).alias("digest"),
    )
    hashed = stage(hashed.withColumn("number", monotonically_increasing_id()))
    hashed = contested.attach(hashed, "number", "left_semi")

    doc_id = col("row.doc_id")
    best = F.min(
        struct(-col("code_points"), doc_id.isNull(), doc_id.alias("id"), "number")
    )
    groups = hashed.groupBy("digest").agg(best.alias("best"), count("*").alias("size"))
    grouped = Lookup(groups, "digest").attach(hashed, "number")

    carried = [col("row")[name] for name in carry]
    verdicts = doc_id, "best.id", "size", col("number") == col("best.number")
    unique = doc_id, doc_id, lit(1), lit(True)
    result = grouped.select(*verdicts, *carried).union(alone.select(*unique, *carried))
    return result.toDF(*_RESULT_COLUMNS, *carry)


def _find_duplicate_keys(rows: DataFrame, key: str) -> Lookup:
    """The values of a key that several rows have."""
    return Lookup(rows.groupBy(key).count().where(col("count") > 1).select(key), key)
