"""Column expressions and DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
)

from fieldtally.scaling.joins import Lookup

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse the value instead of recomputing it."""
    return explode(array(value))


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        struct("*").alias("row"), *(col.alias(name) for name, col in columns.items())
    )


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and add the result columns, replacing any with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row with the lexicographically greatest text.

    All rows with a null ID are kept. Duplicates are detected from the ID column alone, and rows
    with unique IDs are not shuffled.
    """
    counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = Lookup(counts.where(F.col("count") > 1).select("doc_id"), "doc_id")
    if duplicate_ids.is_empty:
        return docs
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"))
    duplicate_groups = duplicate_ids.attach(wrapped, how="left_semi").groupBy("doc_id")
    deduplicated = duplicate_groups.agg(
        max_by("row", sanitize_text("row.text")).alias("row")
    )
    return unwrap_rows(
        duplicate_ids.attach(wrapped, how="left_anti").unionByName(deduplicated)
    )
