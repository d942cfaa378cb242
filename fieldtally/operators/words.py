"""Word frequencies. Words are space-delimited tokens, with case and punctuation preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    posexplode,
)

from fieldtally.functions.text import line_tokens, text_tokens
from fieldtally.operators.frequencies import top_k_per_group, count_by
from fieldtally.operators.lines import repartition_lines
from fieldtally.scaling.ordering import running_sums
from fieldtally.scaling.sketches import merge_salt


def tokenize(
    df: DataFrame,
    column: str = "line",
    keep: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, ``position`` and ``word`` for each token, including empty ones.

    Set ``multiline`` if a cell may contain several lines, so that line endings also delimit words.
    """
    tokens = (text_tokens if multiline else line_tokens)(col(column))
    return repartition_lines(df).select(
        *keep, posexplode(tokens).alias("position", "word")
    )


def word_count(
    df: DataFrame, column: str = "line", by: Sequence[str] = (), multiline: bool = False
) -> DataFrame:
    """Count the occurrences (``n``) of each word per ``by`` group, including the empty token."""
    return count_by(tokenize(df, column, by, multiline), *by, "word")


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-empty words in each file."""
    return top_k_per_group(
        _count_nonempty_words(lines, "line", ["file_id"]), ["file_id"], "word", k
    )


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Return each non-empty word with its frequency rank (``place``) and cumulative ``coverage``."""
    vocabulary = (
        _count_nonempty_words(lines, "line", ["file_id"])
        .groupBy("word")
        .agg(F.sum("n").alias("n"), count("*").alias("n_files"))
    )
    ranked = running_sums(
        vocabulary, [desc("n"), "word"], {"place": lit(1), "covered": col("n")}
    )
    coverage = (col("covered") / col("covered_total")).alias("coverage")
    return ranked.select("word", "n", "n_files", "place", coverage)


def compare_vocabularies(documents: DataFrame, column: str, by: str) -> DataFrame:
    """Count documents, tokens, and distinct, single-use and exclusive words per ``by`` group."""
    counts = _count_nonempty_words(documents, column, [by], multiline=True)
    word_stats = counts.select(
        by,
        col("n").alias("n_tokens"),
        lit(1).alias("n_words"),
        (col("n") == 1).cast("int").alias("n_once"),
    )
    # A word is exclusive if all its occurrences are in one group. Deriving this from the counts
    # reuses their shuffle, so the text is tokenized only once.
    exclusive_flags = (
        counts.groupBy("word")
        .agg(
            F.max(by).alias(by),
            (F.max("n") == F.sum("n")).cast("int").alias("n_exclusive"),
        )
        .drop("word")
    )
    metric_cols = ["n_documents", "n_tokens", "n_words", "n_once", "n_exclusive"]
    return (
        documents.select(by, lit(1).alias("n_documents"))
        .unionByName(word_stats, allowMissingColumns=True)
        .unionByName(exclusive_flags, allowMissingColumns=True)
        .groupBy(by)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0, metric_cols)
    )


def find_frequent_words(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: words making up at least ``1 / one_in`` of tokens, without a full count.

    Only fixed-size sketches are shuffled. Their error is below a quarter of the threshold count,
    and the cutoff is lowered by that margin. As a result, there are no false negatives, and no
    word with less than half the threshold count is reported.
    """
    max_tracked = lit(12 * one_in)
    partial_sketches = (
        tokenize(lines)
        .where(col("word") != "")
        .select(merge_salt(), "word")
        .groupBy("lane")
        .agg(
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    # Without a grouping key even empty partitions would yield a sketch, which Spark cannot encode.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("total_tokens"),
    )
    candidates = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    estimates = merged.select(
        inline(candidates).alias("word", "approx_n"), "total_tokens"
    )
    return estimates.where(col("approx_n") >= col("total_tokens") * (0.75 / one_in))


def _count_nonempty_words(
    df: DataFrame, column: str, by: Sequence[str], multiline: bool = False
) -> DataFrame:
    return word_count(df, column, by, multiline).where(col("word") != "")
