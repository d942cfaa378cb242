"""Frequency counts, top-k ranking and JSON serialization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lower,
    max_by,
    struct,
    to_json,
    trim,
    upper,
    when,
)

from fieldtally.functions.json_counts import counts_to_json
from fieldtally.scaling.ordering import top_per_group
from fieldtally.sinks.scratch import materialize


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count, ``n``, grouped by ``columns``."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def top_k_per_group(
    counts: DataFrame, by: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` items by ``n`` in each group, with rank (``place``) and ``share``.

    Ties are broken by the items' UTF-8 byte order. The ``by`` columns must be non-null.
    """
    totals = counts.groupBy(*by).agg(F.sum("n").alias("total"))
    top_k = top_per_group(counts, by, [desc("n"), item_col], k).join(totals, list(by))
    return top_k.select(
        *by, "place", item_col, "n", (col("n") / col("total")).alias("share")
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find string values that differ from their canonical spelling only in case or padding.

    Each variant is returned with its count and canonical ``usual_value``. The result is a mapping
    table for cleaning the columns, and shows how much their exact distinct counts are inflated.

    The canonical spelling is always trimmed. Each spelling's count is weighted by the frequency of
    its case style in the column, so a single outlier does not determine a rare id's spelling.
    """
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    spelling = trim("value")
    casing = when(spelling == lower(spelling), "lower")
    casing = casing.when(spelling == upper(spelling), "upper")
    counts = materialize(count_by(values, "column_name", "value")).withColumns(
        {
            "spelling": spelling,
            "plain": lower(spelling),
            "casing": casing.otherwise("mixed"),
        }
    )
    # At most three rows per column, so this is safe to broadcast.
    casing_counts = counts.groupBy("column_name", "casing").agg(
        F.sum("n").alias("n_alike")
    )
    weight = col("n_spelt").cast("double") * col("n_alike")
    canonical_values = (
        counts.groupBy("column_name", "plain", "spelling", "casing")
        .agg(F.sum("n").alias("n_spelt"))
        .join(broadcast(casing_counts), ["column_name", "casing"])
        .groupBy("column_name", "plain")
        .agg(F.min(struct(-weight, "spelling"))["spelling"].alias("usual_value"))
    )
    variants = counts.join(canonical_values, ["column_name", "plain"]).where(
        "value != usual_value"
    )
    return variants.select("column_name", "value", "n", "usual_value")


def row_to_json(df: DataFrame) -> DataFrame:
    """Serialize each row to the JSON object ``result``, with keys in column order."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("result")
    )


def pairs_to_json(
    df: DataFrame,
    name_col: str,
    count_col: str,
    by: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Serialize each group's (name, count) pairs to a single JSON object, ``result``.

    By default, keys are sorted by name and must be unique. With ``order``, they are sorted by that
    column, and a duplicate name keeps its first position and its last count. Each object is a
    single value, so use ``sinks.results`` for unbounded results such as a vocabulary.
    """
    if order:
        df = df.groupBy(*by, name_col).agg(
            max_by(count_col, order).alias(count_col), F.min(order).alias(order)
        )
    document = counts_to_json(
        col(name_col), col(count_col), col(order) if order else None
    )
    return df.groupBy(*by).agg(document.alias("result"))
