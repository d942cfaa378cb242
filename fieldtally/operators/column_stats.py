"""Per-column statistics for delimited files, excluding the header line.

Columns are identified by header position. Missing fields in short lines and extra fields beyond
the header are ignored. Column names are joined only after the cells have been aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_if,
    length,
    log2,
    try_divide,
    when,
)

from fieldtally.functions.aggregates import integer_stddev
from fieldtally.functions.missing import SENTINEL, null_if_empty
from fieldtally.functions.typed_text import (
    as_millionths,
    compatible_type_mask,
    from_millionths,
    preferred_type,
)
from fieldtally.operators.frequencies import top_k_per_group
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    split_headers,
    value_counts,
    with_column_names,
)

_MILLION = 10**6


def profile_completeness(
    lines: DataFrame, sep: str = ",", sentinel: str = SENTINEL
) -> DataFrame:
    """Count absent, empty, sentinel and padded fields per column, with min and max length."""
    headers, data = split_headers(lines)
    cell = col("cell")
    count_exprs = {
        "n_present": count("*"),
        "n_empty": count_if(cell == ""),
        "n_sentinel": count_if(cell == sentinel),
        "n_padded": count_if(cell.startswith(" ") | cell.endswith(" ")),
    }
    stats = (
        cells(data, sep)
        .withColumn("length", length(null_if_empty(cell)))
        .groupBy(*COLUMN_KEY)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )
    return (
        with_column_names(stats, headers, sep, "left")
        .fillna(0, list(count_exprs))
        .withColumn("n_rows", F.max("n_present").over(Window.partitionBy("file_id")))
        .select(
            *COLUMN_KEY,
            "column_name",
            "n_rows",
            (col("n_rows") - col("n_present")).alias("n_absent"),
            "n_empty",
            "n_sentinel",
            "n_padded",
            "min_length",
            "max_length",
        )
    )


def infer_types(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Infer the narrowest type compatible with all non-empty values in each column."""
    headers, data = split_headers(lines)
    stats = (
        cells(data, sep)
        .where(col("cell") != "")
        .select(*COLUMN_KEY, compatible_type_mask(col("cell")).alias("fits"))
        .groupBy(*COLUMN_KEY)
        .agg(count("*").alias("n_values"), bit_and("fits").alias("fits"))
    )
    return (
        with_column_names(stats, headers, sep, "left")
        .fillna(0, ["n_values"])
        .withColumn("inferred_type", preferred_type(col("fits")))
        .drop("fits")
    )


def summarize_numeric_columns(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Compute the count, min, max, mean and sample stddev of each column's numeric values."""
    headers, data = split_headers(lines)
    millionths = col("millionths")
    # Sum the integer and fractional parts separately so both stay exact for much larger totals.
    fractional_part = millionths % _MILLION
    integer_part = F.expr(f"millionths div {_MILLION}")
    total = (
        F.sum(integer_part.cast("double"))
        + F.sum(fractional_part.cast("double")) / _MILLION
    )
    stats = (
        cells(data, sep)
        .select(*COLUMN_KEY, as_millionths(col("cell")).alias("millionths"))
        .groupBy(*COLUMN_KEY)
        .agg(
            count(millionths).alias("n_numeric"),
            from_millionths(F.min(millionths)).alias("min_value"),
            from_millionths(F.max(millionths)).alias("max_value"),
            try_divide(total, count(millionths)).alias("mean_value"),
            (integer_stddev(millionths) / _MILLION).alias("stddev_value"),
        )
        .where(col("n_numeric") > 0)
    )
    return with_column_names(stats, headers, sep)


def top_values(lines: DataFrame, k: int = 5, sep: str = ",") -> DataFrame:
    """Return each column's ``k`` most frequent values with rank (``place``), count and share."""
    headers, data = split_headers(lines)
    top_k = top_k_per_group(value_counts(data, sep), COLUMN_KEY, "cell", k)
    with_names = with_column_names(top_k, headers, sep)
    return with_names.select(*COLUMN_KEY, "place", "column_name", "cell", "n", "share")


def profile_uniqueness(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Compute distinct counts and Shannon entropy per column, and flag candidate keys.

    A candidate key has a unique, non-empty value on every data line.
    """
    headers, data = split_headers(lines)
    n, total = col("n"), F.sum("n")
    entropy = when(count("*") > 1, log2(total) - F.sum(n * log2(n)) / total).otherwise(
        0.0
    )
    stats = (
        value_counts(data, sep)
        .groupBy(*COLUMN_KEY)
        .agg(
            total.alias("n_values"),
            count("*").alias("n_distinct"),
            count_if(n == 1).alias("n_once"),
            entropy.alias("entropy_bits"),
            count_if(col("cell") != "").alias("n_distinct_filled"),
        )
    )
    n_rows = F.max("n_values").over(Window.partitionBy("file_id"))
    return (
        with_column_names(stats, headers, sep)
        .withColumn("is_key", col("n_distinct_filled") == n_rows)
        .drop("n_distinct_filled")
    )
