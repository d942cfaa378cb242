"""Outlier detection and correlations for the numeric columns of delimited files.

Numbers have up to 12 digits and 6 decimal places, and are stored exactly as integer millionths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, transform, when

from fieldtally.functions.delimited import field_count, split_fields
from fieldtally.functions.typed_text import as_millionths, from_millionths
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    header_columns,
    split_headers,
    repartition_lines,
    with_column_names,
)
from fieldtally.operators.pair_moments import pairwise_correlations
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import exact_percentiles

_PAIR_KEY = ["file_id", "position_a", "position_b"]


def find_outliers(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Find values more than 1.5 interquartile ranges (IQR) outside their column's exact quartiles.

    Columns with a zero IQR have no outliers. The lines are scanned twice and never shuffled.
    """
    headers, data = split_headers(lines)
    x, q1, q3 = col("x"), col("p25"), col("p75")
    join_key = struct(*COLUMN_KEY).alias("column")
    numbers = cells(data, sep, ["file_id", "line_no"]).withColumn(
        "x", as_millionths(col("cell"))
    )
    quartiles = exact_percentiles(numbers, COLUMN_KEY, "x", [25, 75]).where(q1 < q3)
    stats = with_column_names(quartiles, headers, sep).select(
        join_key, "column_name", q1, q3
    )
    return (
        Lookup(stats, "column")
        .attach(numbers.select("*", join_key), "line_no")
        .where(2 * greatest(q1 - x, x - q3) > 3 * (q3 - q1))
        .select(
            *("file_id", "line_no", "position", "column_name", "cell"),
            from_millionths(q1).alias("q1"),
            from_millionths(q3).alias("q3"),
            when(x < q1, "low").otherwise("high").alias("side"),
        )
    )


def compute_correlations(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Compute the Pearson ``correlation`` for each pair of columns in a file.

    Each pair uses the ``n_pairs`` lines where both values are numeric, and its correlation is null
    if either column is constant over those lines. Lines are pre-aggregated map-side with matrix
    products, so only one row per column pair and chunk of lines is shuffled.
    """
    headers, data = split_headers(lines)
    stats = pairwise_correlations(_parse_numeric_fields(headers, data, sep)).where(
        col("n_pairs") >= 2
    )

    column_names = header_columns(headers, sep).drop("shadowed")
    for side in "ab":
        side_names = column_names.toDF("file_id", f"position_{side}", f"name_{side}")
        stats = stats.join(side_names, ["file_id", f"position_{side}"])
    return stats.select(*_PAIR_KEY, "name_a", "name_b", "n_pairs", "correlation")


def _parse_numeric_fields(headers: DataFrame, data: DataFrame, sep: str) -> DataFrame:
    """Parse each line into ``numbers``, up to its header's width. Non-numeric fields are null."""
    header_widths = headers.select(
        "file_id", field_count(col("line"), sep).alias("width")
    )
    fields = F.slice(split_fields(col("line"), sep), 1, col("width"))
    return (
        Lookup(header_widths, "file_id")
        .attach(repartition_lines(data), "line_no")
        .select("file_id", transform(fields, as_millionths).alias("numbers"))
    )
