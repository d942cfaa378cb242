"""Diagnostics for unexpected file profiles: separators, value patterns and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    least,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from fieldtally.functions.delimited import field_count
from fieldtally.functions.typed_text import (
    TYPE_BITS,
    as_millionths,
    compatible_type_mask,
    from_millionths,
)
from fieldtally.operators.frequencies import top_k_per_group, count_by
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    split_headers,
    with_column_names,
)
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize


def detect_separators(
    lines: DataFrame, candidates: Sequence[str] = (",", ";", "\t", "|")
) -> DataFrame:
    """Detect each file's ``separator`` by how many lines match the header's field count.

    Only candidates that split the header are considered, so single-column files get null. Ties
    are broken by highest column count, then by candidate order.
    """
    widths = array(*(field_count(col("line"), sep) for sep in candidates))
    candidate_stats = (
        lines.select(
            "file_id", "line_no", posexplode(widths).alias("candidate", "width")
        )
        .groupBy("file_id", "candidate", "width")
        .agg(count("*").alias("n"), F.min("line_no").alias("first_line"))
        .groupBy("file_id", "candidate")
        .agg(
            min_by("width", "first_line").alias("n_columns"),
            min_by("n", "first_line").alias("n_matching"),
            F.sum("n").alias("n_lines"),
        )
    )
    splits_header = (col("n_columns") > 1).alias("splits")
    score = struct(
        splits_header,
        "n_matching",
        "n_columns",
        -col("candidate"),
        "candidate",
        "n_lines",
    )
    separator = when(col("best.splits"), get(lit(list(candidates)), "best.candidate"))
    return (
        candidate_stats.groupBy("file_id")
        .agg(F.max(score).alias("best"))
        .withColumn("separator", separator)
        .select(
            "file_id", "separator", "best.n_columns", "best.n_lines", "best.n_matching"
        )
    )


def top_value_patterns(lines: DataFrame, k: int = 3, sep: str = ",") -> DataFrame:
    """Return the ``k`` most frequent value patterns in each column.

    A ``pattern`` replaces each run of letters with ``a`` and each run of digits with ``9``, so
    ``2024-02-05`` becomes ``9-9-9``. Other characters are unchanged.
    """
    headers, data = split_headers(lines)
    pattern = regexp_replace(
        regexp_replace("cell", r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9"
    )
    counts = count_by(
        cells(data, sep).withColumn("pattern", pattern), *COLUMN_KEY, "pattern"
    )
    return with_column_names(
        top_k_per_group(counts, COLUMN_KEY, "pattern", k), headers, sep
    )


def find_type_violations(
    lines: DataFrame, min_percent: int = 90, sep: str = ","
) -> DataFrame:
    """Find columns inferred as text because of a few invalid values, and the first such line.

    ``likely_type`` is the type matching the most non-empty values (at least ``min_percent``).
    """
    headers, data = split_headers(lines)
    type_candidates = []
    for type_name, bit in TYPE_BITS.items():
        is_violation = col("fits").bitwiseAND(bit) == 0
        type_candidates.append(
            struct(
                count_if(is_violation).alias("n_violations"),
                lit(bit).alias("preference"),
                lit(type_name).alias("likely_type"),
                F.min(when(is_violation, col("line_no"))).alias("first_violation_line"),
            )
        )
    n_values = col("n_values")
    n_violations = col("n_violations")
    stats = (
        cells(data, sep, keep=["file_id", "line_no"])
        .where(col("cell") != "")
        .withColumn("fits", compatible_type_mask(col("cell")))
        .groupBy(*COLUMN_KEY)
        .agg(count("*").alias("n_values"), least(*type_candidates).alias("best"))
        .select(*COLUMN_KEY, "n_values", "best.*")
        .where(
            (n_violations > 0)
            & (100 * (n_values - n_violations) >= min_percent * n_values)
        )
        .select(
            *COLUMN_KEY, "likely_type", n_values, n_violations, "first_violation_line"
        )
    )
    return with_column_names(stats, headers, sep)


def compute_histograms(lines: DataFrame, bins: int = 10, sep: str = ",") -> DataFrame:
    """Bucket each column's numeric values into ``bins`` equal-width bins from min to max.

    Returns one row per non-empty, zero-based ``bin``, with its ``low`` and ``high`` observed
    values. Bins include their lower edge; only the last also includes its upper edge.
    """
    headers, data = split_headers(lines)
    numbers = cells(data, sep).withColumn("x", as_millionths(col("cell")))
    counts = materialize(count_by(numbers, *COLUMN_KEY, "x")).dropna(subset="x")
    counts = counts.withColumn("column", struct(*COLUMN_KEY))
    ranges = counts.groupBy("column").agg(
        F.min("x").alias("least"), F.max("x").alias("greatest")
    )
    unclamped_bin = expr(
        f"CAST(x - least AS DECIMAL(19)) * {bins} div greatest(greatest - least, 1)"
    )
    bin_index = least(unclamped_bin, lit(bins - 1)).cast("int")
    histograms = (
        Lookup(ranges, "column")
        .attach(counts, "x")
        .groupBy(*COLUMN_KEY, bin_index.alias("bin"))
        .agg(
            from_millionths(F.min("x")).alias("low"),
            from_millionths(F.max("x")).alias("high"),
            F.sum("n").alias("n"),
        )
    )
    return with_column_names(histograms, headers, sep)
