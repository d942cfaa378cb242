"""Profiling, shape checks and sampling for delimited files stored as a table of lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.delimited import field_count
from fieldtally.functions.json_counts import counts_to_json
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    header_lines,
    value_counts,
    with_column_names,
)
from fieldtally.scaling.ordering import top_per_group
from fieldtally.scaling.sketches import HLL_BITS, build_sketches


def profile_files(
    lines: DataFrame, headers: DataFrame | None = None, sep: str = ","
) -> DataFrame:
    """Compute the exact ``n_distinct`` for each header position in each file.

    The header supplies the column names and also counts as data. ``total_records`` is the file's
    line count, and ``n_values`` is the number of lines with a field at that position. Pass
    ``headers`` (``file_id``, ``line``) if they are already known or the lines are not numbered.
    """
    column_stats = (
        value_counts(lines, sep)
        .groupBy(*COLUMN_KEY)
        .agg(count("*").alias("n_distinct"), F.sum("n").alias("n_values"))
    )
    return _with_header_info(
        column_stats, header_lines(lines) if headers is None else headers, sep
    )


def estimate_file_profiles(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Approximate ``profile_files`` with ``approx_distinct``, shuffling sketches, not values."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("cell"), HLL_BITS)
    column_stats = (
        cells(lines, sep)
        .groupBy(*COLUMN_KEY)
        .agg(
            least(hll_sketch_estimate(sketch), count("*")).alias("approx_distinct"),
            count("*").alias("n_values"),
        )
    )
    # These sketches start at a few bytes and grow only as values are added.
    estimates = build_sketches(column_stats, per_task=200_000)
    return _with_header_info(estimates, header_lines(lines), sep)


def profiles_to_json(profiles: DataFrame) -> DataFrame:
    """Serialize each file's profile to the JSON object ``result``, skipping files with short lines.

    The object maps ``total_records`` to the line count, then each column name to its distinct
    count. A duplicate name keeps its first position and its last count.
    """
    total_entry = struct(
        lit(-1).alias("place"),
        lit("total_records").alias("name"),
        profiles.total_records,
    )
    column_entry = struct("position", "column_name", "n_distinct")
    entry_type = "struct<place:int,name:string,n:bigint>"
    entries = (
        profiles.select(
            "file_id",
            (col("n_values") == col("total_records")).alias("complete"),
            inline(array(total_entry.cast(entry_type), column_entry.cast(entry_type))),
        )
        .groupBy("file_id", "name")
        .agg(
            F.min("place").alias("place"),
            max_by("n", "place").alias("n"),
            bool_and("complete").alias("complete"),
        )
    )
    documents = entries.groupBy("file_id").agg(
        counts_to_json(col("name"), col("n"), col("place")).alias("result"),
        bool_and("complete").alias("complete"),
    )
    return documents.where("complete").drop("complete")


def check_shapes(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Count the ragged, blank, quoted and duplicate lines in each file.

    Lines are aggregated to one row per file and field count before comparison with the header, so
    the table is scanned once and no join is needed.
    """
    line = col("line")
    n = col("n")
    width = col("width")

    def count_lines_where(condition):
        return F.sum(when(condition, n).otherwise(0))

    counts_by_width = (
        lines.groupBy("file_id", "line")
        .agg(count("*").alias("n"), F.min("line_no").alias("first_line"))
        .groupBy("file_id", field_count(line, sep).alias("width"))
        .agg(
            F.sum(n).alias("n"),
            count("*").alias("n_texts"),
            count_lines_where(line == "").alias("n_blank"),
            count_lines_where(line.contains('"')).alias("n_quoted"),
            F.min("first_line").alias("first_line"),
        )
    )
    header_width = min_by(width, "first_line").over(Window.partitionBy("file_id"))
    is_short = width < col("header_width")
    return (
        counts_by_width.withColumn("header_width", header_width)
        .groupBy("file_id", "header_width")
        .agg(
            F.sum(n).alias("n_lines"),
            count_lines_where(is_short).alias("n_short"),
            count_lines_where(width > col("header_width")).alias("n_long"),
            F.sum("n_blank").alias("n_blank"),
            F.sum("n_quoted").alias("n_quoted"),
            (F.sum(n) - F.sum("n_texts")).alias("n_repeated"),
            F.min(when(is_short, col("first_line"))).alias("first_short_line"),
        )
    )


def sample_file_lines(lines: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` data lines per file, with the file's total ``n_rows``.

    The lines with the lowest id hashes are selected, so the sample is deterministic for a given
    seed. One extra line is sampled initially so that enough remain after removing the header.
    """
    order_cols = ["draw", "line_no"]
    hashed_lines = lines.withColumn("draw", xxhash64(lit(seed), "file_id", "line_no"))
    file_stats = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"), (count("*") - 1).alias("n_rows")
    )
    candidates = (
        top_per_group(hashed_lines, ["file_id"], order_cols, size + 1)
        .join(file_stats, "file_id")
        .where(col("line_no") != col("header_no"))
    )
    sample = top_per_group(candidates, ["file_id"], order_cols, size)
    return sample.select("file_id", "line_no", "line", "n_rows")


def _with_header_info(
    column_stats: DataFrame, headers: DataFrame, sep: str
) -> DataFrame:
    # Every line has a field at position 0, so the maximum n_values is the file's line count.
    line_count = F.max("n_values").over(Window.partitionBy("file_id"))
    return with_column_names(column_stats, headers, sep).withColumn(
        "total_records", line_count
    )
