"""Analyze multiple files as one dataset, aligning their columns by header name.

Schemas may differ between files. If a header has duplicate names, the last occurrence is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.missing import SENTINEL
from fieldtally.functions.typed_text import parse_measure
from fieldtally.operators.lines import cells, header_columns, header_lines
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.sketches import build_sketches, merge_salt
from fieldtally.sinks.scratch import materialize

# The rank error of a KLL sketch of this size stays below a third of a percentage point.
_QUANTILE_SKETCH_SIZE = 1000
# Target number of column names per block. A tile is a pair of blocks.
_NAMES_PER_TILE = 32


def profile_by_name(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Count the files, values and distinct values for each column name."""
    headers = _build_header_lookup(lines, sep)
    value_counts = (
        _explode_named_cells(lines, headers, sep).groupBy("column_name", "cell").count()
    )
    file_columns = headers.rows.select(
        explode(array_compact("names")).alias("column_name")
    )
    return (
        value_counts.unionByName(file_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(col("count").isNull()).alias("n_files"),
            coalesce(F.sum("count"), lit(0)).alias("n_values"),
            count("count").alias("n_distinct"),
        )
    )


def quantiles_by_name(
    lines: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99), sep: str = ","
) -> DataFrame:
    """Estimate numeric percentiles per column name. Each estimate is an observed value."""
    numbers = _explode_named_cells(lines, _build_header_lookup(lines, sep), sep).select(
        "column_name", merge_salt(), parse_measure(col("cell")).alias("number")
    )
    sketches = (
        numbers.dropna()
        .groupBy("column_name", "lane")
        .agg(
            kll_sketch_agg_double("number", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy("column_name")
        .agg(
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.sum("n").alias("n_numeric"),
        )
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percents])
    )
    percentile_entries = explode(map_from_arrays(lit(list(percents)), estimates))
    return (
        build_sketches(sketches, per_task=5_000)
        .select("column_name", "n_numeric", percentile_entries.alias("pct", "estimate"))
        .select("column_name", "pct", "n_numeric", "estimate")
    )


def find_overlapping_columns(
    lines: DataFrame, sep: str = ",", ignored_values: Sequence[str] = ("", SENTINEL)
) -> DataFrame:
    """Find column pairs that share values, with exact set sizes, containment and Jaccard index.

    To avoid a self-join on values, each value is reduced to the sorted list of column names it
    appears in, and values with the same list are counted together. For values in many columns, the
    names are hashed into blocks before being collected, and each pair of blocks forms a tile that
    a task can explode independently. Only pairs that belong in the result are generated.
    """
    named_cells = _explode_named_cells(lines, _build_header_lookup(lines, sep), sep)
    column_values = materialize(
        named_cells.where(~col("cell").isin(*ignored_values)).distinct()
    )
    shared_counts = _count_shared_values(column_values)
    distinct_counts = column_values.groupBy("column_name").count().toDF("name_a", "n_a")
    n_a = col("n_a")
    n_b = col("n_b")
    n_shared = col("n_shared")
    return (
        shared_counts.join(distinct_counts, "name_a")
        .join(distinct_counts.toDF("name_b", "n_b"), "name_b")
        .select(
            "name_a",
            "name_b",
            n_a,
            n_b,
            n_shared,
            (n_shared / least(n_a, n_b)).alias("containment"),
            (n_shared / (n_a + n_b - n_shared)).alias("jaccard"),
        )
    )


def _count_shared_values(values: DataFrame) -> DataFrame:
    """Count the distinct values shared by each pair of column names."""
    block_counts = values.groupBy("cell").agg(
        ceil(count("*") / _NAMES_PER_TILE).alias("blocks")
    )
    hot_values = Lookup(block_counts.where(col("blocks") > 1), "cell")
    names = sort_array(collect_list("column_name")).alias("names")
    single_blocks = (
        hot_values.attach(values, "column_name", "left_anti").groupBy("cell").agg(names)
    )

    block = col("block")
    other_block = col("other")
    sides = {"row": block <= other_block, "column": block >= other_block}
    tiles = (
        hot_values.attach(values, "column_name")
        .groupBy(
            "cell", "blocks", pmod(xxhash64("column_name"), "blocks").alias("block")
        )
        .agg(names)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("cell", least(block, other_block), greatest(block, other_block))
        .agg(
            *(
                first(when(cond, col("names")), True).alias(s)
                for s, cond in sides.items()
            )
        )
        .select("row", "column")
        .union(single_blocks.select("names", "names"))
    )
    return (
        tiles.groupBy("row", "column")
        .agg(count("*").alias("n"), (col("row") == col("column")).alias("diagonal"))
        .withColumn("a", explode("row"))
        .withColumn("b", explode("column"))
        .where("NOT diagonal OR a < b")
        .groupBy(least("a", "b").alias("name_a"), greatest("a", "b").alias("name_b"))
        .agg(F.sum("n").alias("n_shared"))
    )


def _build_header_lookup(lines: DataFrame, sep: str) -> Lookup:
    """Build a lookup of each file's header line number and column ``names`` by position.

    A name is null if a later duplicate shadows it.
    """
    name = when(~col("shadowed"), col("column_name")).alias("name")
    names = sort_array(collect_list(struct("position", name)))["name"]
    columns = header_columns(header_lines(lines), sep, keep=["line_no"])
    columns_by_file = columns.groupBy("file_id", col("line_no").alias("header_no"))
    return Lookup(columns_by_file.agg(names.alias("names")), "file_id")


def _explode_named_cells(lines: DataFrame, headers: Lookup, sep: str) -> DataFrame:
    """Explode data lines into one row per field, with ``column_name`` and ``cell``."""
    data_lines = headers.attach(lines, "line_no").where(
        col("line_no") > col("header_no")
    )
    named_cells = cells(data_lines, sep, keep=["names"]).select(
        get("names", "position").alias("column_name"), "cell"
    )
    return named_cells.where(col("column_name").isNotNull())
