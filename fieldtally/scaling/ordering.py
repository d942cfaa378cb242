"""Running aggregates over ordered rows, without sending a whole group to one task.

A window function sorts each window partition in a single task. Here rows are first range
partitioned into similar sizes, which may split a large group. The window is evaluated within each
range, then combined with an offset row that aggregates the group's preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, struct, when

from fieldtally.functions.aggregates import plus
from fieldtally.sinks.scratch import materialize

Order = Sequence[Column | str]


def running_sums(
    df: DataFrame, order_by: Order, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each value's inclusive running sum as ``NAME`` and its group total as ``NAME_total``."""
    ranged_df, window = _add_range_aggregates(df, by, order_by, values, F.sum)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged_df.select(
        *df.columns,
        *(
            plus(col("_before")[n], F.sum(v).over(frame)).alias(n)
            for n, v in values.items()
        ),
        *(col("_whole")[name].alias(f"{name}_total") for name in values),
    )


def running_max(
    df: DataFrame,
    order_by: Order,
    values: Mapping[str, Column],
    by: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add each value's running maximum within the group as ``NAME``."""
    ranged_df, window = _add_range_aggregates(df, by, order_by, values, F.max)
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    max_cols = [
        greatest(col("_before")[name], F.max(value).over(frame)).alias(name)
        for name, value in values.items()
    ]
    return ranged_df.select(*df.columns, *max_cols)


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1."""
    return running_sums(df, order_by, {output_col: lit(1)}).drop(f"{output_col}_total")


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the lag of the last ``order_by`` column within the group, or null for the first row.

    That column is typically the tie-breaking id, so it identifies the previous row.
    """
    lagged = running_max(
        df, order_by, {output_col: struct(*order_by)}, by, include_current=False
    )
    return lagged.withColumn(output_col, col(output_col)[order_by[-1]])


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group.

    Of m non-null values in ascending order, ``p<N>`` is the value at rank ceil(m * N / 100).
    """
    counts = df.where(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    ranked = running_sums(counts, [value_col], {"place": col("count")}, by)
    reaches_percentile = {
        p: col("place") * 100 >= col("place_total") * p for p in percentiles
    }
    return ranked.groupBy(*by).agg(
        *(
            F.min(when(reaches_percentile[p], col(value_col))).alias(f"p{p}")
            for p in percentiles
        )
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark pushes a limit on ``row_number`` below the shuffle, so each input task emits at most
    ``k`` rows per group. This applies only up to a threshold, which ``k`` is validated against.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 0 < k <= threshold:
        raise ValueError(f"k must be between 1 and {threshold}, not {k}")
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def _add_range_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Add each value's aggregate over the group's preceding ranges and over the whole group."""
    # Range boundaries are sampled, so checkpoint to ensure that both passes see the same ones.
    # Wrapping the join key in a struct makes the join null-safe.
    ranged_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    ).withColumn("_piece", struct("_range", *by))
    partial_aggs = ranged_df.groupBy("_piece").agg(
        *(agg_func(v).alias(n) for n, v in values.items())
    )

    group_window = Window.partitionBy(*(col("_piece")[key] for key in by)).orderBy(
        "_piece._range"
    )
    frames = {
        "_before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "_whole": group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    offsets = partial_aggs.select(
        "_piece",
        *(
            struct(*(agg_func(name).over(frame).alias(name) for name in values)).alias(
                frame_name
            )
            for frame_name, frame in frames.items()
        ),
    )
    return ranged_df.join(offsets, "_piece"), Window.partitionBy("_piece").orderBy(
        *order_by
    )
