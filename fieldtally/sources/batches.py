"""Split historical data into batches for backfilling incremental jobs."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_into_batches(
    df: DataFrame, column_name: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split rows into similarly sized, consecutive ranges of a numeric or time column.

    Every row lands in exactly one of the ``num_batches`` batches; nulls go to the first.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    fractions = [i / num_batches for i in range(num_batches)]
    # Collect the quantiles as strings to avoid time zone conversion.
    quantiles = df.agg(
        percentile_approx(column_name, fractions, 100).cast("array<string>")
    ).first()[0]
    if quantiles is None or num_batches == 1:
        return [df] + [df.limit(0)] * (num_batches - 1)
    column = col(column_name)
    bounds = [
        lit(quantile).cast(df.schema[column_name].dataType)
        for quantile in quantiles[1:]
    ]
    return [
        df.where(column.isNull() | (column <= bounds[0])),
        *(
            df.where((column > lower) & (column <= upper))
            for lower, upper in pairwise(bounds)
        ),
        df.where(column > bounds[-1]),
    ]
