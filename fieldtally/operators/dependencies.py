"""Functional dependencies between the columns of a table."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, get, lit, stack


def measure_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the approximate functional dependency for each ordered pair of string columns.

    Rows are grouped by determinant value, including null. ``n_violating`` counts groups with
    multiple dependent values, and ``n_exceptions`` is the minimum number of rows that must change
    for the dependency to hold. Both directions of a pair are derived from the same value counts.
    """
    n_columns, pair_id = len(columns), col("pair")
    # Encode the ordered pair of column indexes (a, b) as a * n_columns + b.
    stack_args = [
        arg
        for a, b in combinations(range(n_columns), 2)
        for arg in (lit(a * n_columns + b), columns[a], columns[b])
    ]
    left_index = expr(f"int(pair div {n_columns})")
    right_index = pair_id % n_columns
    group_exceptions = (
        df.groupBy(*columns)
        .agg(count("*").alias("n"))
        .select(
            stack(lit(len(stack_args) // 3), *stack_args).alias("pair", "in_a", "in_b"),
            "n",
        )
        .groupBy("pair", "in_a", "in_b")
        .agg(F.sum("n").alias("n"))
        .select(
            stack(
                lit(2), pair_id, "in_a", right_index * n_columns + left_index, "in_b"
            ).alias("pair", "value"),
            "n",
        )
        .groupBy("pair", "value")
        .agg((F.sum("n") - F.max("n")).alias("exceptions"))
    )
    all_pairs = df.sparkSession.range(n_columns**2, numPartitions=1).toDF("pair")
    return (
        group_exceptions.unionByName(
            all_pairs.where(left_index != right_index), allowMissingColumns=True
        )
        .groupBy("pair")
        .agg(
            get(lit(list(columns)), left_index).alias("determinant"),
            get(lit(list(columns)), right_index.cast("int")).alias("dependent"),
            count("exceptions").alias("n_groups"),
            count_if(col("exceptions") > 0).alias("n_violating"),
            coalesce(F.sum("exceptions"), lit(0)).alias("n_exceptions"),
        )
        .withColumn("holds", col("n_exceptions") == 0)
        .drop("pair")
    )
