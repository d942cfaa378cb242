"""Cluster columns by their value profiles, regardless of column name.

Each column is represented by a vector of features between 0 and 1. K-means is seeded with one
prototype per kind instead of random points. The centroids adapt to the data, while the clusters
keep meaningful labels and are deterministic across runs.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    expr,
    get,
    least,
    length,
    lit,
    log,
    lower,
    sqrt,
    transform,
    when,
)

from fieldtally.functions.missing import SENTINEL
from fieldtally.functions.typed_text import (
    TYPE_BITS,
    compatible_type_mask,
    preferred_type,
)
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    split_headers,
    with_column_names,
)
from fieldtally.sinks.scratch import materialize

# Lowercase placeholders for missing values, which carry no information about a column's kind.
_NULL_PLACEHOLDERS = ("", SENTINEL, "null", "nan", "n/a")

_VALUE_FORMATS = (*TYPE_BITS, "phrase", "alphanumeric", "word")
FEATURES = (*_VALUE_FORMATS, "variety", "length")

# One prototype per column kind. Omitted features default to 0.
_INITIAL_CENTROIDS = {
    "flag": {"boolean": 1, "variety": 0.1, "length": 0.4},
    "count": {"integer": 1, "variety": 0.4, "length": 0.2},
    "numeric_id": {"integer": 1, "variety": 1, "length": 0.7},
    "measure": {"decimal": 1, "variety": 0.7, "length": 0.4},
    "date": {"date": 1, "variety": 0.7, "length": 0.7},
    "timestamp": {"timestamp": 1, "variety": 1, "length": 0.8},
    "text_id": {"alphanumeric": 1, "variety": 0.9, "length": 0.7},
    "code": {"word": 1, "variety": 0.2, "length": 0.4},
    "free_text": {"phrase": 1, "variety": 1, "length": 0.9},
}
KINDS = (*_INITIAL_CENTROIDS, "empty")

# Mean lengths are log-scaled to [0, 1] and capped at this length.
_LONG_VALUE_LENGTH = 32
# Grid resolution for fitting. K-means has converged when all centroids move less than one step.
_GRID_STEPS = 20


def cluster_columns(
    lines: DataFrame, sep: str = ",", max_iterations: int = 100
) -> DataFrame:
    """Assign a ``cluster_id`` and its ``kind`` to every header position of every file.

    ``distance`` to the centroid shows how typical the column is. Columns with only missing values
    form the ``empty`` cluster. Raises if k-means does not converge within ``max_iterations``.
    """
    headers, data = split_headers(lines)
    points = materialize(extract_column_features(data, sep))
    centroids = _fit_centroids(points, max_iterations)
    assignments = points.select(
        *COLUMN_KEY, "n_values", _nearest_centroid(centroids).alias("nearest")
    )
    cluster_id = coalesce("nearest.cluster", lit(KINDS.index("empty")))
    return with_column_names(assignments, headers, sep, "left").select(
        *COLUMN_KEY,
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        cluster_id.alias("cluster_id"),
        get(lit(list(KINDS)), cluster_id).alias("kind"),
        sqrt("nearest.squared_distance").alias("distance"),
    )


def extract_column_features(data: DataFrame, sep: str = ",") -> DataFrame:
    """Compute ``n_values`` and the ``FEATURES`` vector ``point`` for each file and position.

    The features are the fraction of values in each format, the distinct ratio, and the mean
    length. Padding and quotes are stripped, and each distinct value is classified once.
    """
    value, n = col("value"), col("n")
    value_counts = (
        cells(data, sep)
        .withColumn("value", btrim("cell", lit(' "')))
        .groupBy(*COLUMN_KEY, value)
        .agg(count("*").alias("n"))
        .where(~lower(value).isin(*_NULL_PLACEHOLDERS))
        .withColumn("fits", compatible_type_mask(value))
    )
    value_format = (
        when(col("fits") != 0, preferred_type(col("fits")))
        .when(value.rlike(r"\s\p{L}"), "phrase")
        .when(value.rlike("[0-9]") & ~value.contains(" "), "alphanumeric")
        .otherwise("word")
    )

    def weighted_mean(metric: Column) -> Column:
        return F.sum(n * metric.cast("bigint")) / F.sum(n)

    feature_vector = array(
        *(weighted_mean(col("form") == name) for name in _VALUE_FORMATS),
        count("*") / F.sum(n),
        least(log(float(_LONG_VALUE_LENGTH), weighted_mean(length(value))), lit(1.0)),
    )
    by_column = value_counts.withColumn("form", value_format).groupBy(*COLUMN_KEY)
    return by_column.agg(F.sum(n).alias("n_values"), feature_vector.alias("point"))


def _fit_centroids(points: DataFrame, max_iterations: int) -> list[list[float]]:
    """Run Lloyd's algorithm on points quantized to a grid and weighted by count.

    Many columns have similar features, so this greatly reduces the input. It also makes all sums
    integers, so they do not depend on row order.
    """
    quantized = transform("point", lambda x: F.round(x * _GRID_STEPS).cast("int"))
    grid = materialize(points.groupBy(quantized.alias("cell")).count())
    grid = grid.withColumn("point", transform("cell", lambda step: step / _GRID_STEPS))
    means = [
        expr(f"sum(cell[{axis}] * count) / sum(count) / {_GRID_STEPS}")
        for axis in range(len(FEATURES))
    ]
    centroids = [
        [float(seed.get(feature, 0)) for feature in FEATURES]
        for seed in _INITIAL_CENTROIDS.values()
    ]
    for _ in range(max_iterations):
        clusters = grid.groupBy(_nearest_centroid(centroids)["cluster"]).agg(
            array(*means)
        )
        updated = dict(clusters.take(len(centroids)))
        previous, centroids = centroids, [
            updated.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, previous, centroids)) < 1 / _GRID_STEPS:
            return centroids
    raise RuntimeError(
        f"the clusters have not settled after {max_iterations} iterations"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return ``struct(squared_distance, cluster)`` for the centroid closest to ``point``."""
    squared_diffs = "zip_with(point, centre, (a, b) -> (a - b) * (a - b))"
    return expr(f"""
        array_min(transform(
            from_json('{json.dumps(centroids)}', 'array<array<double>>'),
            (centre, cluster) ->
                struct(aggregate({squared_diffs}, 0D, (x, y) -> x + y) AS squared_distance, cluster)
        ))
    """)
