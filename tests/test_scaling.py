"""Check that skew-safe operators return the same results as their standard equivalents."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lpad, sha2, spark_partition_id

from fieldtally.scaling.components import connected_components
from fieldtally.scaling.joins import Lookup, many_to_many_join
from fieldtally.scaling.limits import BROADCAST_BYTES
from fieldtally.scaling.ordering import (
    exact_percentiles,
    running_max,
    running_sums,
    top_per_group,
    with_previous,
)
from fieldtally.scaling.partitioning import ensure_parallelism
from tests.compare import assert_rows, collect_rows
from tests.frames import make_df
from tests.graphs import components_of
from tests.settings import changed_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in two thirds of rows and some null keys and values."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + [rng.choice(["a", "b", "c", None]) for _ in range(100)]
    rows = [
        (key, row_id, rng.choice([None, *range(-5, 50)]))
        for row_id, key in enumerate(keys)
    ]
    return make_df(spark, "key STRING, row BIGINT, x BIGINT", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, at_scale, skewed, how):
    lookup_df = make_df(
        spark, "key STRING, name STRING", [("hot", "H"), ("a", "A"), ("z", "Z")]
    )
    joined_df = Lookup(lookup_df, "key").attach(skewed, "row", how)
    assert_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_large_lookup_salts_hot_key_instead_of_broadcasting(spark, at_scale, skewed):
    lookup_df = make_df(spark, "key STRING, name STRING", [("hot", "H")])
    joined_df = Lookup(lookup_df, "key").attach(skewed, "row")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 3 and max(sizes) < 100


def test_lookup_is_materialized_and_sized_in_one_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("lookup", "")
    try:
        lookup = Lookup(spark.range(100), "id")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("lookup")) == 1
    assert lookup.is_small and not lookup.is_empty


@pytest.mark.parametrize(("limit", "small"), [(1799, False), (1800, True)])
def test_lookup_size_includes_all_partitions(spark, limit, small):
    # 100 rows, each counted as two bytes of data plus the overhead of one field.
    df = spark.range(100, numPartitions=7).select(lpad("id", 2, "0").alias("key"))
    with changed_settings(spark, {BROADCAST_BYTES.setting: str(limit)}):
        assert Lookup(df, "key").is_small == small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_empty_lookup_skips_join(skewed, how):
    empty_df = skewed.groupBy("key").count().where("count > 1000")
    lookup = Lookup(empty_df, "key")
    joined_df = lookup.attach(skewed, "row", how)
    assert lookup.is_empty
    assert "Join" not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows(joined_df, collect_rows(skewed.join(empty_df, "key", how)))


def test_many_to_many_join_handles_skew_on_both_sides(spark, at_scale, skewed):
    left = skewed.select("key", "row")
    right = skewed.where("row % 10 = 0").select("key", "x")
    joined_df = many_to_many_join(left, right, "key", "row", "x")
    assert_rows(joined_df, collect_rows(left.join(right, "key")))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(at_scale, skewed, by):
    window = Window.partitionBy(*by)
    running_window = window.orderBy(desc("row"))
    sums = running_sums(skewed, [desc("row")], {"sum": col("x")}, by)
    assert_rows(
        sums,
        collect_rows(
            skewed.select("*", F.sum("x").over(running_window), F.sum("x").over(window))
        ),
    )
    maxima = running_max(skewed, [desc("row")], {"max": col("x")}, by)
    assert_rows(
        maxima, collect_rows(skewed.select("*", F.max("x").over(running_window)))
    )


def test_with_previous_matches_lag_across_range_partitions(at_scale, skewed):
    lagged_df = skewed.select(
        "*", lag("row").over(Window.partitionBy("key").orderBy("x", "row"))
    )
    assert_rows(
        with_previous(skewed, ["key"], ["x", "row"], "previous"),
        collect_rows(lagged_df),
    )


def test_percentiles_use_nearest_rank(at_scale, skewed):
    rows, expected = collect_rows(skewed), []
    for key in {row[0] for row in rows}:
        values = sorted(x for k, _, x in rows if k == key and x is not None)
        ranks = [
            math.ceil(len(values) * percentile / 100) for percentile in (1, 50, 100)
        ]
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    assert_rows(exact_percentiles(skewed, ["key"], "x", [1, 50, 100]), expected)


def test_top_per_group_rejects_limit_too_large_to_push_down(skewed):
    with pytest.raises(ValueError, match="between"):
        top_per_group(skewed, ["key"], ["row"], 10**6)


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(300)), *((1000, leaf) for leaf in range(1001, 1100))]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    graph = make_df(spark, "a BIGINT, b BIGINT", edges + edges[:5] + [(-1, -1)])
    labels = connected_components(graph)
    components = {}
    for vertex, component in labels.collect():
        components.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, components_of(edges))
    )
    assert all(component in members for component, members in components.items())


def test_repartitions_only_inputs_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(60_000).select(sha2(col("id").cast("string"), 256))
    df.coalesce(1).write.parquet(str(tmp_path / "one"))
    df.repartition(cores).write.parquet(str(tmp_path / "many"))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert (
        ensure_parallelism(single_file_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == cores
    )
    assert ensure_parallelism(multi_file_df) is multi_file_df
