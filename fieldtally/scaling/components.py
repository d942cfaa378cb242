"""Connected components by iterative graph contraction.

Each step maps every vertex to a representative (``leader``): the minimum of itself and its
neighbours under some ordering. The contracted graph replaces the old one until no edges remain.
Each ordering is used for two steps, enough to contract a star of any size. The first ordering is
by vertex id. Later ones are random and remove a constant fraction of the vertices regardless of
topology, so a path graph takes O(log n) steps, each cheaper than the last. See Bögeholz, Brand
and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import stage

_STEPS_PER_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of a two-column edge list with its ``component``.

    A component is identified by one of its vertices. Vertices with only self-loops are omitted.
    """
    edges = stage(_simplify_edges(edges.toDF("u", "v")))
    contractions: list[Lookup] = []
    while not edges.isEmpty():
        leaders = Lookup(
            _choose_leaders(edges, order=len(contractions) // _STEPS_PER_ORDER),
            "vertex",
        )
        edges = stage(
            _simplify_edges(
                _relabel_with_leaders(
                    _relabel_with_leaders(edges, "u", "v", leaders), "v", "u", leaders
                )
            )
        )
        contractions.append(leaders)
    if not contractions:
        return edges.toDF("vertex", "component")

    labels = contractions.pop()
    for leaders in reversed(contractions):
        members = _relabel_with_leaders(
            leaders.rows.toDF("member", "label"), "label", "member", labels
        )
        labels = Lookup(
            members.select("member", "label").toDF("vertex", "leader"), "vertex"
        )
    return labels.rows.toDF("vertex", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("u") != col("v"))
    return non_loop_edges.select(
        least("u", "v").alias("u"), greatest("u", "v").alias("v")
    ).distinct()


def _choose_leaders(edges: DataFrame, order: int) -> DataFrame:
    sort_keys = [
        struct(
            xxhash64(lit(order), vertex_col) if order else lit(0),
            col(vertex_col).alias("id"),
        )
        for vertex_col in ("u", "v")
    ]
    endpoints = edges.withColumn("vertex", explode(array("u", "v")))
    return endpoints.groupBy("vertex").agg(
        F.min(least(*sort_keys))["id"].alias("leader")
    )


def _relabel_with_leaders(
    pairs: DataFrame, vertex_col: str, other_col: str, leaders: Lookup
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its leader, if it has one."""
    joined = leaders.attach(
        pairs.withColumnRenamed(vertex_col, "vertex"), other_col, "left"
    )
    return joined.select(coalesce("leader", "vertex").alias(vertex_col), other_col)
