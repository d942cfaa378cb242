"""Resolve families of duplicate candidates into connected components without enumerating pairs.

Candidate generation produces *families*: sets of items with no expected links between different
sets. Each family is then split by exact comparison, in tiles of bounded size:

1. The family is partitioned into blocks (almost always just one). Members of a block are compared
   with each other and with the family's most central member. This resolves a family of
   near-duplicates of any size in linear time.
2. Members not connected to the centre are compared with every block, so no link is missed. This
   is also linear if they fit in a few blocks. Otherwise, if an exact filter is available, the
   family is first regrouped and the process is repeated on each subfamily.

Each tile emits only a spanning set of links, and these are merged into connected components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.workers import (
    Batches,
    get_group_slices,
    align_batches_to_groups,
    map_batches,
)
from fieldtally.scaling.components import connected_components
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize, materialize_and_sum, stage

# Takes a tile's contents and a mask of the rows already known to be connected. Returns, for each
# row, the index of a representative of its component.
TileLinker = Callable[[pa.Array, np.ndarray], np.ndarray]
# Assigns a finer ``family`` without separating linked members, or drops members that cannot match.
Regrouping = Callable[[DataFrame], DataFrame]

_STRIP_THRESHOLD = 4
_LINKS_PER_TASK = 2**20
_TILE_KEYS = ("family", "tile")
_LINKS_SCHEMA = "member LONG, root LONG, central BOOLEAN"


def find_family_components(
    members: DataFrame,
    link_tile: TileLinker,
    block_weight: int,
    regroup: Regrouping | None = None,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``member`` that is linked to another member.

    ``members`` must have a ``family``, a unique ``member`` id, its ``content``, a ``weight`` (the
    cost of holding it in a tile) and a ``centrality``. ``known_links`` are ``member``/``root``
    pairs that are accepted without comparison and may refer to members outside the families.
    """
    links = _spanning_links(members, link_tile, block_weight, regroup).select(
        "member", "root"
    )
    if known_links is not None:
        links = links.unionByName(known_links)
    return find_linked_components(links).toDF("member", "component")


def find_linked_components(links: DataFrame) -> DataFrame:
    """Run ``connected_components`` on links between 64-bit ids.

    Each task first reduces its bounded partition of links to star graphs, which saves iterations.
    """
    edges, num_edges = materialize_and_sum(links.toDF("u", "v").where("u != v"), lit(1))
    coalesced = edges.coalesce(num_edges // _LINKS_PER_TASK + 1)
    return connected_components(
        map_batches(coalesced, _reduce_to_stars, "u LONG, v LONG")
    )


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` vertices with the smallest vertex in its component, in memory."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def iter_pairs_in_runs(
    same_run_as_next: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs within each run at distance 1, 2, etc. Run lengths must be bounded."""
    same_run_as_next = np.append(same_run_as_next, False)
    left = np.flatnonzero(same_run_as_next)
    distance = 1
    while len(left):
        yield left, left + distance
        left = left[same_run_as_next[left + distance]]
        distance += 1


def _reduce_to_stars(batches: Batches) -> Batches:
    def build_star_edges(edge_chunks: list[np.ndarray]) -> pa.RecordBatch:
        ids, indices = np.unique(
            np.concatenate(edge_chunks, axis=1).ravel(), return_inverse=True
        )
        roots = ids[local_components(len(ids), *indices.reshape(2, -1))]
        return pa.record_batch({"u": roots, "v": ids})

    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["u"].to_numpy(), batch["v"].to_numpy()]))
        num_buffered += len(batch)
        if num_buffered > _LINKS_PER_TASK:
            yield build_star_edges(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield build_star_edges(buffer)


def _spanning_links(
    members: DataFrame,
    link_tile: TileLinker,
    block_weight: int,
    regroup: Regrouping | None,
) -> DataFrame:
    members = materialize(members)
    centre = min_by("member", struct(-col("centrality"), "member")).alias("centre")
    family_stats = members.groupBy("family").agg(
        _blocks_needed(block_weight).alias("blocks"), centre
    )
    families = Lookup(family_stats, "family")
    enriched = families.attach(members, "member")

    flagged = enriched.withColumn("central", col("member") == col("centre"))
    block_ids = when(col("central"), _all_blocks("blocks")).otherwise(
        array(_assigned_block("blocks"))
    )
    links = _link_tiles(flagged.withColumn("tile", explode(block_ids)), link_tile)
    if families.rows.where("blocks > 1").isEmpty():
        return links

    central_flags = links.groupBy("member").agg(bool_or("central").alias("central"))
    multi_block = enriched.where("blocks > 1").join(central_flags, "member")
    num_strips = _blocks_needed(block_weight).alias("strips")
    unresolved = Lookup(
        multi_block.where("NOT central").groupBy("family").agg(num_strips), "family"
    )
    if unresolved.is_empty:
        return links
    multi_block = unresolved.attach(multi_block, "member")
    needs_regroup = col("strips") > _STRIP_THRESHOLD
    if regroup and not unresolved.rows.where(needs_regroup).isEmpty():
        regrouped = regroup(multi_block.where(needs_regroup).select(*members.columns))
        links = links.union(
            _spanning_links(regrouped, link_tile, block_weight, regroup=None)
        )
        multi_block = multi_block.where(~needs_regroup)
    return links.union(_link_tiles(_outlier_tiles(multi_block), link_tile))


def _outlier_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each strip of a family's outliers with each block of its members."""
    outliers = members.where("NOT central").withColumn(
        "strip", _assigned_block("strips")
    )
    outliers = outliers.withColumn("block", explode(_all_blocks("blocks")))
    block_members = members.withColumn("block", _assigned_block("blocks"))
    block_members = block_members.withColumn("strip", explode(_all_blocks("strips")))
    tiles = block_members.unionByName(
        outliers.where(col("block") != _assigned_block("blocks"))
    )
    return tiles.withColumn("tile", col("strip") * col("blocks") + col("block"))


def _link_tiles(tiled: DataFrame, link_tile: TileLinker) -> DataFrame:
    tiles = tiled.select(*_TILE_KEYS, "member", "central", "content")
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "member"
    )
    return stage(
        map_batches(sorted_tiles, partial(_link_tile_batches, link_tile), _LINKS_SCHEMA)
    )


def _link_tile_batches(link_tile: TileLinker, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, *_TILE_KEYS):
        members, contents, is_central = (
            batch["member"],
            batch["content"],
            np.asarray(batch["central"]),
        )
        tile_slices = get_group_slices(batch, *_TILE_KEYS)
        roots = np.concatenate(
            [t.start + link_tile(contents[t], is_central[t]) for t in tile_slices]
        )
        linked_to_centre = np.isin(roots, roots[is_central])
        yield pa.record_batch(
            {
                "member": members,
                "root": members.take(roots),
                "central": linked_to_centre,
            }
        )


def _blocks_needed(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), ceil(F.count("*") / 2))


def _assigned_block(count: str) -> Column:
    return pmod(xxhash64("member"), col(count))


def _all_blocks(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)
