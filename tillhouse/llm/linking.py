"""Connected components of a pairwise relation within groups, without materialising all pairs.

Members are processed in tiles. A task finds the components of a tile, comparing only members that
are not yet connected. A small group is one tile. A large group is split into blocks and processed
in two passes:

1. Each block forms a tile together with a few pivots of the group. In a group of near-duplicates,
   almost all members connect to the same pivot. They form the core and need no comparison with
   each other.
2. The remaining, unmatched members ("strays") are compared with every block of the group.

Any two members are therefore either compared or already connected, and no tile exceeds two blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import Batches, stream_groups
from tillhouse.llm.frames import checkpoint_to_disk
from tillhouse.plans.graphs import connected_components
from tillhouse.plans.joins import lookup, union_all

# Takes a row index and candidate row indices in a tile, and returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]

# Loads are integers so that their sums are deterministic across task retries.
MAX_BLOCK_LOAD = 1_000_000

_NUM_PIVOTS = 8
_PLACEMENT_COLUMNS = ["group", "id", "load", "blocks", "pivots", "tile"]
_TILES_PER_OUTPUT_BATCH = 500


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    relation: LinkPredicateFactory,
    adopt_strays: bool = False,
) -> DataFrame:
    """Return star graphs of connected ids, as distinct (id, root) edges.

    Any two linked members of a group appear together in at least one star, possibly as its root.
    If false positives are acceptable, `adopt_strays` assigns unmatched members to the core without
    comparison when the core holds most of the group's load, skipping the second pass.

    `members` has a `group`, an `id` that may be in several groups, and a positive `load`. A block's
    capacity is `MAX_BLOCK_LOAD`. `payloads` has the columns that `relation` reads, keyed by id or
    by (group, id).
    """
    members = members.select("group", "id", "load")
    placements = lookup(members, _deduplicate_groups(members), "group", "inner")
    is_pivot = array_contains("pivots", col("id"))
    tiles = when(is_pivot, _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    linked = [
        _link_in_tiles(
            placements.withColumn("root", col("id")), tiles, payloads, relation
        )
    ]
    large_group_members = (
        linked[0].where("blocks > 1").where(col("tile") == _hash_block_id("blocks"))
    )
    if not large_group_members.isEmpty():
        unresolved = _find_groups_with_unmatched(large_group_members)
        if adopt_strays:
            linked.append(
                unresolved.where("mostly_core").withColumn("root", col("core"))
            )
            unresolved = unresolved.where("NOT mostly_core")
        linked.append(
            _link_in_tiles(unresolved, _unmatched_pass_tiles(), payloads, relation)
        )
    return union_all(linked).select("id", "root").where("id != root").distinct()


def coalesce_stars(stars: DataFrame) -> DataFrame:
    """Coalesce stars into fewer, larger groups (group, id), each star fully contained in one group.

    A star is assigned to the smallest root among the stars containing its own root. Unlike
    connected components, these groups do not grow transitively, so their members stay similar.
    """
    with_parent = lookup(stars, _get_min_roots(stars).toDF("root", "group"), "root")
    group = coalesce("group", "root").alias("group")
    return with_parent.select(
        group, explode(array("id", "root")).alias("id")
    ).distinct()


def merge_stars(stars: DataFrame, max_single_task_edges: int = 500_000) -> DataFrame:
    """Merge overlapping stars, mapping each `id` to the `lowest` id in its connected component.

    Ids that are their component's minimum are omitted. An id in two stars defines an edge between
    their roots, and components are computed only on this root graph. It usually fits in a single
    task; otherwise an iterative distributed algorithm is used.
    """
    stars = stars.select(explode(array("id", "root")).alias("id"), "root")
    min_roots = _get_min_roots(stars)
    root_edges = (
        lookup(stars, min_roots, "id").select("root", "lowest").where("root != lowest")
    )
    root_edges = checkpoint_to_disk(root_edges.distinct())
    if root_edges.count() <= max_single_task_edges:
        components = root_edges.coalesce(1).mapInArrow(
            _union_find, "node long, lowest long"
        )
    else:
        components = connected_components(root_edges)
    resolved = lookup(min_roots, components.toDF("lowest", "merged"), "lowest")
    component_id = coalesce("merged", "lowest").alias("lowest")
    return resolved.select("id", component_id).where("id != lowest")


def _get_min_roots(stars: DataFrame) -> DataFrame:
    return stars.groupBy("id").agg(F.min("root").alias("lowest"))


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Return one `group` per distinct member set, with its number of `blocks` and its `pivots`."""
    pivot_bucket = pmod(F.hash("id"), lit(_NUM_PIVOTS))
    pivots = array(
        *(F.min(when(pivot_bucket == i, col("id"))) for i in range(_NUM_PIVOTS))
    )
    n_blocks = ceil(F.sum("load") / MAX_BLOCK_LOAD)
    return (
        members.groupBy("group")
        .agg(
            F.min("id").alias("lowest"),
            F.sum(xxhash64("id").cast("decimal(20)")).alias("digest"),
            n_blocks.alias("blocks"),
            when(n_blocks > 1, pivots).alias("pivots"),
        )
        .groupBy("lowest", "digest", "blocks", "pivots")
        .agg(F.min("group").alias("group"))
        .drop("lowest", "digest")
    )


def _find_groups_with_unmatched(linked: DataFrame) -> DataFrame:
    """Return all members of the groups that have unmatched members.

    Adds the root of the group's `core`, the number of unmatched blocks (`stray_blocks`) and whether
    the core holds most of the load (`mostly_core`).
    """

    def aggregate_pivot_load(pivot: Column) -> Column:
        load = F.sum(when(col("root") == pivot, col("load")).otherwise(0))
        return struct(load.alias("load"), F.max(pivot).alias("root"))

    core = greatest(
        *(aggregate_pivot_load(col("pivots")[i]) for i in range(_NUM_PIVOTS))
    )
    unmatched_load = col("load") - col("core.load")
    cores = (
        linked.groupBy("group")
        .agg(core.alias("core"), F.sum("load").alias("load"))
        .where(unmatched_load > 0)
        .select(
            "group",
            col("core.root").alias("core"),
            ceil(unmatched_load / MAX_BLOCK_LOAD).alias("stray_blocks"),
            (col("core.load") > unmatched_load).alias("mostly_core"),
        )
    )
    return lookup(linked, cores, "group", "inner")


def _unmatched_pass_tiles() -> Column:
    """Return a member's tile ids for the second pass, which pairs each unmatched block with every block."""

    def tile_id(unmatched_block: Column, block: Column) -> Column:
        return unmatched_block * col("blocks") + block

    member_tiles = transform(
        _all_block_ids("stray_blocks"), lambda i: tile_id(i, _hash_block_id("blocks"))
    )
    unmatched_tiles = transform(
        _all_block_ids("blocks"), lambda i: tile_id(_hash_block_id("stray_blocks"), i)
    )
    in_core = col("root") == col("core")
    return when(in_core, member_tiles).otherwise(
        array_union(member_tiles, unmatched_tiles)
    )


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_col))


def _link_in_tiles(
    placements: DataFrame,
    tiles: Column,
    payloads: DataFrame,
    relation: LinkPredicateFactory,
) -> DataFrame:
    """Replicate each member to its `tiles` and label each tile's components with their minimum root."""
    tiled = (
        placements.join(
            payloads, [name for name in ("group", "id") if name in payloads.columns]
        )
        .withColumn("tile", explode_outer(tiles))
        .withColumn("tile_key", xxhash64("group", "tile"))
    )
    return checkpoint_to_disk(
        tiled.repartition("tile_key")
        .sortWithinPartitions("tile_key", "root")
        .mapInArrow(
            partial(_link_tile_batches, relation),
            tiled.select(*_PLACEMENT_COLUMNS, "root").schema,
        )
    )


def _link_tile_batches(relation: LinkPredicateFactory, batches: Batches) -> Batches:
    buffer = []
    for _, tile_batches in stream_groups(batches, "tile_key"):
        tile = pa.concat_batches(list(tile_batches))
        roots = _merge_roots(tile["root"].to_numpy(), relation(tile))
        buffer.append(
            tile.select(_PLACEMENT_COLUMNS).append_column("root", pa.array(roots))
        )
        if len(buffer) == _TILES_PER_OUTPUT_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_roots(initial_roots: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Label components by breadth-first search, treating rows that share an initial root as connected."""
    roots = initial_roots.copy()
    unvisited = np.arange(len(initial_roots))
    while len(unvisited) > 1:
        root = initial_roots[unvisited[0]]
        reached = initial_roots[unvisited] == root
        while reached.any():
            frontier = unvisited[reached]
            unvisited = unvisited[~reached]
            roots[frontier] = root
            reached = _is_linked_to_frontier(frontier, unvisited, is_linked)
            if reached.any() and not reached.all():
                reached = np.isin(
                    initial_roots[unvisited], initial_roots[unvisited[reached]]
                )
    return roots


def _is_linked_to_frontier(
    frontier: np.ndarray, unvisited: np.ndarray, is_linked: LinkPredicate
) -> np.ndarray:
    if len(unvisited) < len(frontier):
        return np.array([is_linked(row, frontier).any() for row in unvisited], bool)
    reached = np.zeros(len(unvisited), bool)
    for row in frontier:
        reached[~reached] = is_linked(row, unvisited[~reached])
        if reached.all():
            break
    return reached


def _union_find(batches: Batches) -> Batches:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edges in batches:
        for endpoints in zip(*edges.to_pydict().values()):
            low, high = sorted(map(find_root, endpoints))
            parents[high] = low
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "lowest": [find_root(n) for n in parents]}
        )
