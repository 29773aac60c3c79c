"""Hierarchy traversal and connected components in a logarithmic number of iterations.

The hierarchy functions take `edges` with the columns `node` and `parent`. They use pointer jumping
to double the distance covered in each iteration, so a path of a million edges takes about twenty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.conditions import is_true
from tillhouse.plans.joins import lookup, union_all
from tillhouse.plans.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow each node's single parent up to its root, a node whose parent is null or unknown.

    `top` is the root and `depth` is the distance to it; both are null if the path enters a cycle.
    `heads_cycle` flags the node with the lowest id in each cycle.
    """
    known_nodes = edges.select(col("node").alias("parent"), lit(True).alias("known"))
    has_parent = col("known").isNotNull()
    paths = lookup(edges, known_nodes, "parent").select(
        "node",
        when(has_parent, col("parent")).otherwise(col("node")).alias("reached"),
        has_parent.cast("bigint").alias("steps"),
        (~has_parent).alias("ended"),
        when(has_parent, col("parent")).alias("lowest"),
    )
    while True:
        next_hops = paths.select(
            col("node").alias("reached"),
            struct("reached", "steps", "ended", "lowest").alias("onward"),
        )
        extended_paths = lookup(
            paths.where(~col("ended")), next_hops, "reached", "inner"
        ).select(
            "node",
            "onward.reached",
            (col("steps") + col("onward.steps")).alias("steps"),
            "onward.ended",
            least("lowest", "onward.lowest").alias("lowest"),
            expr("onward.ended OR onward.lowest < lowest").alias("learned"),
        )
        paths = materialize(
            union_all([extended_paths, paths.where("ended").drop("learned")])
        )
        if paths.where("learned").isEmpty():
            return paths.select(
                "node",
                when(col("ended"), col("reached")).alias("top"),
                when(col("ended"), col("steps")).alias("depth"),
                is_true(col("lowest") == col("node")).alias("heads_cycle"),
            )


def sum_over_descendants(edges: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Sum `value_columns` over each node and all of its descendants.

    Each cycle is broken by removing its head's parent edge, so the head accumulates the sums that
    all members share. Members are identified by propagating the head's id up from its former parent.
    """
    head_flags = find_roots(edges.select("node", "parent")).select(
        "node", "heads_cycle"
    )
    flagged_edges = edges.join(head_flags, "node")
    forest = flagged_edges.select(
        "node", when(~col("heads_cycle"), col("parent")).alias("parent"), *value_columns
    )
    removed_edges = (
        flagged_edges.where("heads_cycle").select("parent", "node").toDF("node", "head")
    )
    sums = _sum_over_forest(
        forest.join(removed_edges, "node", "left"), [*value_columns, "head"]
    )
    representatives = sums.select("node", coalesce("head", "node").alias("owner"))
    totals = sums.select(col("node").alias("owner"), *value_columns)
    return lookup(representatives, totals, "owner", "inner").drop("owner")


def find_nodes_with_valid_ancestry(edges: DataFrame) -> DataFrame:
    """Return the nodes with at least one ancestor path that never references an unknown node.

    A node may have several parents. A path that ends at a null parent or in a cycle is valid.
    """
    while True:
        # Path compression: stop at a node with a null parent, and skip one with a single parent.
        shortcut_target = (
            when(count("parent") < count("*"), None)
            .when(F.min("parent") == F.max("parent"), F.min("parent"))
            .otherwise(col("node"))
        )
        shortcuts = edges.groupBy("node").agg(
            struct(shortcut_target.alias("to")).alias("shortcut")
        )
        compressed = lookup(
            edges, shortcuts.withColumnRenamed("node", "parent"), "parent"
        )
        is_dangling = col("parent").isNotNull() & col("shortcut").isNull()
        compressed = materialize(
            compressed.select("node", "shortcut.to", is_dangling.alias("broken"))
        )
        edges = compressed.where(~col("broken")).select(
            "node", col("to").alias("parent")
        )
        if compressed.where("broken").isEmpty():
            return edges.select("node").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the `lowest` node in its component.

    The lowest nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until only stars remain.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lowest")
    )
    while True:
        edges = materialize(edges.where("node != lowest").distinct())
        symmetric_edges = edges.union(edges.select("lowest", "node")).toDF(
            "node", "neighbour"
        )
        not_in_star = (count("*") > 1) & (F.min("neighbour") < col("node"))
        if (
            symmetric_edges.groupBy("node")
            .agg(not_in_star.alias("open"))
            .where("open")
            .isEmpty()
        ):
            return edges
        large_star = _with_min_neighbour(symmetric_edges).where("neighbour > node")
        small_star = _with_min_neighbour(
            large_star.select("neighbour", "lowest").toDF("node", "neighbour")
        )
        edges = small_star.select(
            explode(array("node", "neighbour")).alias("node"), "lowest"
        )


def _sum_over_forest(nodes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Compute subtree sums. In iteration k, each node adds its sums over 2^k levels to its 2^k-th ancestor."""
    while True:
        active_nodes = nodes.where(col("parent").isNotNull())
        received_sums = active_nodes.groupBy(col("parent").alias("node")).agg(
            struct(*(F.sum(name).alias(name) for name in value_columns)).alias(
                "received"
            )
        )
        next_hops = nodes.select("node", "parent").toDF("parent", "onward")
        jumps = lookup(
            active_nodes.select("node", "parent"), next_hops, "parent", "inner"
        )
        nodes = materialize(
            nodes.join(received_sums, "node", "left")
            .join(jumps.select("node", "onward"), "node", "left")
            .select(
                "node",
                col("onward").alias("parent"),
                *map(_add_received_sum, value_columns),
            )
        )
        if nodes.where(col("parent").isNotNull()).isEmpty():
            return nodes


def _add_received_sum(name: str) -> Column:
    current_sum = col(name)
    received_sum = col("received")[name]
    return coalesce(current_sum + received_sum, current_sum, received_sum).alias(name)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("lowest")
    )
    return lookup(edges, min_neighbours, "node", "inner")
