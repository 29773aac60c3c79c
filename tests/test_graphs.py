import random
from collections import Counter

import pytest

from tests.support.tables import assert_same_rows
from tillhouse.plans import graphs


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping with shuffled IDs.

    The graph has a long chain, a long cycle with a long tail, a star and random edges.
    """
    rng = random.Random(4)
    edges = {node: node - 1 for node in range(1, 500)} | {0: None, 300: 399}
    edges |= {node: 7 for node in range(500, 600)}
    edges |= {
        node: rng.choice([None, -1, node, *range(600, 700)]) for node in range(600, 700)
    }
    shuffled_ids = dict(enumerate(rng.sample(range(700), 700))) | {None: None, -1: -1}
    return {shuffled_ids[node]: shuffled_ids[parent] for node, parent in edges.items()}


def walk_ancestors(node, parents):
    """Return the path from a node through its ancestors, and whether it is acyclic."""
    path = {}
    while node in parents and node not in path:
        path[node], node = None, parents[node]
    return list(path), node not in path


def test_find_roots_returns_root_and_depth_or_null_for_cycles(spark, parents):
    paths = {node: walk_ancestors(node, parents) for node in parents}
    expected = [
        (node, path[-1], len(path) - 1) if has_root else (node, None, None)
        for node, (path, has_root) in paths.items()
    ]
    roots = graphs.find_roots(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert_same_rows(roots.select("node", "top", "depth"), expected)


def test_sum_over_descendants_counts_each_descendant_once(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(walk_ancestors(node, parents)[0], node + 1))
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    edges = spark.createDataFrame(rows, "node long, parent long, weight long")
    assert_same_rows(graphs.sum_over_descendants(edges, ["weight"]), expected.items())


def test_node_is_kept_if_any_ancestor_path_is_valid(spark):
    rng = random.Random(5)
    edges = [(node, node - 1) for node in range(200)]
    for node in rng.choices(range(190, 320), k=150):
        edges.append((node, rng.choice([None, *range(150, 330)])))
    valid_nodes = {node for node, _ in edges}
    while valid_nodes != (
        remaining := {
            node for node, parent in edges if parent is None or parent in valid_nodes
        }
    ):
        valid_nodes = remaining
    actual = graphs.find_nodes_with_valid_ancestry(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert 0 < len(valid_nodes) < 200
    assert_same_rows(actual, [(node,) for node in valid_nodes])


def test_connected_components_are_labeled_by_min_node_id(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent is not None]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(actual, expected)
