"""Test graph operators against naive traversal on deep chains, long cycles and large stars."""

import random
from collections import Counter, defaultdict

import pytest

from tallystar.operators.components import connected_components
from tallystar.operators.hierarchy import find_roots, compute_subtree_totals
from tests.rows import values


def shuffle_node_ids(parents: dict[int, int | None]) -> dict[int, int | None]:
    id_map = dict(
        zip(parents, random.Random(1).sample(range(-5000, 5000), len(parents)))
    )
    return {id_map[node]: id_map.get(parent) for node, parent in parents.items()}


def build_chain(
    start: int, length: int, last_parent: int | None
) -> dict[int, int | None]:
    nodes = range(start, start + length)
    return dict(zip(nodes, [*nodes[1:], last_parent]))


FORESTS = {
    "deep chain and star": shuffle_node_ids(
        build_chain(0, 130, None) | dict.fromkeys(range(200, 400), 64)
    ),
    "long loops with tails": shuffle_node_ids(
        build_chain(0, 45, 0)
        | build_chain(50, 3, 7)
        | build_chain(60, 16, 60)
        | {80: 80, 90: 91, 91: None}
    ),
    "long tail on a short loop": shuffle_node_ids(
        build_chain(0, 2, 0) | build_chain(10, 40, 1)
    ),
}


def get_ancestor_path(node: int, parents: dict[int, int | None]) -> list[int]:
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_find_roots_returns_root_and_depth(spark, parents):
    paths = [get_ancestor_path(node, parents) for node in sorted(parents)]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    forest_df = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert values(find_roots(forest_df)) == expected


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_subtree_totals_count_each_node_once(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_path(node, parents), node * node))
    rows = [(node, parent, node * node) for node, parent in parents.items()]
    forest_df = spark.createDataFrame(rows, "node long, parent long, worth long")
    assert values(compute_subtree_totals(forest_df, ["worth"])) == sorted(
        expected.items()
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    star = dict.fromkeys(range(300, 500), 300)
    subgraphs = [build_chain(0, 150, 149), build_chain(200, 30, 200), star, {600: 601}]
    edges_df = spark.createDataFrame(
        [edge for graph in subgraphs for edge in graph.items()] * 2
    )
    components = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        {*graph, *graph.values()} for graph in subgraphs
    ]
