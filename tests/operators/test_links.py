import random

import pytest

from stagelift.operators.components import connected_components, find_roots
from stagelift.operators.hierarchy import compute_subtree_totals
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import frame


def test_connected_components_on_chain_cycle_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(300 + i, 300 + (i + 1) % 40) for i in range(40)]
    edges += [(499, leaf) for leaf in range(400, 499)]
    edges += [tuple(rng.sample(range(500, 800), 2)) for _ in range(150)]
    degenerate_edges = [*edges[:5], (900, 900), (901, None)]
    assignments = connected_components(
        frame(spark, edges + degenerate_edges, "a int, b int")
    ).collect()

    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, []).append(node)
    expected = brute_force.components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_find_roots_follows_edges_transitively(any_spark):
    edges = (
        [(i, i + 1) for i in range(5)]
        + [(leaf, 0) for leaf in range(10, 15)]
        + [(20, 21)]
    )
    expected = [(node, 5) for node, _ in edges[:-1]] + [(20, 21)]
    assert_same_rows(find_roots(frame(any_spark, edges, "a int, b int")), expected)


GRAPH_SHAPES = {
    "deep chain": {node: node + 1 for node in range(70)},
    "long cycle": {node: (node + 1) % 37 for node in range(37)},
    "even cycle with a long tail": {node: node - 1 for node in range(1, 30)} | {0: 3},
    "random": dict(enumerate(random.Random(5).choices([*range(62), None], k=60))),
}


def test_subtree_totals_count_each_node_once_across_graph_shapes(spark):
    assert_subtree_totals(
        spark,
        {
            f"{shape} {node}": None if parent is None else f"{shape} {parent}"
            for shape, parents in GRAPH_SHAPES.items()
            for node, parent in parents.items()
        },
    )


@pytest.mark.parametrize("shape", ["long cycle", "even cycle with a long tail"])
def test_subtree_totals_do_not_terminate_early_on_cycles(spark, shape):
    assert_subtree_totals(
        spark, {str(node): str(parent) for node, parent in GRAPH_SHAPES[shape].items()}
    )


def assert_subtree_totals(spark, parents):
    weights = {node: 3 * position + 1 for position, node in enumerate(parents)}
    expected = dict.fromkeys(parents, 0)
    for start_node, weight in weights.items():
        visited, node = set(), start_node
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += weight
            node = parents[node]
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = frame(spark, rows, "id string, parent string, weight long")
    assert_same_rows(
        compute_subtree_totals(nodes_df, "id", "parent", ["weight"]), expected.items()
    )
