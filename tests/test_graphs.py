"""Test the graph operators on worst-case topologies: long chains and high-degree hubs."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyway.operators.components import connected_components
from tallyway.operators.pagerank import pagerank
from tallyway.operators.shortest_paths import (
    _make_block_relaxer,
    compute_shortest_distances,
)
from tests.rows import to_multiset, make_df

CHAIN = [f"c{i:03}" for i in range(150)]
SPOKES = [f"s{i:03}" for i in range(100)]
PAIRS = [*pairwise(CHAIN), *(("hub", spoke) for spoke in SPOKES)]
EDGES = PAIRS + [pair[::-1] for pair in PAIRS]


@pytest.fixture
def edges(spark):
    return make_df(spark, EDGES, "node string, neighbour string")


def test_connected_components_on_chain_and_star_graphs(scratch, edges):
    actual = to_multiset(
        connected_components(scratch, edges), "node", "component", "component_size"
    )
    expected = [(node, "c000", 150) for node in CHAIN]
    expected += [(node, "hub", 101) for node in ("hub", *SPOKES)]
    assert sorted(actual.elements()) == expected


def test_pagerank_is_within_error_bound_for_every_node(spark, scratch, edges):
    nodes = [*CHAIN, *SPOKES, "hub", "island"]
    adjacency = np.zeros((len(nodes), len(nodes)))
    for node, neighbour in EDGES:
        adjacency[nodes.index(neighbour), nodes.index(node)] = 1
    degrees_df = make_df(
        spark, zip(nodes, map(int, adjacency.sum(axis=0))), "node string, degree long"
    )
    adjacency[:, -1] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    scores = dict(
        pagerank(scratch, degrees_df, edges).select("node", "score").collect()
    )
    assert scores == pytest.approx(dict(zip(nodes, exact_scores)), rel=5e-4)


def test_shortest_path_can_have_most_hops_and_cross_all_blocks(spark, scratch):
    rng = random.Random(0)
    nodes = CHAIN[:12]
    links = [(a, b, 1.0, str(rng.random())) for a, b in pairwise(nodes)]
    links += [
        (nodes[0], nodes[-1], 50.0, ""),
        (nodes[-1], "twin", 0.0, ""),
        ("x", "y", 1.0, ""),
    ]
    distances_df = compute_shortest_distances(
        scratch,
        make_df(spark, links, "a string, b string, length double, locality string"),
        make_df(spark, [nodes[0]], "node string"),
        links_per_block=2,
    )
    assert dict(distances_df.collect()) == {
        node: km for km, node in enumerate(nodes)
    } | {"twin": 11}


def test_block_relaxer_emits_only_improved_distances():
    links = pa.table(
        {"block": [7] * 3, "a": [1, 2, 3], "b": [2, 3, 4], "length": [1.0] * 3}
    )
    distances = {"id": [1, 2, 3, 4, 4, 1], "distance": [0, 1, 2, 3, 0.5, 9]}
    improved = _make_block_relaxer()(
        links, pa.table(distances | {"offered": [False] * 4 + [True] * 2})
    )
    assert improved.to_pydict() == {
        "block": [7, 7],
        "id": [3, 4],
        "distance": [1.5, 0.5],
    }
