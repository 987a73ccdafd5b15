"""Compare the iterative graph queries with brute-force reference implementations."""

import math

import numpy as np
import pytest

from tests.queries.outcome import parametrize_queries


@parametrize_queries("road_importance_scores")
def test_scores_match_exact_pagerank(outcome):
    outcome.assert_same(
        "SELECT road_name FROM result",
        "SELECT DISTINCT road_name FROM traffic_counts WHERE road_name IS NOT NULL",
    )
    rows = outcome.rows("FROM result")
    road_index = {row[0]: i for i, row in enumerate(rows)}
    n = len(rows)
    adjacency = np.zeros((n, n))
    for road, neighbour in outcome.rows("FROM {{road_neighbours}}"):
        adjacency[road_index[neighbour], road_index[road]] = 1
    assert [row[1] for row in rows] == adjacency.sum(axis=0).tolist()

    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15) / n
    )
    assert [row[2] for row in rows] == pytest.approx(expected_scores.tolist(), rel=1e-3)


@parametrize_queries("distance_to_motorway")
def test_distances_match_bellman_ford(outcome):
    edges = [
        (tuple(a), tuple(b), *rest)
        for a, b, *rest in outcome.rows("FROM {{junction_links}}")
    ]
    distances = {node: math.inf for edge in edges for node in edge[:2]}
    distances |= {
        node: 0.0
        for *endpoints, _, is_motorway in edges
        if is_motorway
        for node in endpoints
    }
    previous_distances = None
    while previous_distances != distances:
        previous_distances = dict(distances)
        for a, b, km, _ in edges:
            distances[a] = min(distances[a], distances[b] + km)
            distances[b] = min(distances[b], distances[a] + km)

    rows = outcome.rows("FROM result")
    assert len(rows) == len(distances)
    assert {
        (a, b): math.inf if km is None else km for a, b, km in rows
    } == pytest.approx(distances)
