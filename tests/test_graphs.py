"""Test the graph algorithms against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest

from tests.samples import create_df, rows
from tripmart.analytics import queries
from tripmart.operators.communities import modularity_communities
from tripmart.operators.components import connected_components
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.plans import inputs
from tripmart.schemas import ROUTE_KEY

EDGE_SCHEMA = "source int, target int, weight long"


def floyd_warshall(costs: dict) -> dict:
    shortest = {pair: (cost, 1) for pair, cost in costs.items() if pair[0] != pair[1]}
    nodes = {node for pair in costs for node in pair}
    for via, a, b in itertools.product(nodes, repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            path = tuple(map(sum, zip(shortest[a, via], shortest[via, b])))
            shortest[a, b] = min(path, shortest.get((a, b), path))
    return shortest


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1050)] * 2
        + [(5000, 5000)]
    )
    groups = {}
    for node, component in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        groups.setdefault(component, []).append(node)
    assert sorted(map(sorted, groups.values())) == [
        list(range(301)),
        list(range(1000, 1050)),
        [5000],
    ]


def test_page_rank_with_self_loops_and_dangling_nodes(spark):
    edges = [(0, 1, 5), (1, 0, 1), (1, 1, 2), (1, 2, 3), (3, 2, 1), (3, 4, 7)]
    transitions = np.zeros((5, 5))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions[[2, 4]] = 1
    transitions = 0.85 * transitions / transitions.sum(axis=1, keepdims=True) + 0.15 / 5
    scores = [
        score for _, score in rows(page_rank(create_df(spark, EDGE_SCHEMA, edges)))
    ]
    assert scores == pytest.approx(
        np.linalg.matrix_power(transitions, 500)[0], abs=1e-7
    )


def test_shortest_paths_with_ties_and_zero_cost_edges(spark):
    rng = random.Random(3)
    costs = {
        (rng.randrange(14), rng.randrange(14)): rng.randrange(4) for _ in range(40)
    }
    actual = shortest_paths(
        create_df(
            spark,
            "source int, target int, cost long",
            [(*pair, c) for pair, c in costs.items()],
        )
    )
    assert rows(actual) == sorted(
        (*pair, *path) for pair, path in floyd_warshall(costs).items()
    )


def test_graphs_without_edges(spark):
    edges = create_df(spark, EDGE_SCHEMA, [])
    assert page_rank(edges).isEmpty()
    assert shortest_paths(edges.withColumnRenamed("weight", "cost")).isEmpty()
    assert modularity_communities(edges).isEmpty()
    assert connected_components(edges.toDF("a", "b", "weight")).isEmpty()


def test_two_triangles_and_a_pair_form_three_communities(spark):
    edges = [
        (1, 2, 4),
        (2, 3, 4),
        (3, 1, 4),
        (4, 5, 4),
        (5, 6, 4),
        (6, 4, 4),
        (3, 4, 1),
        (8, 9, 2),
        (7, 7, 50),
    ]
    actual = rows(
        modularity_communities(create_df(spark, EDGE_SCHEMA, edges)),
        "node",
        "community",
    )
    assert actual == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (9, 8)]


def test_travel_times_match_brute_force(spark, small_data):
    durations = {}
    for *route, minutes in (
        inputs.trips(spark, small_data)
        .select(*ROUTE_KEY, "trip_duration_minutes")
        .collect()
    ):
        durations.setdefault(tuple(route), []).append(minutes)
    edge_costs = {
        route: sorted(values)[len(values) // 2]
        for route, values in durations.items()
        if len(values) >= 3
    }
    expected = sorted(
        (*route, *path, edge_costs.get(route))
        for route, path in floyd_warshall(edge_costs).items()
    )
    assert rows(queries.shortest_travel_times(spark, small_data)) == expected


def test_no_node_move_or_community_merge_improves_modularity(spark, medium_data):
    assignments = rows(queries.location_communities(spark, medium_data))
    index = {
        location: position for position, (location, _, _) in enumerate(assignments)
    }
    weights = np.zeros((len(index), len(index)))
    for a, b, count in (
        inputs.trips(spark, medium_data).groupBy(*ROUTE_KEY).count().collect()
    ):
        if a != b:
            weights[index[a], index[b]] += count
            weights[index[b], index[a]] += count
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    labels = np.array([index[community] for _, _, community in assignments])
    membership = np.eye(len(index))[labels]
    community_modularity = membership.T @ modularity_matrix @ membership
    affinity = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ membership

    assert [degree for _, degree, _ in assignments] == degrees.tolist()
    assert all(
        community == np.flatnonzero(labels == community)[0] for community in labels
    )
    assert community_modularity.trace() >= 0.25
    assert (
        2 * (community_modularity - np.diag(community_modularity.diagonal())).max()
        <= 0.001
    )
    assert (
        2 * (affinity.max(axis=1) - affinity[np.arange(len(labels)), labels]).max()
        <= 0.001
    )
