"""Tests for graph, similarity and timeline operators against brute-force reference implementations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col
from tests.support import to_multiset
from tieout.operators.graphs import cluster_links, compute_shortest_paths
from tieout.operators.timeline import split_into_arrival_batches, with_nearest_value


def shortest_distances(start, edges):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            child
            for parent, child in edges
            if parent in frontier and child not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def test_shortest_paths_through_chains_cycles_and_shortcuts(table):
    rng = random.Random(2)
    edges = {(node, node + 1) for node in range(70)} | {(70, 40), (5, 5), (3, 9)}
    edges |= {(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(55)}
    expected = [
        (start, *node_distance)
        for start in dict(edges)
        for node_distance in shortest_distances(start, edges).items()
    ]
    assert to_multiset(
        compute_shortest_paths(table("parent int, child int", *edges))
    ) == to_multiset(expected)


def test_cluster_links_finds_connected_components_with_long_chains_and_hubs(table):
    rng = random.Random(3)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        (user, f"c{i + offset}") for i, user in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(user, "hub") for user in range(100, 130)] * 2
    edges += [(rng.randrange(200, 260), f"r{rng.randrange(60)}") for _ in range(70)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = []
    for user in dict(edges):
        component = shortest_distances(user, undirected_edges)
        users = [node for node in component if isinstance(node, int)]
        expected.append((user, min(users), len(users), len(component) - len(users)))
    assert to_multiset(
        cluster_links(table("user long, person string", *edges))
    ) == to_multiset(expected)


@pytest.mark.parametrize("following", [False, True])
def test_nearest_value_is_found_across_hour_boundaries(table, following):
    rng = random.Random(5)
    rows, expected = [], []
    for key in ("a", "b", None):
        minutes = sorted(rng.sample(range(2000), 90))
        timestamps = [None] + [
            datetime(2026, 3, 7, 20) + timedelta(minutes=offset) for offset in minutes
        ]
        history = [
            (key, ts, rng.choice([None] * 4 + [i])) for i, ts in enumerate(timestamps)
        ]
        last_value = None
        for row in history[::-1] if following else history:
            expected.append((*row, last_value))
            last_value = last_value if row[2] is None else row[2]
        rows += history
    timeline = table(
        "key string, at timestamp_ntz, value int", *rng.sample(rows, len(rows))
    )
    assert to_multiset(
        with_nearest_value(
            timeline, ["key"], ["at"], col("value"), "found", following=following
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "arrivals",
    [[], [5, 5, 5], list(range(30)), [2**62 + offset for offset in range(9)]],
)
def test_arrival_batches_contain_each_row_exactly_once_in_order(table, arrivals):
    batches = split_into_arrival_batches(table("at long", *zip(arrivals)), "at", 3)
    assert [
        arrival for batch in batches for (arrival,) in sorted(batch.collect())
    ] == arrivals
