"""Tests for the graph algorithms against brute-force Python reference implementations."""

import heapq
from collections import Counter, defaultdict

import numpy as np
import pytest

from gantrywatch.operators import graphs, network
from gantrywatch.queries import MAIN_MONITOR, sql
from gantrywatch.queries import network as queries
from gantrywatch.sources.warehouse import Warehouse
from tests.comparison import fetch
from tests.rows import frame, sort_rows, listed

LINKS_SQL = f"{sql.WITH} SELECT from_monitor, to_monitor, list(gap ORDER BY gap) FROM moves GROUP BY ALL"


def stationary_distribution(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
    )


def dijkstra(edges: list[tuple], start: str) -> list[tuple]:
    shortest_paths, queue = {}, [(0, 0, start)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (node, cost, hops)
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return sort_rows(shortest_paths.values())


def test_monitor_importance_matches_stationary_distribution(spark, city):
    expected = stationary_distribution(
        [(source, target, len(gaps)) for source, target, gaps in fetch(city, LINKS_SQL)]
    )
    assert dict(listed(queries.monitor_importance(spark, city))) == pytest.approx(
        expected, abs=1e-7
    )


def test_page_rank_handles_dangling_nodes_and_cycles(spark):
    edges = [
        ("a", "b", 3),
        ("a", "end", 1),
        ("b", "c", 1),
        ("c", "b", 1),
        ("start", "a", 1),
    ]
    scores_df = graphs.page_rank(
        frame(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(listed(scores_df)) == pytest.approx(
        stationary_distribution(edges), abs=1e-7
    )


def test_fastest_travel_times_use_median_durations_of_frequent_links(spark, city):
    edges = [
        (source, target, gaps[(len(gaps) - 1) // 2])
        for source, target, gaps in fetch(city, LINKS_SQL)
        if len(gaps) >= 5
    ]
    assert listed(queries.fastest_travel_times(spark, city)) == dijkstra(
        edges, MAIN_MONITOR
    )


def test_shortest_paths_minimize_cost_and_break_ties_by_hop_count(strained_spark):
    edges = [(str(node), str(node + 1), 1) for node in range(10)] + [
        ("0", "10", 11),
        ("0", "2", 2),
        ("island", "0", 1),
    ]
    paths_df = graphs.shortest_paths(
        frame(strained_spark, "source string, target string, cost bigint", edges), "0"
    )
    assert listed(paths_df) == dijkstra(edges, "0")


def test_feeder_probability_matches_ten_step_hitting_probability(spark, city):
    counts_sql = f"{sql.WITH} SELECT monitor_id, count(DISTINCT (car, t)) FROM sightings GROUP BY ALL"
    sighting_counts = dict(fetch(city, counts_sql))
    links = fetch(city, LINKS_SQL)
    probabilities = defaultdict(float, {MAIN_MONITOR: 1.0})
    for _ in range(10):
        next_probabilities = defaultdict(float)
        for source, target, gaps in links:
            next_probabilities[source] += (
                len(gaps) / sighting_counts[source] * probabilities[target]
            )
        probabilities = next_probabilities | {MAIN_MONITOR: 1.0}
    assert dict(listed(queries.feeder_probability(spark, city))) == pytest.approx(
        {monitor: probabilities[monitor] for monitor in sighting_counts}
    )


def test_connected_components_span_long_chains(spark):
    chain = [(f"a{node}", f"a{node + 1}") for node in range(60)]
    star = [("hub", f"b{node}") for node in range(30)]
    edges = [*chain, *star, ("x", "y")]
    members = defaultdict(set)
    for node, component in listed(
        graphs.connected_components(frame(spark, "one string, other string", edges))
    ):
        members[component].add(node)
    assert sorted((min(nodes), len(nodes)) for nodes in members.values()) == [
        ("a0", 61),
        ("b0", 31),
        ("x", 2),
    ]


def test_traffic_zones_have_high_modularity_and_are_independent_of_partitioning(
    spark, medium_data
):
    zones = dict(listed(queries.traffic_zones(spark, medium_data)))
    links = fetch(medium_data, LINKS_SQL)
    assert zones.keys() == {monitor for link in links for monitor in link[:2]}
    assert all(zones[zone] == zone <= monitor for monitor, zone in zones.items())

    intra_weight, degrees = 0, Counter()
    for source, target, gaps in links:
        intra_weight += len(gaps) * (zones[source] == zones[target])
        degrees[zones[source]] += len(gaps)
        degrees[zones[target]] += len(gaps)
    assert (
        2 * intra_weight / degrees.total()
        - sum((deg / degrees.total()) ** 2 for deg in degrees.values())
        > 0.4
    )

    repartitioned_df = Warehouse(spark, medium_data).passages().repartition(5)
    assert dict(listed(network.traffic_zones(repartitioned_df))) == zones
