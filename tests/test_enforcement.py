"""Test the search algorithms used by the enforcement queries against brute-force reference implementations."""

import heapq
import itertools
import random

import pytest

from gantrywatch.operators import ways
from gantrywatch.operators.ways import find_detours, find_shortest_paths
from gantrywatch.operators.whereabouts import interception_monitors
from tests.rows import frame, listed, passage, passages


def test_shortest_paths_with_and_without_hubs(spark):
    rng = random.Random(1)
    nodes = list(map(str, range(14)))
    costs = {tuple(rng.sample(nodes[:11], 2)): rng.randint(1, 4) for _ in range(24)} | {
        ("11", "12"): 1
    }
    dist = dict(costs)
    for via, source, target in itertools.product(nodes, repeat=3):
        if source != target and (source, via) in dist and (via, target) in dist:
            dist[source, target] = min(
                dist.get((source, target), 999), dist[source, via] + dist[via, target]
            )

    edges_df = frame(
        spark,
        "a string, b string, cost int",
        [(*edge, cost) for edge, cost in costs.items()],
    )
    actual = listed(
        find_shortest_paths(
            edges_df,
            frame(spark, "a string, b string", itertools.permutations(nodes, 2)),
            hubs=2,
        )
    )
    assert [row[:3] for row in actual] == sorted(
        (*pair, cost) for pair, cost in dist.items()
    )
    assert all(
        sum(map(costs.get, itertools.pairwise([a, *waypoints, b]))) == cost
        for a, b, cost, waypoints in actual
    )


def shortest_path_cost(
    costs: dict[tuple[str, str], int], source: str, target: str
) -> int | None:
    heap, visited = [(0, source)], set()
    while heap:
        cost, node = heapq.heappop(heap)
        if node == target:
            return cost
        if node not in visited:
            visited.add(node)
            for (start, end), edge_cost in costs.items():
                if start == node:
                    heapq.heappush(heap, (cost + edge_cost, end))
    return None


def make_street_grid(size: int) -> dict[tuple[str, str], int]:
    """Return edge costs for a grid with one-way streets, a three-hub expressway with ramps, a dead end and an island."""
    rng = random.Random(size)
    coords = list(itertools.product(range(size), repeat=2))
    roads = [(f"{x} {y}", f"{x + dx} {y + 1 - dx}") for x, y in coords for dx in (0, 1)]
    roads += [
        (f"hub {3 * x // size}", f"{x} {y}") for x, y in coords if rng.random() < 0.4
    ]
    roads += [("hub 0", "hub 1"), ("hub 1", "hub 2")]
    costs = {
        edge: rng.randint(1, 9)
        for road in roads
        for edge in (road, road[::-1])
        if rng.random() < 0.85
    }
    return costs | dict.fromkeys(
        [
            ("1 1", "dead end"),
            ("dead end", "1 1"),
            ("island", "pier"),
            ("pier", "island"),
        ],
        1,
    )


def make_edges_df(spark, costs: dict[tuple[str, str], int]):
    return frame(
        spark,
        "a string, b string, cost int",
        [(*edge, cost) for edge, cost in costs.items()],
    )


@pytest.fixture
def labels_per_pair(monkeypatch) -> dict[tuple[str, str], int]:
    """Record the peak number of labels, including candidates, that the search holds per source-target pair."""
    peak_counts = {}
    original_judged = ways._LandmarkGraph._judged

    def record_label_counts(graph, labels_df):
        for source, target, count in (
            labels_df.groupBy("source", "target").count().collect()
        ):
            peak_counts[source, target] = max(
                peak_counts.get((source, target), 0), count
            )
        return original_judged(graph, labels_df)

    monkeypatch.setattr(ways._LandmarkGraph, "_judged", record_label_counts)
    return peak_counts


@pytest.mark.parametrize("hubs", [0, 4])
def test_detours_match_dijkstra_with_each_edge_removed(strained_spark, hubs):
    costs = make_street_grid(7)
    expected = {
        edge: shortest_path_cost(
            {other: costs[other] for other in costs.keys() - {edge}}, *edge
        )
        for edge in costs
    }
    actual = listed(find_detours(make_edges_df(strained_spark, costs), hubs))
    assert [row[:3] for row in actual] == sorted(
        (*edge, cost) for edge, cost in expected.items() if cost
    )
    assert all(
        via and sum(map(costs.get, itertools.pairwise([a, *via, b]))) == cost
        for a, b, cost, via in actual
    )


def test_search_space_is_bounded_for_distant_and_unreachable_targets(
    spark, labels_per_pair
):
    costs = make_street_grid(30)
    pairs = [("0 1", "28 28"), ("15 15", "17 14"), ("3 3", "island"), ("island", "3 3")]
    actual = listed(
        find_shortest_paths(
            make_edges_df(spark, costs),
            frame(spark, "a string, b string", pairs),
            hubs=3,
        )
    )
    assert [row[:3] for row in actual] == [
        (*pair, shortest_path_cost(costs, *pair)) for pair in pairs[:2]
    ]
    assert (
        labels_per_pair.keys() == set(pairs[:2]) and max(labels_per_pair.values()) < 40
    )


def test_search_space_is_bounded_for_dead_end_and_ramp_closures(spark, labels_per_pair):
    detours_df = find_detours(make_edges_df(spark, make_street_grid(30)), hubs=3)
    assert (
        detours_df.where("'dead end' IN (source, target)").isEmpty()
        and labels_per_pair["1 1", "dead end"] < 10
    )
    assert sum(labels_per_pair.values()) < 40 * len(labels_per_pair)


@pytest.mark.parametrize(("cars", "pool_size"), [(60, 63), (60, 5), (0, 5)])
def test_interception_monitors_match_greedy_max_coverage(spark, cars, pool_size):
    rng = random.Random(2)
    visits = [
        (f"c{car}", str(rng.randrange(70))) for car in range(cars) for _ in range(6)
    ]
    cars_by_monitor = {
        monitor: {car for car, monitor_id in visits if monitor_id == monitor}
        for _, monitor in visits
    }
    covered, expected = set(), []
    while len(covered) < cars and len(expected) < 8:
        monitor = min(
            cars_by_monitor,
            key=lambda monitor: (-len(cars_by_monitor[monitor] - covered), monitor),
        )
        new_cars, covered = (
            len(cars_by_monitor[monitor] - covered),
            covered | cars_by_monitor[monitor],
        )
        expected.append(
            (
                len(expected) + 1,
                monitor,
                len(cars_by_monitor[monitor]),
                new_cars,
                len(covered) / cars,
            )
        )
    rows = [*(passage(*visit) for visit in visits), passage(""), passage("x", None)]
    assert (
        listed(interception_monitors(passages(spark, rows), 8, pool_size)) == expected
    )
