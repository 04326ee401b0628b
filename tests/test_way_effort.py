"""Tests that shortest-path search work scales with graph size and is not multiplied by hub count or hub degree."""

import re

from gantrywatch.operators import ways
from gantrywatch.scratch import temporary_tables
from tests.plans import capture_plans
from tests.rows import frame, listed

RING_SIZE = 40


def make_wheel_graph(spark):
    """Return the bidirectional edges of a ring whose nodes all connect to a single hub."""
    edges = [
        (str(node), target, cost)
        for node in range(RING_SIZE)
        for target, cost in ((str((node + 1) % RING_SIZE), 3), ("hub", 2))
    ]
    return frame(
        spark,
        "a string, b string, cost int",
        edges + [(b, a, cost) for a, b, cost in edges],
    )


def test_hub_labels_are_not_joined_with_all_hub_edges(spark):
    detours_df, plans = capture_plans(
        spark, lambda: ways.find_detours(make_wheel_graph(spark), hubs=1)
    )
    assert listed(detours_df.groupBy("cost").count()) == [
        (4, 2 * RING_SIZE),
        (5, 2 * RING_SIZE),
    ]
    assert re.search(r"Join \[[^\]]*off_hub", plans) and not re.search(
        r"Join .*\bplain#", plans
    )


def test_hub_searches_share_label_rows(spark):
    row_counts = []
    with temporary_tables(spark) as materialize:

        def materialize_and_count(df):
            materialized_df = materialize(df)
            if "improved" in materialized_df.columns:
                row_counts.append(materialized_df.count())
            return materialized_df

        pairs_df = frame(spark, "source string, target string", [("5", "25")])
        paths_df = ways._LandmarkGraph(
            make_wheel_graph(spark), 6, materialize_and_count
        ).search(pairs_df, closed=False)
    assert listed(paths_df) == [("5", "25", 4, ["hub"])] and max(row_counts) == 2 * (
        RING_SIZE + 1
    )


def test_bidirectional_search_stops_at_midpoint_and_avoids_sort_merge_joins(
    strained_spark, monkeypatch
):
    edges = [(a, b, 10) for a, b in ("ab", "bc", "cd", "de")] + [
        (node, f"far from {node}", 90) for node in "bcd"
    ]
    edges += [("hub", target, 25) for target in ("a", "e", "x", "y")]
    edges_df = frame(
        strained_spark,
        "a string, b string, cost int",
        edges + [(b, a, cost) for a, b, cost in edges],
    )
    pairs_df = frame(strained_spark, "a string, b string", [("a", "e")])
    nodes_per_iteration = []
    original_method = ways._LandmarkGraph._judged

    def record_visited_nodes(graph, labels_df):
        nodes_per_iteration.append(
            {row.node for row in labels_df.select("node").collect()}
        )
        return original_method(graph, labels_df)

    monkeypatch.setattr(ways._LandmarkGraph, "_judged", record_visited_nodes)
    paths_df, plans = capture_plans(
        strained_spark, lambda: ways.find_shortest_paths(edges_df, pairs_df, hubs=1)
    )
    assert listed(paths_df) == [("a", "e", 40, ["b", "c", "d"])]
    assert nodes_per_iteration == [{"hub", *"abde"}, {"hub", *"abcde"}]
    assert not re.search(r"SortMergeJoin \[(start#|end#|[^\]]*off_hub)", plans)
