"""Shortest paths between many node pairs of a road network, implemented with joins and aggregations.

A full search from every source would reach most of the network through its *hubs*, the few highest-degree nodes. To
avoid that, each node's distances to and from the hubs are precomputed, and every pair runs a bidirectional search. A
search leaves a hub only by a precomputed path to another hub, and it expands a node only while the triangle-inequality
lower bound over the hubs allows a shorter path (Goldberg and Harrelson, "Computing the shortest path: A* search meets
graph theory", 2005). Only nodes whose cost just improved are expanded, and finished pairs are removed from the state.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.operators.joins import prepare_lookup_table
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.scratch import materialize, temporary_tables

DEFAULT_HUBS = 16

_PAIR_KEYS = ["source", "target"]

# Sentinel cost for unreachable nodes. Small enough that a few can be summed without overflow.
_UNREACHABLE_COST = 2**60

# Columns for a node's cheapest outgoing and incoming edge, each with the filter for its search direction.
_CHEAPEST_STEP_FILTERS = {"exit": "NOT back", "entry": "back"}

# Number of edge relaxations that run as one job when computing hub distances.
_RELAXATIONS_PER_ROUND = 4

# Estimated rows for a label and its candidates at a typical intersection. Only affects the partition count.
_ROWS_PER_LABEL = 5


def find_shortest_paths(
    edges: DataFrame, pairs: DataFrame, hubs: int = DEFAULT_HUBS
) -> DataFrame:
    """Return ``source``, ``target``, minimum ``cost`` and intermediate nodes for each connected pair of distinct nodes.

    Columns are read by position: source, target and a positive cost for ``edges``; source and target for ``pairs``.
    """
    with temporary_tables(edges.sparkSession) as checkpoint:
        return _LandmarkGraph(edges, hubs, checkpoint).search(
            pairs.toDF(*_PAIR_KEYS).distinct(), closed=False
        )


def find_detours(edges: DataFrame, hubs: int = DEFAULT_HUBS) -> DataFrame:
    """Return the shortest path between each edge's endpoints without that edge, as in ``find_shortest_paths``."""
    with temporary_tables(edges.sparkSession) as checkpoint:
        graph = _LandmarkGraph(edges, hubs, checkpoint)
        return graph.search(graph.edges.select(*_PAIR_KEYS).distinct(), closed=True)


class _LandmarkGraph:
    """A graph with precomputed distances to and from its hubs. Rows with ``back`` set traverse edges in reverse."""

    def __init__(
        self, edges: DataFrame, hubs: int, checkpoint: Callable[[DataFrame], DataFrame]
    ):
        self._store = checkpoint
        self.edges = checkpoint(
            edges.toDF(*_PAIR_KEYS, "step")
            .where("source <> target")
            .selectExpr(*_PAIR_KEYS, "bigint(step)")
        )
        self._steps = self.edges.selectExpr(
            "false AS back", "source AS node", "target AS next", "step"
        ).union(self.edges.selectExpr("true", "target", "source", "step"))
        min_step_exprs = (
            f"min(if({condition}, step, {_UNREACHABLE_COST})) AS {name}"
            for name, condition in _CHEAPEST_STEP_FILTERS.items()
        )
        nodes = checkpoint(
            self._steps.groupBy("node").agg(
                F.count("*").alias("count"), *map(F.expr, min_step_exprs)
            )
        )
        self._hubs = [
            row.node for row in nodes.orderBy(F.desc("count"), "node").take(hubs)
        ]
        self._to_hubs, self._from_hubs = (
            [f"{direction}_{i}" for i in range(len(self._hubs))]
            for direction in ("to", "from")
        )
        self._landmarks = prepare_lookup_table(
            self._hub_costs(nodes.select("node")).join(nodes.drop("count"), "node")
        )
        self._trunks = checkpoint(self._ways_between_hubs())

    def search(self, pairs: DataFrame, closed: bool) -> DataFrame:
        """Return the shortest path of each connected pair. If ``closed``, exclude its direct source-to-target edge."""
        transitions = self._moves()
        labels = self._ends(pairs, closed)
        meeting_labels = []
        num_labels = labels.count()
        while True:
            candidates = labels.withColumn("open", F.lit(False)).union(
                self._offers(labels, transitions, closed)
            )
            state = self._store(
                self._judged(
                    repartition_by_size(
                        candidates, num_labels * _ROWS_PER_LABEL, *_PAIR_KEYS
                    )
                )
            )
            meeting_labels.append(state.where(~F.col("busy")))
            labels = state.where("busy").select(*labels.columns)
            if not (num_labels := labels.count()):
                return materialize(
                    _reconstruct_paths(reduce(DataFrame.union, meeting_labels))
                )

    @property
    def _is_hub(self) -> Column:
        return F.col("node").isin(self._hubs)

    def _hub_costs(self, nodes: DataFrame) -> DataFrame:
        """Compute each node's minimum cost to and from every hub, with one column per hub and direction.

        Missing costs are filled with twice the unreachable cost, so they stay unreachable after subtracting any real
        cost. The searches from all hubs share one row per node and direction, which stores only costs, not paths.
        """
        nodes = nodes.withColumn("back", F.explode(F.lit([False, True])))
        adjacency = prepare_lookup_table(
            self._steps.union(nodes.selectExpr("back", "node", "node", "0L"))
        )
        step = F.col("step")
        cost_cols = [f"cost_{i}" for i in range(len(self._hubs))]
        min_costs = {name: F.min(F.col(name) + step) for name in cost_cols}
        changed_flags = (
            ~min_costs[name].eqNullSafe(F.min(F.when(step == 0, F.col(name))))
            for name in cost_cols
        )
        agg_exprs = reduce(or_, changed_flags, F.lit(False)).alias("improved"), *(
            min_costs[name].alias(name) for name in cost_cols
        )
        initial_costs = {
            name: F.when(F.col("node") == hub, 0).cast("long")
            for name, hub in zip(cost_cols, self._hubs)
        }
        distances = nodes.withColumns({"improved": self._is_hub, **initial_costs})
        while True:
            for _ in range(_RELAXATIONS_PER_ROUND):
                candidates = distances.join(adjacency, ["back", "node"]).where(
                    (step == 0) | F.col("improved")
                )
                distances = candidates.groupBy("back", F.col("next").alias("node")).agg(
                    *agg_exprs
                )
            distances = self._store(distances)
            if distances.where("improved").isEmpty():
                break
        filled = distances.select(
            "back",
            "node",
            *(
                F.coalesce(name, F.lit(2 * _UNREACHABLE_COST)).alias(name)
                for name in cost_cols
            ),
        )
        to_hubs = filled.where("back").drop("back").toDF("node", *self._to_hubs)
        return to_hubs.join(
            filled.where("NOT back").drop("back").toDF("node", *self._from_hubs), "node"
        )

    def _ways_between_hubs(self) -> DataFrame:
        """Compute the minimum ``cost`` and a path (``way``) from each ``hub`` to every other hub (``node``).

        A node is on a shortest path if its costs from the start and to the end sum to the minimum. The path, which
        omits the start hub, is built in one pass over the edges between these nodes, ordered by cost from the start.
        """
        path_type = f"array<{self.edges.dtypes[0][1]}>"
        hubs = F.lit(self._hubs).cast(path_type)

        def explode_hub_costs(cost_cols: list[str]) -> Column:
            return F.explode(
                F.map_from_arrays(hubs, F.array(*cost_cols).cast("array<long>"))
            )

        def extend_path(path: Column, edge: Column) -> Column:
            return F.when(
                edge.source == F.element_at(path, -1), F.array_append(path, edge.target)
            ).otherwise(path)

        hub_distances = self._landmarks.select(
            "node",
            *self._to_hubs,
            explode_hub_costs(self._from_hubs).alias("hub", "behind"),
        )
        hub_pairs = hub_distances.where(
            self._is_hub & F.expr(f"node <> hub AND behind < {_UNREACHABLE_COST}")
        )
        via_nodes = hub_distances.select(
            "hub",
            "node",
            "behind",
            explode_hub_costs(self._to_hubs).alias("end", "ahead"),
        )
        via_nodes = via_nodes.join(
            F.broadcast(hub_pairs.selectExpr("hub", "node AS end", "behind AS cost")),
            ["hub", "end"],
        )
        path_nodes = self._store(
            via_nodes.where("behind + ahead <= cost").select(
                "hub", "end", "cost", "node", "behind"
            )
        )
        edges = self.edges.join(
            path_nodes.select(F.col("node").alias("target")), "target", "left_semi"
        )
        path_edges = path_nodes.withColumnRenamed("node", "source").join(
            edges, "source"
        )
        path_edges = path_edges.join(
            path_nodes.toDF("hub", "end", "cost", "target", "arrival"),
            ["hub", "end", "cost", "target"],
        )
        sorted_edges = F.sort_array(F.collect_list(F.struct("behind", *_PAIR_KEYS)))
        path = F.aggregate(
            sorted_edges,
            F.array("hub").cast(path_type),
            extend_path,
            lambda acc: F.slice(acc, 2, F.size(acc)),
        )
        by_hub_pair = path_edges.where("behind + step = arrival").groupBy(
            "hub", F.col("end").alias("node"), "cost"
        )
        return by_hub_pair.agg(path.alias("way")).withColumn("back", F.lit(False))

    def _moves(self) -> DataFrame:
        """Build the lookup table of transitions from each node: single edges and hub shortcuts, with their ``path``.

        Only ``plain`` searches use the edges of hubs. This condition is part of the join key, as ``off_hub``, to avoid
        joining every label at a hub with all of that hub's edges.
        """
        single_edges = self._steps.select(
            "*", F.array("next").alias("path"), self._is_hub.alias("off_hub")
        )
        shortcuts = self._trunks.selectExpr(
            "back", "hub", "node", "cost", "way", "false"
        )
        return prepare_lookup_table(single_edges.union(shortcuts))

    def _ends(self, pairs: DataFrame, closed: bool) -> DataFrame:
        """Create each pair's initial forward and backward labels. ``limit`` is an exclusive upper bound on path cost.

        Hub shortcuts are invalid if the closed edge lies on one of them, so those few pairs run a ``plain`` search.
        """
        edge_array = F.arrays_zip(
            F.array_prepend("way", F.col("hub")).alias("source"),
            F.col("way").alias("target"),
        )
        shortcut_edges = self._trunks.where(F.lit(closed)).select(
            F.inline(edge_array), F.lit(True).alias("plain")
        )
        labels = pairs.join(shortcut_edges.distinct(), _PAIR_KEYS, "left").fillna(
            False, "plain"
        )
        labels = labels.withColumn("back", F.explode(F.lit([False, True]))).selectExpr(
            "*",
            "if(back, target, source) AS node",
            "0L AS cost",
            "true AS open",
            "array(node) AS way",
        )
        limit = (
            F.lit(_UNREACHABLE_COST)
            if closed
            else F.least(F.col("by_hub") + 1, F.lit(_UNREACHABLE_COST))
        )
        return self._store(
            self._with_bounds(labels).withColumn("limit", limit).where("least < limit")
        )

    def _offers(
        self, labels: DataFrame, transitions: DataFrame, closed: bool
    ) -> DataFrame:
        """Expand the open labels into candidate labels, excluding moves back to the previous node.

        An edge is followed only if its midpoint is within half the limit (``near_half``) or it leads towards a hub.
        On any cheaper path, every edge's midpoint is that close to one endpoint, so the two searches still meet.
        """
        to_hub = F.expr("NOT plain AND by_hub < limit")
        near_half = F.col("near_half")
        frontier = labels.where("open").withColumns(
            {"off_hub": self._is_hub & F.col("plain"), "to_hub": to_hub}
        )
        expanded = frontier.join(transitions, ["node", "back", "off_hub"]).where(
            "NOT next <=> try_element_at(way, -2)"
        )
        if closed:
            expanded = expanded.where(
                "cost > 0 OR size(path) > 1 OR next <> if(back, source, target)"
            )
        expanded = expanded.withColumn(
            "near_half", F.expr("2 * cost + step < limit")
        ).where(near_half | F.col("to_hub"))
        updates = {
            "node": F.col("next"),
            "cost": F.expr("cost + step"),
            "way": F.concat("way", "path"),
        }
        candidates = self._with_bounds(expanded.withColumns(updates))
        return candidates.where((near_half | to_hub) & F.expr("least < limit")).select(
            *labels.columns
        )

    def _with_bounds(self, labels: DataFrame) -> DataFrame:
        """Add each label's lower bound on total path cost (``least``) and minimum total cost via a hub (``by_hub``).

        ``stride`` is the minimum cost of the next edge, which lets a dead-end label be closed one iteration earlier.
        """
        joined = labels.selectExpr(
            "*", "if(back, source, node) AS start", "if(back, node, target) AS end"
        )
        for endpoint in ("start", "end"):
            cost_cols = (
                f"{endpoint}_{name}"
                for name in (*self._to_hubs, *self._from_hubs, *_CHEAPEST_STEP_FILTERS)
            )
            joined = joined.join(self._landmarks.toDF(endpoint, *cost_cols), endpoint)
        to_hub_bounds = (f"start_{name} - end_{name}" for name in self._to_hubs)
        from_hub_bounds = (f"end_{name} - start_{name}" for name in self._from_hubs)
        via_hub_costs = (
            f"start_{to_col} + end_{from_col}"
            for to_col, from_col in zip(self._to_hubs, self._from_hubs)
        )
        lower_bound = F.expr(
            f"cost + array_max(array({', '.join(['0L', *to_hub_bounds, *from_hub_bounds])}))"
        )
        min_via_hub = F.expr(
            f"cost + array_min(array({', '.join([str(_UNREACHABLE_COST), *via_hub_costs])}))"
        )
        bounded = with_columns_no_pushdown(
            joined,
            least=lower_bound,
            by_hub=min_via_hub,
            stride=F.expr("if(back, end_entry, start_exit)"),
        )
        return bounded.select(
            *dict.fromkeys([*labels.columns, "least", "by_hub", "stride"])
        )

    def _judged(self, labels: DataFrame) -> DataFrame:
        """Keep the best labels of active (``busy``) pairs, and the best meeting labels (``met``) of finished pairs.

        A path without hubs is found once each search has covered half of it, and any other once both reach its hubs.
        A pair is unreachable if either search is exhausted without reaching a hub or meeting the other.
        """
        # Put the hash first because sorting is fastest when the leading column has high cardinality.
        pair_window = Window.partitionBy("pair_hash", *_PAIR_KEYS)
        ordered_window = pair_window.orderBy("node", "back", "cost", "open", "way")

        def matches_adjacent(column: str, offset_fn: Callable[[str], Column]) -> Column:
            return offset_fn(column).over(ordered_window).eqNullSafe(F.col(column))

        opposite_cost = F.coalesce(
            *(
                F.when(matches_adjacent("node", fn), fn("cost").over(ordered_window))
                for fn in (F.lag, F.lead)
            )
        )
        can_improve = F.expr(
            "open AND least < limit AND (2 * cost + stride < limit OR NOT plain AND by_hub < limit)"
        )
        is_active = F.col("open") | self._is_hub & ~F.col("plain")
        both_active = F.bool_or(is_active & F.col("back")).over(
            pair_window
        ) & F.bool_or(is_active & ~F.col("back")).over(pair_window)
        return (
            labels.withColumn("pair_hash", F.xxhash64(*_PAIR_KEYS))
            .withColumn(
                "beaten",
                matches_adjacent("node", F.lag) & matches_adjacent("back", F.lag),
            )
            .where("NOT beaten")
            .drop("beaten")
            .withColumn("met", F.col("cost") + opposite_cost)
            .withColumn("limit", F.min(F.least("limit", "met")).over(pair_window))
            .withColumn("open", can_improve)
            .withColumn(
                "busy",
                F.bool_or("open").over(pair_window)
                & ((F.col("limit") < _UNREACHABLE_COST) | both_active),
            )
            .where("busy OR met = limit")
            .drop("pair_hash")
        )


def _reconstruct_paths(meeting_labels: DataFrame) -> DataFrame:
    """Build each pair's path from the forward and backward labels at one of its best meeting nodes."""
    forward_path, backward_path = (
        F.max(F.when(F.col("back") == is_backward, F.col("way")))
        for is_backward in (False, True)
    )
    full_path = F.concat(
        forward_path, F.slice(F.reverse(backward_path), 2, F.size(backward_path))
    )
    paths = meeting_labels.groupBy(*_PAIR_KEYS, "met", "node").agg(
        F.slice(full_path, 2, F.size(full_path) - 2).alias("way")
    )
    return paths.groupBy(*_PAIR_KEYS, F.col("met").alias("cost")).agg(
        F.min("way").alias("way")
    )
