"""Iterative graph algorithms implemented with joins and aggregations.

Each round checkpoints its state to shared storage, which truncates the query plan and lets a job survive
executor loss. Messages to high-degree nodes are combined before the shuffle, and no adjacency list is built.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.scratch import materialize

# Number of iterations that run as a single job between checkpoints.
_STEPS_PER_ROUND = 10
_RELAXATIONS_PER_ROUND = 4


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column table of undirected edges with its ``component``.

    Each round contracts every node into its neighbour with the smallest hash, so even a long chain converges
    in a logarithmic number of rounds (Bögeholz et al., "In-database connected component analysis", 2020).
    The first round compares node IDs instead of hashes, which immediately resolves every component that is a clique
    or a star centred on its smallest node.
    """
    both_directions = F.array(
        F.struct("node", "peer"),
        F.struct(F.col("peer").alias("node"), F.col("node").alias("peer")),
    )
    edges = materialize(pairs.toDF("node", "peer").select(F.inline(both_directions)))
    components = edges.select("node", F.col("node").alias("component")).distinct()
    for salt in itertools.count():
        ranks = {
            endpoint: F.xxhash64(endpoint, F.lit(salt)) if salt else F.lit(0)
            for endpoint in ("node", "peer")
        }
        node_key, peer_key = (
            F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
            for endpoint, rank in ranks.items()
        )
        # Rebalance so that downstream joins can split the skewed partition of a very large component.
        label_mapping = (
            edges.groupBy("node")
            .agg(F.min(F.least(node_key, peer_key))["id"])
            .hint("rebalance")
        )
        components = materialize(remap_labels(components, label_mapping, "component"))
        contracted = remap_labels(edges, label_mapping, "node", "peer")
        edges = materialize(contracted.where(F.col("node") != F.col("peer")).distinct())
        if edges.isEmpty():
            return components


def remap_labels(df: DataFrame, label_mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace values in ``columns`` using a two-column (old, new) mapping. Unmapped values are unchanged."""
    for column in columns:
        joined = df.join(label_mapping.toDF(column, "_label"), column, "left")
        df = joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
    return df


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return the minimum ``cost``, and fewest ``hops`` at that cost, from ``start`` to each reachable ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``cost``. Only edges from just-improved nodes are relaxed.
    """
    spark = edges.sparkSession
    origin = spark.range(1).select(F.lit(start).alias("node"))
    edges = materialize(
        edges.select("source", "target", "cost", F.lit(1).alias("hops"))
    )
    nodes = edges.select("target").union(origin).distinct()
    self_loops = nodes.select(
        F.col("target").alias("source"),
        "target",
        F.lit(0).alias("cost"),
        F.lit(0).alias("hops"),
    )
    edges_with_loops = broadcast_if_small(edges.unionByName(self_loops))

    zero_distance = F.struct(
        F.lit(0).cast("long").alias("cost"), F.lit(0).alias("hops")
    )
    distances = origin.select(
        "node", zero_distance.alias("best"), F.lit(True).alias("improved")
    )
    candidate = F.struct(
        *(
            (F.col(f"best.{field}") + F.col(field)).alias(field)
            for field in ("cost", "hops")
        )
    )
    is_self_loop = F.col("hops") == 0
    join_condition = (F.col("node") == F.col("source")) & (
        F.col("improved") | is_self_loop
    )
    aggs = F.min(candidate).alias("best"), (
        ~F.min(candidate).eqNullSafe(F.min(F.when(is_self_loop, candidate)))
    ).alias("improved")
    while True:
        for _ in range(_RELAXATIONS_PER_ROUND):
            distances = (
                distances.join(edges_with_loops, join_condition)
                .groupBy(F.col("target").alias("node"))
                .agg(*aggs)
            )
        distances = materialize(distances)
        if distances.where("improved").isEmpty():
            return distances.select("node", "best.*")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores sum to one, with an L1 error of at most ``tolerance``. Teleportation is uniform, so the scores are
    proportional to the solution of ``x = 1 + damping * (flow into x)``, and dangling nodes need no special handling.
    After each round the iterates are extrapolated to a better estimate, which roughly halves the iterations needed.
    """
    edges = materialize(edges)
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    damped_weight = damping * F.col("weight") / F.col("outflow")
    transitions = edges.join(outflow, "source").select(
        "source", "target", damped_weight.alias("share")
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()

    # A self-loop with a null share carries each node's previous iterates through the aggregation.
    edges_with_loops = broadcast_if_small(
        transitions.union(nodes.select("node", "node", F.lit(None)))
    )
    share = F.col("share")
    join_condition = F.col("node") == F.col("source")
    steps = range(_STEPS_PER_ROUND)
    carry_aggs = [
        F.max(F.when(share.isNull(), F.col(f"x{step}"))).alias(f"x{step}")
        for step in steps
    ]
    update_aggs = [
        F.sum(F.coalesce(share * F.col(f"x{step}"), F.lit(1.0))).alias(f"x{step + 1}")
        for step in steps
    ]

    iterates = nodes.withColumn("x0", F.lit(1 / (1 - damping)))
    extrapolate, last_error = True, math.inf
    while True:
        for step in steps:
            by_target = iterates.join(edges_with_loops, join_condition).groupBy(
                F.col("target").alias("node")
            )
            iterates = by_target.agg(*carry_aggs[: step + 1], update_aggs[step])
        iterates = materialize(iterates)

        weights = (
            _compute_extrapolation_weights(iterates)
            if extrapolate
            else np.eye(_STEPS_PER_ROUND)[-1]
        )
        prev_scores = _combine_iterates(weights, 0)
        scores = _combine_iterates(weights, 1)
        total, residual = iterates.agg(
            F.sum(scores), F.sum(F.abs(scores - prev_scores))
        ).first()
        error = 2 * damping / (1 - damping) * residual / abs(total) if total else 0.0
        if error <= tolerance:
            return iterates.select("node", (scores / F.lit(total)).alias("score"))

        # Plain iteration always converges, so fall back to it if extrapolation ever does worse.
        extrapolate &= error < last_error * damping**_STEPS_PER_ROUND
        iterates = iterates.select("node", scores.alias("x0"))
        last_error = error


def _combine_iterates(weights: np.ndarray, first_step: int) -> Column:
    return sum(
        float(weight) * F.col(f"x{step}")
        for step, weight in enumerate(weights, first_step)
    )


def _compute_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Return weights that sum to one and minimize the combined residual (reduced rank extrapolation)."""
    deltas = [
        F.col(f"x{step + 1}") - F.col(f"x{step}") for step in range(_STEPS_PER_ROUND)
    ]
    row_indices, col_indices = np.triu_indices(_STEPS_PER_ROUND)
    dot_products = iterates.agg(
        *(F.sum(deltas[i] * deltas[j]) for i, j in zip(row_indices, col_indices))
    ).first()
    gram_matrix = np.zeros((_STEPS_PER_ROUND, _STEPS_PER_ROUND))
    gram_matrix[row_indices, col_indices] = gram_matrix[col_indices, row_indices] = [
        value or 0.0 for value in dot_products
    ]
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return np.eye(_STEPS_PER_ROUND)[-1]
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_ROUND)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
