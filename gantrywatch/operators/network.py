"""Graph analytics on the road network inferred from moves between monitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.operators.graphs import page_rank, remap_labels, shortest_paths
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.moves import LINK_KEYS, link_travel_times, links, steps
from gantrywatch.scratch import materialize, temporary_tables


def monitor_importance(passages: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each monitor's PageRank score, weighting links by their number of moves."""
    return page_rank(links(passages).toDF("source", "target", "weight"), damping).toDF(
        "monitor_id", "score"
    )


def fastest_travel_times(
    passages: DataFrame, origin: str, min_moves: int = 5
) -> DataFrame:
    """Return the minimum ``seconds``, then fewest ``links``, from ``origin`` to each monitor, using median link times."""
    frequent_links = link_travel_times(passages).where(F.col("moves") >= min_moves)
    edges = frequent_links.select(*LINK_KEYS, "median_seconds").toDF(
        "source", "target", "cost"
    )
    return shortest_paths(edges, origin).toDF("monitor_id", "seconds", "links")


def feeder_probability(
    passages: DataFrame, target: str, max_moves: int = 10
) -> DataFrame:
    """Compute, for each monitor, the ``probability`` that a car passing it reaches ``target`` within ``max_moves``."""
    is_duplicate = (F.col("from_monitor") == F.col("to_monitor")) & (
        F.col("seconds") == 0
    )
    arrivals = materialize(
        steps(passages)
        .rows()
        .where(~is_duplicate.eqNullSafe(True))
        .groupBy(
            F.when(F.col("is_move"), F.col("from_monitor")).alias("from_monitor"),
            "to_monitor",
        )
        .count()
    )
    monitors = arrivals.groupBy(F.col("to_monitor").alias("monitor_id")).agg(
        F.sum("count").alias("passages")
    )
    is_target = F.col("monitor_id") == target
    departures = arrivals.join(
        monitors.where(~is_target), F.col("from_monitor") == F.col("monitor_id")
    )

    # The target is an absorbing state of the Markov chain.
    target_self_loop = monitors.where(is_target).select(
        "monitor_id", "monitor_id", F.lit(1.0)
    )
    transitions = broadcast_if_small(
        departures.select(
            *LINK_KEYS, (F.col("count") / F.col("passages")).alias("rate")
        ).union(target_self_loop)
    )

    probabilities = passages.sparkSession.range(1).select(
        F.lit(target).alias("monitor_id"), F.lit(1.0).alias("probability")
    )
    for _ in range(max_moves):
        probabilities = (
            probabilities.join(transitions, F.col("monitor_id") == F.col("to_monitor"))
            .groupBy(F.col("from_monitor").alias("monitor_id"))
            .agg(F.sum(F.col("rate") * F.col("probability")).alias("probability"))
        )
    return (
        monitors.join(probabilities, "monitor_id", "left")
        .select("monitor_id", "probability")
        .fillna(0.0)
    )


def traffic_zones(passages: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Cluster monitors into zones by greedy modularity optimization, labelling each ``zone`` with its smallest monitor ID.

    Every monitor starts in its own zone. Each iteration merges zones that exchange more traffic than expected for
    their sizes, which roughly halves the zone count. An iteration is accepted only if it increases modularity, and
    the search stops when even merging only mutual pairs gains less than ``min_gain``.
    """
    both_directions = F.explode(
        F.array(F.array(*LINK_KEYS), F.array(*reversed(LINK_KEYS)))
    ).alias("ends")
    endpoints = links(passages).select(both_directions, "moves")
    edges = endpoints.select(
        F.get("ends", 0).alias("zone"), F.get("ends", 1).alias("peer"), "moves"
    )
    with temporary_tables(passages.sparkSession) as store:
        graph = store(_sum_edge_weights(edges))
        zones = graph.select(F.col("zone").alias("monitor_id"), "zone").distinct()
        total_degree, modularity = _compute_modularity(graph)
        for include_one_sided in (True, False):
            gain = min_gain
            while gain >= min_gain:
                merges = materialize(
                    _find_zone_merges(graph, total_degree, include_one_sided)
                )
                merged_graph = store(
                    _sum_edge_weights(remap_labels(graph, merges, "zone", "peer"))
                )
                gain = _compute_modularity(merged_graph)[1] - modularity
                if gain > 0:
                    graph, zones, modularity = (
                        merged_graph,
                        remap_labels(zones, merges, "zone"),
                        modularity + gain,
                    )
        zones = materialize(zones)
    return remap_labels(zones, zones.groupBy("zone").agg(F.min("monitor_id")), "zone")


def _sum_edge_weights(graph: DataFrame) -> DataFrame:
    return graph.groupBy("zone", "peer").agg(F.sum("moves").alias("moves"))


def _compute_modularity(graph: DataFrame) -> tuple[int, float]:
    """Return the total weighted degree and the modularity, using exact sums to keep reruns deterministic."""
    internal_weight = F.sum(
        F.when(F.col("zone") == F.col("peer"), F.col("moves")).otherwise(0)
    )
    zones = graph.groupBy("zone").agg(
        F.sum("moves").alias("ends"), internal_weight.alias("inside")
    )
    degree = F.col("ends").cast("decimal(18, 0)")
    total_degree, total_internal, sum_of_squares = zones.agg(
        F.sum("ends"), F.sum("inside"), F.sum(degree * degree)
    ).first()
    return (
        (
            total_degree,
            total_internal / total_degree - int(sum_of_squares) / total_degree**2,
        )
        if total_degree
        else (1, 0.0)
    )


def _find_zone_merges(
    graph: DataFrame, total_degree: int, include_one_sided: bool
) -> DataFrame:
    """Return an (old, new) zone mapping that merges zones that are each other's best match.

    With ``include_one_sided``, any zone whose best match is in such a pair is merged into it too.
    """
    degrees = graph.groupBy("zone").agg(F.sum("moves").cast("double").alias("size"))
    with_degrees = graph.join(degrees, "zone").join(
        degrees.toDF("peer", "peer_size"), "peer"
    )
    degree_product = F.col("size") * F.col("peer_size")
    affinity = (F.col("moves") - degree_product / total_degree) / F.sqrt(degree_product)
    tie_breaker = F.xxhash64(F.least("zone", "peer"), F.greatest("zone", "peer"))
    best_matches = (
        with_degrees.where((F.col("zone") != F.col("peer")) & (affinity > 0))
        .groupBy("zone")
        .agg(F.max(F.struct(affinity, tie_breaker, "peer"))["peer"].alias("pick"))
    )
    best_matches = materialize(best_matches)
    mutual_matches = best_matches.join(
        best_matches.toDF("pick", "zone"), ["zone", "pick"]
    ).select("zone", F.least("zone", "pick"))
    return (
        best_matches.join(mutual_matches.toDF("pick", "leader"), "pick").select(
            "zone", "leader"
        )
        if include_one_sided
        else mutual_matches
    )
