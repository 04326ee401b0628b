"""Match tracks to the road map to compute section speeds and delays, paths through track gaps, and detours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import hour_of
from gantrywatch.operators.filters import filter_non_empty
from gantrywatch.operators.joins import broadcast_if_small, prepare_lookup_table
from gantrywatch.operators.moves import LINK_KEYS, links, extract_moves, steps
from gantrywatch.operators.ranking import exact_percentiles, numbered
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.operators.trips import TRIP_GAP
from gantrywatch.operators.ways import find_detours, find_shortest_paths
from gantrywatch.scratch import materialize

# In km/h. A higher speed indicates a cloned or misread plate.
MAX_POSSIBLE_SPEED = 260


def get_latest_sections(road_map: DataFrame) -> DataFrame:
    """Return the latest road map record with a positive length for each directed monitor pair."""
    valid_sections = filter_non_empty(road_map, *LINK_KEYS).where(
        F.col("distance_m") > 0
    )
    latest = F.max(F.struct("section_id", "distance_m", "speed_limit")).alias("latest")
    return valid_sections.groupBy(*LINK_KEYS).agg(latest).select(*LINK_KEYS, "latest.*")


def section_speeders(passages: DataFrame, road_map: DataFrame) -> DataFrame:
    """Return the drives between consecutive monitors whose ``avg_speed`` exceeds the section's speed limit."""
    sections_with_limit = broadcast_if_small(
        get_latest_sections(road_map).where(F.col("speed_limit") > 0)
    )
    drives = _find_monitor_changes(passages).where(F.col("seconds") > 0)
    return (
        drives.join(sections_with_limit, list(LINK_KEYS))
        .where(_exceeds_speed("speed_limit"))
        .select(*drives.columns, "section_id", "distance_m", "speed_limit")
        .withColumn("avg_speed", 3.6 * F.col("distance_m") / F.col("seconds"))
    )


def track_gap_routes(
    passages: DataFrame, road_map: DataFrame, max_gap_seconds: int = TRIP_GAP
) -> DataFrame:
    """Return each track step that matches no section, with the shortest path and its intermediate monitors.

    A step is ``impossible`` if that path implies a speed above ``MAX_POSSIBLE_SPEED``. Paths are computed once per
    monitor pair, regardless of the number of cars. If no path exists, ``distance_m``, ``via`` and the flag are null.
    """
    sections = prepare_lookup_table(
        get_latest_sections(road_map).select(*LINK_KEYS, "distance_m")
    )
    transitions = _find_monitor_changes(passages).where(
        F.col("seconds") <= max_gap_seconds
    )
    gaps = materialize(transitions.join(sections, list(LINK_KEYS), "left_anti"))
    paths = find_shortest_paths(sections, gaps.select(*LINK_KEYS)).toDF(
        *LINK_KEYS, "distance_m", "via"
    )
    gap_paths = gaps.join(prepare_lookup_table(paths), list(LINK_KEYS), "left")
    return gap_paths.select(
        *transitions.columns,
        "distance_m",
        "via",
        _exceeds_speed(MAX_POSSIBLE_SPEED).alias("impossible"),
    )


def section_travel_reliability(passages: DataFrame, road_map: DataFrame) -> DataFrame:
    """Compute travel time statistics for each section with a speed limit, by departure ``hour`` of the day.

    The median and 95th percentile are also given as ratios to ``limit_seconds``, the travel time at the speed limit.
    ``delay_seconds`` is the total time in excess of that, and ``place`` ranks the sections by it within each hour.
    """
    timeline = steps(passages)
    moves = timeline.rows().where("is_move").withColumn("hour", hour_of("from_second"))
    row_count = timeline.size
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    extra_aggs = F.sum("frequency").alias("moves"), F.collect_list(
        F.struct("seconds", "frequency")
    ).alias("durations")
    travel_times = exact_percentiles(
        moves, [*LINK_KEYS, "hour"], "seconds", percentiles, *extra_aggs, size=row_count
    )

    limit_seconds = 3.6 * F.col("distance_m") / F.col("speed_limit")
    ratios = (
        (F.col(name) / limit_seconds).alias(name.replace("seconds", "ratio"))
        for name in percentiles
    )
    metrics = (
        limit_seconds.alias("limit_seconds"),
        *ratios,
        _total_delay().alias("delay_seconds"),
    )
    sections = get_latest_sections(road_map).where(F.col("speed_limit") > 0)
    joined = repartition_by_size(travel_times, row_count, *LINK_KEYS).join(
        repartition_by_size(sections, row_count, *LINK_KEYS), list(LINK_KEYS)
    )
    stats = materialize(
        joined.select("section_id", "hour", *LINK_KEYS, "moves", *percentiles, *metrics)
    )

    ranked = numbered(
        stats, ["hour", F.desc("delay_seconds"), "section_id"], stats.count()
    )
    min_ranks = F.broadcast(ranked.groupBy("hour").agg(F.min("place").alias("first")))
    return ranked.join(min_ranks, "hour").select(
        *stats.columns, F.expr("int(place - first + 1)").alias("place")
    )


def road_map_gaps(
    passages: DataFrame, road_map: DataFrame, min_cars: int = 5
) -> DataFrame:
    """Find directed monitor pairs that are missing from the road map but driven by at least ``min_cars`` cars.

    A pair is a ``likely_road`` if it has more ``moves`` than ``indirect_drives``, which connect it in two moves
    within half an hour. Otherwise the intermediate monitor probably just missed some cars.
    """
    sections = broadcast_if_small(
        get_latest_sections(road_map).select(*LINK_KEYS, "distance_m")
    )
    moves = (
        steps(passages)
        .where(F.col("is_move"))
        .with_previous("from_second", *LINK_KEYS)
        .rows()
    )
    is_continuation = F.expr(
        f"prev_to_monitor = from_monitor AND second - prev_from_second <= {TRIP_GAP}"
    )
    origins = F.posexplode(
        F.array("from_monitor", F.when(is_continuation, F.col("prev_from_monitor")))
    )
    drives = moves.select(
        origins.alias("stops", "from_monitor"), "to_monitor", "car", "seconds"
    ).dropna()
    unmapped = materialize(drives.join(sections, list(LINK_KEYS), "left_anti"))

    is_direct = F.col("stops") == 0
    counts = unmapped.groupBy(*LINK_KEYS).agg(
        F.count_if(is_direct).alias("moves"),
        F.count_distinct(F.when(is_direct, F.col("car"))).alias("cars"),
        F.count_if(~is_direct).alias("indirect_drives"),
    )
    medians = exact_percentiles(
        unmapped.where(is_direct), LINK_KEYS, "seconds", {"median_seconds": 50}
    )
    reverse_sections = sections.toDF(*reversed(LINK_KEYS), "reverse_distance_m")
    gaps = (
        counts.where(F.col("cars") >= min_cars)
        .join(medians, list(LINK_KEYS))
        .join(reverse_sections, list(LINK_KEYS), "left")
    )
    is_likely_road = (F.col("moves") > F.col("indirect_drives")).alias("likely_road")
    return gaps.select(
        *LINK_KEYS,
        "moves",
        "cars",
        "median_seconds",
        "indirect_drives",
        is_likely_road,
        "reverse_distance_m",
    )


def section_closure_detours(passages: DataFrame, road_map: DataFrame) -> DataFrame:
    """Find the shortest detour around each section, and ``extra_m``, the distance it adds across all moves.

    If no detour exists, ``detour_m``, ``via`` and ``extra_m`` are null.
    """
    sections = materialize(
        get_latest_sections(road_map).where(
            F.col("from_monitor") != F.col("to_monitor")
        )
    )
    detours = find_detours(sections.select(*LINK_KEYS, "distance_m")).toDF(
        *LINK_KEYS, "detour_m", "via"
    )
    closures = (
        sections.join(links(passages), list(LINK_KEYS), "left")
        .fillna(0, "moves")
        .join(detours, list(LINK_KEYS), "left")
    )
    extra_distance = F.col("moves") * (F.col("detour_m") - F.col("distance_m"))
    return closures.select(
        "section_id",
        *LINK_KEYS,
        "distance_m",
        "moves",
        "detour_m",
        "via",
        extra_distance.alias("extra_m"),
    )


def monitor_capture_rates(
    passages: DataFrame, road_map: DataFrame, min_drives: int = 20
) -> DataFrame:
    """Estimate the fraction of passing cars each monitor records, using its upstream and downstream monitors.

    If ``road_map`` has no section between two monitors, cars that appear to drive directly between them were
    ``missed`` by an intermediate monitor. Misses are allocated in proportion to the cars ``seen`` at each
    intermediate monitor. If none saw any, all misses go to the monitor on the shortest two-section path, so a
    monitor that records nothing gets a rate of 0. Rates based on fewer than ``min_drives`` cars are flagged
    as ``thin_evidence``.
    """
    direct_path = F.array("from_monitor", F.lit(None), "to_monitor")
    drives = extract_moves(passages).select(
        F.explode(F.array(direct_path, F.array("came_from", *LINK_KEYS))).alias("drive")
    )
    paths = drives.select(
        *(
            F.get("drive", index).alias(name)
            for index, name in enumerate(("start", "via", "end"))
        )
    )
    path_counts = (
        paths.where("start <> '' AND start <> end").groupBy(paths.columns).count()
    )
    join_condition = F.sort_array(F.array("start", "end")) == F.sort_array(
        F.array(*LINK_KEYS)
    )
    pair_window = Window.partitionBy("start", "end")
    count = F.col("count")
    has_via = F.col("via").isNotNull()
    passed = (
        count
        * F.sum(count).over(pair_window)
        / F.sum(F.when(has_via, count)).over(pair_window)
    )
    allocated = materialize(
        path_counts.join(
            road_map.select(*LINK_KEYS), join_condition, "left_anti"
        ).withColumn("passed", passed)
    )

    unallocated = allocated.where(F.col("passed").isNull()).select(
        "start", "end", "count"
    )
    inferred_misses = _add_intermediate_monitor(
        unallocated, get_latest_sections(road_map)
    ).select("via", F.lit(0), count)
    monitor_counts = (
        allocated.where(has_via)
        .select(F.col("via").alias("monitor_id"), count, "passed")
        .union(inferred_misses)
    )
    seen = F.sum(count)
    passed = F.round(F.sum("passed"), 6)
    return monitor_counts.groupBy("monitor_id").agg(
        seen.alias("seen"),
        (passed - seen).alias("missed"),
        (seen / passed).alias("capture_rate"),
        (passed < min_drives).alias("thin_evidence"),
    )


def _add_intermediate_monitor(
    monitor_pairs: DataFrame, sections: DataFrame
) -> DataFrame:
    """Add ``via``, the middle monitor of the shortest two-section path from ``start`` to ``end``.

    Pairs without such a path are dropped. The search starts from the endpoint with the lower degree, to avoid
    join fan-out across all the ramps of an expressway.
    """
    sections = materialize(sections.select(*LINK_KEYS, "distance_m"))
    first_hop = sections.toDF("start", "via", "first_m")
    second_hop = sections.toDF("via", "end", "second_m")
    with_degrees = monitor_pairs.join(
        first_hop.groupBy("start").agg(F.count("*").alias("exits")), "start"
    ).join(second_hop.groupBy("end").agg(F.count("*").alias("entries")), "end")
    forward_paths = (
        with_degrees.where("exits <= entries")
        .join(first_hop, "start")
        .join(second_hop, ["via", "end"])
    )
    backward_paths = (
        with_degrees.where("exits > entries")
        .join(second_hop, "end")
        .join(first_hop, ["start", "via"])
    )
    shortest_via = F.min(
        F.struct(F.col("first_m").cast("long") + F.col("second_m"), "via")
    )["via"].alias("via")
    return (
        forward_paths.unionByName(backward_paths)
        .groupBy(monitor_pairs.columns)
        .agg(shortest_via)
    )


def _total_delay() -> Column:
    """Sum the delay exactly, scaled so that the time at the speed limit is an integer, then floor to seconds."""
    scaled_delay = "greatest(5L * speed_limit * taken.seconds - 18L * distance_m, 0) * CAST(taken.frequency AS decimal(18))"
    scaled_total = f"aggregate(durations, CAST(0 AS decimal(38)), (total, taken) -> total + {scaled_delay})"
    return F.expr(f"{scaled_total} div (5L * speed_limit)")


def _find_monitor_changes(passages: DataFrame) -> DataFrame:
    transitions = (
        steps(passages).rows().where(F.col("from_monitor") != F.col("to_monitor"))
    )
    return transitions.select(
        "car",
        F.timestamp_seconds("from_second").alias("from_time"),
        *LINK_KEYS,
        "seconds",
    )


def _exceeds_speed(limit_kmh: str | int) -> Column:
    """Compare speeds using integer arithmetic, so rounding cannot flag a drive that is exactly at the limit."""
    return F.expr(f"18L * distance_m > 5L * {limit_kmh} * seconds")
