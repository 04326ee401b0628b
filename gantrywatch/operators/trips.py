"""Sessionization of tracks into trips, split on long gaps between passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import MINUTE, day_of, hour_of
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.timeline import Timeline, build_car_timeline
from gantrywatch.operators.tracks import assemble_tracks

# A gap of more than this many seconds ends a trip.
TRIP_GAP = 30 * MINUTE

# Inclusive range of departure hours for each peak period.
PEAK_HOURS = {"morning": (6, 9), "evening": (16, 19)}


def car_trips(passages: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Return each trip with its number, origin, destination, duration and comma-separated route."""
    return assemble_tracks(
        _number_trips(_mark_trip_starts(passages, max_gap)), ["trip_no"]
    ).select(
        "car",
        F.col("trip_no").cast("int"),
        F.timestamp_seconds("start").alias("start_time"),
        F.timestamp_seconds("end").alias("end_time"),
        (F.col("end") - F.col("start")).alias("seconds"),
        "origin",
        "destination",
        "passage_count",
        F.col("track").alias("route"),
    )


def origin_destination_matrix(
    passages: DataFrame, max_gap: int = TRIP_GAP
) -> DataFrame:
    """Count trips that pass two or more monitors, grouped by origin, destination and departure hour."""
    stop = F.struct("second", "monitor_id")
    aggregates = (
        F.min(stop).alias("first"),
        F.max(stop).alias("last"),
        F.count_if(_is_new_stop()).alias("stops"),
    )
    trips = _number_trips(_mark_trip_starts(passages, max_gap)).summarize(
        lambda df: df.groupBy("car", "trip_no").agg(*aggregates)
    )
    multi_stop_trips = trips.where(F.col("stops") > 1)
    return multi_stop_trips.groupBy(
        F.col("first.monitor_id").alias("origin"),
        F.col("last.monitor_id").alias("destination"),
        hour_of("first.second").alias("hour"),
    ).agg(
        F.count("*").alias("trips"),
        F.count_distinct("car").alias("cars"),
        F.avg(F.col("last.second") - F.col("first.second")).alias("avg_seconds"),
    )


def frequent_routes(
    passages: DataFrame,
    min_cars: int = 10,
    min_stops: int = 3,
    max_stops: int = 5,
    max_gap: int = TRIP_GAP,
) -> DataFrame:
    """Return the sequences of ``min_stops`` to ``max_stops`` consecutive stops driven by at least ``min_cars`` cars."""
    same_trip_monitor = F.when(~F.col("starts_trip"), F.col("monitor_id"))
    with_next_stops = _extract_stops(passages, max_gap).look(
        lambda window: {
            f"stop_{step}": F.lead(same_trip_monitor, step).over(window)
            for step in range(1, max_stops)
        },
        ahead=max_stops - 1,
    )

    # The first stop past the end of the trip is null, which makes every route that includes it null.
    route, routes = F.col("monitor_id"), []
    for length in range(2, max_stops + 1):
        route = F.concat(route, F.lit("->"), f"stop_{length - 1}")
        if length >= min_stops:
            routes.append(F.struct(route.alias("route"), F.lit(length).alias("stops")))
    occurrences = (
        with_next_stops.rows()
        .select("car", F.inline(F.array(*routes)))
        .where(F.col("route").isNotNull())
    )
    return (
        occurrences.groupBy("route", "stops")
        .agg(F.count("*").alias("occurrences"), F.count_distinct("car").alias("cars"))
        .where(F.col("cars") >= min_cars)
    )


def commuter_routes(
    passages: DataFrame, min_days: int = 3, max_gap: int = TRIP_GAP
) -> DataFrame:
    """Return each car's most frequent route per peak period, if it was driven on at least ``min_days`` days."""
    trips = _build_comparable_trips(
        _number_trips(_extract_stops(passages, max_gap)), min_days
    )
    peak = F.coalesce(
        *(
            F.when(hour_of("start").between(*hours), name)
            for name, hours in PEAK_HOURS.items()
        )
    )
    routes = (
        trips.where((F.col("passage_count") > 1) & peak.isNotNull())
        .groupBy("car", peak.alias("peak"), "track")
        .agg(F.collect_set(day_of("start")).alias("days"))
    )
    route_days = F.when(F.col("track").isNotNull(), F.size("days")).otherwise(0)
    top_routes = routes.groupBy("car", "peak").agg(
        F.min(F.struct(-route_days, "track"))["track"].alias("route"),
        F.max(route_days).alias("route_days"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
            "active_days"
        ),
    )
    return top_routes.where(F.col("route_days") >= min_days)


def _build_comparable_trips(stops: Timeline, min_repeats: int) -> DataFrame:
    """Return each trip's ``start``, ``passage_count`` and ``track``, which may be null if it cannot recur often enough.

    A skewed plate has almost no gaps, so its trips can be too long to fit in one row. Their tracks are only built
    if at least ``min_repeats`` of the plate's trips have the same length.
    """
    summary_columns = ["car", "trip_no", "start", "passage_count"]
    light, heavy = stops.parts()
    trips = assemble_tracks(light, ["trip_no"]).select(*summary_columns, "track")
    if heavy is None:
        return trips
    same_length_count = F.count("*").over(Window.partitionBy("car", "passage_count"))
    summaries = broadcast_if_small(
        assemble_tracks(heavy, ["trip_no"]).select(
            *summary_columns, same_length_count.alias("repeats")
        )
    )
    candidates = summaries.where(F.col("repeats") >= min_repeats)
    candidate_tracks = assemble_tracks(
        heavy.transform(
            lambda df: df.join(candidates, ["car", "trip_no"], "left_semi")
        ),
        ["trip_no"],
    )
    return trips.union(
        summaries.join(candidate_tracks, summary_columns, "left").select(*trips.columns)
    )


def _mark_trip_starts(passages: DataFrame, max_gap: int) -> Timeline:
    starts_trip = F.coalesce(
        F.col("second") - F.col("prev_second") > max_gap, F.lit(True)
    )
    return (
        build_car_timeline(passages)
        .with_previous("second", "monitor_id")
        .with_columns({"starts_trip": starts_trip})
    )


def _extract_stops(passages: DataFrame, max_gap: int) -> Timeline:
    return (
        _mark_trip_starts(passages, max_gap)
        .where(_is_new_stop())
        .with_columns({"copies": F.lit(1).cast("long")})
    )


def _number_trips(timeline: Timeline) -> Timeline:
    return timeline.running_sum("trip_no", F.col("starts_trip").cast("long"))


def _is_new_stop() -> Column:
    """Flag the first passage of each stop. Consecutive passages at one monitor within a trip count as one stop."""
    return F.col("starts_trip") | (F.col("monitor_id") != F.col("prev_monitor_id"))
