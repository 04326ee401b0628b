"""Tracks: the monitors that each car passed, in time order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.times import parse_time
from gantrywatch.operators.filters import filter_monitors, filter_valid_time
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.timeline import (
    Timeline,
    build_car_timeline,
    build_cohort_timeline,
)

# Maximum number of passages per track chunk.
TRACK_CHUNK_SIZE = 500


def assemble_tracks(
    timeline: Timeline, group_by: Sequence[str] = (), separator: str = ","
) -> DataFrame:
    """Aggregate passages in time order into one row per car and ``group_by`` key.

    The columns are ``start`` and ``end`` (seconds), ``origin``, ``destination``, ``passage_count``, the ``last``
    passage, the arrays ``monitors`` and ``seconds``, and the string ``track``; Spark prunes unused ones. A skewed
    plate's track is sorted and formatted per slice, so the final aggregation only concatenates partial results.
    """
    keys = ("car", *group_by)

    def aggregate_stops(df: DataFrame, stops: Column, *extra_keys: str) -> DataFrame:
        aggregated = df.groupBy(*keys, *extra_keys).agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.sum("copies").alias("passage_count"),
            F.max(F.struct(*timeline.order)).alias("last"),
            stops.alias("stops"),
        )
        monitors = F.col("stops.monitor_id")
        track_columns = {
            "origin": F.element_at(monitors, 1),
            "destination": F.element_at(monitors, -1),
            "monitors": monitors,
            "seconds": F.col("stops.second"),
            "track": F.array_join(monitors, separator),
        }
        return aggregated.withColumns(track_columns).drop("stops")

    def collect_in_slice_order(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("slice", column)))[column]

    stop = F.struct("second", "monitor_id")
    light_tracks = aggregate_stops(timeline.light, F.sort_array(F.collect_list(stop)))
    if timeline.heavy is None:
        return light_tracks
    stop_counts = F.sort_array(
        F.collect_list(
            F.struct(stop.alias("stop"), F.col("copies").cast("int").alias("copies"))
        )
    )
    expanded_stops = F.flatten(
        F.transform(
            stop_counts, lambda entry: F.array_repeat(entry["stop"], entry["copies"])
        )
    )
    heavy_tracks = (
        aggregate_stops(timeline.heavy, expanded_stops, "slice")
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("passage_count").alias("passage_count"),
            F.max("last").alias("last"),
            F.min_by("origin", "slice").alias("origin"),
            F.max_by("destination", "slice").alias("destination"),
            F.flatten(collect_in_slice_order("monitors")).alias("monitors"),
            F.flatten(collect_in_slice_order("seconds")).alias("seconds"),
            F.array_join(collect_in_slice_order("track"), separator).alias("track"),
        )
    )
    return light_tracks.unionByName(heavy_tracks)


def car_tracks(passages: DataFrame, separator: str = "->") -> DataFrame:
    """Return each car's full ``track`` and ``passage_count``. Duplicate rows and repeated monitors are retained."""
    return assemble_tracks(build_car_timeline(passages), separator=separator).select(
        "car", "passage_count", "track"
    )


def timed_tracks(passages: DataFrame) -> DataFrame:
    """Return each car's ``monitors`` in order, with ``offsets`` in seconds since its first passage."""
    return _format_timed_tracks(assemble_tracks(build_car_timeline(passages)))


def sampled_tracks(passages: DataFrame) -> DataFrame:
    """Return one comma-separated ``track`` per car, with the ``date`` column of its last passage."""
    return assemble_tracks(build_car_timeline(passages, "date")).select(
        "last.date", "car", "track"
    )


def cars_at_monitor(passages: DataFrame, monitor_id: str) -> DataFrame:
    """Return the distinct cars that passed the given monitor with a valid timestamp."""
    return (
        filter_valid_time(filter_monitors(passages, [monitor_id]), "car")
        .select("car")
        .distinct()
    )


def cohort_passages(passages: DataFrame, monitor_id: str) -> DataFrame:
    """Return all passages, at any time, of the cars that passed the given monitor."""
    cohort = broadcast_if_small(cars_at_monitor(passages, monitor_id))
    return passages.join(cohort, "car", "left_semi").select(*passages.columns)


def cohort_tracks(
    passages: DataFrame, monitor_id: str, separator: str = "->"
) -> DataFrame:
    """Return the full tracks of the cars that passed the given monitor."""
    timeline = build_cohort_timeline(
        passages,
        (F.col("monitor_id") == monitor_id) & parse_time("action_time").isNotNull(),
    )
    return assemble_tracks(timeline, separator=separator).select(
        "car", "passage_count", "track"
    )


def passage_gaps(passages: DataFrame) -> DataFrame:
    """Return each passage with its position in the car's track, the previous monitor and the gap in seconds."""
    with_running_count = build_car_timeline(passages).running_sum(
        "through", F.col("copies")
    )
    is_duplicate = F.col("copy_no") > 0
    return (
        with_running_count.with_previous("second", "monitor_id")
        .unfolded()
        .select(
            "car",
            (F.col("through") - F.col("copies") + F.col("copy_no") + 1).alias("seq"),
            "monitor_id",
            F.timestamp_seconds("second").alias("passed_at"),
            F.when(is_duplicate, F.col("monitor_id"))
            .otherwise(F.col("prev_monitor_id"))
            .alias("prev_monitor_id"),
            F.when(is_duplicate, 0)
            .otherwise(F.col("second") - F.col("prev_second"))
            .alias("gap_seconds"),
        )
    )


def track_pieces(passages: DataFrame, chunk_size: int = TRACK_CHUNK_SIZE) -> DataFrame:
    """Return ``timed_tracks`` in consecutive chunks of ``chunk_size`` passages, to bound row size for skewed plates."""
    chunk_no = (F.floor((F.col("seq") - 1) / chunk_size) + 1).alias("piece_no")
    stop = F.struct("seq", "monitor_id", F.unix_seconds("passed_at").alias("second"))
    chunks = (
        passage_gaps(passages)
        .groupBy("car", chunk_no)
        .agg(F.sort_array(F.collect_list(stop)).alias("stops"))
    )
    seconds = F.col("stops.second")
    time_columns = {
        "start": F.array_min(seconds),
        "end": F.array_max(seconds),
        "seconds": seconds,
    }
    return _format_timed_tracks(
        chunks.withColumns({**time_columns, "monitors": F.col("stops.monitor_id")}),
        "piece_no",
    )


def _format_timed_tracks(tracks: DataFrame, *keys: str) -> DataFrame:
    return tracks.select(
        "car",
        *keys,
        F.timestamp_seconds("start").alias("first_time"),
        F.timestamp_seconds("end").alias("last_time"),
        "monitors",
        F.transform("seconds", lambda second: second - F.col("start")).alias("offsets"),
    )
