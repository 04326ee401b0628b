"""Speed statistics for traffic passing the monitors."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.measures import (
    SPEED_BAND_LOWER_BOUNDS,
    HIGH_SPEED,
    SPEED_BANDS,
    parse_measured_speed,
    parse_speed,
    speed_band,
)
from gantrywatch.functions.times import QUARTER_HOUR, day_of, floor_to_period, hour_of
from gantrywatch.operators.filters import (
    filter_non_empty,
    select_detail_columns,
    filter_valid_time,
)
from gantrywatch.operators.ranking import (
    SortOrder,
    broadcast_if_small_n,
    exact_percentiles,
    numbered,
    top_n_per_group,
    top_n_rows,
)

SPEED_WINDOW = ("window_start", "window_end", "monitor_id")


def filter_valid_speed(passages: DataFrame) -> DataFrame:
    """Keep passages with a valid, non-negative speed, and cast ``speed`` to an integer."""
    return passages.where(parse_measured_speed("speed").isNotNull()).withColumn(
        "speed", F.col("speed").try_cast("int")
    )


def speed_profile(
    passages: DataFrame, lower_bounds: Sequence[int] = SPEED_BAND_LOWER_BOUNDS
) -> DataFrame:
    """Count each monitor's passages by speed band; ``unbanded`` counts negative, missing and invalid speeds."""
    speeds = filter_non_empty(passages, "monitor_id").select(
        "monitor_id", parse_speed("speed").alias("speed")
    )
    by_monitor = speeds.withColumn("band", speed_band("speed", lower_bounds)).groupBy(
        "monitor_id"
    )
    band_counts = (
        F.count_if(F.col("band") == name).alias(name) for name in SPEED_BANDS
    )
    return by_monitor.agg(
        *band_counts, F.count_if(F.col("band").isNull()).alias("unbanded")
    )


def ranked_speed_profile(profile: DataFrame) -> DataFrame:
    """Rank the monitors of a ``speed_profile`` in ``place`` by their band counts, fastest band first."""
    return numbered(profile, _speed_rank_order())


def top_speed_monitors(profile: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` monitors of ``ranked_speed_profile``."""
    return top_n_rows(profile, _speed_rank_order(), n)


def top_passages_by_speed(
    passages: DataFrame, top_monitors: DataFrame, n: int = 5, per_monitor: int = 10
) -> DataFrame:
    """Return the fastest passages at each of ``top_monitors`` (at most ``n`` rows), with a numeric ``speed``."""
    candidates = (
        passages.join(broadcast_if_small_n(top_monitors, n), "monitor_id", "left_semi")
        .withColumn("speed", parse_speed("speed"))
        .where(F.col("speed").isNotNull())
    )
    order = [F.desc("speed"), "action_time", "car", "camera_id", "road_id", "date"]
    return select_detail_columns(
        top_n_per_group(candidates, ["monitor_id"], order, per_monitor),
        "monitor_id",
        "place",
    )


def speed_percentiles(passages: DataFrame) -> DataFrame:
    """Compute each monitor's exact 15th, 50th and 85th percentile of measured speed, plus the mean and maximum."""
    summary = exact_percentiles(
        filter_valid_speed(filter_non_empty(passages, "monitor_id")),
        ["monitor_id"],
        "speed",
        {"p15": 15, "p50": 50, "p85": 85},
        F.sum("frequency").alias("car_count"),
        (F.sum(F.col("speed") * F.col("frequency")) / F.sum("frequency")).alias(
            "avg_speed"
        ),
        F.max("speed").alias("max_speed"),
    )
    return summary.select(
        "monitor_id", "car_count", "avg_speed", "p15", "p50", "p85", "max_speed"
    )


def usual_speeds(passages: DataFrame) -> DataFrame:
    """Compute ``median_speed`` per monitor and ``hour`` of the day, using the lower median for even counts."""
    readings = filter_valid_time(filter_valid_speed(passages), "monitor_id").withColumn(
        "hour", hour_of("second")
    )
    return exact_percentiles(
        readings, ["monitor_id", "hour"], "speed", {"median_speed": 50}
    )


def repeat_speeders(
    passages: DataFrame, speed_threshold: int = HIGH_SPEED, min_days: int = 3
) -> DataFrame:
    """Return the cars that reach ``speed_threshold`` on at least ``min_days`` days, each with its fastest passage.

    Reads with the same car, monitor and second are deduplicated into one offence.
    """
    offences = (
        filter_valid_time(
            passages.where(parse_speed("speed") >= speed_threshold), "car", "monitor_id"
        )
        .groupBy("car", "monitor_id", "second")
        .agg(F.max(parse_speed("speed")).alias("speed"))
    )
    car_stats = offences.groupBy("car").agg(
        F.size(F.collect_set(day_of("second"))).alias("days"),
        F.count("*").alias("offences"),
        F.min(
            F.struct(
                (-F.col("speed")).alias("slowness"), "second", "monitor_id", "speed"
            )
        ).alias("worst"),
    )
    return car_stats.where(F.col("days") >= min_days).select(
        "car",
        "days",
        "offences",
        F.col("worst.speed").alias("top_speed"),
        F.timestamp_seconds("worst.second").alias("top_time"),
        F.col("worst.monitor_id").alias("top_monitor_id"),
    )


def congestion_episodes(
    passages: DataFrame, speed_threshold: int = 30, min_passages: int = 3
) -> DataFrame:
    """Find each monitor's runs of consecutive 15-minute intervals with a mean speed below ``speed_threshold``."""
    congested = (
        filter_valid_time(filter_valid_speed(passages), "monitor_id")
        .groupBy("monitor_id", floor_to_period("second", QUARTER_HOUR).alias("quarter"))
        .agg(F.count("*").alias("cars"), F.sum("speed").alias("speed_sum"))
        .where(
            (F.col("cars") >= min_passages)
            & (F.col("speed_sum") < F.col("cars") * speed_threshold)
        )
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("monitor_id").orderBy("quarter"))
        .cast("long")
    )
    episodes = congested.withColumn(
        "episode", F.col("quarter") - row_number * QUARTER_HOUR
    )
    return (
        episodes.groupBy("monitor_id", "episode")
        .agg(
            F.timestamp_seconds(F.min("quarter")).alias("start_time"),
            F.timestamp_seconds(F.max("quarter") + QUARTER_HOUR).alias("end_time"),
            F.sum("cars").alias("car_count"),
            (F.sum("speed_sum") / F.sum("cars")).alias("avg_speed"),
        )
        .drop("episode")
    )


def sliding_speed(
    readings: DataFrame,
    time_column: str,
    window_seconds: int = 60,
    slide_seconds: int = 10,
) -> DataFrame:
    """Compute each monitor's passage count and integer average speed over sliding windows.

    ``readings`` must have ``monitor_id``, a numeric ``speed`` and the timestamp ``time_column``.
    """
    return summed_windows(
        compute_window_partials(readings, time_column, window_seconds, slide_seconds)
    )


def compute_window_partials(
    readings: DataFrame,
    time_column: str,
    window_seconds: int = 60,
    slide_seconds: int = 10,
) -> DataFrame:
    """Compute the partial counts and sums for ``sliding_speed``.

    Readings are pre-aggregated into non-overlapping panes, so only the pane totals are replicated across windows.
    """
    pane = F.timestamp_seconds(
        floor_to_period(
            F.unix_seconds(time_column), math.gcd(window_seconds, slide_seconds)
        )
    ).alias("pane")
    panes = readings.groupBy(pane, "monitor_id").agg(
        F.count("*").alias("car_count"), F.sum("speed").alias("speed_sum")
    )
    windowed = panes.select(
        "*", F.window("pane", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    )
    bounds = "window.start AS window_start", "window.end AS window_end"
    return windowed.selectExpr(
        *bounds,
        "monitor_id",
        "car_count",
        "speed_sum",
        "speed_sum div car_count AS avg_speed",
    )


def summed_windows(parts: DataFrame) -> DataFrame:
    """Merge partial counts and sums into one ``sliding_speed`` row per window and monitor."""
    totals = parts.groupBy(*SPEED_WINDOW).agg(
        *(F.sum(name).alias(name) for name in ("car_count", "speed_sum"))
    )
    return totals.withColumn("avg_speed", F.expr("speed_sum div car_count"))


def _speed_rank_order() -> SortOrder:
    return [*(F.desc(band) for band in SPEED_BANDS), "monitor_id"]
