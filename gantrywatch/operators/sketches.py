"""Approximate aggregations using mergeable sketches.

Each input split builds one bounded-size sketch per group, and only sketches are shuffled, so a heavily
skewed group costs no more than any other. Distinct car counts use theta sketches: exact up to 4,096 cars,
within about 1.6% above that, and unaffected by row order or duplicates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.times import hour_of
from gantrywatch.operators.filters import (
    filter_valid_date,
    filter_non_empty,
    filter_valid_time,
)
from gantrywatch.operators.speed import filter_valid_speed

# Each car sketch retains 2 ** 12 hashes (32 KB).
_LOG_SKETCH_SIZE = 12

SPEED_QUANTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def approx_distinct_cars(passages: DataFrame) -> DataFrame:
    """Count passages and estimate distinct cars per monitor and ``date``."""
    grouped = filter_non_empty(passages, "date", "monitor_id", "car").groupBy(
        "date", "monitor_id"
    )
    return grouped.agg(
        F.count("*").alias("car_count"),
        F.theta_sketch_estimate(_car_sketch()).alias("approx_cars"),
    )


def daily_road_sketches(passages: DataFrame) -> DataFrame:
    """Build one ``sketch`` of cars per road and day, to be stored and merged later."""
    return (
        filter_valid_date(passages, "road_id", "car")
        .groupBy("road_id", "day")
        .agg(_car_sketch().alias("sketch"))
    )


def approx_range_cars(sketches: DataFrame, window_days: int = 3) -> DataFrame:
    """Estimate each road's distinct cars over a trailing window of ``window_days``, for each day with traffic.

    Requires only the output of ``daily_road_sketches``.
    """
    exploded = sketches.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy("road_id", F.date_add("day", "lag").alias("day")).agg(
        F.count("*").cast("int").alias("days_with_data"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _LOG_SKETCH_SIZE)).alias(
            "approx_cars"
        ),
        F.min("lag").alias("lag"),
    )
    return windows.where(F.col("lag") == 0).drop("lag")


def approx_area_overlap(passages: DataFrame) -> DataFrame:
    """Estimate the union and intersection of cars for each ``date`` and pair of areas with traffic.

    The self-join runs only on sketches, one per area and date, and produces one result row per pair.
    """
    sketches = (
        filter_non_empty(passages, "date", "area_id", "car")
        .groupBy("date", "area_id")
        .agg(_car_sketch())
    )
    sketches_a, sketches_b = (
        sketches.toDF("date", f"area_{side}", f"cars_{side}") for side in "ab"
    )
    pairs = sketches_a.join(sketches_b, "date").where(F.col("area_a") < F.col("area_b"))
    return pairs.select(
        "date",
        "area_a",
        "area_b",
        F.theta_sketch_estimate(
            F.theta_union("cars_a", "cars_b", _LOG_SKETCH_SIZE + 1)
        ).alias("approx_either"),
        F.theta_sketch_estimate(F.theta_intersection("cars_a", "cars_b")).alias(
            "approx_both"
        ),
    )


def approx_speed_quantiles(passages: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate p15, p50 and p85 speed per road and hour of the day, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx("speed", list(SPEED_QUANTILES.values()), accuracy)
    grouped = filter_valid_time(filter_valid_speed(passages), "road_id").groupBy(
        "road_id", hour_of("second").alias("hour")
    )
    quantile_cols = (
        F.get(quantiles, index).alias(name)
        for index, name in enumerate(SPEED_QUANTILES)
    )
    return grouped.agg(F.count("*").alias("car_count"), *quantile_cols)


def approx_heavy_cars(
    passages: DataFrame, min_share: float = 0.02, min_road_count: int = 200
) -> DataFrame:
    """Find heavy hitters: cars with about ``min_share`` or more of a road's passages.

    Uses one frequent-items sketch per road, with an error below a quarter of ``min_share``. Every car that
    reaches ``min_share`` is therefore reported, and no car below half of it is.
    """
    # A frequent-items sketch with m entries has an error of at most 3.5 / m of the stream length.
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    top_k = F.call_function(
        "approx_top_k",
        F.col("car"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    by_road = filter_non_empty(passages, "road_id", "car").groupBy("road_id")
    roads = by_road.agg(F.count("*").alias("road_count"), top_k.alias("top"))
    candidates = roads.where(F.col("road_count") >= min_road_count).select(
        "road_id", "road_count", F.inline("top").alias("car", "approx_count")
    )
    heavy_hitters = candidates.where(
        F.col("approx_count") >= F.col("road_count") * (0.75 * min_share)
    )
    return heavy_hitters.select("road_id", "car", "road_count", "approx_count")


def _car_sketch() -> Column:
    return F.theta_sketch_agg("car", _LOG_SKETCH_SIZE)
