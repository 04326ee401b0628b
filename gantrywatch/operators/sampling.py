"""Stratified sampling of cars, proportional to hourly traffic.

Each car gets one hash per hour in which it was seen: the MD5 digest of ``seed|yyyy-MM-dd_HH|car``.
The smallest hashes are selected, so the sample is deterministic across clusters and retries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import HOUR, day_of, floor_to_period, hour_key, hour_of
from gantrywatch.operators.filters import select_detail_columns, filter_valid_time
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.ranking import broadcast_if_small_n, select_rows_within_quota
from gantrywatch.scratch import materialize

DEFAULT_SAMPLE_SIZE = 50
DEFAULT_SEED = 42

# Hashes are bucketed for ranking by this many leading hex digits, giving 256 tiers per hour.
_TIER_DIGITS = 2


def hourly_distinct_cars(passages: DataFrame) -> DataFrame:
    """Return the exact distinct ``car_count`` per hour, keyed by ``hour_start`` in epoch seconds."""
    return (
        _select_car_hours(passages)
        .groupBy("hour_start")
        .agg(F.count_distinct("car").alias("car_count"))
    )


def sample_quotas(
    hourly_counts: DataFrame, sample_size: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Allocate the sample evenly across the days in ``hourly_distinct_cars``, then across hours by traffic.

    Both divisions round down, so the quotas usually sum to somewhat less than ``sample_size``.
    """
    hourly_counts = materialize(hourly_counts)
    day = day_of("hour_start")
    day_total = F.sum("car_count").over(Window.partitionBy(day)).alias("day_total")
    strata = hourly_counts.select(
        day.alias("day"), hour_of("hour_start").alias("hour"), "car_count", day_total
    )
    return _add_quota(strata, hourly_counts, sample_size)


def stratified_sample(
    passages: DataFrame,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each hour's quota of distinct cars, returning ``date``, ``date_hour``, ``draw_no`` and ``car``.

    Counts per hour and tier determine the quotas and the few tiers that contain the smallest hashes. Only
    those tiers are ranked, which avoids shuffling all of an hour's cars to a single task.
    """
    sample_hash = F.md5(
        F.concat_ws("|", F.lit(str(seed)), hour_key("hour_start"), "car")
    )
    tier = F.substring(sample_hash, 1, _TIER_DIGITS).alias("tier")
    tiers = materialize(
        _select_car_hours(passages)
        .distinct()
        .groupBy("hour_start", tier)
        .agg(F.count("*").alias("size"))
    )

    # Each day has few tiers, so all of these windows can share one shuffle by day.
    hour_window = Window.partitionBy("day", "hour_start")
    window_sums = {
        "car_count": F.sum("size").over(hour_window),
        "ahead": F.sum("size").over(hour_window.orderBy("tier")) - F.col("size"),
        "day_total": F.sum("size").over(Window.partitionBy("day")),
    }
    tier_totals = (
        tiers.withColumn("day", day_of("hour_start"))
        .repartition("day")
        .withColumns(window_sums)
    )
    within_quota = _add_quota(tier_totals, tiers, sample_size).where("ahead < quota")
    selected_tiers = broadcast_if_small_n(
        within_quota.select("hour_start", "tier", "ahead", "quota"), sample_size
    )
    candidates = (
        _select_car_hours(passages)
        .select("*", tier)
        .join(selected_tiers, ["hour_start", "tier"])
        .distinct()
    )
    return select_rows_within_quota(
        candidates, ["hour_start"], [sample_hash, "car"]
    ).select(
        day_of("hour_start").cast("string").alias("date"),
        hour_key("hour_start").alias("date_hour"),
        F.col("place").alias("draw_no"),
        "car",
    )


def sampled_details(passages: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each valid-time passage of the sampled cars once, with ``times_drawn`` and ``first_drawn``."""
    sampled_cars = sample.groupBy("car").agg(
        F.count("*").cast("int").alias("times_drawn"),
        F.min("date_hour").alias("first_drawn"),
    )
    return select_detail_columns(
        filter_valid_time(passages.join(broadcast_if_small(sampled_cars), "car")),
        "car",
        "times_drawn",
        "first_drawn",
    )


def get_sampled_passages(
    passages: DataFrame, sample: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``sampled_details`` without the sampling columns.

    ``sample_size`` bounds the row count of ``sample``, so it need not be measured before broadcasting.
    """
    return select_detail_columns(
        filter_valid_time(
            passages.join(
                broadcast_if_small_n(sample.select("car"), sample_size),
                "car",
                "left_semi",
            )
        )
    )


def _select_car_hours(passages: DataFrame) -> DataFrame:
    return filter_valid_time(passages, "car").select(
        floor_to_period("second", HOUR).alias("hour_start"), "car"
    )


def _add_quota(
    strata: DataFrame, active_hours: DataFrame, sample_size: int
) -> DataFrame:
    """Add ``per_day`` and ``quota`` based on ``car_count`` and ``day_total``.

    ``active_hours`` must include every hour with traffic.
    """
    num_days = active_hours.agg(F.size(F.collect_set(day_of("hour_start")))).scalar()
    strata = strata.withColumn(
        "per_day", F.floor(F.try_divide(F.lit(sample_size), num_days))
    )
    quota = F.floor(F.col("car_count") / F.col("day_total") * F.col("per_day"))
    return strata.withColumn("quota", F.least("car_count", quota))
