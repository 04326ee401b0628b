"""Monitor and camera health checks, and monitor rankings by traffic.

A camera is a ``(monitor_id, camera_id)`` pair. It is *normal* if it is registered and recorded a passage,
and *abnormal* if it is registered but silent (no passages). Passages are aggregated per camera before they
are combined with the registry, so busy monitors do not skew any shuffle.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.text import null_if_empty, concat_sorted_distinct
from gantrywatch.operators.filters import (
    filter_valid_date,
    filter_date_range,
    filter_non_empty,
    select_detail_columns,
)
from gantrywatch.operators.ranking import broadcast_if_small_n, top_n_rows
from gantrywatch.scratch import materialize

CAMERA_KEYS = ("monitor_id", "camera_id")


def registered_cameras(registry: DataFrame) -> DataFrame:
    """Return the distinct registry cameras that have both a monitor ID and a camera ID."""
    return filter_non_empty(registry, *CAMERA_KEYS).select(*CAMERA_KEYS).distinct()


def filter_registered_monitors(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the rows whose monitor has a registered camera."""
    return df.join(filter_non_empty(registry, *CAMERA_KEYS), "monitor_id", "left_semi")


def registry_summary(registry: DataFrame) -> DataFrame:
    """Return each monitor's expected cameras as ``camera_ids`` and ``camera_count``."""
    by_monitor = registered_cameras(registry).groupBy("monitor_id")
    return by_monitor.agg(
        concat_sorted_distinct("camera_id").alias("camera_ids"),
        F.count("*").alias("camera_count"),
    )


def passages_per_monitor(passages: DataFrame) -> DataFrame:
    """Count passages per monitor as ``car_count``."""
    return (
        filter_non_empty(passages, "monitor_id")
        .groupBy("monitor_id")
        .agg(F.count("*").alias("car_count"))
    )


def monitor_traffic(passages: DataFrame) -> DataFrame:
    """Return each monitor's area (the maximum ID if there are several), observed cameras and passage count."""
    counts = (
        filter_non_empty(passages, "monitor_id")
        .groupBy(*CAMERA_KEYS, "area_id")
        .count()
    )
    camera_id = null_if_empty("camera_id")
    return counts.groupBy("monitor_id").agg(
        F.max(null_if_empty("area_id")).alias("area_id"),
        concat_sorted_distinct(camera_id).alias("camera_ids"),
        F.size(F.collect_set(camera_id)).cast("long").alias("camera_count"),
        F.sum("count").alias("car_count"),
    )


def camera_status(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every registered or observed camera with its ``registered`` flag and ``car_count``.

    A monitor's passages without a camera ID are counted under a null ``camera_id``.
    """
    observed = filter_non_empty(passages, "monitor_id").select(
        "monitor_id", null_if_empty("camera_id").alias("camera_id")
    )
    registered = filter_non_empty(registry, *CAMERA_KEYS).select(*CAMERA_KEYS)
    combined = observed.withColumn("listed", F.lit(False)).unionByName(
        registered.withColumn("listed", F.lit(True))
    )
    return combined.groupBy(*CAMERA_KEYS).agg(
        F.bool_or("listed").alias("registered"),
        F.count_if(~F.col("listed")).alias("car_count"),
    )


def missing_cameras(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registered cameras with no passages."""
    return (
        camera_status(passages, registry)
        .where(F.col("car_count") == 0)
        .select(*CAMERA_KEYS)
    )


def monitor_health(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per registered monitor with its expected cameras, silent cameras and passage count.

    ``is_normal`` means that no registered camera is silent. ``counts_match`` only compares the observed
    and registered camera counts, so an unregistered camera can mask a silent one in that check.
    """
    is_registered = F.col("registered")
    is_silent = F.col("car_count") == 0
    observed_count = F.count_if(~is_silent & F.col("camera_id").isNotNull())
    health = (
        camera_status(passages, registry)
        .groupBy("monitor_id")
        .agg(
            concat_sorted_distinct(F.when(is_registered, F.col("camera_id"))).alias(
                "expected_ids"
            ),
            concat_sorted_distinct(F.when(is_silent, F.col("camera_id"))).alias(
                "missing_ids"
            ),
            F.count_if(is_registered & ~is_silent).alias("normal_cameras"),
            F.count_if(is_silent).alias("abnormal_cameras"),
            (F.count_if(is_silent) == 0).alias("is_normal"),
            (observed_count == F.count_if(is_registered)).alias("counts_match"),
            F.sum("car_count").alias("car_count"),
        )
    )
    return health.where(F.col("normal_cameras") + F.col("abnormal_cameras") > 0)


def health_summary(health: DataFrame) -> DataFrame:
    """Aggregate ``monitor_health`` into one row, listing silent cameras as ``monitor:cam,cam~monitor:cam``."""
    faults = F.sort_array(
        F.collect_list(
            F.when(~F.col("is_normal"), F.struct("monitor_id", "missing_ids"))
        )
    )
    entries = F.transform(
        faults,
        lambda fault: F.concat_ws(":", fault["monitor_id"], fault["missing_ids"]),
    )
    return health.agg(
        F.count_if("is_normal").alias("normal_monitor_count"),
        _total("normal_cameras").alias("normal_camera_count"),
        F.count_if(~F.col("is_normal")).alias("abnormal_monitor_count"),
        _total("abnormal_cameras").alias("abnormal_camera_count"),
        F.array_join(entries, "~").alias("abnormal_monitor_camera_infos"),
    )


def rank_busiest_monitors(traffic: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` monitors by positive ``car_count``, with their rank as ``place``."""
    with_traffic = traffic.where(F.col("car_count") > 0).select(
        "monitor_id", "car_count"
    )
    return top_n_rows(with_traffic, [F.desc("car_count"), "monitor_id"], n)


def top_monitors(passages: DataFrame, registry: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` busiest registered monitors. Unregistered monitors are excluded regardless of traffic."""
    return rank_busiest_monitors(
        filter_registered_monitors(passages_per_monitor(passages), registry), n
    )


def top_monitor_details(
    passages: DataFrame, ranked_monitors: DataFrame, n: int = 5
) -> DataFrame:
    """Return all passages at ``ranked_monitors`` (at most ``n`` rows), with each monitor's rank and count."""
    return select_detail_columns(
        passages.join(broadcast_if_small_n(ranked_monitors, n), "monitor_id"),
        "place",
        "car_count",
    )


def camera_reconciliation(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return cameras that are only registered ('silent') or only observed ('unregistered_camera' or '..._monitor')."""
    status = (
        F.when(F.col("registered"), F.when(F.col("car_count") == 0, "silent"))
        .when(
            F.bool_or("registered").over(Window.partitionBy("monitor_id")),
            "unregistered_camera",
        )
        .otherwise("unregistered_monitor")
    )
    cameras = camera_status(filter_non_empty(passages, "camera_id"), registry)
    return cameras.select(*CAMERA_KEYS, status.alias("status"), "car_count").where(
        F.col("status").isNotNull()
    )


def daily_camera_traffic(passages: DataFrame) -> DataFrame:
    """Count passages per camera and valid ``date`` (as ``day``) into ``car_count``. Missing IDs form their own groups."""
    counts = passages.groupBy("date", *CAMERA_KEYS).agg(F.count("*").alias("car_count"))
    return filter_valid_date(counts).drop("date")


def daily_monitor_state(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count normal and abnormal registered monitors and cameras for each day with passages.

    Abnormal counts are the registry totals minus the normal counts, which avoids a cross join of days and cameras.
    """
    expected_cameras = registered_cameras(registry).withColumn(
        "expected", F.count("*").over(Window.partitionBy("monitor_id"))
    )
    registry_totals = registered_cameras(registry).agg(
        F.struct(
            F.count("*").alias("cameras"),
            F.count_distinct("monitor_id").alias("monitors"),
        )
    )
    working_count = F.col("working")
    daily_counts = (
        daily_camera_traffic(passages)
        .join(expected_cameras, list(CAMERA_KEYS), "left")
        .groupBy("day", "monitor_id")
        .agg(F.count("expected").alias("working"), F.max("expected").alias("expected"))
        .groupBy("day")
        .agg(
            F.count_if(working_count == F.col("expected")).alias(
                "normal_monitor_count"
            ),
            F.sum(working_count).alias("normal_camera_count"),
            F.count_if(working_count > 0).alias("heard"),
        )
    )
    return daily_counts.withColumn("all", registry_totals.scalar()).select(
        "day",
        "normal_monitor_count",
        "normal_camera_count",
        (F.col("all.monitors") - F.col("normal_monitor_count")).alias(
            "abnormal_monitor_count"
        ),
        (F.col("all.cameras") - F.col("normal_camera_count")).alias(
            "abnormal_camera_count"
        ),
        (F.col("all.monitors") - F.col("heard")).alias("silent_monitor_count"),
    )


def camera_outages(
    passages: DataFrame, registry: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Return each run of consecutive days within the date range on which a registered camera was silent.

    ``monitor_passages`` is the monitor's passage count during the outage; zero suggests a monitor-level failure.
    """
    start_date = datetime.date.fromisoformat(first_day)
    num_days = (datetime.date.fromisoformat(last_day) - start_date).days + 1
    passages_in_range = filter_non_empty(
        filter_date_range(passages, first_day, last_day), "monitor_id"
    )
    traffic = materialize(
        daily_camera_traffic(passages_in_range).withColumn(
            "day", F.datediff("day", F.lit(start_date))
        )
    )
    active_days = traffic.groupBy(*CAMERA_KEYS).agg(
        F.sort_array(F.collect_list("day")).alias("active")
    )
    monitor_days = (
        traffic.groupBy("monitor_id", "day")
        .agg(F.sum("car_count").alias("car_count"))
        .groupBy("monitor_id")
        .agg(F.collect_list(F.struct("day", "car_count")).alias("monitor_days"))
    )

    # An outage is a gap between two active days, or between an active day and a boundary of the date range.
    active_offsets = F.coalesce("active", F.array().cast("array<int>"))
    gaps = F.zip_with(
        F.array_prepend(active_offsets, -1),
        F.array_append(active_offsets, num_days),
        lambda prev_day, next_day: F.struct(
            (prev_day + 1).alias("start"), (next_day - 1).alias("end")
        ),
    )
    cameras = registered_cameras(registry).join(active_days, list(CAMERA_KEYS), "left")
    outages = cameras.select(*CAMERA_KEYS, F.inline(gaps)).where(
        F.col("start") <= F.col("end")
    )

    outage_days = F.filter(
        "monitor_days", lambda entry: entry["day"].between(F.col("start"), F.col("end"))
    )
    monitor_passages = F.aggregate(
        outage_days["car_count"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return outages.join(monitor_days, "monitor_id", "left").select(
        *CAMERA_KEYS,
        F.date_add(F.lit(start_date), "start").alias("first_day"),
        F.date_add(F.lit(start_date), "end").alias("last_day"),
        (F.col("end") - F.col("start") + 1).alias("days"),
        F.coalesce(monitor_passages, F.lit(0)).alias("monitor_passages"),
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
