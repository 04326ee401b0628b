"""Detect faulty cameras by scoring anomalies in their daily traffic.

A zero count alone is weak evidence: a camera on a quiet lane has days without traffic, and a road closure affects
every camera at its monitor. Each camera's observed counts are therefore compared with its expected counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.operators.health import (
    CAMERA_KEYS,
    daily_camera_traffic,
    registered_cameras,
)
from gantrywatch.scratch import materialize

# Relative day-to-day variation of a healthy camera, in addition to Poisson noise.
_NORMAL_VARIATION = 0.1

# Smoothing pseudo-count: neighbours with a baseline of this many cars get 50% weight in a camera's expected count.
_NEIGHBOUR_PRIOR_WEIGHT = 10


def camera_fault_scores(
    passages: DataFrame, registry: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per registered camera with its ``fault_score``, ``verdict`` and worst day.

    A camera's daily baseline comes from its history; without any, it is imputed from the other cameras at its
    monitor, or else from the whole city. Every day on which any monitor has data is scored. The baseline is scaled
    by that day's city-wide traffic level, estimated from those monitors, and by the road's level, estimated from the
    camera's neighbours. The score is the largest deviation from this expected count, in standard deviations, with
    all zero-count days pooled; ``silent_days`` counts those on which a car was expected. For scores at or above
    ``threshold``, the verdict gives the fault type:

    * 'dead': the camera never recorded anything;
    * 'monitor_down': neither the camera nor its neighbours recorded anything;
    * 'silent': the camera recorded nothing while its neighbours did;
    * 'low' or 'high': its count was far below or above the expected count.
    """
    camera_days = _build_camera_day_grid(passages, registry)
    observed = F.col("car_count")
    baseline = F.col("usual")
    monitor_day_window = Window.partitionBy("monitor_id", "day")
    neighbour_observed, neighbour_baseline = (
        F.sum(col).over(monitor_day_window) - col for col in (observed, baseline)
    )
    monitor_down = (observed == 0) & (neighbour_observed == 0)
    road_factor = (neighbour_observed + _NEIGHBOUR_PRIOR_WEIGHT) / (
        neighbour_baseline + _NEIGHBOUR_PRIOR_WEIGHT
    )
    expected = F.when(monitor_down, baseline).otherwise(baseline * road_factor)
    with_expected = camera_days.withColumns(
        {"monitor_down": monitor_down, "expected": expected}
    )

    # A day is anomalous only if it deviates from both the historical baseline and the neighbour-adjusted count.
    deviation = F.least(
        _deviance_residual(observed, F.col("expected")),
        _deviance_residual(observed, baseline),
    )
    camera_stats = with_expected.groupBy(*CAMERA_KEYS).agg(
        F.sum(observed).alias("car_count"),
        F.count_if((observed == 0) & (F.round(baseline) > 0))
        .cast("int")
        .alias("silent_days"),
        F.sum(F.when(observed == 0, F.col("expected"))).alias("missed"),
        F.max(
            F.struct(
                deviation.alias("deviation"),
                "day",
                "car_count",
                "expected",
                "monitor_down",
            )
        ).alias("worst"),
    )

    score = F.greatest("worst.deviation", _deviance_residual(F.lit(0), F.col("missed")))
    verdict = (
        F.when(score < threshold, "ok")
        .when(observed == 0, "dead")
        .when(F.col("worst.monitor_down"), "monitor_down")
        .when(F.col("worst.car_count") == 0, "silent")
        .when(F.col("worst.car_count") < F.col("worst.expected"), "low")
        .otherwise("high")
    )
    return camera_stats.select(
        *CAMERA_KEYS,
        score.alias("fault_score"),
        verdict.alias("verdict"),
        "car_count",
        "silent_days",
        F.col("worst.day").alias("worst_day"),
        F.col("worst.car_count").alias("worst_day_count"),
        F.col("worst.expected").alias("worst_day_expected"),
    )


def _build_camera_day_grid(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per registered camera and day, with its ``car_count`` and day-adjusted baseline (``usual``)."""
    traffic = materialize(daily_camera_traffic(passages))
    daily_counts = traffic.join(
        traffic.groupBy("day").agg(F.sum("car_count").alias("city")), "day"
    )
    baselines = _compute_daily_baseline(daily_counts, CAMERA_KEYS)
    cameras = materialize(
        registered_cameras(registry).join(baselines, list(CAMERA_KEYS), "left")
    )

    monitor_mean = F.avg("typical").over(Window.partitionBy("monitor_id"))
    city_median = cameras.agg(F.percentile_approx("typical", 0.5)).scalar()
    day_factors = (
        _compute_day_factors(daily_counts)
        .agg(F.collect_list(F.struct("day", "level")))
        .scalar()
    )
    grid_columns = {
        "typical": F.coalesce("typical", monitor_mean, city_median, F.lit(0.0)),
        "calendar": day_factors,
    }
    grid = cameras.withColumns(grid_columns).select(
        *CAMERA_KEYS, "typical", F.inline("calendar")
    )
    grid = grid.withColumn("usual", F.col("typical") * F.col("level"))
    return grid.join(traffic, [*CAMERA_KEYS, "day"], "left").fillna(0, ["car_count"])


def _compute_daily_baseline(daily_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the median count over days with traffic, weighted by city-wide traffic to down-weight spurious dates."""
    return daily_counts.groupBy(*keys).agg(
        F.percentile("car_count", 0.5, F.col("city")).alias("typical")
    )


def _compute_day_factors(daily_counts: DataFrame) -> DataFrame:
    """Return each day's traffic relative to baseline, as the median over monitors with data so outages are ignored.

    A monitor only appears on days with at least one passage, so its first passage is subtracted to avoid selection
    bias. A date with only a few misdated rows therefore gets level 0.
    """
    monitor_counts = daily_counts.groupBy("monitor_id", "day", "city").agg(
        F.sum("car_count").alias("car_count")
    )
    with_baseline = monitor_counts.join(
        _compute_daily_baseline(monitor_counts, ["monitor_id"]), "monitor_id"
    )
    ratio = (F.col("car_count") - 1) / F.greatest(F.col("typical") - 1, F.lit(1))
    return with_baseline.groupBy("day").agg(
        F.percentile(ratio, 0.5, F.ceil(F.sqrt("typical"))).alias("level")
    )


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the absolute Poisson deviance residual, scaled for overdispersion from day-to-day variation."""
    deviance = 2 * (
        F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))
        - (observed - expected)
    )
    return F.sqrt(
        F.greatest(deviance, F.lit(0.0)) / (1 + expected * _NORMAL_VARIATION**2)
    )
