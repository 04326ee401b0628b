"""Hourly traffic forecast per road for a single day."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import hour_of, is_weekend, day_start_seconds
from gantrywatch.operators.filters import filter_time_range
from gantrywatch.scratch import materialize

# Weight of a weekend training day when forecasting a weekday, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.05

# Passage count at which a road's own hourly profile and the citywide profile have equal weight.
_PROFILE_PRIOR_WEIGHT = 100


def hourly_flow_forecast(
    passages: DataFrame, day: datetime.date, training_days: int = 6
) -> DataFrame:
    """Return ``predicted_count`` and ``actual_count`` per road and hour of ``day``, trained on the preceding days.

    The forecast is the road's mean daily traffic times its share for that hour. Days of the same type (weekday
    or weekend) get the most weight, and shares of low-traffic roads are smoothed towards the citywide profile.
    """
    day_start = day_start_seconds(day)
    target_is_weekend = day.weekday() >= 5
    training_dates = (
        day - datetime.timedelta(days=offset) for offset in range(1, training_days + 1)
    )
    weighted_days = sum(
        1 if (date.weekday() >= 5) == target_is_weekend else _OTHER_DAY_TYPE_WEIGHT
        for date in training_dates
    )

    second = F.col("second")
    weight = (
        F.when(second >= day_start, 0.0)
        .when(is_weekend(second) == target_is_weekend, 1.0)
        .otherwise(_OTHER_DAY_TYPE_WEIGHT)
    )
    hourly_counts = materialize(
        filter_time_range(
            passages, day - datetime.timedelta(days=training_days), day, "road_id"
        )
        .groupBy("road_id", hour_of(second).alias("hour"))
        .agg(
            F.sum(weight).alias("trained"),
            F.count_if(second >= day_start).alias("actual_count"),
        )
    )

    road_totals = (
        hourly_counts.groupBy("road_id")
        .agg(F.sum("trained").alias("road_total"))
        .where(F.col("road_total") > 0)
    )
    grid = (
        road_totals.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(
            hourly_counts.groupBy("hour").agg(F.sum("trained").alias("city")),
            "hour",
            "left",
        )
        .join(hourly_counts, ["road_id", "hour"], "left")
        .fillna(0)
    )
    city_share = F.col("city") / F.sum("city").over(Window.partitionBy("road_id"))
    smoothed_share = (F.col("trained") + _PROFILE_PRIOR_WEIGHT * city_share) / (
        F.col("road_total") + _PROFILE_PRIOR_WEIGHT
    )
    predicted = F.col("road_total") / weighted_days * smoothed_share
    return grid.select(
        "road_id", "hour", "actual_count", predicted.alias("predicted_count")
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return the day's passage count, the total absolute error, and the error relative to that count."""
    actual_total = F.sum("actual_count")
    error = F.sum(F.abs(F.col("predicted_count") - F.col("actual_count")))
    return forecast.agg(
        actual_total.alias("passages"),
        error.alias("absolute_error"),
        F.try_divide(error, actual_total).alias("relative_error"),
    )
