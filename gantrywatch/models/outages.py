"""Imputation of hourly traffic counts for days on which a monitor was down."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import day_of, hour_of
from gantrywatch.operators.filters import filter_time_range
from gantrywatch.operators.moves import LINK_KEYS, links
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.scratch import materialize

_HOUR_KEYS = ["day", "hour"]

# Weight of a weekend day when estimating a weekday, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.3

# Expected passage counts at which a monitor's own history gets half weight, per day type and per hour.
_DAY_PRIOR_WEIGHT = 30
_HOUR_PRIOR_WEIGHT = 4

# Upstream and downstream monitors mostly see the same cars, so their summed surplus is discounted.
_NEIGHBOUR_WEIGHT = 0.7


def outage_flow_estimates(
    passages: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return hourly ``estimated_count`` and ``actual_count`` for each monitor's 'silent' and 'held_out' days.

    A day with passages is held out if the monitor id ends in the day's last digit. It is estimated as if it had no
    data, to evaluate the model. Other days with passages are 'known'; monitors with no known day are omitted.

    The estimate is the monitor's baseline for that hour, scaled by citywide traffic at the time, plus its share of
    the neighbouring monitors' deviations from their own baselines.
    """
    sightings = filter_time_range(
        passages, start_date, end_date, "monitor_id"
    ).withColumn("day", day_of("second"))
    counts = materialize(
        sightings.groupBy("monitor_id", "day", hour_of("second").alias("hour")).count()
    )
    monitors = materialize(counts.select("monitor_id").distinct())
    grid_size = monitors.count() * ((end_date - start_date).days + 1) * 24
    hourly_counts = materialize(
        _densify_hourly_counts(
            counts, _build_hourly_grid(monitors, start_date, end_date), grid_size
        )
    )
    hourly_counts = materialize(
        _add_baseline_counts(
            repartition_by_size(
                _add_expected_counts(hourly_counts), grid_size, "monitor_id"
            )
        )
    )
    surplus = _estimate_surplus_from_neighbours(
        hourly_counts, links(sightings.where(~_is_held_out()).drop("second")), grid_size
    )
    outage_hours = hourly_counts.where(F.col("kind") != "known").join(
        surplus, ["monitor_id", *_HOUR_KEYS], "left"
    )
    estimate = F.greatest(
        F.col("usual") + _NEIGHBOUR_WEIGHT * F.coalesce("surplus", F.lit(0.0)),
        F.lit(0.0),
    )
    return outage_hours.select(
        "monitor_id",
        *_HOUR_KEYS,
        "kind",
        "actual_count",
        estimate.alias("estimated_count")
    )


def estimate_error(estimates: DataFrame) -> DataFrame:
    """Return the held-out passage count, the total absolute error, and the error relative to that count."""
    actual_total = F.sum("actual_count")
    error = F.sum(F.abs(F.col("estimated_count") - F.col("actual_count")))
    return estimates.where(F.col("kind") == "held_out").agg(
        actual_total.alias("passages"),
        error.alias("absolute_error"),
        F.try_divide(error, actual_total).alias("relative_error"),
    )


def _is_held_out() -> Column:
    return F.col("monitor_id").endswith((F.dayofmonth("day") % 10).cast("string"))


def _if_known(value: Column) -> Column:
    return F.when(F.col("kind") == "known", value)


def _build_hourly_grid(
    monitors: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    monitor_days = monitors.withColumn(
        "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    return monitor_days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def _densify_hourly_counts(
    counts: DataFrame, grid: DataFrame, grid_size: int
) -> DataFrame:
    """Zero-fill missing hours for monitors with a known day, and add ``level``, their mean count over known hours."""
    combined = repartition_by_size(
        grid.unionByName(counts, allowMissingColumns=True), grid_size, "monitor_id"
    )
    dense_counts = combined.groupBy(grid.columns).agg(F.max("count").alias("count"))
    is_silent = F.count("count").over(Window.partitionBy("monitor_id", "day")) == 0
    kind = (
        F.when(is_silent, "silent").when(_is_held_out(), "held_out").otherwise("known")
    )
    hourly_counts = dense_counts.select(
        *grid.columns,
        kind.alias("kind"),
        F.coalesce("count", F.lit(0)).alias("actual_count")
    )
    mean_count = F.avg(_if_known(F.col("actual_count"))).over(
        Window.partitionBy("monitor_id")
    )
    return hourly_counts.withColumn("level", mean_count).where(
        F.col("level").isNotNull()
    )


def _add_expected_counts(hourly_counts: DataFrame) -> DataFrame:
    """Add ``expected``: the monitor's mean count scaled by that hour's traffic factor across all known monitors."""
    traffic_factor = F.try_divide(
        F.sum(_if_known(F.col("actual_count"))), F.sum(_if_known(F.col("level")))
    )
    city_factors = hourly_counts.groupBy(_HOUR_KEYS).agg(
        F.coalesce(traffic_factor, F.lit(1.0)).alias("rhythm")
    )
    return hourly_counts.join(F.broadcast(city_factors), _HOUR_KEYS).withColumn(
        "expected", F.col("level") * F.col("rhythm")
    )


def _add_baseline_counts(hourly_counts: DataFrame) -> DataFrame:
    """Add the baseline ``usual``: the expected count, corrected using the monitor's other known days."""

    def sum_other_days(column: str, *keys: str) -> Column:
        def sum_known(*day_keys: Column | str) -> Column:
            total = F.sum(_if_known(F.col(column))).over(
                Window.partitionBy("monitor_id", *keys, *day_keys)
            )
            return F.coalesce(total, F.lit(0.0))

        day_type_total = sum_known(F.weekday("day") >= 5)
        return (
            day_type_total
            - sum_known("day")
            + _OTHER_DAY_TYPE_WEIGHT * (sum_known() - day_type_total)
        )

    def correction_factor(prior: Column, weight: int, *keys: str) -> Column:
        return (sum_other_days("actual_count", *keys) + weight * prior) / (
            sum_other_days("expected", *keys) + weight
        )

    day_type_factor = correction_factor(F.lit(1.0), _DAY_PRIOR_WEIGHT)
    return hourly_counts.withColumn(
        "usual",
        F.col("expected")
        * correction_factor(day_type_factor, _HOUR_PRIOR_WEIGHT, "hour"),
    )


def _estimate_surplus_from_neighbours(
    hourly_counts: DataFrame, link_counts: DataFrame, grid_size: int
) -> DataFrame:
    """Estimate each monitor's hourly ``surplus`` from known neighbours' residuals, weighted by its share of their cars."""
    directions = (
        F.struct(F.col(src).alias("monitor_id"), F.col(dst).alias("neighbour"))
        for src, dst in (LINK_KEYS, LINK_KEYS[::-1])
    )
    edges = link_counts.select(F.inline(F.array(*directions)), "moves")
    outage_days = hourly_counts.where(
        (F.col("kind") != "known") & (F.col("hour") == 0)
    ).select("monitor_id", "day")
    monitor_total = F.sum("actual_count").over(Window.partitionBy("monitor_id"))
    residual_per_move = (
        (F.col("actual_count") - F.col("usual")) / monitor_total
    ).alias("per_move")
    known_hours = repartition_by_size(
        hourly_counts.where(F.col("kind") == "known"), grid_size, "monitor_id"
    )
    join_keys = ["neighbour", "day"]
    residuals = known_hours.select(
        F.col("monitor_id").alias("neighbour"), *_HOUR_KEYS, residual_per_move
    )
    joined = repartition_by_size(
        outage_days.join(edges, "monitor_id"), grid_size, *join_keys
    ).join(repartition_by_size(residuals, grid_size, *join_keys), join_keys)
    return joined.groupBy("monitor_id", *_HOUR_KEYS).agg(
        F.sum(F.col("per_move") * F.col("moves")).alias("surplus")
    )
