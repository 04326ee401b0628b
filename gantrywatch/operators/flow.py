"""Traffic volume aggregations by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.measures import parse_measured_speed
from gantrywatch.functions.text import null_if_empty
from gantrywatch.functions.times import DAY, HOUR, MINUTE, day_of, floor_to_period
from gantrywatch.operators.filters import (
    filter_valid_date,
    filter_non_empty,
    filter_valid_time,
)
from gantrywatch.operators.sizing import repartition_by_size

# Rollup level names, indexed by the number of non-null location columns (area, road, monitor).
ROLLUP_LEVELS = ("city", "area", "road", "monitor")

CAR_DAY_KEYS = ("date", "monitor_id", "car")


def flow_rollup(passages: DataFrame) -> DataFrame:
    """Roll up passage count, exact distinct cars and mean measured speed by city, area, road and monitor.

    Pre-aggregating by car lets each level count distinct cars with a plain ``count``, and distributes the
    single city-level group across all tasks.
    """
    location_cols = ("area_id", "road_id", "monitor_id")
    readings = filter_non_empty(passages, *location_cols).select(
        *location_cols,
        null_if_empty("car").alias("car"),
        parse_measured_speed("speed").alias("speed")
    )
    grouping_sets = [
        ["car", *location_cols[:depth]] for depth in range(len(ROLLUP_LEVELS))
    ]
    per_car = readings.groupingSets(grouping_sets, "car", *location_cols).agg(
        F.count("*").alias("passages"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speeds"),
    )
    totals = per_car.groupBy(*location_cols).agg(
        F.sum("passages").alias("car_count"),
        F.count("car").alias("distinct_cars"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
    )
    level = F.lit(list(ROLLUP_LEVELS))[
        F.array_size(F.array_compact(F.array(*location_cols)))
    ]
    return totals.select(level.alias("level"), "*")


def flow_surges(passages: DataFrame, min_count: int = 50, factor: int = 2) -> DataFrame:
    """Return the days on which a monitor's traffic exceeded ``factor`` times its median over the previous three days."""
    counts = (
        filter_non_empty(passages, "monitor_id")
        .groupBy("date", "monitor_id")
        .agg(F.count("*").alias("car_count"))
    )
    baseline_window = (
        Window.partitionBy("monitor_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-3, -1)
    )
    with_baseline = (
        filter_valid_date(counts)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("car_count").over(baseline_window))
        )
        .where(F.array_size("earlier") == 3)
        .select(
            "monitor_id", "day", "car_count", F.get("earlier", 1).alias("usual_count")
        )
    )
    count = F.col("car_count")
    baseline = F.col("usual_count")
    return with_baseline.where(
        (count >= min_count) & (count > baseline * factor)
    ).withColumn("ratio", count / baseline)


def monitor_peak_hour(passages: DataFrame) -> DataFrame:
    """Return the busiest 60-minute window per monitor and day, aligned to 5 minutes. The earliest wins ties.

    The earliest peak window either starts at midnight or ends with a non-empty slot, so only those
    windows are evaluated.
    """
    step = 5 * MINUTE
    slots = (
        filter_valid_time(passages, "monitor_id")
        .groupBy("monitor_id", floor_to_period("second", step).alias("slot"))
        .count()
    )
    trailing_hour = (
        Window.partitionBy("monitor_id", "midnight")
        .orderBy("slot")
        .rangeBetween(step - HOUR, 0)
    )
    rolling_counts = slots.withColumn(
        "midnight", floor_to_period("slot", DAY)
    ).withColumns(
        {
            "start": F.greatest("midnight", F.col("slot") + step - HOUR),
            "cars": F.sum("count").over(trailing_hour),
        }
    )
    daily_peaks = rolling_counts.groupBy("monitor_id", "midnight").agg(
        F.max(F.struct("cars", (-F.col("start")).alias("earliness"), "start")).alias(
            "peak"
        ),
        F.sum("count").alias("day_count"),
    )
    return daily_peaks.select(
        "monitor_id",
        day_of("midnight").alias("day"),
        F.timestamp_seconds("peak.start").alias("peak_start"),
        F.col("peak.cars").alias("peak_count"),
        "day_count",
        (F.col("peak.cars") / F.col("day_count")).alias("peak_share"),
    )


def new_and_returning_cars(passages: DataFrame) -> DataFrame:
    """Count distinct cars per area and day: total, new, returning, and also seen the previous day."""
    by_area_and_car = filter_valid_date(passages, "area_id", "car").groupBy(
        "area_id", "car"
    )
    visits = by_area_and_car.agg(F.sort_array(F.collect_set("day")).alias("days"))
    visit_days = visits.select("*", F.posexplode("days").alias("n", "day"))
    is_new = F.col("n") == 0
    return visit_days.groupBy("area_id", "day").agg(
        F.count("*").alias("cars"),
        F.count_if(is_new).alias("new_cars"),
        F.count_if(~is_new).alias("returning_cars"),
        F.count_if(F.datediff("day", F.get("days", F.col("n") - 1)) == 1).alias(
            "from_day_before"
        ),
    )


def to_sightings(passages: DataFrame, late: bool) -> DataFrame:
    """Project passages with a date and monitor to the sighting key and a ``late`` flag, replacing nulls with ''."""
    identity_cols = ["camera_id", "car", "action_time"]
    sightings = filter_non_empty(passages, "date", "monitor_id").select(
        "date", "monitor_id", *identity_cols
    )
    return sightings.fillna("", identity_cols).withColumn("late", F.lit(late))


def count_sightings_per_car(sightings: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Count distinct and late-only sightings per date, monitor and car in the output of ``to_sightings``.

    Duplicates are rare, so the raw rows (about ``estimated_rows``) are shuffled once for both aggregations.
    """
    partitioned = repartition_by_size(sightings, estimated_rows, *CAR_DAY_KEYS)
    deduplicated = partitioned.groupBy(*CAR_DAY_KEYS, "camera_id", "action_time").agg(
        F.every("late").alias("late")
    )
    return deduplicated.groupBy(*CAR_DAY_KEYS).agg(
        F.count("*").alias("sightings"), F.count_if("late").alias("late_sightings")
    )


def daily_flow(per_car: DataFrame) -> DataFrame:
    """Sum ``count_sightings_per_car`` by date and monitor, and count all cars and those seen only in late rows."""
    has_plate = F.col("car") != ""
    return per_car.groupBy("date", "monitor_id").agg(
        F.sum("sightings").alias("sightings"),
        F.count_if(has_plate).alias("cars"),
        F.sum("late_sightings").alias("late_sightings"),
        F.count_if(has_plate & (F.col("late_sightings") == F.col("sightings"))).alias(
            "late_cars"
        ),
    )
