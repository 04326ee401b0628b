"""Type casting, time keys and data quality checks for raw passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions import times
from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.functions.lines import (
    filter_accepted,
    apply_validation_checks,
    split_lines,
)
from gantrywatch.functions.measures import parse_speed
from gantrywatch.functions.text import is_present, null_if_empty, zero_pad
from gantrywatch.operators.filters import filter_non_empty, filter_valid_time
from gantrywatch.operators.ranking import exact_percentiles
from gantrywatch.operators.timeline import build_car_timeline
from gantrywatch.schemas import PASSAGE_FIELDS

# Zero-padded width of each id column.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}

# Fields required for a valid passage, in the order in which validation failures are reported.
REQUIRED_FIELDS = ("date", "monitor_id", "car", "action_time", "speed")

# A message that arrives more than this many seconds after its passage is late.
LATE_AFTER_SECONDS = 120


def cast_passages(raw: DataFrame, day: Column | None = None) -> DataFrame:
    """Cast ``date``, ``action_time`` and ``speed`` to their types; empty and invalid values become null.

    ``reject_reason`` names the first required field that is null after casting. ``day`` overrides the
    default expression for parsing ``date``.
    """
    typed = with_columns_no_pushdown(
        raw.withColumns(
            {field: null_if_empty(field) for field in (*ID_WIDTHS, "car", "road_id")}
        ),
        date=times.parse_day("date") if day is None else day,
        action_time=F.timestamp_seconds(times.parse_time("action_time")),
        speed=parse_speed("speed"),
    )
    return apply_validation_checks(
        typed, **{field: F.col(field).isNotNull() for field in REQUIRED_FIELDS}
    )


def normalize_passages(raw: DataFrame) -> DataFrame:
    """Apply ``cast_passages``, also accepting ``yyyyMMdd`` dates, and zero-pad short ids."""
    typed = cast_passages(
        raw, day=F.coalesce(times.parse_day("date"), times.parse_day_key("date"))
    )
    return typed.withColumns(
        {field: zero_pad(field, width) for field, width in ID_WIDTHS.items()}
    )


def add_time_keys(passages: DataFrame) -> DataFrame:
    """Add the timestamp and its day, hour, minute and five-minute keys, dropping passages with an invalid time."""
    time_columns = {
        "passed_at": F.timestamp_seconds("second"),
        "date_key": times.day_key("second"),
        "date_hour": times.hour_key("second"),
        "minute_key": times.minute_key("second"),
        "range_time": times.range_key("second"),
    }
    return filter_valid_time(passages).withColumns(time_columns).drop("second")


def quality_report(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Count rows per monitor that are duplicates, malformed, stored under the wrong date or in an unknown area.

    Rows without a monitor are grouped under null. A row can fail several checks.
    """
    distinct_rows = (
        passages.groupBy(*PASSAGE_FIELDS)
        .agg(F.count("*").alias("copies"))
        .withColumn("monitor_id", null_if_empty("monitor_id"))
        .withColumn("time_ok", times.parse_time("action_time").isNotNull())
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    metrics = {
        "row_count": F.sum("copies"),
        "extra_copies": F.sum(F.col("copies") - 1),
        "missing_car": count_rows_where(~is_present("car")),
        "bad_time": count_rows_where(~F.col("time_ok")),
        "bad_speed": count_rows_where(parse_speed("speed").isNull()),
        "misfiled": count_rows_where(
            F.col("time_ok")
            & ~F.col("date").eqNullSafe(F.substring("action_time", 1, 10))
        ),
    }
    by_area = distinct_rows.groupBy("monitor_id", "area_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    known_areas = (
        filter_non_empty(areas, "area_id")
        .select("area_id", F.lit(True).alias("known"))
        .distinct()
    )
    unknown_area = F.sum(F.when(F.col("known"), 0).otherwise(F.col("row_count"))).alias(
        "unknown_area"
    )
    by_monitor = by_area.join(known_areas, "area_id", "left").groupBy("monitor_id")
    return by_monitor.agg(*(F.sum(name).alias(name) for name in metrics), unknown_area)


def collapse_double_reads(passages: DataFrame, max_gap: int = 5) -> DataFrame:
    """Sessionize reads into one row per visit: a car's reads at one monitor with gaps of at most ``max_gap`` seconds."""
    reads = build_car_timeline(passages, "camera_id", "speed").regrouped(
        ["monitor_id"], ["second", "camera_id", "speed"]
    )
    is_same_visit = F.col("second") - F.col("prev_second") <= max_gap
    visits = reads.with_previous("second").running_max(
        "visit", F.when(is_same_visit, None).otherwise(F.col("second"))
    )
    return visits.summarize(_summarize_visits)


def feed_lateness(
    messages: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarize the delay in seconds from passage to message arrival per monitor. Negative delays indicate clock skew."""
    delay = F.col("delay")
    frequency = F.col("frequency")
    delays = filter_valid_time(
        filter_accepted(split_lines(messages)), "monitor_id"
    ).withColumn("delay", F.unix_seconds("arrived_at") - F.col("second"))
    summary = exact_percentiles(
        delays,
        ["monitor_id"],
        "delay",
        {"p50_delay": 50, "p99_delay": 99},
        F.sum(frequency).alias("messages"),
        F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("early"),
        F.sum(F.when(delay > late_after, frequency).otherwise(0)).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    return summary.select(
        "monitor_id", "messages", "early", "late", "p50_delay", "p99_delay", "max_delay"
    )


def _summarize_visits(reads: DataFrame) -> DataFrame:
    by_camera = reads.groupBy(
        "car", "monitor_id", "visit", null_if_empty("camera_id").alias("camera_id")
    ).agg(
        F.max("second").alias("second"),
        F.sum("copies").alias("reads"),
        F.max(parse_speed("speed")).alias("speed"),
    )
    return by_camera.groupBy(
        "car", "monitor_id", F.timestamp_seconds("visit").alias("first_time")
    ).agg(
        F.timestamp_seconds(F.max("second")).alias("last_time"),
        F.sum("reads").alias("read_count"),
        F.count("camera_id").alias("camera_count"),
        F.max("speed").alias("top_speed"),
    )
