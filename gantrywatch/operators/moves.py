"""Moves (a car's transitions between consecutive monitors) and derived link, area and plate metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import HOUR, floor_to_period
from gantrywatch.operators.filters import filter_non_empty, filter_valid_time
from gantrywatch.operators.ranking import exact_medians, exact_percentiles
from gantrywatch.operators.timeline import Timeline, build_car_timeline
from gantrywatch.operators.trips import TRIP_GAP

LINK_KEYS = ("from_monitor", "to_monitor")


def steps(passages: DataFrame) -> Timeline:
    """Pair each passage (``to_monitor``) with the same car's previous one (``from_monitor``, ``from_second``).

    ``seconds`` is the elapsed time. ``is_move`` is true if the monitor changes, the elapsed time is positive,
    and both passages belong to the same trip.
    """
    elapsed_seconds = F.col("second") - F.col("prev_second")
    columns = {
        "from_second": F.col("prev_second"),
        "from_monitor": F.col("prev_monitor_id"),
        "to_monitor": F.col("monitor_id"),
        "seconds": elapsed_seconds,
        "is_move": (F.col("prev_monitor_id") != F.col("monitor_id"))
        & elapsed_seconds.between(1, TRIP_GAP),
    }
    return (
        build_car_timeline(passages)
        .with_previous("second", "monitor_id")
        .with_columns(columns)
    )


def extract_moves(passages: DataFrame) -> DataFrame:
    """Return the ``steps`` that are moves.

    ``came_from`` is the origin of the car's previous move if this move continues it, and '' otherwise.
    """
    with_prev_move = (
        steps(passages)
        .where(F.col("is_move"))
        .with_previous("second", *LINK_KEYS)
        .rows()
    )
    dwell_seconds = F.col("from_second") - F.col("prev_second")
    is_continuation = (F.col("prev_to_monitor") == F.col("from_monitor")) & (
        dwell_seconds <= TRIP_GAP
    )
    came_from = F.when(is_continuation, F.col("prev_from_monitor")).otherwise("")
    return with_prev_move.select(
        "car", "from_second", *LINK_KEYS, "seconds", came_from.alias("came_from")
    )


def links(passages: DataFrame) -> DataFrame:
    """Return the observed road network as directed monitor pairs with their number of ``moves``."""
    return (
        steps(passages)
        .rows()
        .where("is_move")
        .groupBy(*LINK_KEYS)
        .agg(F.count("*").alias("moves"))
    )


def link_travel_times(passages: DataFrame) -> DataFrame:
    """Return the ``links`` with their share of the origin's outgoing moves and their median and p90 travel times."""
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    moves = steps(passages).rows().where("is_move")
    travel_times = exact_percentiles(
        moves, LINK_KEYS, "seconds", percentiles, F.sum("frequency").alias("moves")
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_monitor"))
    return travel_times.select(*LINK_KEYS, "moves", share.alias("share"), *percentiles)


def monitor_clock_offsets(passages: DataFrame, min_moves: int = 5) -> DataFrame:
    """Estimate how many seconds each monitor's clock is ahead, and count the ``neighbours`` used for the estimate.

    A clock that is ahead inflates inbound travel times and deflates outbound ones. Half the difference of the two
    medians is the offset relative to one neighbour, which requires ``min_moves`` moves in each direction. The result
    is the median of these offsets, or null if no neighbour qualifies.
    """
    moves = steps(passages).rows().where("is_move")
    travel_times = (
        exact_medians(moves, LINK_KEYS, "seconds")
        .where(F.col("total") >= min_moves)
        .select(*LINK_KEYS, "median")
    )
    bidirectional_links = travel_times.toDF("neighbour", "monitor_id", "inward").join(
        travel_times.toDF("monitor_id", "neighbour", "outward"),
        ["monitor_id", "neighbour"],
    )
    median_offset = F.median((F.col("inward") - F.col("outward")) / 2).alias(
        "offset_seconds"
    )
    offsets = bidirectional_links.groupBy("monitor_id").agg(
        F.count("*").cast("int").alias("neighbours"), median_offset
    )
    monitors = (
        filter_valid_time(passages, "car", "monitor_id").select("monitor_id").distinct()
    )
    return monitors.join(offsets, "monitor_id", "left").fillna(0, ["neighbours"])


def area_crossings(passages: DataFrame) -> DataFrame:
    """Count moves between areas, and their distinct cars, by area pair and hour of arrival."""
    crossings = _find_area_changes(passages).where(F.col("gap").between(1, TRIP_GAP))
    return crossings.groupBy(
        F.timestamp_seconds(floor_to_period("second", HOUR)).alias("hour_start"),
        F.col("prev_area_id").alias("from_area"),
        F.col("area_id").alias("to_area"),
    ).agg(F.count("*").alias("crossings"), F.count_distinct("car").alias("cars"))


def cloned_plate_suspects(
    passages: DataFrame, min_travel_seconds: int = 30
) -> DataFrame:
    """Return plates that changed area implausibly fast, which suggests a cloned or misread plate."""
    conflicts = _find_area_changes(passages).where(F.col("gap") < min_travel_seconds)
    return conflicts.groupBy("car").agg(
        F.count("*").alias("conflicts"),
        F.min("gap").alias("min_gap_seconds"),
        F.timestamp_seconds(F.min("second")).alias("first_time"),
        F.timestamp_seconds(F.max("second")).alias("last_time"),
    )


def _find_area_changes(passages: DataFrame) -> DataFrame:
    """Return passages whose monitor and area both differ from the car's previous passage, ``gap`` seconds earlier."""
    timeline = build_car_timeline(filter_non_empty(passages, "area_id"), "area_id")
    pairs = timeline.with_previous("second", "monitor_id", "area_id").rows()
    is_area_change = (F.col("monitor_id") != F.col("prev_monitor_id")) & (
        F.col("area_id") != F.col("prev_area_id")
    )
    return pairs.where(is_area_change).withColumn(
        "gap", F.col("second") - F.col("prev_second")
    )
