"""Car location analysis: frequent stay locations, area occupancy and monitor selection for roadside checks."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import HOUR, QUARTER_HOUR, day_of, floor_to_period
from gantrywatch.operators.filters import filter_non_empty, filter_valid_time
from gantrywatch.operators.moves import steps
from gantrywatch.operators.trips import TRIP_GAP
from gantrywatch.scratch import materialize

MIN_STAY_SECONDS = 4 * HOUR

_SELECTION_SCHEMA = "struct<place: int, monitor_id: string, cars: bigint, new_cars: bigint, covered_share: double>"


def car_stay_places(
    passages: DataFrame, min_stay_seconds: int = MIN_STAY_SECONDS
) -> DataFrame:
    """Return the monitor that most often precedes each car's 'day' stays, and likewise its 'night' stays.

    A stay is a gap of at least ``min_stay_seconds`` between passages, and counts as 'night' if it crosses midnight.
    Ties go to the most recently used location.
    """
    stay_kind = (
        F.when(day_of("from_second") == day_of("second"), "day")
        .otherwise("night")
        .alias("kind")
    )

    def get_top_locations(stays: DataFrame) -> DataFrame:
        stay_counts = stays.groupBy(
            "car", stay_kind, F.col("from_monitor").alias("monitor_id")
        ).agg(
            F.count("*").alias("stays"),
            F.timestamp_seconds(F.max("from_second")).alias("last_start"),
        )
        most_frequent = F.max(F.struct("stays", "last_start", "monitor_id")).alias(
            "usual"
        )
        return stay_counts.groupBy("car", "kind").agg(
            most_frequent, F.sum("stays").alias("all_stays")
        )

    top_locations = (
        steps(passages)
        .where(F.col("seconds") >= min_stay_seconds)
        .summarize(get_top_locations)
    )
    return top_locations.select(
        "car",
        "kind",
        "usual.monitor_id",
        "usual.stays",
        "usual.last_start",
        "all_stays",
    )


def area_occupancy(
    passages: DataFrame,
    interval_seconds: int = QUARTER_HOUR,
    timeout_seconds: int = TRIP_GAP,
) -> DataFrame:
    """Count the ``cars`` in each area at clock-aligned snapshots, and how many ``entered`` since the previous one.

    A car stays in the area of its latest passage for ``timeout_seconds``. Only its last passage before each snapshot
    matters, so even a heavily skewed plate has few rows after the first aggregation.
    """
    snapshot_time = F.col("at")
    latest = F.max("latest").alias("latest")
    valid_passages = filter_valid_time(passages, "car", "area_id").withColumn(
        "latest", F.struct("second", "area_id")
    )
    latest_per_interval = valid_passages.groupBy(
        "car",
        floor_to_period(F.col("second") + interval_seconds - 1, interval_seconds).alias(
            "at"
        ),
    ).agg(latest)
    locations = (
        latest_per_interval.repartition("car")
        .withColumn(
            "at",
            F.explode(
                F.sequence(
                    snapshot_time,
                    snapshot_time + timeout_seconds,
                    F.lit(interval_seconds),
                )
            ),
        )
        .where(snapshot_time - F.col("latest.second") <= timeout_seconds)
        .groupBy("car", "at")
        .agg(F.max("latest")["area_id"].alias("area_id"))
    )
    car_window = Window.partitionBy("car").orderBy("at")
    stayed = (
        F.lag(snapshot_time).over(car_window) == snapshot_time - interval_seconds
    ) & (F.lag("area_id").over(car_window) == F.col("area_id"))
    by_area = locations.withColumn("stayed", stayed).groupBy(
        F.timestamp_seconds(snapshot_time).alias("at_time"), "area_id"
    )
    return by_area.agg(
        F.count("*").alias("cars"),
        (F.count("*") - F.count_if("stayed")).alias("entered"),
    )


def interception_monitors(
    passages: DataFrame, max_monitors: int = 20, pool_size: int = 63
) -> DataFrame:
    """Select up to ``max_monitors`` monitors by greedy maximum coverage, each adding the most ``new_cars``.

    One pass over the passages supports several selections. It takes a pool of at most 63 monitors with the highest
    marginal gain and counts cars by the bitmask of pool monitors that saw them. Selection continues on these counts
    while the best candidate beats the best monitor outside the pool, whose gain can only have decreased since.
    """
    visits = (
        filter_non_empty(passages, "car", "monitor_id")
        .select("car", "monitor_id")
        .distinct()
    )
    visits, selected = materialize(visits), {}
    while len(selected) < max_monitors and (
        ranking := _rank_by_marginal_gain(visits, list(selected)).take(pool_size + 1)
    ):
        _select_greedily(
            ranking[:pool_size], ranking[pool_size:], visits, selected, max_monitors
        )

    total_cars = visits.select("car").distinct().count()
    covered_cars = 0
    rows = []
    for rank, (monitor_id, (cars, new_cars)) in enumerate(selected.items(), 1):
        covered_cars += new_cars
        rows.append(
            F.struct(
                *map(
                    F.lit, (rank, monitor_id, cars, new_cars, covered_cars / total_cars)
                )
            ).cast(_SELECTION_SCHEMA)
        )
    return passages.sparkSession.range(1).select(
        F.inline(F.array(*rows).cast(f"array<{_SELECTION_SCHEMA}>"))
    )


def _rank_by_marginal_gain(visits: DataFrame, selected: list[str]) -> DataFrame:
    """Rank monitors by the number of uncovered cars they would add, dropping those that add none."""
    covered_cars = (
        visits.where(F.col("monitor_id").isin(selected))
        .select("car", F.lit(True).alias("met"))
        .distinct()
    )
    by_monitor = visits.join(covered_cars, "car", "left").groupBy("monitor_id")
    counts = by_monitor.agg(
        F.count("*").alias("cars"), F.count_if(F.col("met").isNull()).alias("new_cars")
    )
    return counts.where("new_cars > 0").orderBy(F.desc("new_cars"), "monitor_id")


def _select_greedily(
    pool: list[Row],
    outside_pool: list[Row],
    visits: DataFrame,
    selected: dict[str, tuple[int, int]],
    max_monitors: int,
) -> None:
    """Add monitors from ``pool`` to ``selected`` in place, mapping each to its total and newly covered car counts."""
    monitor_masks = F.create_map(
        *(
            F.lit(value)
            for bit, row in enumerate(pool)
            for value in (row.monitor_id, 1 << bit)
        )
    )
    is_selected = F.col("monitor_id").isin(list(selected))
    monitor_mask = monitor_masks[F.col("monitor_id")].cast("long")
    cars = visits.where(is_selected | monitor_mask.isNotNull()).groupBy("car")
    cars = cars.agg(
        F.bit_or(monitor_mask).alias("seen_at"), F.bool_or(is_selected).alias("met")
    )
    mask_counts = materialize(cars.where("NOT met").groupBy("seen_at").count())

    gains, selected_mask = [row.new_cars for row in pool], 0
    while len(selected) < max_monitors:
        if selected_mask:
            gains = (
                mask_counts.where(~_seen_at_any(selected_mask))
                .agg(*map(_count_cars_with_bit, range(len(pool))))
                .first()
            )
        neg_gain, monitor_id, bit = min(
            (-gains[bit], row.monitor_id, bit) for bit, row in enumerate(pool)
        )
        if not neg_gain or any(
            (-other.new_cars, other.monitor_id) < (neg_gain, monitor_id)
            for other in outside_pool
        ):
            return
        selected[monitor_id] = pool[bit].cars, -neg_gain
        selected_mask |= 1 << bit


def _seen_at_any(mask: int) -> Column:
    return F.col("seen_at").bitwiseAND(mask) != 0


def _count_cars_with_bit(bit: int) -> Column:
    return F.expr(f"coalesce(sum(count * getbit(seen_at, {bit})), 0)")
