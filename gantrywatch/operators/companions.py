"""Exact detection of cars that travel together, without an all-pairs join at busy monitors.

Two cars *co-occur* when they pass the same monitor within a few seconds. A *shared day* is one on which they
co-occur at several monitors, and *companions* are cars with several shared days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import DAY, MINUTE, floor_to_period
from gantrywatch.operators.filters import filter_valid_time
from gantrywatch.operators.graphs import connected_components
from gantrywatch.operators.joins import BloomKeyFilter, prepare_lookup_table
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.operators.timeline import Timeline, build_car_timeline
from gantrywatch.scratch import materialize

# A cell (one time bucket at one monitor) with more cars than this is a hotspot, e.g. an expressway or a stuck clock.
# Its cars are not paired there, which bounds the pairs per sighting regardless of traffic density.
SWAMPED_CARS = 8

# Number of monitor-days ranked by density; the rest follow within their day, ordered by id. The ordering
# does not affect the result.
_RANKED_MONITOR_DAYS = 100_000

# Width in cells of the time spans used as join keys, so that few sightings are replicated into a second span.
_SPAN_CELLS = 4

# Maximum number of a car-day's cells to attach to each of its pairs. Placeholder plate readings exceed this.
_CARRIED_PLACES = 256

# Approximate size, in rows, of one car-day's cell array. Only affects the partition count.
_ROWS_PER_DAY = 10

_PLACE = ["day", "monitor_id", "cell"]
_TWO_DAYS = ["first", "later"]


def companion_cars(
    passages: DataFrame,
    max_gap: int = 5,
    min_monitors: int = 3,
    min_days: int = 2,
    swamped_cars: int = SWAMPED_CARS,
) -> DataFrame:
    """Find car pairs with at least ``min_days`` shared days, and count those days and their co-occurrence monitors.

    Candidates come from prefix filtering, with each day's monitors ordered by density. If two cars co-occur at
    ``min_monitors`` monitors, both passed ``min_monitors - 1`` denser monitors than the least dense of these. Each
    car can therefore skip that many of its densest monitors, which account for nearly all chance co-occurrences,
    without losing a true pair. The few candidates are then verified at all monitors by direct lookup.

    Cars in a hotspot at one of the remaining monitors are not paired there. Companions are found on another shared
    day unless that is a hotspot too, so hotspot pairs are only generated for cars that share two hotspots.
    The number of such pairs arising by chance is quadratic in traffic volume, so they only become candidates
    if they are close in enough cells on both days.
    """
    # A passage just after midnight can still co-occur with one from the previous day.
    day = F.explode(
        F.array_distinct(
            F.array(
                floor_to_period("second", DAY),
                floor_to_period(F.col("second") - max_gap, DAY),
            )
        )
    )
    timeline = build_car_timeline(passages).with_columns({"day": day})
    size = timeline.size
    density = F.broadcast(
        materialize(
            _estimate_monitor_density(
                filter_valid_time(passages, "monitor_id").withColumn("day", day), size
            )
        )
    )
    sightings = materialize(
        _prepare_distinct_sightings(timeline, density, min_monitors)
    )

    prefix_sightings = sightings.where("quiet").withColumn(
        "cell", _time_bucket(max_gap)
    )
    cell_counts = (
        repartition_by_size(prefix_sightings.select(_PLACE), size, *_PLACE)
        .groupBy(_PLACE)
        .count()
    )
    hotspots = prepare_lookup_table(
        cell_counts.where((F.col("count") > swamped_cars) & (min_days > 1))
    )
    if hotspots.isEmpty():
        candidates = _count_shared_days(
            prefix_sightings, prefix_sightings, size, max_gap, "car < other"
        ).where(F.col("days") >= min_days)
    else:
        in_hotspot = F.col("count").isNotNull() & ~F.col("heavy")
        flagged_sightings = prefix_sightings.join(hotspots, _PLACE, "left").withColumn(
            "swamped", in_hotspot
        )
        hotspot_stays = materialize(
            _find_hotspot_stays(flagged_sightings, size, max_gap)
        )
        repeat_pairs = _find_repeat_hotspot_pairs(
            hotspot_stays, max_gap, swamped_cars * _SPAN_CELLS**2
        )
        close_pairs = _filter_close_on_both_days(
            materialize(repeat_pairs), sightings, size, max_gap, min_monitors
        )
        candidates = _find_candidate_pairs(
            flagged_sightings, hotspot_stays, size, max_gap, min_days
        ).union(close_pairs)

    shared_days = _count_shared_monitors(
        materialize(candidates), sightings, max_gap
    ).where(F.col("monitors") >= min_monitors)
    pairs = shared_days.groupBy("car_a", "car_b").agg(
        F.count("*").cast("int").alias("shared_days"),
        F.sum("monitors").alias("monitor_days"),
    )
    return pairs.where(F.col("shared_days") >= min_days)


def convoy_groups(companions: DataFrame) -> DataFrame:
    """Label each car with the smallest plate and the size of its connected component of ``companion_cars`` pairs."""
    members = connected_components(companions.select("car_a", "car_b"))
    convoys = members.groupBy("component").agg(
        F.min("node").alias("convoy"), F.count("*").alias("convoy_size")
    )
    return members.join(convoys, "component").select(
        F.col("node").alias("car"), "convoy", "convoy_size"
    )


def _estimate_monitor_density(rows: DataFrame, size: int) -> DataFrame:
    """Return the densest monitor-days with a ``crowding`` score that scales with their number of co-occurrences."""
    minutes = rows.select(
        "day", "monitor_id", floor_to_period("second", MINUTE).alias("minute")
    )
    minute_counts = (
        repartition_by_size(minutes, size, *minutes.columns)
        .groupBy(minutes.columns)
        .count()
    )
    monitor_days = minute_counts.groupBy("day", "monitor_id").agg(
        F.sum(F.pow("count", 2)).alias("crowding")
    )
    return monitor_days.orderBy(F.desc("crowding"), "day", "monitor_id").limit(
        _RANKED_MONITOR_DAYS
    )


def _prepare_distinct_sightings(
    timeline: Timeline, density: DataFrame, min_monitors: int
) -> DataFrame:
    """Return the sightings of car-days with enough monitors, flagged ``quiet`` except at the car's densest monitors.

    A skewed (``heavy``) plate's day is too large to rank in one task, so it skips no monitor. This can only add candidates.
    """
    columns = ["car", "day", "monitor_id", "second"]
    rank_window = Window.partitionBy("car", "day").orderBy(
        F.desc("crowding"), "monitor_id"
    )
    full_day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed = (
        timeline.light.select(*columns)
        .distinct()
        .join(density, ["day", "monitor_id"], "left")
        .withColumn("quiet", F.dense_rank().over(rank_window) >= min_monitors)
        .withColumn("enough_monitors", F.bool_or("quiet").over(full_day_window))
        .where("enough_monitors")
        .select(*columns, "quiet", F.lit(False).alias("heavy"))
    )
    return (
        non_skewed
        if timeline.heavy is None
        else non_skewed.union(timeline.heavy.select(*columns, F.lit(True), F.lit(True)))
    )


def _find_hotspot_stays(
    prefix_sightings: DataFrame, size: int, max_gap: int
) -> DataFrame:
    """Collect each car's hotspot ``stays`` (one per monitor and span), their cells, and their day count as ``credit``."""
    stay_keys = ["day", "monitor_id", "span"]
    hotspot_sightings = repartition_by_size(
        prefix_sightings.where("swamped"), size, "car"
    ).withColumn("span", _span("second", max_gap))
    time_bounds = F.min("second").alias("since"), F.max("second").alias("until")
    stays = hotspot_sightings.groupBy("car", *stay_keys).agg(
        *time_bounds, *_occupied_and_reachable_cells(max_gap)
    )
    return stays.groupBy("car").agg(
        F.size(F.collect_set("day")).alias("credit"),
        F.collect_list(F.struct(*stay_keys, "since", "until")).alias("stays"),
        *(
            F.flatten(F.collect_list(column)).alias(column)
            for column in ("places", "reach")
        ),
    )


def _find_candidate_pairs(
    prefix_sightings: DataFrame,
    hotspot_stays: DataFrame,
    size: int,
    max_gap: int,
    min_days: int,
) -> DataFrame:
    """Find pairs that co-occur outside hotspots and reach ``min_days``, or could reach it through shared hotspots."""
    car_hotspots = hotspot_stays.select("car", "credit", "reach")
    other_hotspots = hotspot_stays.selectExpr(
        "car AS other", "credit AS other_credit", "places"
    )
    pairs = _count_shared_days(
        prefix_sightings.where("NOT swamped"),
        prefix_sightings,
        size,
        max_gap,
        "car != other",
    )
    for join_key, lookup in (("other", other_hotspots), ("car", car_hotspots)):
        pairs = repartition_by_size(pairs, size, join_key).join(
            repartition_by_size(lookup, size, join_key), join_key, "left"
        )
    max_hotspot_days = F.when(
        F.arrays_overlap("reach", "places"), F.least("credit", "other_credit")
    ).otherwise(0)
    return pairs.where(F.col("days") + max_hotspot_days >= min_days).select(
        "car", "other"
    )


def _find_repeat_hotspot_pairs(
    hotspot_stays: DataFrame, max_gap: int, block_size: int
) -> DataFrame:
    """Find car pairs whose stays co-occur on two days, returned as ``first`` and ``later``.

    The join key is a hash of both spans. Skewed keys are salted into blocks to spread them across tasks.
    """

    def build_stay_pairs(car_column: str, padding: int) -> DataFrame:
        stay_pairs = hotspot_stays.withColumn("first", F.explode("stays")).withColumn(
            "later", F.explode("stays")
        )
        stay_pairs = stay_pairs.where("first.day < later.day")
        key_columns = []
        offsets = []
        for stay in _TWO_DAYS:
            bounds, span_column = {
                "since": F.col(stay).since - padding,
                "until": F.col(stay).until + padding,
            }, f"{stay}_span"
            stay_pairs = stay_pairs.withColumn(
                span_column, _explode_spans(*bounds.values(), max_gap)
            )
            key_columns += [f"{stay}.day", f"{stay}.monitor_id", span_column]
            offsets += [
                (second - F.col(span_column)).alias(f"{car_column}_{stay}_{bound}")
                for bound, second in bounds.items()
            ]
        days = (F.col(stay).day.alias(stay) for stay in _TWO_DAYS)
        return stay_pairs.select(
            F.col("car").alias(car_column),
            F.xxhash64(*key_columns).alias("key"),
            *offsets,
            *days,
        )

    size = int(hotspot_stays.agg(F.sum(F.pow(F.size("stays"), 2))).first()[0] or 0)
    join_keys = ["key", "block"]
    right = build_stay_pairs("other", 0)
    left = build_stay_pairs("car", max_gap).drop(*_TWO_DAYS)
    block_counts = (
        repartition_by_size(right.select("key"), size, "key")
        .groupBy("key")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    skewed_keys = prepare_lookup_table(block_counts.where("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    right = (
        right.join(skewed_keys, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("other"), num_blocks))
        .drop("blocks")
    )
    left = left.join(skewed_keys, "key", "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    pairs = repartition_by_size(left.drop("blocks"), size, *join_keys).join(
        repartition_by_size(right, size, *join_keys).hint("shuffle_hash"), join_keys
    )
    for stay in _TWO_DAYS:
        pairs = pairs.where(
            f"car_{stay}_since <= other_{stay}_until AND other_{stay}_since <= car_{stay}_until"
        )
    return pairs.where("car < other").select("car", "other", *_TWO_DAYS)


def _filter_close_on_both_days(
    pairs: DataFrame, sightings: DataFrame, size: int, max_gap: int, min_cells: int
) -> DataFrame:
    """Keep pairs that could co-occur in at least ``min_cells`` cells on both their ``first`` and ``later`` day.

    Each pair remains one row and is joined only to the cells of those days. Pairs that share both days are never
    dropped. A day with more than ``_CARRIED_PLACES`` cells also passes and is left to the exact count.
    """
    estimated_rows = pairs.count() * _ROWS_PER_DAY
    pair_keys = ["car", "other"]
    if not estimated_rows:
        return pairs.select(pair_keys)
    car_days = pairs.withColumn("day", F.explode(F.array(*_TWO_DAYS))).select(
        _explode_pair_cars(), "day"
    )
    prefiltered = BloomKeyFilter(car_days).possible(sightings.where("NOT heavy"))
    daily_cells = (
        repartition_by_size(prefiltered, min(size, 4 * estimated_rows), "car", "day")
        .groupBy("car", "day")
        .agg(*_occupied_and_reachable_cells(max_gap))
    )
    cell_columns = {
        name: F.when(F.size("places") <= _CARRIED_PLACES, F.col(name))
        for name in ("places", "reach")
    }
    daily_cells = materialize(daily_cells.withColumns(cell_columns))
    pairs = repartition_by_size(pairs, estimated_rows, *pair_keys).distinct()
    for day_column in _TWO_DAYS:
        for car_column, cell_column in zip(pair_keys, cell_columns):
            lookup = repartition_by_size(
                daily_cells.select("car", "day", cell_column),
                estimated_rows,
                "car",
                "day",
            ).toDF(car_column, day_column, cell_column)
            pairs = repartition_by_size(
                pairs, estimated_rows, car_column, day_column
            ).join(lookup.hint("shuffle_hash"), [car_column, day_column])
        shared_cell_count = F.array_size(F.array_intersect("reach", "places"))
        pairs = pairs.where(
            F.coalesce(shared_cell_count >= min_cells, F.lit(True))
        ).drop(*cell_columns)
    return pairs.select(pair_keys)


def _count_shared_monitors(
    candidates: DataFrame, sightings: DataFrame, max_gap: int
) -> DataFrame:
    """Count the ``monitors`` at which each pair co-occurs per day. Partition count scales with the sightings looked up."""
    sightings = BloomKeyFilter(candidates.select(_explode_pair_cars())).possible(
        sightings
    )
    distinct_pairs = repartition_by_size(
        candidates, candidates.count(), "car", "other"
    ).distinct()
    pairs = prepare_lookup_table(_order_pairs_by_frequency(distinct_pairs, sightings))
    rows_per_partner = pairs.groupBy("other").agg(
        (F.sum("count") + F.max("other_count")).alias("rows")
    )
    size = rows_per_partner.agg(F.sum("rows")).first()[0] or 0
    partner_sightings = sightings.join(
        pairs.select(F.col("other").alias("car")), "car", "left_semi"
    )
    cooccurrences = _meetings(
        sightings.join(pairs.select("car", "other"), "car"),
        partner_sightings,
        size,
        max_gap,
        "other",
    )
    cooccurrences = cooccurrences.withColumns(
        {"car_a": F.least("car", "other"), "car_b": F.greatest("car", "other")}
    )
    by_pair_day = repartition_by_size(cooccurrences, size, "car_a", "car_b").groupBy(
        "car_a", "car_b", "day"
    )
    return by_pair_day.agg(F.count_distinct("monitor_id").alias("monitors"))


def _count_shared_days(
    these: DataFrame, those: DataFrame, size: int, max_gap: int, condition: str
) -> DataFrame:
    cooccurrences = _meetings(these, those, size, max_gap).where(condition)
    pairs = cooccurrences.select(
        F.least("car", "other").alias("car"),
        F.greatest("car", "other").alias("other"),
        "day",
    )
    return (
        repartition_by_size(pairs, size, "car", "other")
        .groupBy("car", "other")
        .agg(F.count_distinct("day").alias("days"))
    )


def _time_bucket(max_gap: int, offset: int = 0) -> Column:
    return floor_to_period(F.col("second") + offset, 2 * max_gap + 1)


def _span(second: Column | str, max_gap: int) -> Column:
    return floor_to_period(second, _SPAN_CELLS * (2 * max_gap + 1))


def _explode_spans(since: Column, until: Column, max_gap: int) -> Column:
    return F.explode(
        F.sequence(
            _span(since, max_gap),
            _span(until, max_gap),
            F.lit(_SPAN_CELLS * (2 * max_gap + 1)),
        )
    )


def _occupied_and_reachable_cells(max_gap: int) -> tuple[Column, Column]:
    """Return aggregates for the ids of cells containing sightings (``places``) and within ``max_gap`` of one (``reach``)."""
    occupied, before, after = (
        F.collect_set(F.xxhash64("day", "monitor_id", _time_bucket(max_gap, offset)))
        for offset in (0, -max_gap, max_gap)
    )
    return occupied.alias("places"), F.array_union(before, after).alias("reach")


def _explode_pair_cars() -> Column:
    return F.explode(F.array("car", "other")).alias("car")


def _meetings(
    these: DataFrame, those: DataFrame, size: int, max_gap: int, *keys: str
) -> DataFrame:
    """Join sightings to co-occurring sightings of ``other`` cars, using an equi-join on short time spans."""
    second = F.col("second")
    other_second = F.col("other_second")
    right = those.selectExpr(
        "day", "monitor_id", "car AS other", "second AS other_second"
    )
    right = right.withColumn("span", _span(other_second, max_gap))
    left = these.withColumn(
        "span", _explode_spans(second - max_gap, second + max_gap, max_gap)
    )
    # Put span first because sorting is fastest when the leading column has high cardinality.
    join_keys = ["span", "monitor_id", "day", *keys]
    pairs = repartition_by_size(left, size, *join_keys).join(
        repartition_by_size(right, size, *join_keys), join_keys
    )
    starts_on_day = floor_to_period(F.least(second, other_second), DAY) == F.col("day")
    return pairs.where((F.abs(second - other_second) <= max_gap) & starts_on_day)


def _order_pairs_by_frequency(pairs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Order each pair so that ``car`` has fewer sightings than ``other``, keeping skewed plates on the lookup side."""
    sighting_counts = prepare_lookup_table(sightings.groupBy("car").count())
    pairs_with_counts = pairs.join(sighting_counts, "car").join(
        sighting_counts.toDF("other", "other_count"), "other"
    )
    sides = F.struct("count", "car"), F.struct(
        F.col("other_count").alias("count"), F.col("other").alias("car")
    )
    ordered = pairs_with_counts.select(
        F.least(*sides).alias("rarer"), F.greatest(*sides).alias("commoner")
    )
    return ordered.select("rarer.*", "commoner.*").toDF(
        "count", "car", "other_count", "other"
    )
