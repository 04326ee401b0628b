"""Detect likely misread plates and match them to their probable correct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.operators.filters import filter_valid_time
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.moves import LINK_KEYS, links
from gantrywatch.operators.ranking import top_n_per_group
from gantrywatch.operators.timeline import Timeline, estimate_skew_and_size
from gantrywatch.operators.trips import TRIP_GAP
from gantrywatch.scratch import materialize

# Minimum plausible travel time between two monitors, in seconds.
_MIN_MOVE_SECONDS = 5


def misread_plates(
    passages: DataFrame,
    max_rare_sightings: int = 2,
    min_known_sightings: int = 5,
    max_gap: int = TRIP_GAP,
) -> DataFrame:
    """Match plates with at most ``max_rare_sightings`` distinct sightings to their probable true plate, ``likely_car``.

    A candidate has at least ``min_known_sightings`` sightings, differs in one character, and has a track consistent
    with a sighting of the rare plate; the most frequently seen candidate wins. A sighting is consistent if the
    candidate's previous or next sighting is within ``max_gap`` seconds, at the same monitor or one linked in the
    direction of travel, and neither places the candidate elsewhere at that time. Plates are joined on blocking keys
    that omit each character in turn, so only plates that agree in all other positions are compared.
    """
    sightings = materialize(
        filter_valid_time(passages, "car", "monitor_id")
        .select("car", "second", "monitor_id")
        .distinct()
    )
    plate_counts = materialize(
        sightings.groupBy("car").agg(F.count("*").alias("sightings"))
    )
    rare_plates = _add_wildcard_keys(
        plate_counts.where(F.col("sightings") <= max_rare_sightings)
    )
    known_plates = _add_wildcard_keys(
        plate_counts.where(F.col("sightings") >= min_known_sightings)
    ).toDF("likely_car", "likely_sightings", "gap")
    candidate_pairs = broadcast_if_small(
        rare_plates.join(known_plates, "gap").drop("gap")
    )

    with_adjacent = _join_adjacent_sightings(sightings, candidate_pairs)
    fits_track = F.lit(False)
    has_conflict = F.lit(False)
    roads = links(passages).select(F.array(*LINK_KEYS))
    for side, link_cols in (
        ("before", ("before.monitor_id", "monitor_id")),
        ("after", ("monitor_id", "after.monitor_id")),
    ):
        road = F.col(f"road_{side}")
        with_adjacent = with_adjacent.join(
            roads.toDF(f"road_{side}"), F.array(*link_cols) == road, "left"
        )
        time_diff = F.abs(F.col("second") - F.col(side)["second"])
        same_monitor = F.col("monitor_id") == F.col(side)["monitor_id"]
        fits_track |= (time_diff <= max_gap) & (same_monitor | road.isNotNull())
        has_conflict |= ((time_diff < _MIN_MOVE_SECONDS) & ~same_monitor).eqNullSafe(
            True
        )

    matches = candidate_pairs.join(
        with_adjacent.where(fits_track & ~has_conflict),
        ["car", "likely_car"],
        "left_semi",
    )
    best_matches = top_n_per_group(
        matches, ["car"], [F.desc("likely_sightings"), "likely_car"], 1
    )
    return best_matches.select("car", "sightings", "likely_car", "likely_sightings")


def _join_adjacent_sightings(
    sightings: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Join each rare-plate sighting to the nearest ``before`` and ``after`` sightings of each ``likely_car``."""
    known_sightings = sightings.join(
        candidate_pairs.select(F.col("likely_car").alias("car")), "car", "left_semi"
    )
    suspect_sightings = sightings.join(candidate_pairs, "car")
    suspect_sightings = suspect_sightings.selectExpr(
        "likely_car AS car", "second", "monitor_id", "car AS suspect"
    )
    combined = known_sightings.unionByName(suspect_sightings, allowMissingColumns=True)
    known_position = F.when(F.col("suspect").isNull(), F.struct("second", "monitor_id"))
    timeline = Timeline.of(
        combined,
        ["second", "monitor_id", "suspect"],
        *estimate_skew_and_size(sightings),
    )
    with_adjacent = (
        timeline.running_max("before", known_position)
        .remaining_min("after", known_position)
        .rows()
        .dropna(subset="suspect")
    )
    return with_adjacent.withColumnsRenamed({"car": "likely_car", "suspect": "car"})


def _add_wildcard_keys(plates: DataFrame) -> DataFrame:
    """Explode plates by character position, adding a join key ``gap`` that hashes the position and other characters."""
    exploded = plates.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("car"))))
    wildcard_key = F.md5(F.concat_ws(":", "at", F.overlay("car", F.lit(""), "at", 1)))
    return exploded.select(*plates.columns, wildcard_key.alias("gap"))
