"""Sightings of cars on the watchlist. Plate matching is exact, including case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.operators.filters import filter_non_empty, filter_valid_time
from gantrywatch.operators.joins import aggregate_for_keys
from gantrywatch.operators.timeline import Timeline, find_skewed_plates


def watchlist_hits(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows whose ``car`` is on the watchlist. Spark broadcasts the list only if it is small enough."""
    return df.join(filter_non_empty(watchlist, "car"), "car", "left_semi")


def watchlist_history(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return sighting and monitor counts, first and last time, and last monitor per watched plate, even if unseen."""
    watched_cars = filter_non_empty(watchlist, "car").select("car").distinct()
    sighting_stats = aggregate_for_keys(passages, watched_cars, _summarize_sightings)
    return watched_cars.join(sighting_stats, "car", "left").fillna(
        0, ["sightings", "monitors"]
    )


def watchlist_hits_as_of_arrival(
    messages: DataFrame, watchlist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the messages whose car was on the watchlist at arrival time, with the ``edit_id`` then in effect.

    The car's latest edit as of ``arrived_at`` applies, falling back to ``watchlist`` if there is none. This as-of join
    unions edits and messages into one timeline per car, avoiding a many-to-many join for plates with many of both.
    """
    ever_listed = watchlist.select("car").union(edits.where("listed").select("car"))
    sightings = watchlist_hits(messages, ever_listed).select(
        "car", F.col("arrived_at").alias("at"), "message_id", "monitor_id"
    )
    edit = F.struct("edited_at", "edit_id", "listed").alias("edit")
    events = sightings.unionByName(
        edits.select("car", F.col("edited_at").alias("at"), edit),
        allowMissingColumns=True,
    )
    events = filter_non_empty(events, "car").withColumn("second", F.unix_seconds("at"))

    # Edits have a null message_id, so they sort before messages with the same timestamp.
    timeline = Timeline.of(
        events, ["second", "at", "message_id", "edit"], find_skewed_plates(events)
    )
    with_latest_edit = (
        timeline.running_max("deciding", F.col("edit"))
        .rows()
        .where(F.col("message_id").isNotNull())
    )
    initially_listed = watchlist.select(
        "car", F.lit(True).alias("initially_listed")
    ).distinct()
    hits = with_latest_edit.join(initially_listed, "car", "left").where(
        F.coalesce("deciding.listed", "initially_listed")
    )
    return hits.select(
        "message_id",
        F.col("at").alias("arrived_at"),
        "car",
        "monitor_id",
        "deciding.edit_id",
    )


def _summarize_sightings(passages: DataFrame) -> DataFrame:
    return (
        filter_valid_time(passages, "car", "monitor_id")
        .groupBy("car", "monitor_id")
        .agg(
            F.count("*").alias("sightings"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
        .groupBy("car")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("monitors"),
            F.timestamp_seconds(F.min("first")).alias("first_time"),
            F.timestamp_seconds(F.max("last")).alias("last_time"),
            F.max(F.struct("last", "monitor_id"))["monitor_id"].alias(
                "last_monitor_id"
            ),
        )
    )
