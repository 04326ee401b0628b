"""Streaming jobs that track cars by event time, regardless of message arrival order.

Each job buckets time into fixed periods and stores a small summary per car and period. A message, no matter how
late, updates only the summary for its own period.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.times import HOUR, MINUTE, floor_to_period
from gantrywatch.operators.filters import filter_area
from gantrywatch.operators.overlap import AREA_PAIR
from gantrywatch.operators.routes import count_prefixes, add_route_depth
from gantrywatch.operators.timeline import Timeline, find_skewed_plates
from gantrywatch.operators.trips import TRIP_GAP
from gantrywatch.streaming.feed import validate_timeliness
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer
from gantrywatch.streaming.running import RunningAggregateTable

_STOP_COLUMNS = ("second", "monitor_id")
_STOP_SCHEMA = "second: bigint, monitor_id: string"


class Trips(LiveJob):
    """Sessionizes each car's passages into trips, which end after 30 minutes of inactivity.

    All of a car's messages in one 30-minute tumbling window belong to the same trip, so each such fragment is
    stored as just its first stop, last stop and passage count.
    """

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_timeliness(feed, "car", "monitor_id")

    def writers(self, messages: DataFrame) -> Writers:
        endpoints = (F.struct(*_STOP_COLUMNS).alias(name) for name in ("first", "last"))
        fragments = messages.select(
            "car", _period_start(TRIP_GAP), *endpoints, F.lit(1).alias("passage_count")
        )
        return {"trips": make_batch_writer(fragments, self._fragments.add)}

    def result(self) -> DataFrame:
        """Return all trips, including those still in progress."""
        car_window = Window.partitionBy("car").orderBy("period")
        gap_seconds = F.col("first.second") - F.lag("last.second").over(car_window)
        fragments = self._fragments.read().withColumn("pause", gap_seconds)
        with_trip_ids = fragments.withColumn(
            "trip", F.count_if(F.col("pause") > TRIP_GAP).over(car_window)
        )
        return _merge_trip_fragments(with_trip_ids, "trip").select(
            "car",
            F.timestamp_seconds("first.second").alias("start_time"),
            F.timestamp_seconds("last.second").alias("end_time"),
            F.col("first.monitor_id").alias("origin"),
            F.col("last.monitor_id").alias("destination"),
            "passage_count",
        )

    def closed(self) -> DataFrame:
        """Return the trips that ended more than 30 minutes before the latest passage seen so far."""
        max_event_time = self._fragments.read().agg(F.max("last.second")).scalar()
        return self.result().where(
            F.unix_seconds("end_time") + TRIP_GAP < max_event_time
        )

    @property
    def _fragments(self) -> RunningAggregateTable:
        endpoint_fields = f"first struct<{_STOP_SCHEMA}>, last struct<{_STOP_SCHEMA}>"
        schema = (
            f"car string, period timestamp, {endpoint_fields}, passage_count bigint"
        )
        return self._running("fragments", schema, "period", _merge_trip_fragments)


@dataclass(frozen=True)
class RouteCounts(LiveJob):
    """Counts how often each prefix of ``route`` has been driven.

    Each batch recomputes the summaries for the (car, hour) pairs it contains. A summary holds the ``depths`` counts
    for runs that end within the hour, plus the hour's first and last few passages, which are used to reconstruct
    runs that cross hour boundaries.
    """

    route: Sequence[str]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_timeliness(feed, "car", "monitor_id")

    def writers(self, messages: DataFrame) -> Writers:
        return {
            "runs": make_batch_writer(
                messages.select("car", _period_start(HOUR), *_STOP_COLUMNS),
                self._recount,
            )
        }

    def result(self) -> DataFrame:
        summaries = self._summaries.read()
        within_hours = summaries.select(F.posexplode("depths").alias("depth", "copies"))

        boundary_passages = summaries.select("car", F.inline("edges"))
        route_starts = boundary_passages.where(
            F.col("runs_on") & (F.col("monitor_id") == self.route[0])
        )
        timeline = Timeline.of(
            boundary_passages.join(route_starts, "car", "left_semi"),
            _STOP_COLUMNS,
            heavy=[],
        )
        across_hours = (
            add_route_depth(timeline, self.route)
            .rows()
            .where("runs_on")
            .select("depth", "copies")
        )
        return count_prefixes(within_hours.union(across_hours), self.route).drop(
            "previous_count"
        )

    @property
    def _passages(self) -> RunningAggregateTable:
        schema = "car string, period timestamp, second bigint, monitor_id string"
        return self._running("passages", schema, "period", _deduplicate)

    @property
    def _summaries(self) -> RunningAggregateTable:
        edges_field = f"edges array<struct<{_STOP_SCHEMA}, runs_on: boolean>>"
        schema = f"car string, period timestamp, depths array<bigint>, {edges_field}, batch_id bigint"
        return self._running("summaries", schema, "period", _get_latest_summaries)

    def _recount(self, passages: DataFrame, batch_id: int) -> None:
        self._passages.add(passages, batch_id)
        new_passages = self._passages.added_by(batch_id)
        max_offset = len(self.route) - 1
        stored = self._passages.read(self._passages.hours_of(new_passages))
        affected = stored.join(
            new_passages.select("car", "period"), ["car", "period"], "left_semi"
        )

        hourly = Timeline.of(
            affected, _STOP_COLUMNS, find_skewed_plates(stored)
        ).regrouped(["period"], _STOP_COLUMNS)
        with_depth = add_route_depth(hourly, self.route).look(
            lambda window: {"early": F.lag("second", max_offset).over(window).isNull()},
            behind=max_offset,
        )
        is_truncated = F.size("run") <= max_offset
        depth_counts = (
            F.count_if(~is_truncated & (F.col("depth") == depth))
            for depth in range(len(self.route) + 1)
        )
        boundary_passage = F.when(
            is_truncated | F.col("early"),
            F.struct(*_STOP_COLUMNS, is_truncated.alias("runs_on")),
        )
        agg_exprs = F.array(*depth_counts).alias("depths"), F.collect_list(
            boundary_passage
        ).alias("edges")
        summaries = with_depth.summarize(
            lambda rows: rows.groupBy("car", "period").agg(*agg_exprs)
        )
        self._summaries.add(
            summaries.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )


@dataclass(frozen=True)
class AreaOverlap(LiveJob):
    """Reports when each car was first seen in both ``areas`` at most ``within`` seconds apart.

    A stream-stream self-join would pair every message of a high-volume plate. Instead, time is bucketed into periods
    of ``within`` seconds. Messages in the same period always match, and across periods only the last before the
    boundary and the first after it matter, so storing a car's first and last time per area and period is enough.
    """

    areas: tuple[str, str] = AREA_PAIR
    within: int = 30 * MINUTE

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_timeliness(feed, "car")

    def writers(self, messages: DataFrame) -> Writers:
        endpoints = (F.col("second").alias(name) for name in ("first", "last"))
        visits = filter_area(messages, *self.areas).select(
            "car", "area_id", _period_start(self.within), *endpoints
        )
        return {"matches": make_batch_writer(visits, self._match)}

    def result(self) -> DataFrame:
        return _get_earliest_per_car(self._matches.read())

    @property
    def _visits(self) -> RunningAggregateTable:
        schema = (
            "car string, area_id string, period timestamp, first bigint, last bigint"
        )
        return self._running("visits", schema, "period", _merge_visits)

    @property
    def _matches(self) -> RunningAggregateTable:
        return self._running(
            "matches", "car string, first_match timestamp", "first_match", _deduplicate
        )

    def _match(self, visits: DataFrame, batch_id: int) -> None:
        """Store the batch's visits and find matches for its cars in the affected and adjacent periods."""
        self._visits.add(visits, batch_id)
        new_visits = self._visits.added_by(batch_id)
        margin = -(-self.within // HOUR) * HOUR
        hours = {
            hour + offset
            for hour in self._visits.hours_of(new_visits)
            for offset in range(-margin, margin + 1, HOUR)
        }
        candidates = self._visits.read(hours).join(
            new_visits.select("car"), "car", "left_semi"
        )

        left, right = (
            filter_area(candidates, area).alias(side)
            for area, side in zip(self.areas, ("here", "there"))
        )
        latest_start = F.greatest("here.first", "there.first")
        earliest_end = F.least("here.last", "there.last")
        pairs = left.join(right, "car").where(
            latest_start - earliest_end <= self.within
        )
        self._matches.add(
            _get_earliest_per_car(
                pairs.withColumn("first_match", F.timestamp_seconds(latest_start))
            ),
            batch_id,
        )


def _period_start(period_seconds: int) -> Column:
    return F.timestamp_seconds(floor_to_period("second", period_seconds)).alias(
        "period"
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _merge_trip_fragments(fragments: DataFrame, by: str = "period") -> DataFrame:
    endpoints = F.min("first").alias("first"), F.max("last").alias("last")
    return fragments.groupBy("car", by).agg(
        *endpoints, F.sum("passage_count").alias("passage_count")
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("car", "area_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "batch_id").alias(name)
        for name in ("depths", "edges", "batch_id")
    )
    return summaries.groupBy("car", "period").agg(*latest_values)


def _get_earliest_per_car(matches: DataFrame) -> DataFrame:
    return matches.groupBy("car").agg(F.min("first_match").alias("first_match"))
