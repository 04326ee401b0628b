"""Live dashboard tables windowed by arrival time. Each micro-batch overwrites the hourly partitions it affects."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.text import concat_sorted_distinct
from gantrywatch.functions.times import HOUR, QUARTER_HOUR, floor_to_period
from gantrywatch.operators.health import CAMERA_KEYS, registered_cameras
from gantrywatch.operators.roads import busiest_roads, enrich_area
from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.streaming.feed import validate_fields
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer
from gantrywatch.streaming.running import RunningAggregateTable

_RANKING_KEYS = ("window_start", "area_name")


@dataclass(frozen=True)
class SilentCameras(LiveJob):
    """Reports, for each hour with messages, the registered monitors that have cameras which sent none.

    Cameras are deduplicated per hour, and an hour's report is rewritten only when a new camera appears in it.
    """

    registry: Callable[[], DataFrame]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_fields(feed)

    def writers(self, messages: DataFrame) -> Writers:
        cameras = messages.select(
            _arrival_period(HOUR).alias("hour_start"), *CAMERA_KEYS
        )
        return {"report": make_batch_writer(cameras, self._update, reads=2)}

    def result(self) -> DataFrame:
        return self._report.read().drop("hour")

    @property
    def _heard(self) -> RunningAggregateTable:
        return self._running(
            "heard",
            "hour_start timestamp, monitor_id string, camera_id string",
            "hour_start",
        )

    @property
    def _report(self) -> PartitionedTable:
        camera_schema = (
            "missing_ids string, abnormal_cameras bigint, normal_cameras bigint"
        )
        return self._table(
            "report",
            f"hour_start timestamp, monitor_id string, {camera_schema}, hour bigint",
            "hour",
        )

    def _update(self, cameras: DataFrame, batch_id: int) -> None:
        self._heard.add_unseen(cameras.distinct(), batch_id, cameras.columns)
        hours = self._heard.hours_of(self._heard.added_by(batch_id))
        if not hours:
            return
        expected = registered_cameras(self.registry()).withColumn(
            "hour", F.explode(F.lit(hours).cast("array<long>"))
        )
        is_missing = F.col("heard").isNull()
        monitor_health = (
            expected.withColumn("hour_start", F.timestamp_seconds("hour"))
            .join(
                self._heard.read(hours).withColumn("heard", F.lit(True)),
                cameras.columns,
                "left",
            )
            .groupBy("hour", "hour_start", "monitor_id")
            .agg(
                concat_sorted_distinct(F.when(is_missing, F.col("camera_id"))).alias(
                    "missing_ids"
                ),
                F.count_if(is_missing).alias("abnormal_cameras"),
                F.count_if(~is_missing).alias("normal_cameras"),
            )
        )
        self._report.replace(hours, monitor_health.where(F.col("abnormal_cameras") > 0))


@dataclass(frozen=True)
class AreaTopRoads(LiveJob):
    """Maintains each area's three busiest roads per 15-minute window, from running counts of all roads.

    The area names are reloaded for each micro-batch.
    """

    areas: Callable[[], DataFrame]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_fields(feed, "road_id")

    def writers(self, messages: DataFrame) -> Writers:
        passages = messages.select(
            _arrival_period(QUARTER_HOUR).alias("window_start"), "area_id", "road_id"
        )
        return {"board": make_batch_writer(passages, self._update)}

    def result(self) -> DataFrame:
        return self._board.read().drop("hour")

    @property
    def _counts(self) -> RunningAggregateTable:
        schema = (
            "window_start timestamp, area_name string, road_id string, car_count bigint"
        )
        return self._running("counts", schema, "window_start", _sum_counts_per_road)

    @property
    def _board(self) -> PartitionedTable:
        schema = "window_start timestamp, area_name string, place int, road_id string, car_count bigint, hour bigint"
        return self._table("board", schema, "hour")

    def _update(self, passages: DataFrame, batch_id: int) -> None:
        counts = passages.groupBy(passages.columns).agg(F.count("*").alias("car_count"))
        self._counts.add(enrich_area(counts, self.areas()).drop("area_id"), batch_id)
        if hours := self._counts.hours_of(self._counts.added_by(batch_id)):
            top_roads = busiest_roads(self._counts.read(hours), _RANKING_KEYS)
            self._board.replace(
                hours,
                top_roads.withColumn(
                    "hour", floor_to_period(F.unix_seconds("window_start"), HOUR)
                ),
            )


def _arrival_period(window_seconds: int) -> Column:
    return F.timestamp_seconds(
        floor_to_period(F.unix_seconds("arrived_at"), window_seconds)
    )


def _sum_counts_per_road(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_RANKING_KEYS, "road_id").agg(
        F.sum("car_count").alias("car_count")
    )
