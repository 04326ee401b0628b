"""Streaming detection of incidents: periods in which traffic at a monitor is far slower than usual."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.lines import apply_validation_checks
from gantrywatch.functions.times import HOUR, floor_to_period, hour_of
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.operators.speed import usual_speeds
from gantrywatch.sources.commits import BatchId
from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.streaming.feed import validate_speed, validate_timeliness
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer, show_batch
from gantrywatch.streaming.running import RunningAggregateTable

# Sentinel hour that sorts after every real hour. Its partition holds the currently open runs.
_NOW = 2**62


@dataclass(frozen=True)
class Incidents(LiveJob):
    """Opens an incident after ``run_length`` consecutive slow messages at a monitor; the next non-slow one clears it.

    A message is slow if its speed is below half the median of the monitor's stored ``passages`` at that hour of the
    day. The medians are computed once and persisted with the job, so a restart uses the same baseline. Messages are
    deduplicated by line and ordered by event time, then speed.

    Each hourly partition stores the incidents cleared in that hour and the runs still open at its end. A batch
    recomputes from the state of the hour before its earliest message, so a late message can extend, split or merge
    incidents, and earlier partitions are never reread.
    """

    passages: Callable[[], DataFrame]
    run_length: int = 3

    def check(self, feed: DataFrame) -> DataFrame:
        return apply_validation_checks(
            validate_speed(validate_timeliness(feed, "monitor_id")),
            speed=F.col("speed") >= 0,
        )

    def writers(self, messages: DataFrame) -> Writers:
        readings = messages.select(
            "line", "monitor_id", "passed_at", "speed", hour_of("second").alias("hour")
        )
        with_baseline = readings.distinct().join(
            self._usual_speeds, ["monitor_id", "hour"], "left"
        )
        is_slow = F.coalesce(
            F.col("speed") < F.col("median_speed") / 2, F.lit(False)
        ).alias("is_slow")
        flagged_readings = with_baseline.select(
            "line", "monitor_id", "passed_at", "speed", is_slow
        )
        return {"incidents": make_batch_writer(flagged_readings, self._update, reads=2)}

    def result(self) -> DataFrame:
        """Return all incidents. Open incidents have a null ``cleared_time``."""
        return self._incidents(
            self._runs.read().where(
                F.col("cleared").isNotNull() | (F.col("hour") == _NOW)
            )
        )

    def open_incidents(self) -> DataFrame:
        """Return the open incidents, reading only the partition that holds them."""
        return self._incidents(self._runs.read([_NOW]))

    @cached_property
    def _usual_speeds(self) -> DataFrame:
        table = self._table(
            "usual_speeds",
            "monitor_id string, hour int, median_speed int, taken int",
            "taken",
        )
        table.append(
            usual_speeds(self.passages()).withColumn("taken", F.lit(0)),
            BatchId("usual speeds", 0),
        )
        return broadcast_if_small(table.read().drop("taken"))

    @property
    def _readings(self) -> RunningAggregateTable:
        schema = "line string, monitor_id string, passed_at timestamp, speed int, is_slow boolean"
        return self._running("readings", schema, "passed_at")

    @property
    def _runs(self) -> PartitionedTable:
        agg_fields = "first_seconds array<bigint>, car_count bigint, speed_sum bigint"
        return self._table(
            "incidents",
            f"monitor_id string, cleared bigint, {agg_fields}, hour bigint",
            "hour",
        )

    def _update(self, readings: DataFrame, batch_id: int) -> None:
        self._readings.add_unseen(readings, batch_id, ["line"])
        batch_hours = self._readings.hours_of(self._readings.added_by(batch_id))
        if not batch_hours:
            return
        hours = self._readings.hours()
        prior_hours = [hour for hour in hours if hour < batch_hours[0]]
        affected_hours = [hour for hour in hours if hour >= batch_hours[0]]
        open_runs = self._runs.read(prior_hours[-1:]).where(F.col("cleared").isNull())
        segments = self._pieces(self._readings.read(affected_hours)).unionByName(
            open_runs
        )
        self._runs.replace(
            [*affected_hours, _NOW], self._chained(segments, [*affected_hours, _NOW])
        )
        if self.echo:
            show_batch(self.open_incidents(), batch_id)

    def _pieces(self, readings: DataFrame) -> DataFrame:
        """Aggregate slow messages into run segments by monitor, hour and ``cleared`` second (null if still open).

        Slow messages sort first within a second, so readings can be pre-aggregated to one row per monitor and second.
        """
        per_second = readings.groupBy(
            "monitor_id", F.unix_seconds("passed_at").alias("second")
        ).agg(
            F.count_if("is_slow").alias("car_count"),
            F.sum(F.when(F.col("is_slow"), F.col("speed")).otherwise(0)).alias(
                "speed_sum"
            ),
            F.bool_or(~F.col("is_slow")).alias("clears"),
        )
        desc_window = Window.partitionBy("monitor_id", "hour").orderBy(F.desc("second"))
        first_seconds = F.array_repeat(
            "second", F.least("car_count", F.lit(self.run_length)).cast("int")
        )
        return (
            per_second.withColumns(
                {
                    "hour": floor_to_period("second", HOUR),
                    "first_seconds": first_seconds,
                }
            )
            .withColumn(
                "cleared",
                F.min(F.when(F.col("clears"), F.col("second"))).over(desc_window),
            )
            .withColumn("opens_hour", F.lead("second").over(desc_window).isNull())
            .where((F.col("car_count") > 0) | F.col("opens_hour"))
            .groupBy("monitor_id", "hour", "cleared")
            .agg(
                *(
                    agg_expr.alias(name)
                    for name, agg_expr in self._totals(
                        lambda aggregate: aggregate
                    ).items()
                )
            )
        )

    def _chained(self, segments: DataFrame, hours: list[int]) -> DataFrame:
        """Merge segments into runs, carrying open runs forward through ``hours`` until the monitor's next segment."""
        sort_keys = "hour", F.asc_nulls_last("cleared")
        monitor_window, run_window = (
            Window.partitionBy("monitor_id", *keys).orderBy(*sort_keys)
            for keys in ([], ["run"])
        )
        runs = segments.withColumn(
            "run",
            F.count("cleared").over(
                monitor_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        next_segment_hour = F.lead("hour", default=_NOW + 1).over(monitor_window)
        runs = runs.withColumns(
            {
                "until": next_segment_hour,
                **self._totals(lambda aggregate: aggregate.over(run_window)),
            }
        )
        open_hours = F.filter(
            F.lit(hours), lambda hour: (hour >= F.col("hour")) & (hour < F.col("until"))
        )
        partition_hours = F.when(F.col("cleared").isNull(), open_hours).when(
            self._is_incident, F.array("hour")
        )
        return runs.withColumn("hour", F.explode(partition_hours)).drop("run", "until")

    def _totals(self, apply_window: Callable[[Column], Column]) -> dict[str, Column]:
        sorted_seconds = F.sort_array(
            F.flatten(apply_window(F.collect_list("first_seconds")))
        )
        sums = {name: apply_window(F.sum(name)) for name in ("car_count", "speed_sum")}
        return {"first_seconds": F.slice(sorted_seconds, 1, self.run_length), **sums}

    @property
    def _is_incident(self) -> Column:
        return F.col("car_count") >= self.run_length

    def _incidents(self, runs: DataFrame) -> DataFrame:
        return runs.where(self._is_incident).select(
            "monitor_id",
            F.timestamp_seconds(F.array_min("first_seconds")).alias("start_time"),
            F.timestamp_seconds(F.array_max("first_seconds")).alias("alert_time"),
            F.timestamp_seconds("cleared").alias("cleared_time"),
            "car_count",
            (F.col("speed_sum") / F.col("car_count")).alias("avg_speed"),
        )
