"""Traffic count and average speed per monitor over a one-minute sliding window."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gantrywatch.operators.speed import (
    SPEED_WINDOW,
    summed_windows,
    compute_window_partials,
)
from gantrywatch.streaming.alerts import WatchlistAlerts
from gantrywatch.streaming.feed import (
    validate_fields,
    validate_speed,
    validate_timeliness,
)
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer, show_batch
from gantrywatch.streaming.running import RunningAggregateTable


class _SlidingSpeed(LiveJob):
    """Updates window counts and sums with each batch, so readers need not wait for a window to close."""

    def result(self) -> DataFrame:
        """Return the current aggregates for every window."""
        return self._windows.read()

    @property
    def _windows(self) -> RunningAggregateTable:
        key_fields = "window_start timestamp, window_end timestamp, monitor_id string"
        schema = f"{key_fields}, car_count bigint, speed_sum bigint, avg_speed bigint"
        return self._running("windows", schema, "window_start", summed_windows)

    def _window_writers(self, readings: DataFrame, time_column: str) -> Writers:
        def update_windows(batch_df: DataFrame, batch_id: int) -> None:
            self._windows.add(compute_window_partials(batch_df, time_column), batch_id)
            if self.echo:
                updated_windows = self._windows.added_by(batch_id)
                totals = self._windows.read(self._windows.hours_of(updated_windows))
                show_batch(
                    totals.join(updated_windows, list(SPEED_WINDOW), "left_semi"),
                    batch_id,
                )

        return {
            "windows": make_batch_writer(
                readings.select("monitor_id", "speed", time_column), update_windows
            )
        }


class EventTimeSpeed(_SlidingSpeed):
    """Aggregates on-time messages into event-time windows."""

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_speed(validate_timeliness(feed, "monitor_id"))

    def writers(self, messages: DataFrame) -> Writers:
        return self._window_writers(messages, "passed_at")


@dataclass(frozen=True)
class LiveRoad(_SlidingSpeed):
    """Aggregates messages into arrival-time windows and raises alerts for ``watchlist`` cars, from a single feed."""

    watchlist: Callable[[], DataFrame]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_speed(validate_fields(feed, "monitor_id"))

    def writers(self, messages: DataFrame) -> Writers:
        return self._window_writers(messages, "arrived_at")

    def outputs(self, feed: DataFrame) -> Writers:
        """Add the alerts writer. Messages missing a monitor or speed are excluded from windows but can still alert."""
        return {
            **super().outputs(feed),
            "alerts": lambda batch_id: self._alerting.outputs(feed)["alerts"](batch_id),
        }

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerting.result()

    @property
    def _alerting(self) -> WatchlistAlerts:
        return WatchlistAlerts(self.spark, self.folder, self.watchlist)
