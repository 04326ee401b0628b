"""Streaming alerts for cars on a watchlist."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators.watchlist import watchlist_hits_as_of_arrival, watchlist_hits
from gantrywatch.schemas import SCHEMAS, WATCHLIST
from gantrywatch.scratch import materialize
from gantrywatch.sources.partitioned import empty_frame
from gantrywatch.streaming.feed import validate_fields
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer
from gantrywatch.streaming.running import RunningAggregateTable

logger = logging.getLogger(__name__)

# Substrings of Spark and Hadoop errors that indicate a missing, corrupt or inaccessible file.
_READ_ERROR_MARKERS = (
    "PATH_NOT_FOUND",
    "FAILED_READ_FILE",
    "AccessControlException",
    "AccessDeniedException",
)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the watchlist file, one plate per line. If it is unreadable, warn and return no rows.

    Other errors propagate, so that a cluster failure cannot silently drop alerts.
    """
    try:
        return materialize(spark.read.schema(SCHEMAS[WATCHLIST]).text(path))
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in _READ_ERROR_MARKERS):
            raise
        logger.warning(
            "The watchlist %s cannot be read; no car is watched in this batch.", path
        )
        return empty_frame(spark, SCHEMAS[WATCHLIST])


@dataclass(frozen=True)
class WatchlistAlerts(LiveJob):
    """Writes an alert for every message that matches the watchlist. ``watchlist`` is reloaded for each micro-batch."""

    watchlist: Callable[[], DataFrame]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_fields(feed)

    def writers(self, messages: DataFrame) -> Writers:
        passages = messages.select(
            "message_id", "arrived_at", "car", "monitor_id", "action_time", "line"
        )
        return {"alerts": make_batch_writer(passages, self._alert)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    @property
    def _alerts(self) -> RunningAggregateTable:
        passage_schema = (
            "car string, monitor_id string, action_time string, line string"
        )
        return self._running(
            "alerts",
            f"message_id bigint, arrived_at timestamp, {passage_schema}",
            "arrived_at",
        )

    def _alert(self, messages: DataFrame, batch_id: int) -> None:
        self._alerts.add(watchlist_hits(messages, self.watchlist()), batch_id)
        self._echo_batch(self._alerts, batch_id)


@dataclass(frozen=True)
class EditedWatchlistAlerts(LiveJob):
    """Writes alerts from a watchlist and its changelog of timestamped ``edits``, both reloaded for each micro-batch.

    Each message is matched against the watchlist as of its arrival time, so a replay produces the same alerts.
    """

    watchlist: Callable[[], DataFrame]
    edits: Callable[[], DataFrame]

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_fields(feed, "car")

    def writers(self, messages: DataFrame) -> Writers:
        passages = messages.select("message_id", "arrived_at", "car", "monitor_id")
        return {"alerts": make_batch_writer(passages, self._alert, reads=2)}

    def result(self) -> DataFrame:
        return self._alerts.read().drop("arrived_at")

    @property
    def _alerts(self) -> RunningAggregateTable:
        schema = "message_id bigint, arrived_at timestamp, car string, monitor_id string, edit_id bigint"
        return self._running("alerts", schema, "arrived_at")

    def _alert(self, messages: DataFrame, batch_id: int) -> None:
        self._alerts.add(
            watchlist_hits_as_of_arrival(messages, self.watchlist(), self.edits()),
            batch_id,
        )
        self._echo_batch(self._alerts, batch_id)
