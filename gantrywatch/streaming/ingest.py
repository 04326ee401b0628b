"""Streaming jobs that ingest the feed into tables."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.lines import split_lines
from gantrywatch.functions.times import parse_time
from gantrywatch.operators.cleaning import cast_passages
from gantrywatch.operators.presence import BUCKET, merge_by_time, presence_index
from gantrywatch.plans.loading import TYPED_SCHEMA
from gantrywatch.schemas import PASSAGE_FIELDS
from gantrywatch.sources.compaction import compact_small_files
from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.sources.warehouse import Warehouse, to_storage_format
from gantrywatch.streaming.feed import validate_event_time, validate_timeliness
from gantrywatch.streaming.job import LiveJob, Writers, make_batch_writer
from gantrywatch.streaming.keyed import DEFAULT_BUCKETS, KeyedTable
from gantrywatch.streaming.running import RunningAggregateTable


@dataclass(frozen=True)
class WarehouseIngest(LiveJob):
    """Appends every well-formed message, including late ones, to the warehouse's passages table as raw text.

    Each batch is a single commit, and the affected day partitions are compacted periodically. The warehouse can be
    queried at any time, by path or by table name.
    """

    warehouse: Warehouse

    def check(self, feed: DataFrame) -> DataFrame:
        return split_lines(feed)

    def writers(self, messages: DataFrame) -> Writers:
        return {
            "passages": partial(
                self._append,
                self.warehouse.partitioned_passages(),
                to_storage_format(messages, "feed"),
            )
        }

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages, compact every day partition, and return the passages."""
        self.run(feed, interval=None)
        compact_small_files(self.warehouse.partitioned_passages(), self.file_bytes)
        return self.result()

    def result(self) -> DataFrame:
        return self.warehouse.passages()


class PassageIngest(LiveJob):
    """Appends valid messages, even late ones, to a typed table partitioned by ``date``, and quarantines the rest."""

    def check(self, feed: DataFrame) -> DataFrame:
        return cast_passages(split_lines(feed))

    def writers(self, messages: DataFrame) -> Writers:
        return {
            "passages": partial(
                self._append,
                self.passages(),
                messages.select("message_id", *PASSAGE_FIELDS),
            )
        }

    def passages(self) -> PartitionedTable:
        """Return the typed passages table."""
        return self._table("passages", f"message_id bigint, {TYPED_SCHEMA}", "date")

    def result(self) -> DataFrame:
        """Return all accepted and quarantined messages with their typed fields and ``reject_reason``."""
        rejected = cast_passages(split_lines(self.quarantined())).select(
            "message_id", *PASSAGE_FIELDS, "reject_reason"
        )
        return rejected.unionByName(self.passages().read(), allowMissingColumns=True)


class Deduplicate(LiveJob):
    """Deduplicates on-time messages by line. A line contains its event time, so only that hour is checked."""

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_timeliness(feed)

    def writers(self, messages: DataFrame) -> Writers:
        lines = messages.select("line", "message_id", "monitor_id", "car", "passed_at")
        return {"passages": make_batch_writer(lines, self._pass_on, reads=2)}

    def result(self) -> DataFrame:
        return self._passages.read()

    @property
    def _passages(self) -> RunningAggregateTable:
        schema = "line string, message_id bigint, monitor_id string, car string, passed_at timestamp"
        return self._running("passages", schema, "passed_at")

    def _pass_on(self, lines: DataFrame, batch_id: int) -> None:
        deduplicated = lines.groupBy("line", "monitor_id", "car", "passed_at").agg(
            F.min("message_id").alias("message_id")
        )
        self._passages.add_unseen(deduplicated, batch_id, ["line"])
        self._echo_batch(self._passages, batch_id)


@dataclass(frozen=True)
class CarLastSeen(LiveJob):
    """Maintains one row per car with its latest passage and sighting count. Late messages are included."""

    buckets: int = DEFAULT_BUCKETS

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_event_time(feed, "car", "monitor_id")

    def writers(self, messages: DataFrame) -> Writers:
        sightings = messages.select(
            "car",
            F.col("passed_at").alias("last_time"),
            "monitor_id",
            "message_id",
            F.lit(1).alias("sightings"),
        )
        return {
            "last_seen": lambda batch_id: self._cars.add(
                sightings, self._batch(batch_id)
            )
        }

    def result(self) -> DataFrame:
        return self._cars.read()

    def look_up(self, cars: Collection[str]) -> DataFrame:
        """Return the rows for the given cars, reading only their buckets."""
        return self._cars.read(cars)

    @property
    def _cars(self) -> KeyedTable:
        schema = "car string, last_time timestamp, monitor_id string, message_id bigint, sightings bigint"
        path = f"{self.folder}/last_seen"
        return KeyedTable(
            self.spark,
            path,
            schema,
            "car",
            _get_latest_per_car,
            self.fold_every,
            self.buckets,
        )


class PresenceIndex(LiveJob):
    """Incrementally updates the five-minute presence index. A late message is merged into its event-time bucket."""

    def check(self, feed: DataFrame) -> DataFrame:
        return validate_event_time(feed, "car", "monitor_id")

    def writers(self, messages: DataFrame) -> Writers:
        passages = messages.select("monitor_id", "car", "action_time")
        return {"index": make_batch_writer(passages, self._extend)}

    def result(self) -> DataFrame:
        return self._index.read().drop("begins")

    @property
    def _index(self) -> RunningAggregateTable:
        schema = "monitor_id string, range_time string, cars string, visits bigint, begins timestamp"
        return self._running(
            "index",
            schema,
            "begins",
            lambda rows: merge_by_time(rows, [*BUCKET, "begins"]),
        )

    def _extend(self, passages: DataFrame, batch_id: int) -> None:
        bucket_start = F.timestamp_seconds(
            parse_time(F.concat(F.substring_index("range_time", "~", 1), F.lit(":00")))
        )
        self._index.add(
            presence_index(passages).withColumns(
                {"visits": F.lit(None), "begins": bucket_start}
            ),
            batch_id,
        )


def _get_latest_per_car(rows: DataFrame) -> DataFrame:
    per_car = rows.groupBy("car").agg(
        F.max(F.struct("last_time", "message_id", "monitor_id")).alias("last"),
        F.sum("sightings").alias("sightings"),
    )
    return per_car.select(
        "car", "last.last_time", "last.monitor_id", "last.message_id", "sightings"
    )
