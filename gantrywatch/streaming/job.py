"""Base class and helpers for streaming jobs: checkpointing, triggers, state tables and quarantine."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gantrywatch.functions.lines import filter_accepted, filter_rejected
from gantrywatch.functions.times import day_of, day_partition
from gantrywatch.parallel import run_concurrently
from gantrywatch.schemas import FEED, SCHEMAS
from gantrywatch.sources import files
from gantrywatch.sources.commits import BatchId
from gantrywatch.sources.compaction import DEFAULT_FILE_BYTES, compact_small_files
from gantrywatch.sources.partitioned import Transform, PartitionedTable
from gantrywatch.streaming.feed import with_message_ids
from gantrywatch.streaming.running import (
    DEFAULT_COMPACT_EVERY,
    RunningAggregateTable,
    as_they_are,
)

# A writer takes a batch ID and writes one output of that micro-batch.
Writer = Callable[[int], None]
Writers = dict[str, Writer]

DEFAULT_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class LiveJob(ABC):
    """A streaming query over the feed that stores its tables and checkpoint under ``folder``.

    Jobs do not use watermarks. State is stored as partial aggregates that can be merged in any order, so results
    are independent of message order and batch boundaries. Every ``fold_every`` batches, the partial aggregates are
    merged and small files are compacted into files of up to ``file_bytes``. Restarting a job with the same folder
    and the same ``fold_every`` resumes it without losing or duplicating output. With ``echo``, jobs that produce
    per-batch output also print the first rows of each batch.
    """

    spark: SparkSession
    folder: str
    fold_every: int = field(default=DEFAULT_COMPACT_EVERY, kw_only=True)
    file_bytes: int = field(default=DEFAULT_FILE_BYTES, kw_only=True)
    echo: bool = field(default=False, kw_only=True)

    @abstractmethod
    def check(self, feed: DataFrame) -> DataFrame:
        """Parse and validate the messages, setting ``reject_reason`` on those that are invalid for this job."""

    @abstractmethod
    def writers(self, messages: DataFrame) -> Writers:
        """Return the writers for a batch's valid messages, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all messages processed so far, computed from the stored state."""

    def outputs(self, feed: DataFrame) -> Writers:
        """Return the job's ``writers`` and its quarantine writer for a batch.

        The writers run concurrently. Each builds its own query plan when called, so none blocks on another's planning.
        """
        validated = self.check(feed)
        return {
            **self.writers(filter_accepted(validated)),
            "quarantine": partial(self._set_aside, validated),
        }

    def start(
        self, feed: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If None, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self.spark,
                (
                    partial(write, batch_id)
                    for write in self.outputs(with_message_ids(batch_df)).values()
                ),
            )

        writer = feed.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self._checkpoint
        )
        return writer.trigger(
            **{"processingTime": interval} if interval else {"availableNow": True}
        ).start()

    def run(self, feed: DataFrame, interval: str | None = DEFAULT_INTERVAL) -> None:
        """Start the query and block until it terminates. Raises if the query fails."""
        query = self.start(feed, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages, stop, and return the result."""
        self.run(feed, interval=None)
        return self.result()

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages with their ``reject_reason``."""
        return self._quarantine.read().drop("day")

    @property
    def _checkpoint(self) -> str:
        return f"{self.folder}/checkpoints/feed"

    @property
    def _quarantine(self) -> PartitionedTable:
        return self._table(
            "quarantine", f"{SCHEMAS[FEED]}, reject_reason string, day string", "day"
        )

    def _batch(self, batch_id: int) -> BatchId:
        """Qualify ``batch_id`` with the checkpoint's query ID, since batch IDs restart at 0 in a new checkpoint."""
        return BatchId(
            json.loads(
                files.read_small_file(self.spark, f"{self._checkpoint}/metadata")
            )["id"],
            batch_id,
        )

    def _set_aside(self, validated: DataFrame, batch_id: int) -> None:
        arrival_day = day_partition(
            day_of(F.unix_seconds("arrived_at")).cast("string")
        ).alias("day")
        rejected = filter_rejected(validated).select(
            "message_id", "arrived_at", "line", "reject_reason", arrival_day
        )
        self._append(self._quarantine, rejected, batch_id)

    def _append(self, table: PartitionedTable, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once, compacting the table every ``fold_every`` batches."""
        table.append(df, self._batch(batch_id))
        if (batch_id + 1) % self.fold_every == 0:
            self._compact(table)

    def _compact(self, table: PartitionedTable) -> None:
        compact_small_files(table, self.file_bytes, table.last_commit().appended)

    def _table(self, name: str, schema: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_column
        )

    def _running(
        self, name: str, schema: str, time_column: str, combine: Transform = as_they_are
    ) -> RunningAggregateTable:
        return RunningAggregateTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            time_column,
            combine,
            self.fold_every,
        )

    def _echo_batch(self, table: RunningAggregateTable, batch_id: int) -> None:
        if self.echo:
            show_batch(table.added_by(batch_id), batch_id)


def show_batch(df: DataFrame, batch_id: int) -> None:
    """Print the first rows of a batch's output, unless it is empty."""
    if not df.isEmpty():
        df.withColumn("batch_id", F.lit(batch_id)).show(truncate=False)


def make_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None], reads: int = 1
) -> Writer:
    """Return a writer that calls ``process_batch`` on ``df``, caching it for the call if ``reads`` exceeds 1."""

    def write_with_cache(batch_id: int) -> None:
        try:
            process_batch(df.persist(), batch_id)
        finally:
            df.unpersist()

    return write_with_cache if reads > 1 else partial(process_batch, df)
