"""Streaming state stored as partial aggregates that are partitioned by hour and can be merged in any order."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.functions.times import HOUR, floor_to_period
from gantrywatch.sources.partitioned import PartitionedTable

DEFAULT_COMPACT_EVERY = 60

_PENDING_PREFIX = "pending-"


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the identity ``combine`` for tables that need no merging."""
    return rows


@dataclass(frozen=True)
class RunningAggregateTable:
    """A table of partial aggregates, where write cost is proportional to the batch size rather than the table size.

    ``combine`` reduces the rows for each key to one. It must be commutative and associative, which allows
    arbitrarily late messages to be merged. Rows are partitioned by the hour of the timestamp column ``time``,
    which must have the same value for all rows of a key.

    Each batch writes to one slot in a ring buffer of pending partitions, so a replay overwrites the earlier attempt.
    Every ``fold_every`` batches, one atomic rewrite compacts them into the affected hourly partitions and clears them.
    """

    spark: SparkSession
    path: str
    schema: str
    time: str
    combine: Callable[[DataFrame], DataFrame] = as_they_are
    fold_every: int = DEFAULT_COMPACT_EVERY

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch. Batch IDs must be consecutive and start at 0, as Spark's do."""
        self._fold_before(batch_id)
        self._write(changes, batch_id)

    def add_unseen(self, rows: DataFrame, batch_id: int, keys: list[str]) -> None:
        """Like ``add``, but drop rows whose ``keys`` an earlier batch already wrote in the same hour."""
        self._fold_before(batch_id)
        existing = self._read(
            self.hours_of(rows), leaving_out=self._pending_partition(batch_id)
        )
        self._write(rows.join(existing, keys, "left_anti"), batch_id)

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        return self._rows([self._pending_partition(batch_id)])

    def hours_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct hours in ``rows``, as start times in epoch seconds."""
        return sorted(row[0] for row in rows.select(self._hour).distinct().collect())

    def hours(self) -> list[int]:
        """Return all hours that have data, as sorted start times in epoch seconds."""
        pending, compacted = self._stored(leaving_out=None)
        return sorted({*map(int, compacted), *self.hours_of(self._rows(pending))})

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Return one row per key, optionally filtered to ``hours``. A full read merges only hours with pending rows."""
        return self._read(hours, leaving_out=None)

    def _read(
        self, hours: Collection[int] | None, leaving_out: str | None
    ) -> DataFrame:
        pending, compacted = self._stored(leaving_out)
        pending_df = self._rows(pending)
        if hours is not None:
            pending_df = pending_df.where(self._hour.isin(list(hours)))
            compacted = compacted & set(map(str, hours))
        if len(pending) + bool(compacted) < 2 or self.combine is as_they_are:
            return pending_df.union(self._rows(compacted)) if compacted else pending_df
        to_merge = (
            compacted & set(map(str, self.hours_of(pending_df)))
            if compacted and hours is None
            else compacted
        )
        return self._combined(pending_df.union(self._rows(to_merge))).union(
            self._rows(compacted - to_merge)
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, f"{self.schema}, part string", "part"
        )

    @property
    def _hour(self) -> Column:
        return floor_to_period(F.unix_seconds(self.time), HOUR)

    def _pending_partition(self, batch_id: int) -> str:
        """Return the batch's ring buffer slot. One spare slot ensures a replayed batch never compacts its own rows."""
        return f"{_PENDING_PREFIX}{batch_id % (self.fold_every + 1)}"

    def _stored(self, leaving_out: str | None) -> tuple[list[str], set[str]]:
        partitions = set(self._table.partitions()) - {leaving_out}
        pending = sorted(
            name for name in partitions if name.startswith(_PENDING_PREFIX)
        )
        return pending, partitions.difference(pending)

    def _rows(self, partitions: Collection[str]) -> DataFrame:
        return self._table.read(partitions).drop("part")

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows).select(*rows.columns)

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        partition = self._pending_partition(batch_id)
        self._table.replace(
            [partition], self._combined(changes).withColumn("part", F.lit(partition))
        )

    def _fold_before(self, batch_id: int) -> None:
        def merge_by_hour(rows: DataFrame) -> DataFrame:
            return self._table.balanced(
                self._combined(rows.drop("part")).withColumn(
                    "part", self._hour.cast("string")
                )
            )

        if batch_id and batch_id % self.fold_every == 0:
            self._table.finish_stopped_rewrite()
            pending, _ = self._stored(leaving_out=self._pending_partition(batch_id))
            if hours := self.hours_of(self._rows(pending)):
                self._table.rewrite([*pending, *map(str, hours)], merge_by_hour)
