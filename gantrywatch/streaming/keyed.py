"""Streaming state for keys that never expire, such as one row for every car ever seen."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.sources.commits import BatchId
from gantrywatch.sources.compaction import compact_levels
from gantrywatch.sources.partitioned import Transform, PartitionedTable
from gantrywatch.streaming.running import DEFAULT_COMPACT_EVERY

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, where upsert cost is proportional to the size of the changes.

    ``combine`` reduces the rows for each key to one and must be order-independent. Keys are hash-partitioned into
    ``buckets`` buckets, and that count must not change for an existing table. Each batch appends a delta to the
    affected buckets, and every ``fold_every`` batches the deltas are compacted level by level. A bucket's oldest and
    largest level is rewritten only once the accumulated changes reach its size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    combine: Transform
    fold_every: int = DEFAULT_COMPACT_EVERY
    buckets: int = DEFAULT_BUCKETS

    def add(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of changes, skipping it if it has already been committed."""
        self._table.append(self._combined(changes), batch_id)
        if (batch_id.number + 1) % self.fold_every == 0:
            compact_levels(
                self._table, self._combined, self._table.last_commit().appended
            )

    def read(self, keys: Collection[str] | None = None) -> DataFrame:
        """Return one row per key. If ``keys`` is given, filter to those keys and read only their buckets."""
        df = self._table.read()
        if keys is not None:
            buckets = [self._bucket(F.lit(key)) for key in keys]
            df = df.where(
                F.col("bucket").isin(buckets) & F.col(self.key).isin(list(keys))
            )
        return self.combine(df)

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, f"{self.schema}, bucket int", "bucket"
        )

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df).withColumn("bucket", self._bucket(F.col(self.key)))
