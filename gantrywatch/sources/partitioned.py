"""A partitioned Parquet table with atomic writes, backed by a commit log.

Each partition has two locations: the primary directory ``COLUMN=VALUE``, and a spare of the same name under ``_spare``.
Replacement data is written to the inactive location, and appended rows to a hidden *delta directory* in the active one.
Neither is visible until committed. Files left by earlier runs are removed when Spark next overwrites their location.
"""

import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.sources import files
from gantrywatch.sources.commits import BatchId, Commit, CommitLog

READ_SECONDS_SETTING = "spark.gantrywatch.readSeconds"
DEFAULT_READ_SECONDS = 3600

FILE_ROWS_SETTING = "spark.gantrywatch.fileRows"
DEFAULT_FILE_ROWS = 100_000

Partitions = Collection[str | int]
PartitionFolders = Mapping[str, list[str]]
Transform = Callable[[DataFrame], DataFrame]

_PLAIN, _SPARE = "", "_spare/"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one partition column, supporting a single writer and concurrent readers.

    ``schema`` lists the partition column last. Its values are days, hours or ids derived by the library, so they are
    non-null, path-safe and low-cardinality. ``on_commit`` is called after each commit, while the previous commit's
    directories still exist.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    on_commit: Callable[[], None] = field(default=lambda: None, compare=False)

    def last_commit(self) -> Commit:
        """Return the latest commit, which defines the snapshot that readers see."""
        return self._log.latest()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``partitions``. It is empty before the first write.

        The result stays valid across appends, and across compactions for ``spark.gantrywatch.readSeconds``.
        Rewrites do not wait for readers, so a concurrent read may fail, but it never mixes two snapshots.
        """
        while True:
            commit = self.last_commit()
            try:
                df = self._rows_in(self.folders(commit, partitions))
            except AnalysisException:
                if self.last_commit().swaps == commit.swaps:
                    raise
            else:
                if self.last_commit().swaps == commit.swaps:
                    return df

    def folders(
        self, commit: Commit, partitions: Partitions | None = None
    ) -> PartitionFolders:
        """Map all or the given partitions to their directories as of ``commit``, relative to the table root."""
        if partitions is None:
            prefix = self._home(_PLAIN, "")
            names = files.list_names(self.spark, self.path)
            values = {
                *commit.folders,
                *(
                    name.removeprefix(prefix)
                    for name in names
                    if name.startswith(prefix)
                ),
            }
        else:
            values = {
                value
                for value in map(str, partitions)
                if value in commit.folders or self._has(_PLAIN, value)
            }
        return {
            value: commit.folders.get(value, [self._home(_PLAIN, value)])
            for value in sorted(values)
        }

    def partitions(self) -> list[str]:
        """Return the partition values that ``read`` would scan."""
        return list(self.folders(self.last_commit()))

    def partitions_of(self, df: DataFrame) -> list[str | int]:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition becomes one file and a large one is written by many tasks."""
        return df.hint("rebalance", self.partition)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance only the partitions that would produce small files; the others are not shuffled.

        A partition is rebalanced if the tasks that hold it average fewer than ``spark.gantrywatch.fileRows`` of its rows.
        """
        min_rows = int(self.spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
        task_rows = df.select(self.partition).withColumn(
            "_task", F.spark_partition_id()
        )
        avg_sizes = (
            task_rows.groupBy(task_rows.columns)
            .count()
            .groupBy(self.partition)
            .agg(F.avg("count").alias("_rows"))
        )
        if not (
            large_partitions := [
                row[0] for row in avg_sizes.where(F.col("_rows") >= min_rows).collect()
            ]
        ):
            return self.balanced(df)
        is_large = F.col(self.partition).isin(large_partitions).eqNullSafe(True)
        return df.where(is_large).union(self.balanced(df.where(~is_large)))

    def overwrite(self, df: DataFrame, costly: bool = False) -> None:
        """Overwrite the table. If ``df`` is ``costly`` to compute, skip the sizing pass and rebalance all rows."""
        rebalance = self.balanced if costly else self.gathered
        if existing := self.partitions():
            self.rewrite(
                {*existing, *map(str, self.partitions_of(df))}, lambda _: rebalance(df)
            )
        else:
            self._write(rebalance(df), "static", self.path)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append atomically, at a cost independent of table size. An already committed ``batch_id`` is skipped."""
        commit = self.finish_stopped_rewrite()
        if not commit.has(batch_id) and (
            delta_dirs := self._write_layers(self.balanced(df), commit)
        ):
            existing = self.folders(commit, delta_dirs)
            updated = {
                value: [*existing[value], delta_dir]
                for value, delta_dir in delta_dirs.items()
            }
            self._commit(
                replace(
                    commit.taking(batch_id),
                    appended=sorted({*commit.appended, *delta_dirs}),
                ),
                updated,
            )

    def replace(self, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``. Intended for results that can be recomputed after an interruption.

        The rows are written only once. The existing data is preserved if computing them fails.
        """
        commit = self.finish_stopped_rewrite()
        df = self.balanced(df) if len(partitions) > 1 else df.hint("rebalance")
        if commit.folders.keys() & map(str, partitions):
            self.rewrite(partitions, lambda _: df)
        else:
            self._swap(partitions, df)

    def rewrite(
        self,
        partitions: Partitions,
        transform: Transform,
        batch_id: BatchId | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, leaving none of their old files.

        Spark overwrites a partition by deleting it and then moving the new one in. The new data is therefore committed
        in the spare locations first and copied from there; the next writer completes an interrupted copy.

        Rows that ``transform`` passes through are never shuffled; it should rebalance any others with ``balanced``.
        """
        values, commit = sorted(map(str, partitions)), self.finish_stopped_rewrite()
        if commit.has(batch_id) or not values:
            return
        commit = self._copy_to_plain(
            [value for value in values if self._side_of(value, commit) == _SPARE],
            commit,
        )
        staged = self._overwrite_homes(
            _SPARE, values, transform(self._rows_in(self.folders(commit, values)))
        )
        self._commit(
            replace(commit.taking(batch_id), unfinished=values, swaps=commit.swaps + 1),
            staged,
        )
        self.finish_stopped_rewrite()

    def upsert(self, updates: DataFrame, combine: Transform) -> None:
        """Upsert ``updates`` into their partitions; ``combine`` reduces existing and new rows to one per key."""

        def merge_updates(existing: DataFrame) -> DataFrame:
            return self.balanced(
                combine(existing.select(*updates.columns).union(updates))
            )

        self.rewrite(self.partitions_of(updates), merge_updates)

    def finish_stopped_rewrite(self) -> Commit:
        """Complete any rewrite that was committed but not yet copied, and return the latest commit."""
        commit = self.last_commit()
        return self._copy_to_plain(commit.unfinished, commit)

    def settle(self) -> None:
        """Consolidate all rows into the primary directories, for readers that do not use the commit log."""
        self.rewrite(self.finish_stopped_rewrite().folders, self.balanced)

    def merge(
        self, commit: Commit, selected: PartitionFolders, transform: Transform
    ) -> Commit:
        """Compact each partition's ``selected`` directories into one, applying ``transform`` to their rows.

        A fully selected partition moves to its inactive location, unless a reader may still need that location. No
        other directory in use during the last ``spark.gantrywatch.readSeconds`` is modified.
        """
        existing, commit = self.folders(commit, selected), self._release_retired(commit)
        compacted = {}
        for root in (_PLAIN, _SPARE):
            full = {
                value: folders
                for value, folders in selected.items()
                if folders == existing[value] and self._side_of(value, commit) != root
                if not _any_under_path(commit.retired, self._home(root, value))
            }
            compacted |= (
                self._overwrite_homes(root, full, transform(self._rows_in(full)))
                if full
                else {}
            )
        if remaining := {
            value: folders
            for value, folders in selected.items()
            if value not in compacted
        }:
            delta_dirs = self._write_layers(transform(self._rows_in(remaining)), commit)
            for value, folders in remaining.items():
                compacted[value] = [
                    folder for folder in existing[value] if folder not in folders
                ]
                compacted[value] += [delta_dirs[value]] if value in delta_dirs else []
        superseded = {
            folder: time.time() for folders in selected.values() for folder in folders
        }
        return self._commit(
            replace(commit, retired=commit.retired | superseded), compacted
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    def _commit(self, commit: Commit, changed: PartitionFolders) -> Commit:
        folders = {**commit.folders, **changed}
        non_default = {
            value: dirs
            for value, dirs in folders.items()
            if dirs != [self._home(_PLAIN, value)]
        }
        commit = self._log.add(replace(commit, folders=non_default))
        self.on_commit()
        return commit

    def _copy_to_plain(self, values: list[str], commit: Commit) -> Commit:
        if not values:
            return commit
        self._swap(values, self._rows_in(self.folders(commit, values)))
        remaining = {
            value: folders
            for value, folders in commit.folders.items()
            if value not in values
        }
        commit = self._commit(
            replace(commit, folders=remaining, unfinished=[], swaps=commit.swaps + 1),
            {},
        )
        for value in values:
            files.discard_if_claimed(
                self.spark, f"{self.path}/{self._home(_SPARE, value)}"
            )
        return commit

    def _release_retired(self, commit: Commit) -> Commit:
        """Expire retired directories past the retention period, deleting unreferenced ones owned by this run."""
        cutoff = time.time() - float(
            self.spark.conf.get(READ_SECONDS_SETTING, str(DEFAULT_READ_SECONDS))
        )
        retained = {
            folder: retired_at
            for folder, retired_at in commit.retired.items()
            if retired_at > cutoff
        }
        referenced = [
            *retained,
            *(folder for folders in commit.folders.values() for folder in folders),
        ]
        for folder in commit.retired.keys() - retained.keys():
            if not _any_under_path(referenced, folder):
                files.discard_if_claimed(self.spark, f"{self.path}/{folder}")
        return replace(commit, retired=retained)

    def _swap(self, partitions: Partitions, df: DataFrame) -> None:
        self._overwrite_homes(_PLAIN, partitions, df)

    def _overwrite_homes(
        self, root: str, partitions: Partitions, df: DataFrame
    ) -> PartitionFolders:
        locations = {str(value): self._home(root, value) for value in partitions}
        old_files = {
            location: self._some_file(location) for location in locations.values()
        }
        self._write(df, "dynamic", f"{self.path}/{root}")
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        for location, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._empty().drop(self.partition).write.parquet(
                    f"{self.path}/{location}", mode="overwrite"
                )
        written = {
            value: location
            for value, location in locations.items()
            if self._has(root, value)
        }
        for location in written.values() if root == _SPARE else ():
            files.mark_owned(f"{self.path}/{location}")
        return {
            value: [location] if value in written else []
            for value, location in locations.items()
        }

    def _write_layers(self, df: DataFrame, commit: Commit) -> dict[str, str]:
        """Write a delta directory for each partition in ``df``, and return their paths by partition value."""
        staging_dir = f"{self.path}/_incoming"
        prefix = self._home(_PLAIN, "")
        delta_dirs = {}
        self._write(df, "static", staging_dir)
        files.mark_owned(staging_dir)
        for name in [
            name
            for name in files.list_names(self.spark, staging_dir)
            if name.startswith(prefix)
        ]:
            value = name.removeprefix(prefix)
            delta_dirs[value] = (
                f"{self._home(self._side_of(value, commit), value)}/_layers/{uuid.uuid4().hex}"
            )
            files.move_owned_folder(
                self.spark, staging_dir, name, f"{self.path}/{delta_dirs[value]}"
            )
        files.discard_if_claimed(self.spark, staging_dir)
        return delta_dirs

    def _write(self, df: DataFrame, overwrite_mode: str, path: str) -> None:
        writer = df.write.partitionBy(self.partition).mode("overwrite")
        with _concurrent_output_writers(df.sparkSession):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)

    def _home(self, root: str, value: str | int) -> str:
        return f"{root}{self.partition}={value}"

    def _has(self, root: str, value: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{self._home(root, value)}")

    def _side_of(self, value: str, commit: Commit) -> str:
        return (
            _SPARE
            if _any_under_path(commit.folders.get(value, ()), self._home(_SPARE, value))
            else _PLAIN
        )

    def _some_file(self, location: str) -> str | None:
        """Return a path in ``location`` whose name a new write would not reuse, or None if there is none."""
        names = files.list_names(self.spark, f"{self.path}/{location}")
        return next(
            (f"{self.path}/{location}/{name}" for name in names if name != "_SUCCESS"),
            None,
        )

    def _rows_in(self, folders: PartitionFolders) -> DataFrame:
        paths = {_PLAIN: [], _SPARE: []}
        for folder in (folder for dirs in folders.values() for folder in dirs):
            paths[_SPARE if folder.startswith(_SPARE) else _PLAIN].append(
                f"{self.path}/{folder}"
            )
        reader = self.spark.read.schema(self.schema)
        scans = [
            reader.option("basePath", f"{self.path}/{root}").parquet(*dirs)
            for root, dirs in paths.items()
            if dirs
        ]
        return reduce(DataFrame.union, scans) if scans else self._empty()

    def _empty(self) -> DataFrame:
        return empty_frame(self.spark, self.schema)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .where("false")
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, so tasks writing a few partitions need not sort and spill their rows.

    Spark reads this setting both when planning a write and when starting it, so it stays set until the session's
    last active write finishes. A user-configured value is left unchanged.
    """
    with _active_writes_lock:
        if (
            manages_setting := spark in _active_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            if manages_setting and _active_writes[spark] > 1:
                _active_writes[spark] -= 1
            elif manages_setting:
                del _active_writes[spark]
                spark.conf.unset(_OPEN_FILES_SETTING)


def _any_under_path(folders: Iterable[str], parent: str) -> bool:
    return any(f"{folder}/".startswith(f"{parent}/") for folder in folders)
