"""Commit log that tracks which folders hold a stored table's current data.

A change becomes visible to all readers atomically once its commit is fully written. Commits alternate between two
files, so a partially written commit is ignored and the previous one remains valid. No file rename is required.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from gantrywatch.sources import files


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another job modified the table while it was being prepared."""


class BatchId(NamedTuple):
    """A writer ID and increasing batch number, used to make writes idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state. Folder paths are relative to the table root."""

    number: int = 0
    # The folders of each partition, oldest first. Unlisted partitions use only their default folder.
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Partitions that have been rewritten, but not yet copied to their default folders.
    unfinished: list[str] = field(default_factory=list)
    # Partitions that have been appended to since they were last compacted.
    appended: list[str] = field(default_factory=list)
    # The last committed batch number for each writer.
    batches: dict[str, int] = field(default_factory=dict)
    # Folders superseded by compaction, with the time they were superseded. Retained for in-flight reads.
    retired: dict[str, float] = field(default_factory=dict)
    # Incremented whenever folders may be deleted without a retention period.
    swaps: int = 0

    def next_batch(self, writer: str) -> BatchId:
        """Return the ID of the writer's next uncommitted batch."""
        return BatchId(writer, self.batches.get(writer, -1) + 1)

    def has(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number < self.next_batch(batch.writer).number

    def taking(self, batch: BatchId | None) -> "Commit":
        """Return this snapshot with the batch, if any, marked as committed."""
        return (
            replace(self, batches={**self.batches, batch.writer: batch.number})
            if batch
            else self
        )


@dataclass(frozen=True)
class CommitLog:
    """The two most recent commits of a table, stored in ``folder``."""

    spark: SparkSession
    folder: str

    def latest(self) -> Commit:
        """Return the latest complete commit, or an empty one if there is none."""
        if not files.exists(self.spark, self.folder):
            return Commit()
        return max(map(self._read, (0, 1)), key=lambda commit: commit.number)

    def add(self, pending_commit: Commit) -> Commit:
        """Write a modified copy of the latest commit as the next commit."""
        if self.latest().number != pending_commit.number:
            raise ConcurrentWriteError(
                f"Another job has committed to {self.folder}; run one writer at a time."
            )
        commit = replace(pending_commit, number=pending_commit.number + 1)
        files.write_note(
            self.spark, self._path(commit.number), json.dumps(asdict(commit))
        )
        return commit

    def _read(self, commit_number: int) -> Commit:
        try:
            return Commit(
                **json.loads(
                    files.read_small_file(self.spark, self._path(commit_number))
                )
            )
        except json.JSONDecodeError:
            return Commit()

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/{'odd' if commit_number % 2 else 'even'}.json"
