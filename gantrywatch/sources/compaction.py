"""Compaction to keep reads fast on tables that receive many small appends.

Both strategies merge selected folders of a partition into one and leave the rest untouched. They select folders by
file size alone, apply in a single commit, and do not change query results.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.session import clone_session
from gantrywatch.sources import files
from gantrywatch.sources.partitioned import (
    Transform,
    PartitionFolders,
    PartitionedTable,
    Partitions,
    empty_frame,
)

logger = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 << 20

# Table-relative path of the latest compaction report, with one JSON line per partition.
REPORT_FILE = "_compaction/report.json"


class Size(NamedTuple):
    """A file count and total size in bytes."""

    files: int
    bytes: int

    @classmethod
    def total(cls, sizes: Iterable["Size"]) -> "Size":
        return cls(*map(sum, zip(cls(0, 0), *sizes)))

    def files_needed(self, file_bytes: int) -> int:
        """Return the number of files of at most ``file_bytes`` needed to hold this data."""
        return -(-self.bytes // file_bytes)


class Compacted(NamedTuple):
    """A partition's file count and size before and after compaction."""

    partition: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


# The size of each folder of a partition, oldest first.
FolderSizes = Mapping[str, Size]


def compact_small_files(
    table: PartitionedTable,
    file_bytes: int = DEFAULT_FILE_BYTES,
    partitions: Partitions | None = None,
) -> list[Compacted]:
    """Merge the small files of all or selected partitions into files of up to about ``file_bytes``.

    Skips folders whose average file size exceeds half the target, and partitions whose file count cannot be reduced.

    No shuffle is needed: each task bin-packs files from one partition up to the target size and writes a single file.
    """
    if file_bytes < 1:
        raise ValueError(f"Files cannot be limited to {file_bytes} bytes.")

    def select_folders(sizes: FolderSizes) -> list[str]:
        candidates = {
            folder: size
            for folder, size in sizes.items()
            if 2 * size.bytes <= size.files * file_bytes
        }
        total = Size.total(candidates.values())
        return list(candidates) if total.files > total.files_needed(file_bytes) else []

    def union_partition_scans(
        df: DataFrame, merge_sizes: Mapping[str, Size]
    ) -> DataFrame:
        scans = (
            df.where(F.col(table.partition) == value)
            for value, size in merge_sizes.items()
            if size.files
        )
        # Each scan keeps the settings of the session that created it, while the write runs in the table's session.
        return reduce(DataFrame.union, scans, empty_frame(table.spark, table.schema))

    # Spark only fills tasks to maxPartitionBytes if there is no minimum parallelism and the file open cost is zero.
    scan_conf = {
        "maxPartitionBytes": file_bytes,
        "minPartitionNum": 1,
        "openCostInBytes": 0,
    }
    session = clone_session(
        table.spark,
        {f"spark.sql.files.{name}": str(value) for name, value in scan_conf.items()},
    )
    return _compact(
        replace(table, spark=session), partitions, select_folders, union_partition_scans
    )


def compact_levels(
    table: PartitionedTable, combine: Transform, partitions: Partitions | None = None
) -> list[Compacted]:
    """Compact per-key partial aggregates by applying ``combine`` to the newest folders of all or selected partitions.

    A folder is merged only once the total size of newer folders reaches its own. Sizes then at least double per
    level, so a partition has a logarithmic number of folders, and a merge rewrites at most twice the new data.
    """

    def select_folders(sizes: FolderSizes) -> list[str]:
        folders = list(sizes)
        newer_bytes = Size.total(sizes.values()).bytes
        for level, size in enumerate(sizes.values()):
            newer_bytes -= size.bytes
            if 0 < size.bytes <= newer_bytes:
                return [
                    folder for folder in folders[:level] if not sizes[folder].files
                ] + folders[level:]
        return []

    return _compact(
        table, partitions, select_folders, lambda df, _: table.balanced(combine(df))
    )


def _compact(
    table: PartitionedTable,
    partitions: Partitions | None,
    select_folders: Callable[[FolderSizes], list[str]],
    transform: Callable[[DataFrame, Mapping[str, Size]], DataFrame],
) -> list[Compacted]:
    commit = table.finish_stopped_rewrite()
    sizes_before = _get_folder_sizes(table, table.folders(commit, partitions))
    selected = {value: select_folders(sizes) for value, sizes in sizes_before.items()}
    merge_sizes = {
        value: Size.total(map(sizes_before[value].get, folders))
        for value, folders in selected.items()
    }
    selected = {
        value: folders
        for value, folders in selected.items()
        if merge_sizes[value].files > 1
    }
    pending_partitions = [
        value for value in commit.appended if value not in sizes_before
    ]
    if selected or commit.retired or pending_partitions != commit.appended:
        commit = table.merge(
            replace(commit, appended=pending_partitions),
            selected,
            lambda df: transform(df, merge_sizes),
        )
    sizes_after = sizes_before | _get_folder_sizes(
        table, table.folders(commit, selected)
    )
    report = [
        Compacted(
            value, *Size.total(sizes.values()), *Size.total(sizes_after[value].values())
        )
        for value, sizes in sizes_before.items()
    ]
    if selected:
        logger.info(
            "Compacted %s: %s",
            table.path,
            [entry for entry in report if entry.partition in selected],
        )
        lines = (f"{json.dumps(entry._asdict())}\n" for entry in report)
        files.write_note(table.spark, f"{table.path}/{REPORT_FILE}", "".join(lines))
    return report


def _get_folder_sizes(
    table: PartitionedTable, partition_folders: PartitionFolders
) -> dict[str, FolderSizes]:
    def get_size(folder: str) -> Size:
        file_sizes = files.get_parquet_file_sizes(table.spark, f"{table.path}/{folder}")
        return Size(len(file_sizes), sum(file_sizes))

    return {
        value: {folder: get_size(folder) for folder in folders}
        for value, folders in partition_folders.items()
    }
