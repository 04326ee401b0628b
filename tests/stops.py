"""Fault injection helpers that crash a job at each step that modifies a stored table or the catalog."""

import itertools
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest

from gantrywatch.sources import catalog, files
from gantrywatch.sources.partitioned import PartitionedTable


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def _write_truncated_file(spark, path: str, text: str = "") -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text[: len(text) // 2])


def _interrupt_partition_swap(
    table: PartitionedTable, side: str, partitions, rows
) -> None:
    """Simulate a partial overwrite: Spark has deleted the first old partition but not moved in its replacement."""
    for partition_value in list(partitions)[:1]:
        shutil.rmtree(
            f"{table.path}/{table._home(side, partition_value)}", ignore_errors=True
        )


def _noop(*_) -> None:
    """Do nothing, simulating a crash just before the step runs."""


# Each step to patch, with a function that simulates the state left by a crash during that step.
_CRASH_POINTS = [
    (PartitionedTable, "_overwrite_homes", _interrupt_partition_swap),
    (files, "write_note", _write_truncated_file),
    (files, "discard_if_claimed", _noop),
    (catalog, "enter_table", _noop),
]


def crash_at_step(step: int, job: Callable[[], object]) -> bool:
    """Run a job and crash it at the zero-based ``step``. Return True if it crashed, or False if it finished first."""
    step_counter = itertools.count()

    def with_crash_injection(
        original: Callable, simulate_partial_step: Callable
    ) -> Callable:
        def wrapper(*args):
            if next(step_counter) != step:
                return original(*args)
            simulate_partial_step(*args)
            raise SimulatedCrash

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for target, name, simulate_partial_step in _CRASH_POINTS:
            patch.setattr(
                target,
                name,
                with_crash_injection(getattr(target, name), simulate_partial_step),
            )
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def iter_folder_copies(folder: Path) -> Iterator[tuple[int, Path]]:
    """Lazily copy ``folder`` to numbered sibling directories, yielding ``(index, path)`` pairs indefinitely."""
    return (
        (index, shutil.copytree(folder, folder.with_name(f"copy-{index}")))
        for index in itertools.count()
    )
