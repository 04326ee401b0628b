"""Run a task and store its results by task id."""

from functools import partial

from pyspark.sql import DataFrame

from gantrywatch.parallel import run_concurrently
from gantrywatch.plans.analyses import ANALYSES, Results
from gantrywatch.plans.tasks import TaskError, load_task
from gantrywatch.sources.results import ResultStore
from gantrywatch.sources.warehouse import Warehouse


def run_task(
    warehouse: Warehouse, store: ResultStore, task_id: int, analysis: str | None = None
) -> Results:
    """Run the task's analysis, or ``analysis`` if given, and return the task's stored rows from each result table.

    A rerun overwrites only this task's rows. An unknown task, an unknown analysis or a missing
    parameter raises ``TaskError`` before anything is written.
    """
    task = load_task(warehouse.tasks(), task_id)
    name = analysis or task.task_type
    if name not in ANALYSES:
        raise TaskError(
            f"Task {task_id} asks for {name!r}; the analyses are {', '.join(ANALYSES)}."
        )
    return store_results(store, task_id, ANALYSES[name](warehouse, task))


def store_results(store: ResultStore, task_id: int, results: Results) -> Results:
    """Write the results concurrently under ``task_id`` and return the task's rows read back from the store."""
    stored_dfs = run_concurrently(
        store.spark,
        (partial(_store, store, task_id, *result) for result in results.items()),
    )
    return dict(zip(results, stored_dfs, strict=True))


def _store(store: ResultStore, task_id: int, name: str, rows: DataFrame) -> DataFrame:
    return (
        store.write(name, task_id, rows)
        .read([task_id])
        .select("task_id", *rows.columns)
    )
