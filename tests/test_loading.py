"""Tests for text files, the catalog, late-arriving data and the database. Malformed lines are synthetic."""

import datetime
import uuid
from pathlib import Path

import pytest

from gantrywatch import schemas
from gantrywatch.plans.runner import run_task
from gantrywatch.queries.exchange import camera_traffic_report
from gantrywatch.sources.database import SETTINGS_PREFIX, Database
from gantrywatch.sources.results import ResultStore
from gantrywatch.sources.warehouse import Warehouse, to_storage_format, register_tables
from tests.rows import (
    after,
    frame,
    line,
    listed,
    passage,
    passages,
    task,
    write_warehouse,
)


def write_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(directory)


def make_warehouse_with_rows(spark, data_dir: Path, rows: list[tuple]) -> Warehouse:
    warehouse = Warehouse(spark, str(data_dir))
    warehouse.passage_table().overwrite(to_storage_format(passages(spark, rows)))
    return warehouse


def test_register_tables_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable(f"taken.{schemas.PASSAGES}")
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(Warehouse(spark, str(tmp_path), catalog_database="taken"))
    assert spark.table(f"taken.{schemas.PASSAGES}").count() == 3


@pytest.fixture
def database(spark) -> Database:
    session = spark.newSession()
    with pytest.raises(ValueError, match="No database"):
        Database.from_settings(session)
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    session.conf.set(
        f"{SETTINGS_PREFIX}url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    session.conf.set(f"{SETTINGS_PREFIX}pushDownPredicate", "false")
    return Database.from_settings(session)


def test_database_writes_are_idempotent_across_retries_and_reruns(
    database, tmp_path, monkeypatch
):
    original_insert = Database._insert
    attempt_counts = iter([2])

    def insert_with_simulated_retry(self, df, table):
        for _ in range(1 if df.isEmpty() else next(attempt_counts, 1)):
            original_insert(self, df, table)

    monkeypatch.setattr(Database, "_insert", insert_with_simulated_retry)
    store = ResultStore(database.spark, str(tmp_path), database)
    for task_id, row_count in [(1, 2), (2, 3), (2, 1)]:
        store.write("numbers", task_id, database.spark.range(row_count))
    assert listed(database.read("numbers")) == [(1, 0), (1, 1), (2, 0)]


def test_sample_rerun_overwrites_its_presence_index_rows_in_parquet_and_database(
    database, tmp_path
):
    spark = database.spark
    task_tables = {schemas.TASKS: [task(1, "car_sample")]}
    store = ResultStore(spark, str(tmp_path / "results"), database)
    other_task_df = frame(spark, schemas.PRESENCE_INDEX, [(2, "9", "", "other")])
    store.write(schemas.PRESENCE_INDEX, 2, other_task_df.drop("task_id"))
    for car in ("first", "second"):
        data_dir = write_warehouse(
            tmp_path / car, **{schemas.PASSAGES: [passage(car)]}, **task_tables
        )
        run_task(Warehouse(spark, data_dir), store, 1)
    for index_df in (
        spark.read.parquet(store.path(schemas.PRESENCE_INDEX)),
        database.read(schemas.PRESENCE_INDEX),
    ):
        assert listed(index_df, "task_id", "cars") == [
            (1, f"second={after(0)}"),
            (2, "other"),
        ]
