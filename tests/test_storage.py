"""Tests that stored tables stay consistent across reruns, failed writes and crashes."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.sources.results import ResultStore
from gantrywatch.streaming.running import RunningAggregateTable
from tests.rows import after, frame, listed

SCHEMA = "key string, value int, day string"


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def highest(rows):
    return rows.groupBy("key", "day").agg(F.max("value").alias("value"))


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    assert table.read().isEmpty()
    table.upsert(
        frame(spark, SCHEMA, [("a", 1, "mon"), ("b", 1, "mon"), ("c", 1, "tue")]),
        highest,
    )
    return table


def test_upsert_preserves_other_partitions_and_cleans_up_staging(spark, table):
    untouched_files = set(Path(table.path, "day=tue").iterdir())
    table.upsert(frame(spark, SCHEMA, [("a", 5, "mon"), ("d", 1, "wed")]), highest)
    assert listed(spark.read.parquet(table.path)) == [
        ("a", 5, "mon"),
        ("b", 1, "mon"),
        ("c", 1, "tue"),
        ("d", 1, "wed"),
    ]
    assert set(Path(table.path, "day=tue").iterdir()) == untouched_files
    assert not list(Path(table.path).glob("_*/day=*"))


def test_rewrite_can_empty_partition(table):
    table.rewrite(["mon", "tue"], lambda rows: rows.where(F.col("key") == "a"))
    assert listed(table.read()) == [("a", 1, "mon")]


def test_crash_during_partition_swap_loses_no_data(spark, table, monkeypatch):
    def truncate_partition_and_crash(self, partitions, rows):
        rows.limit(0).drop("day").write.parquet(
            f"{self.path}/day=mon", mode="overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_swap", truncate_partition_and_crash)
        table.upsert(frame(spark, SCHEMA, [("a", 5, "mon")]), highest)
    assert listed(table.read()) == [("a", 5, "mon"), ("b", 1, "mon"), ("c", 1, "tue")]

    for value in (6, 7):
        table.upsert(frame(spark, SCHEMA, [("b", value, "mon")]), highest)
    assert (
        listed(table.read())
        == listed(spark.read.parquet(table.path))
        == [
            ("a", 5, "mon"),
            ("b", 7, "mon"),
            ("c", 1, "tue"),
        ]
    )


def test_rerun_overwrites_only_its_task_and_failed_write_changes_nothing(
    spark, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    large_task_id = 3_000_000_000
    store.write("numbers", 1, spark.range(3))
    store.write("numbers", large_task_id, spark.range(1))
    table = store.write("numbers", 1, spark.range(7, 8))
    assert listed(table.read()) == [(0, large_task_id), (7, 1)]

    with pytest.raises(PySparkException, match="disk full"):
        store.write(
            "numbers", 1, spark.range(3).where(F.raise_error("disk full").isNull())
        )
    assert listed(table.read()) == [(0, large_task_id), (7, 1)]
    assert listed(store.write("numbers", 1, spark.range(0)).read()) == [
        (0, large_task_id)
    ]


@pytest.fixture
def running(spark, tmp_path) -> RunningAggregateTable:
    def sum_by_hour(rows):
        return rows.groupBy("hour").agg(F.sum("n").alias("n"))

    return RunningAggregateTable(
        spark,
        str(tmp_path),
        "hour timestamp, n bigint",
        "hour",
        sum_by_hour,
        fold_every=3,
    )


def add_hours(table: RunningAggregateTable, hours: str, batch_id: int) -> None:
    table.add(
        frame(
            table.spark, table.schema, [(after(3600 * int(hour)), 1) for hour in hours]
        ),
        batch_id,
    )


def test_running_aggregate_is_idempotent_and_rewrites_only_affected_partitions(
    running, tmp_path
):
    expected_totals = Counter()
    first_hour_files = set()
    for batch_id, hours in enumerate(
        ["", "01", "1", "2", "", "11", "3", "1", "2", "3", "3"]
    ):
        for _ in range(1 + batch_id % 2):
            add_hours(running, hours, batch_id)
        expected_totals.update(after(3600 * int(hour)) for hour in hours)
        assert listed(running.read()) == sorted(expected_totals.items())
        if batch_id >= 3:
            first_hour_files |= set(min(tmp_path.glob("part=[0-9]*")).glob("*.parquet"))
    assert len(first_hour_files) == 1
    assert len(list(tmp_path.glob("part=*"))) == len(expected_totals) + 4


def test_crash_during_compaction_does_not_double_count(running, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    for batch_id in range(3):
        add_hours(running, "0", batch_id)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_swap", crash)
        add_hours(running, "0", 3)
    assert listed(running.read(), "n") == [(3,)]
    add_hours(running, "0", 3)
    assert listed(running.read(), "n") == [(4,)]
