"""Test that compaction keeps table read and write costs bounded as batches accumulate."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gantrywatch.cli import main
from gantrywatch.sources import files
from gantrywatch.sources.commits import BatchId
from gantrywatch.sources.compaction import REPORT_FILE, compact_small_files
from gantrywatch.sources.partitioned import READ_SECONDS_SETTING, PartitionedTable
from gantrywatch.sources.warehouse import Warehouse, to_storage_format
from gantrywatch.streaming.keyed import KeyedTable
from tests.rows import listed, passage, passages


@pytest.fixture
def impatient(spark):
    """Return a session that does not retain superseded files for in-flight reads."""
    session = spark.newSession()
    session.conf.set(READ_SECONDS_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def numbers(spark, start: int, end: int, day: str = "mon"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "sha1(string(id)) AS text", f"'{day}' AS day"
    )


def make_table(spark, folder: Path) -> PartitionedTable:
    return PartitionedTable(
        spark, str(folder), "id bigint, text string, day string", "day"
    )


def get_data_file_sizes(folder: Path) -> dict[str, int]:
    return {
        f"{path.parent.name}/{path.name}": path.stat().st_size
        for path in folder.rglob("part-*.parquet")
    }


def test_file_count_scales_with_partition_size_and_compacted_partitions_are_skipped(
    spark, tmp_path
):
    table = make_table(spark, tmp_path)
    table.overwrite(
        numbers(spark, -3000, 0, "large").union(numbers(spark, 0, 1, "small"))
    )
    initial_files = set(table.read().inputFiles())
    for start in range(1, 2400, 300):
        table.append(
            numbers(spark, start, start + 299).union(
                numbers(spark, start + 299, start + 300, "large")
            )
        )

    large, monday, small = compact_small_files(table, file_bytes=50_000)
    assert [
        (stats.files_before, stats.files_after) for stats in (large, monday, small)
    ] == [(9, 2), (8, 3), (1, 1)]
    assert 100_000 < monday.bytes_after < monday.bytes_before < 150_000
    assert (
        json.loads((tmp_path / REPORT_FILE).read_text().splitlines()[1])
        == monday._asdict()
    )
    compacted_files = set(table.read().inputFiles())
    assert initial_files < compacted_files and listed(table.read(), "id") == [
        (n,) for n in range(-3000, 2401)
    ]
    compact_small_files(table, file_bytes=50_000)
    assert set(table.read().inputFiles()) == compacted_files


def test_in_flight_reads_survive_multiple_compactions(spark, tmp_path):
    table = make_table(spark, tmp_path)
    snapshot_dfs = []
    for batch in range(5):
        table.append(numbers(spark, batch, batch + 1))
        snapshot_dfs.append(table.read())
        assert compact_small_files(table)[0].files_after == 1
    assert [len(listed(df)) for df in snapshot_dfs] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("restarts", [False, True])
def test_superseded_files_are_cleaned_up(impatient, tmp_path, monkeypatch, restarts):
    table = make_table(impatient, tmp_path)
    for batch in range(12):
        if restarts:
            monkeypatch.setattr(files, "_made_by_this_run", set())
        table.append(numbers(impatient, batch, batch + 1))
        if batch % 2:
            compact_small_files(table)
        assert len(get_data_file_sizes(tmp_path)) <= 6
    assert listed(table.read(), "id") == [(n,) for n in range(12)]


def test_only_folders_owned_by_current_run_are_deleted_or_moved(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    files.discard_if_claimed(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not made by this run"):
        files.move_owned_folder(spark, str(tmp_path), "theirs", str(tmp_path / "ours"))
    assert (tmp_path / "theirs").is_dir()


def test_compact_command_prints_report_and_removes_superseded_files(
    spark, tmp_path, capsys
):
    table = Warehouse(spark, str(tmp_path)).passage_table()
    for date in (None, "", "soon"):
        table.append(to_storage_format(passages(spark, [passage(date=date)])))
    assert main(["--warehouse", str(tmp_path), "compact", "--settle"]) == 0
    report = dict(
        zip(*(line.split("\t") for line in capsys.readouterr().out.splitlines()))
    )
    assert (report["partition"], report["files_before"], report["files_after"]) == (
        "other",
        "3",
        "1",
    )
    assert listed(spark.read.parquet(table.path), "date") == [(None,), ("",), ("soon",)]
    assert len(get_data_file_sizes(tmp_path)) == 1


def summed(rows):
    return rows.groupBy("text").agg(F.sum("id").alias("id"))


def test_keyed_state_writes_incrementally_with_bounded_file_count(impatient, tmp_path):
    state = KeyedTable(
        impatient,
        str(tmp_path),
        "text string, id bigint",
        "text",
        summed,
        fold_every=3,
        buckets=2,
    )
    state.add(numbers(impatient, 0, 100_000), BatchId("job", 0))
    initial_sizes = get_data_file_sizes(tmp_path)
    written_sizes = {}
    id_counts = Counter(range(100_000))
    for batch in range(1, 36):
        updated_ids = range(100 * batch, 100 * batch + 200)
        id_counts.update(updated_ids)
        for _ in range(1 + (batch % 7 == 0)):
            state.add(
                numbers(impatient, updated_ids.start, updated_ids.stop),
                BatchId("job", batch),
            )
        written_sizes |= get_data_file_sizes(tmp_path)
        assert (
            len(state._table.read().inputFiles()) <= 2 * 7
            and len(get_data_file_sizes(tmp_path)) <= 2 * 12
        )

    assert initial_sizes.keys() <= get_data_file_sizes(tmp_path).keys()
    assert sum(written_sizes.values()) < 1.3 * sum(initial_sizes.values())
    assert state.read().agg(F.count("*"), F.sum("id")).first() == (
        100_000,
        sum(id_counts.elements()),
    )

    lookup_df = state.read([numbers(impatient, 250, 251).first().text])
    assert listed(lookup_df, "id") == [(750,)]
    assert (
        "PartitionFilters: [isnotnull(bucket"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
