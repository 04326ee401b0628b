"""Test that readers always see a committed snapshot, even if a writer crashes mid-operation."""

import datetime
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gantrywatch import schemas
from gantrywatch.plans import adhoc
from gantrywatch.sources.commits import BatchId, ConcurrentWriteError
from gantrywatch.sources.compaction import compact_small_files
from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.sources.warehouse import Warehouse, to_storage_format
from tests.rows import sort_rows, listed, passage, passages
from tests.stops import iter_folder_copies, crash_at_step

DAY = 86_400
FIRST_RETAINED_DAY = datetime.date(2024, 3, 13)


def stored(spark, rows):
    return to_storage_format(passages(spark, rows))


def make_catalog_warehouse(spark, folder: Path) -> Warehouse:
    warehouse = Warehouse(spark, str(folder), f"db_{uuid.uuid4().hex}")
    warehouse.enter_in_catalog()
    return warehouse


def query_by_table_name(warehouse: Warehouse) -> list[tuple]:
    """Read the passages directly from the Spark catalog, bypassing the library."""
    return listed(
        warehouse.spark.table(warehouse.catalog_name(schemas.PASSAGES)),
        *schemas.PASSAGE_FIELDS,
    )


def assert_consistent_snapshot(
    warehouse: Warehouse, *snapshots: list[tuple]
) -> list[tuple]:
    """Assert that catalog and path reads each match one of ``snapshots``, and return the rows read by path."""
    assert query_by_table_name(warehouse) in snapshots
    path_rows = listed(Warehouse(warehouse.spark, warehouse.folder).passages())
    assert path_rows in snapshots
    assert listed(warehouse.table(schemas.PASSAGES)) == listed(
        warehouse.passage_table().read()
    )
    return path_rows


def get_plates_on_disk(warehouse: Warehouse) -> set[str]:
    """Return the plates in all of the table's data files, including files that no commit references."""
    paths = Path(warehouse.path(schemas.PASSAGES)).rglob("part-*.parquet")
    return {
        car for path in paths for car in pq.ParquetFile(path).read()["car"].to_pylist()
    }


def test_append_and_compaction_recover_from_crash_at_any_step(spark, tmp_path):
    initial_rows = sort_rows([passage("A"), passage("B", date="")])
    new_rows = [passage("A"), passage("C", at=DAY)]
    final_rows = sort_rows(initial_rows + new_rows)
    Warehouse(spark, str(tmp_path / "original")).passage_table().overwrite(
        stored(spark, initial_rows)
    )

    def append_and_compact(table: PartitionedTable):
        table.append(stored(spark, new_rows), BatchId("feed", 0))
        return compact_small_files(table)

    for step, folder in iter_folder_copies(tmp_path / "original"):
        warehouse = make_catalog_warehouse(spark, folder)
        if not crash_at_step(
            step, lambda: append_and_compact(warehouse.passage_table())
        ):
            break
        assert_consistent_snapshot(warehouse, initial_rows, final_rows)
        assert [
            stats.files_after for stats in append_and_compact(warehouse.passage_table())
        ] == [1, 1, 1]
        assert_consistent_snapshot(warehouse, final_rows)
    assert step >= 6


def test_overwrite_is_atomic_on_crash_during_swap(spark, tmp_path):
    old = [passage("old"), passage("old", at=DAY)]
    new = [passage("new", at=DAY), passage("new", at=2 * DAY)]
    Warehouse(spark, str(tmp_path)).passage_table().overwrite(stored(spark, old))
    warehouse = make_catalog_warehouse(spark, tmp_path)
    for step, expected in ((1, old), (3, new)):
        assert crash_at_step(
            step, lambda: warehouse.passage_table().overwrite(stored(spark, new))
        )
        assert_consistent_snapshot(warehouse, expected)


def test_sql_reads_see_commits_that_bypass_the_catalog(spark, tmp_path):
    folder = tmp_path / "it's 100% odd"
    Warehouse(spark, str(folder)).passage_table().overwrite(
        stored(spark, [passage("A")])
    )
    warehouse = make_catalog_warehouse(spark, folder)
    reader = Warehouse(spark.newSession(), "elsewhere", warehouse.catalog_database)
    statement = f"SELECT car FROM {warehouse.catalog_name(schemas.PASSAGES)} WHERE filed_day = '2024-03-11'"
    assert listed(adhoc.run_sql(reader, statement)) == [("A",)]

    table = warehouse.passage_table()
    path_table = PartitionedTable(spark, table.path, table.schema, table.partition)
    path_table.append(stored(spark, [passage("B"), passage("C", at=DAY)]))
    assert listed(adhoc.run_sql(reader, statement)) == [("A",), ("B",)]
    path_table.rewrite(["2024-03-11"], lambda df: df.where("car = 'B'"))
    assert listed(adhoc.run_sql(reader, statement)) == [("B",)]


def test_in_flight_catalog_reads_survive_compactions(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).passage_table().overwrite(
        stored(spark, [passage("0")])
    )
    warehouse = make_catalog_warehouse(spark, tmp_path)
    snapshot_dfs = []
    for car in "123":
        warehouse.passage_table().append(stored(spark, [passage(car)]))
        snapshot_dfs.append(warehouse.passages())
        compact_small_files(warehouse.passage_table())
    assert ["".join(car for (car,) in listed(df, "car")) for df in snapshot_dfs] == [
        "01",
        "012",
        "0123",
    ]


def test_read_retries_after_concurrent_partition_swap(spark, tmp_path, monkeypatch):
    table = Warehouse(spark, str(tmp_path)).passage_table()
    table.overwrite(stored(spark, [passage("A"), passage("B"), passage("A", at=DAY)]))
    original_folders = PartitionedTable.folders

    def swap_then_list_folders(*args):
        monkeypatch.undo()
        assert crash_at_step(
            2, lambda: table.rewrite(["2024-03-11"], lambda df: df.where("car = 'A'"))
        )
        return original_folders(*args)

    monkeypatch.setattr(PartitionedTable, "folders", swap_then_list_folders)
    assert listed(table.read(), "car", "date") == [
        ("A", "2024-03-11"),
        ("A", "2024-03-12"),
    ]


def test_concurrent_write_is_detected(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).passage_table()
    table.append(stored(spark, [passage("A")]))
    stale_commit = table.last_commit()
    table.append(stored(spark, [passage("B")]))
    with pytest.raises(ConcurrentWriteError):
        table.merge(stale_commit, table.folders(stale_commit), table.balanced)
    assert listed(table.read(), "car") == [("A",), ("B",)]
