"""Tests for physical plan properties that determine whether a job scales."""

import datetime
import re

import pytest

from gantrywatch import schemas
from gantrywatch.operators import filters, health, joins, speed
from gantrywatch.queries import flow, jobs, quality, tasks, tracks
from gantrywatch.sources.warehouse import Warehouse, to_storage_format
from tests.rows import drive, frame, listed, passage, passages, task


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_date_range_prunes_partitions_and_keeps_malformed_dates_in_range(
    spark, tmp_path, plan_of
):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [
        *drive("A", "1234", pace=86_400),
        passage("A", "5", date="2024-03-12?"),
        passage("A", "6", date=None),
    ]
    warehouse.passage_table().overwrite(to_storage_format(passages(spark, rows)))
    filtered_df = warehouse.passages(("2024-03-12", "2024-03-13"))
    assert re.search(
        r"PartitionFilters: \[.*filed_day.*2024-03-12", plan_of(filtered_df)
    )
    assert listed(filtered_df, "monitor_id") == [("2",), ("3",), ("5",)]


def test_task_batch_reads_only_partitions_in_task_date_ranges(spark, tmp_path, plan_of):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.passage_table().overwrite(
        to_storage_format(passages(spark, drive("A", "1234", pace=86_400)))
    )
    task_rows = [
        task(1, "any", cars="A"),
        task(2, "any", cars="A", startDate="2024-03-13", endDate="2024-03-13"),
    ]
    frame(
        spark, schemas.TASKS, [*task_rows, task(3, "any", endDate="2024-03-14")]
    ).write.parquet(warehouse.path(schemas.TASKS))
    result_df = tasks.task_car_search(spark, warehouse.folder)
    partition_filters = re.search(r"PartitionFilters: .*", plan_of(result_df))[0]
    assert re.findall(r"2024-03-\d+", partition_filters) == [
        "2024-03-11",
        "2024-03-11",
        "2024-03-13",
        "2024-03-13",
    ]
    assert listed(result_df, "task_id", "monitor_id") == [(1, "1"), (2, "3")]


def test_time_range_filter_is_pushed_down_and_keeps_rolled_over_hours(
    spark, tmp_path, plan_of
):
    times = [
        "2024-03-07 96:00:00",
        "2024-03-07 95:59:59",
        "2024-03-11 23:59:59",
        "2024-03-11 24:00:00",
    ]
    passages(spark, [passage(action_time=time) for time in times]).write.parquet(
        str(tmp_path / "rows")
    )
    day = datetime.date(2024, 3, 11)
    filtered_df = filters.filter_time_range(
        spark.read.parquet(str(tmp_path / "rows")), day, day
    )
    assert (
        "GreaterThanOrEqual(action_time,2024-03-07), LessThan(action_time,2024-03-12)"
        in plan_of(filtered_df)
    )
    assert listed(filtered_df, "action_time") == [(times[0],), (times[2],)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(jobs.area_top_roads_job(spark, small_data))
    assert "GreaterThanOrEqual(date,2024-03-10)" in plan
    assert (
        "ReadSchema: struct<date:string,monitor_id:string,road_id:string,area_id:string>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        jobs.overlap_job,
        quality.collapse_double_reads,
        tracks.car_tracks,
        tracks.car_track_pieces,
        tracks.car_trips,
        tracks.commuter_routes,
        tracks.passage_gaps,
    ],
)
def test_per_car_queries_use_one_scan_and_one_shuffle(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (1, 1)


def test_timestamp_is_parsed_once(spark, small_data, plan_of):
    assert plan_of(flow.monitor_peak_hour(spark, small_data)).count("RLIKE") == 1


def test_top_n_limits_are_applied_before_shuffle(spark, small_data, plan_of):
    warehouse = Warehouse(spark, small_data)
    plan = plan_of(
        speed.top_passages_by_speed(
            warehouse.passages(),
            health.top_monitors(warehouse.passages(), warehouse.registry()),
        )
    )
    assert "TakeOrderedAndProject" in plan and re.search(
        r"row_number\(\), 10, Partial", plan
    )


def test_derived_table_is_broadcast_only_below_size_threshold(strained_spark, plan_of):
    session = strained_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "10000")
    small_plan, large_plan = (
        plan_of(
            session.range(10).join(joins.broadcast_if_small(session.range(size)), "id")
        )
        for size in (10, 1000)
    )
    assert "BroadcastHashJoin" in small_plan and "Broadcast" not in large_plan
