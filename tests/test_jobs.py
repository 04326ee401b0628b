"""Tests for task execution, ad hoc SQL and the CLI."""

import logging

import pytest
from pyspark.sql import functions as F

from gantrywatch import cli, schemas
from gantrywatch.plans import adhoc
from gantrywatch.plans.runner import run_task
from gantrywatch.queries import jobs
from gantrywatch.sources.results import ResultStore
from gantrywatch.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.rows import after, drive, line, listed, passage, task, write_warehouse


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    tables = {
        schemas.PASSAGES: [
            *drive("A", "121"),
            *drive("o'B", "13"),
            passage("C", "2", speed="fast"),
            passage("D", at=86_400),
        ],
        schemas.REGISTRY: [("1", "00001"), ("2", "00001"), ("2", "00002")],
        schemas.AREAS: [("01", "Old_Town")],
        schemas.FEED: [(1, after(1), line(passage("A")))],
        schemas.WATCHLIST: [("A",)],
        schemas.TASKS: [
            task(1, "monitor_state", topNum="1"),
            task(2, "car_sample"),
            task(3, "top_roads"),
            task(4, "route_conversion", roadFlow="1,2"),
            task(5, "car_search", cars="o'B"),
            task(6, "speeding"),
            task(7, "overlap"),
            task(8, "monitor_state", topNum="ten"),
            task(9, "horoscope"),
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("town"), **tables)


def test_monitor_job_writes_three_tables(spark, town, tmp_path):
    run_task(Warehouse(spark, town), ResultStore(spark, str(tmp_path)), 1)
    tables = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    assert listed(tables["monitor_state"]) == [(1, 2, 1, 1, "2:00002", 1)]
    assert listed(tables["topn_monitor_car_count"]) == [("1", 3, 1)]
    assert tables["topn_monitor_detail_info"].columns == [
        *schemas.DETAIL_FIELDS,
        "task_id",
    ]
    assert listed(tables["topn_monitor_detail_info"], "monitor_id", "car") == [
        ("1", "A"),
        ("1", "A"),
        ("1", "o'B"),
    ]


def test_every_task_type_writes_results(spark, town):
    assert listed(
        jobs.task_runner(spark, town), "task_id", "result_table", "row_count"
    ) == [
        (1, "monitor_state", 1),
        (1, "topn_monitor_car_count", 1),
        (1, "topn_monitor_detail_info", 3),
        (2, "car_track", 3),
        (2, "monitor_range_time_car", 3),
        (2, "random_extract_car", 3),
        (2, "random_extract_car_detail_info", 6),
        (3, "area_top_road", 1),
        (4, "route_conversion", 2),
        (5, "car_search_detail", 2),
        (6, "invalid_speed_detail", 1),
        (6, "top10_speed_detail", 5),
        (6, "top_speed_monitor", 3),
        (7, "car_overlap", 0),
    ]


@pytest.mark.parametrize(
    "name",
    [name.removesuffix("_SQL").lower() for name in vars(jobs) if name.endswith("_SQL")],
)
def test_query_without_task_warns_and_returns_no_rows(spark, tmp_path, caplog, name):
    data_dir = write_warehouse(tmp_path, **{schemas.PASSAGES: [passage()]})
    with caplog.at_level(logging.WARNING):
        assert (
            assert_matches_sql(
                getattr(jobs, name)(spark, data_dir),
                getattr(jobs, f"{name.upper()}_SQL"),
                data_dir,
            )
            == 0
        )
    assert "no task of type" in caplog.text


def test_run_sql_binds_parameters_and_registers_helper_functions(spark, town):
    passage_count_sql = "SELECT count(*) FROM area_passages WHERE car = :car"
    assert listed(
        adhoc.run_sql(Warehouse(spark, town), passage_count_sql, {"car": "o'B"})
    ) == [(2,)]

    salted_df = spark.sql("SELECT random_prefix('Old_Town', 3) AS key FROM range(200)")
    assert listed(salted_df.distinct()) == [
        ("0_Old_Town",),
        ("1_Old_Town",),
        ("2_Old_Town",),
    ]
    assert listed(salted_df.select(F.expr("remove_random_prefix(key)")).distinct()) == [
        ("Old_Town",)
    ]

    merge_counts_sql = """
        WITH lists(list) AS (VALUES ('b=5|a'), ('a=2||c=x'), (NULL)),
        sums AS (SELECT id, sum(n) AS n FROM lists, LATERAL count_entries(list) GROUP BY id)
        SELECT count_list(collect_list(struct(id, n))), concat_string_string('a', NULL, ':') FROM sums"""
    assert listed(spark.sql(merge_counts_sql)) == [("a=3|b=5", None)]


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["task", "4", "{tmp}"], "0.33"),
        (["task", "4", "{tmp}", "--analysis", "top_roads"], "1=3|2=2|3=1"),
        (["tracks", "3", "2024-03-11", "2024-03-12"], "1->3"),
        (["query", "camera_reconciliation"], "unregistered_monitor"),
        (
            [
                "sql",
                "SELECT missing_ids FROM monitor_health WHERE monitor_id = :id",
                "--bind",
                "id",
                "2",
            ],
            "00002",
        ),
        (
            [
                "stream",
                "alerts",
                "{town}/road_realtime_log.parquet",
                "{tmp}",
                "--catch-up",
            ],
            "2024-03-11 08:00:00",
        ),
        (
            [
                "stream",
                "road",
                "{town}/road_realtime_log.parquet",
                "{tmp}",
                "--catch-up",
                "--echo",
            ],
            "avg_speed|batch_id",
        ),
    ],
)
def test_cli_commands_print_results(spark, town, tmp_path, capsys, arguments, printed):
    assert (
        cli.main(
            [
                "--warehouse",
                town,
                *(argument.format(tmp=tmp_path, town=town) for argument in arguments),
            ]
        )
        == 0
    )
    assert printed in capsys.readouterr().out


def test_export_and_load_round_trip(spark, town, tmp_path):
    assert cli.main(["--warehouse", town, "export", str(tmp_path)]) == 0
    paths = [
        str(tmp_path / name) for name in (schemas.PASSAGES, schemas.REGISTRY, "aside")
    ]
    assert (
        cli.main(
            [
                "--warehouse",
                str(tmp_path / "copy"),
                "--catalog",
                "copied",
                "load",
                *paths,
            ]
        )
        == 0
    )
    assert listed(Warehouse(spark, str(tmp_path / "copy")).passages()) == listed(
        Warehouse(spark, town).passages()
    )


def test_cli_fails_on_unknown_task(spark, town, tmp_path, caplog):
    assert cli.main(["--warehouse", town, "task", "404", str(tmp_path)]) == 1
    assert "There is no task 404." in caplog.text
