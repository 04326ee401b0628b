"""Test that sketch estimates stay within their error bounds, even for groups too large to store exactly."""

import bisect
import random

import pytest

from gantrywatch import schemas
from gantrywatch.operators import sketches
from gantrywatch.queries import estimates, sql
from gantrywatch.sources.warehouse import Warehouse
from tests.city import generate_edge_case_city
from tests.comparison import fetch
from tests.rows import listed, passage, write_warehouse


@pytest.fixture(scope="module")
def busy_city(tmp_path_factory) -> str:
    """Write the edge-case city passages plus one road with tens of thousands of cars and three heavy hitters."""
    rng = random.Random(11)
    cars = (
        [f"car {rng.randrange(40_000)}" for _ in range(90_000)]
        + ["bus"] * 2000
        + ["taxi"] * 5000
        + ["van"] * 900
    )
    busy_road_rows = [
        passage(
            car,
            at=rng.randrange(3) * 86_400,
            area_id=rng.choice(["01", "02"]),
            speed=str(rng.randrange(5000)),
        )
        for car in cars
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("busy"),
        **{
            schemas.PASSAGES: generate_edge_case_city()[schemas.PASSAGES]
            + busy_road_rows
        },
    )


def index_by_key(rows: list[tuple], width: int) -> dict[tuple, tuple]:
    return {row[:width]: row[width:] for row in rows}


def test_approx_distinct_cars(spark, busy_city):
    exact_sql = """SELECT date, monitor_id, count(*), count(DISTINCT car) FROM monitor_flow_action
        WHERE date <> '' AND monitor_id <> '' AND car <> '' GROUP BY ALL"""
    expected = {
        key: (rows, pytest.approx(cars, rel=0.05))
        for key, (rows, cars) in index_by_key(fetch(busy_city, exact_sql), 2).items()
    }
    assert (
        index_by_key(listed(estimates.approx_distinct_cars(spark, busy_city)), 2)
        == expected
    )


def test_distinct_estimate_ignores_row_order_and_duplicates(spark, busy_city):
    passages_df = Warehouse(spark, busy_city).passages()
    baseline_df, duplicated_df = (
        sketches.approx_distinct_cars(df).drop("car_count")
        for df in (passages_df, passages_df.union(passages_df).repartition(7))
    )
    assert listed(baseline_df) == listed(duplicated_df)


def test_approx_distinct_cars_over_rolling_three_day_window(spark, busy_city):
    exact_sql = f"""{sql.WITH},
        used AS (SELECT DISTINCT road_id, filed, car FROM passages WHERE road_id <> '' AND car <> '')
        SELECT road_id, day, count(DISTINCT filed), count(DISTINCT car)
        FROM used JOIN (SELECT DISTINCT road_id, filed AS day FROM used) USING (road_id)
        WHERE day - filed BETWEEN 0 AND 2 GROUP BY ALL"""
    expected = {
        key: (days, pytest.approx(cars, rel=0.05))
        for key, (days, cars) in index_by_key(fetch(busy_city, exact_sql), 2).items()
    }
    assert (
        index_by_key(listed(estimates.approx_range_cars(spark, busy_city)), 2)
        == expected
    )


def test_approx_area_overlap(spark, busy_city):
    exact_sql = """SELECT date, area_id, list(DISTINCT car) FROM monitor_flow_action
        WHERE date <> '' AND area_id <> '' AND car <> '' GROUP BY ALL"""
    cars = {
        (date, area): set(plates) for date, area, plates in fetch(busy_city, exact_sql)
    }
    estimated = index_by_key(listed(estimates.approx_area_overlap(spark, busy_city)), 3)
    assert estimated.keys() == {
        (date, a, b)
        for date, a in cars
        for other_date, b in cars
        if date == other_date and a < b
    }
    for (date, a, b), estimated_sizes in estimated.items():
        union_size = len(cars[date, a] | cars[date, b])
        intersection_size = len(cars[date, a] & cars[date, b])
        assert estimated_sizes == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_approx_speed_quantiles(spark, busy_city):
    exact_sql = f"""{sql.WITH} SELECT road_id, hour({sql.time("t")}), list(kmh ORDER BY kmh) FROM passages
        WHERE road_id <> '' AND t IS NOT NULL AND kmh >= 0 GROUP BY ALL"""
    groups = index_by_key(fetch(busy_city, exact_sql), 2)
    estimated = index_by_key(
        listed(estimates.approx_speed_quantiles(spark, busy_city)), 2
    )
    assert estimated.keys() == groups.keys()
    for key, (speeds,) in groups.items():
        count, *quantiles = estimated[key]
        assert count == len(speeds) and quantiles == sorted(quantiles)
        for probability, value in zip(
            sketches.SPEED_QUANTILES.values(), quantiles, strict=True
        ):
            assert value in speeds
            assert bisect.bisect_left(speeds, value) <= (probability + 0.005) * count
            assert bisect.bisect_right(speeds, value) >= (probability - 0.005) * count


def test_approx_heavy_hitters(spark, busy_city):
    exact_sql = """SELECT road_id, car, sum(count(*)) OVER (PARTITION BY road_id) AS total, count(*)
        FROM monitor_flow_action WHERE road_id <> '' AND car <> '' GROUP BY road_id, car QUALIFY total >= 200"""
    exact_counts = index_by_key(fetch(busy_city, exact_sql), 2)
    estimated = index_by_key(listed(estimates.approx_heavy_cars(spark, busy_city)), 2)
    heavy_hitters = {
        key for key, (total, count) in exact_counts.items() if count >= 0.02 * total
    }
    assert {("1", "bus"), ("1", "taxi")} <= heavy_hitters <= estimated.keys()
    for key, (total, count) in estimated.items():
        assert exact_counts[key] == (total, pytest.approx(count, abs=0.005 * total))
        assert exact_counts[key][1] >= 0.01 * total
