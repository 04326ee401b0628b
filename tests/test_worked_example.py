"""Tests the core analyses on twelve synthetic passages against hand-calculated results."""

import datetime

import pytest
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.operators import (
    cleaning,
    filters,
    health,
    overlap,
    routes,
    sampling,
    speed,
    tracks,
)
from tests.rows import frame, listed, passages

SIGHTINGS = """
0001 00011 沪A00001 08:00:05  59 1 01
0002 00021 沪A00001 08:06:00  60 1 01
0003 00031 沪A00001 08:12:00 120 2 02
0001 00012 沪A00001 09:00:00  90 1 01
0002 00021 沪A00001 09:07:00 119 1 01
0001 00011 京B00002 08:00:35 130 1 01
0002 00021 京B00002 08:09:59 125 1 01
0004 00041 京B00002 08:20:00  89 3 01
0001 00012 浙C00003 08:05:00   0 1 01
0003 00031 浙C00003 08:15:00  45 2 02
0004 00041 沪D00004 23:58:00 199 3 01
0007 00071 沪D00004 23:58:00  70 4 00
"""


@pytest.fixture(scope="module")
def seen(spark):
    rows = map(str.split, SIGHTINGS.strip().splitlines())
    return passages(
        spark,
        [("2018-06-27", *row[:3], f"2018-06-27 {row[3]}", *row[4:]) for row in rows],
    )


@pytest.fixture(scope="module")
def registry(spark):
    camera_ids = [
        "00011",
        "00012",
        "00021",
        "00022",
        "00031",
        "00041",
        "00051",
        "00052",
        "00052",
    ]
    return frame(
        spark,
        schemas.REGISTRY,
        [(camera_id[:4], camera_id) for camera_id in camera_ids],
    )


def test_filters(seen):
    assert filters.filter_date_range(seen, "2018-06-27", "2018-06-27").count() == 12
    assert filters.filter_date_range(seen, "2018-06-28", "2018-06-30").count() == 0
    assert filters.filter_area(seen, "02").count() == 2
    assert filters.filter_monitors(seen, ["0001", "0007"]).count() == 5
    assert filters.filter_cars(seen, ["浙C00003", "' OR '1'='1"]).count() == 2


def test_monitor_health(seen, registry):
    assert listed(health.registry_summary(registry))[-1] == ("0005", "00051,00052", 2)
    assert listed(health.missing_cameras(seen, registry)) == [
        ("0002", "00022"),
        ("0005", "00051"),
        ("0005", "00052"),
    ]
    summary_df = health.health_summary(health.monitor_health(seen, registry))
    assert listed(summary_df) == [(3, 5, 2, 3, "0002:00022~0005:00051,00052")]


def test_ranks_only_registered_monitors_with_traffic(seen, registry):
    assert listed(health.top_monitors(seen, registry)) == [
        ("0001", 4, 1),
        ("0002", 3, 2),
        ("0003", 2, 3),
        ("0004", 2, 4),
    ]


def test_speed_rankings(seen):
    top_monitors_df = speed.top_speed_monitors(speed.speed_profile(seen), 3)
    expected = [
        (1, "0002", 1, 1, 1, 0),
        (2, "0001", 1, 1, 0, 2),
        (3, "0004", 1, 0, 1, 0),
    ]
    assert (
        listed(
            top_monitors_df, "place", "monitor_id", "high", "medium", "normal", "low"
        )
        == expected
    )
    fastest_df = speed.top_passages_by_speed(
        seen, top_monitors_df, 3, per_monitor=3
    ).where(F.col("monitor_id") != "0002")
    assert listed(fastest_df, "monitor_id", "place", "speed") == [
        ("0001", 1, 130),
        ("0001", 2, 90),
        ("0001", 3, 59),
        ("0004", 1, 199),
        ("0004", 2, 89),
    ]


def test_tracks(seen):
    assert dict(listed(tracks.car_tracks(seen, ","), "car", "track")) == {
        "沪A00001": "0001,0002,0003,0001,0002",
        "京B00002": "0001,0002,0004",
        "浙C00003": "0001,0003",
        "沪D00004": "0004,0007",
    }
    assert listed(tracks.cohort_tracks(seen, "0004"), "track") == [
        ("0001->0002->0004",),
        ("0004->0007",),
    ]
    assert tracks.cohort_passages(seen, "0004").count() == 5


def test_route_conversion(seen):
    conversion_df = routes.route_conversion(
        routes.route_prefix_counts(seen, ["0001", "0002", "0003"])
    )
    assert listed(conversion_df) == [
        (1, "0001", 4, None),
        (2, "0001,0002", 3, 0.75),
        (3, "0001,0002,0003", 1, 0.33),
    ]


def test_overlaps(seen):
    assert listed(overlap.area_overlap(seen)) == [("沪A00001",), ("浙C00003",)]
    assert listed(overlap.monitor_set_overlap(seen)) == [("京B00002",)]


def test_sample_quotas(seen):
    quotas_df = sampling.sample_quotas(sampling.hourly_distinct_cars(seen), 4)
    assert listed(quotas_df, "hour", "car_count", "quota") == [
        (8, 3, 2),
        (9, 1, 0),
        (23, 1, 0),
    ]


def test_sliding_speed(seen):
    windows_df = speed.sliding_speed(
        cleaning.cast_passages(filters.filter_monitors(seen, ["0001"])), "action_time"
    )
    first_windows = listed(
        windows_df, "window_start", "car_count", "speed_sum", "avg_speed"
    )[:9]
    assert first_windows[0][0] == datetime.datetime(2018, 6, 27, 7, 59, 10)
    assert [window[1:] for window in first_windows] == [(1, 59, 59)] * 3 + [
        (2, 189, 94)
    ] * 3 + [(1, 130, 130)] * 3
