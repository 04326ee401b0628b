"""Tests that shuffle partitions for sorts and aggregations scale with passage count, regardless of session settings."""

import datetime

import pytest

from gantrywatch import schemas
from gantrywatch.models import outages
from gantrywatch.operators import cleaning, joins, routes, sections
from tests.plans import min_shuffle_partitions, single_partition_session, capture_plans
from tests.rows import drive, frame, listed, passages


@pytest.fixture
def traffic(spark):
    """Return a passages DataFrame with four times the target row count per task."""
    rows = [
        row
        for car in range(100)
        for row in drive(str(car), "2345" if car % 4 else "2367", 3600 * (car % 10))
    ]
    return passages(single_partition_session(spark), rows)


def test_outage_estimates(traffic):
    date_range = datetime.date(2024, 3, 11), datetime.date(2024, 3, 12)
    estimates_df, plans = capture_plans(
        traffic.sparkSession,
        lambda: outages.outage_flow_estimates(traffic, *date_range),
    )
    assert listed(estimates_df.groupBy("kind").count()) == [("silent", 6 * 24)]
    assert min_shuffle_partitions(plans, "neighbour", "day") >= 3
    assert all(
        min_shuffle_partitions(subplan.split("Exchange")[1], "monitor_id") >= 3
        for subplan in plans.split("Window [avg")[1:]
    )


def test_collapse_double_reads(traffic):
    visits_df, plans = capture_plans(
        traffic.sparkSession,
        lambda: cleaning.collapse_double_reads(traffic.union(traffic)),
    )
    assert listed(visits_df.groupBy("read_count").count()) == [(2, 400)]
    assert min_shuffle_partitions(plans, "car") >= 8


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_route_counts_with_large_or_small_cohort(traffic, broadcast_bytes):
    traffic.sparkSession.conf.set(joins.BROADCAST_BYTES_SETTING, broadcast_bytes)
    counts_df, plans = capture_plans(
        traffic.sparkSession, lambda: routes.route_prefix_counts(traffic, "234")
    )
    assert listed(counts_df, "step", "match_count") == [(1, 100), (2, 100), (3, 75)]
    assert min_shuffle_partitions(plans, "car") >= 4


def test_travel_reliability(traffic):
    road_map_df = frame(
        traffic.sparkSession, schemas.ROAD_MAP, [(1, "2", "3", 500, 60)]
    )
    hourly_df, plans = capture_plans(
        traffic.sparkSession,
        lambda: sections.section_travel_reliability(traffic, road_map_df),
    )
    assert (
        listed(hourly_df, "moves", "median_seconds", "delay_seconds", "place")
        == [(10, 60, 300, 1)] * 10
    )
    link_keys = "from_monitor", "to_monitor"
    assert all(
        min_shuffle_partitions(plans, *keys) >= 4
        for keys in (["car"], [*link_keys, "hour"], [*link_keys, "hour", "seconds"])
    )


def test_route_exits_with_large_cohort(traffic):
    traffic.sparkSession.conf.set(joins.BROADCAST_BYTES_SETTING, "0")
    exits_df, plans = capture_plans(
        traffic.sparkSession, lambda: routes.route_exits(traffic, "234")
    )
    assert listed(exits_df) == [(2, "6", 25, 0.25)]
    assert min_shuffle_partitions(plans, "car") >= 4


def test_route_exits_avoids_window_partitioned_by_step(spark):
    rows = [
        row
        for car in range(400)
        for row in drive(str(car), ["a", "b" if car % 2 else f"exit {car}"])
    ]
    session = single_partition_session(spark)
    exits_df, plans = capture_plans(
        session, lambda: routes.route_exits(passages(session, rows), "ab")
    )
    assert listed(exits_df.groupBy("step", "exits", "share").count()) == [
        (1, 1, 1 / 400, 200)
    ]
    assert "windowspecdefinition(step#" not in plans
