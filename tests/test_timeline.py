"""Tests that splitting a skewed plate into time slices does not change window function results."""

import random

import pytest
from pyspark.sql import functions as F

from gantrywatch.operators import routes, tracks, trips
from gantrywatch.operators.timeline import (
    Timeline,
    build_car_timeline,
    find_skewed_plates,
    lookahead_values,
)
from tests.rows import drive, frame, listed, passage, passages


@pytest.fixture(scope="module")
def rows(spark):
    """Return three cars: one with evenly distributed rows, one with bursts and sparse rows, one with a single row."""
    rng = random.Random(3)
    times_by_car = {
        "even": rng.sample(range(-300, 300), 200),
        "bursts": [*range(40), *range(5000, 5003), *range(1000, 90_000, 3000)],
        "single": [7],
    }
    records = [
        (car, second, rng.randrange(50))
        for car, seconds in times_by_car.items()
        for second in seconds
    ]
    return frame(spark, "car string, second bigint, value bigint", records)


def apply_all_windows(timeline: Timeline) -> list[tuple]:
    windowed = timeline.with_previous("value").look(
        lambda window: {
            "next": lookahead_values("value", window, 3),
            "around": F.sum("value").over(window.rowsBetween(-2, 3)),
        },
        behind=2,
        ahead=3,
    )
    value = F.col("value")
    return listed(
        windowed.settled()
        .running_sum("sum", value)
        .running_max("max", value)
        .remaining_min("min", value)
        .rows()
    )


@pytest.mark.parametrize("heavy", [["even", "bursts", "single"], ["absent"]])
def test_slicing_preserves_window_results(rows, heavy):
    sliced, unsliced = (
        apply_all_windows(Timeline.of(rows, ["second"], plates))
        for plates in (heavy, [])
    )
    assert sliced == unsliced


def test_only_skewed_plates_are_sliced_and_slice_size_is_bounded(strained_spark):
    passages_df = passages(
        strained_spark,
        drive("heavy", ["1"] * 2500, pace=7)
        + drive("light", ["1"] * 99)
        + drive("", ["1"] * 500),
    )
    assert find_skewed_plates(passages_df) == ["heavy"]
    slice_sizes = [
        size
        for _, size in listed(
            build_car_timeline(passages_df).heavy.groupBy("slice").count()
        )
    ]
    assert (
        sum(slice_sizes) == 2500 and max(slice_sizes) <= 100 and len(slice_sizes) <= 100
    )


def test_high_volume_duplicates_are_collapsed_and_restored(strained_spark):
    num_copies = 25_000
    passages_df = passages(
        strained_spark, [passage("A", "1", 0)] * num_copies + [passage("A", "2", 9)]
    )
    assert build_car_timeline(passages_df).rows().count() == 2

    gaps = listed(
        tracks.passage_gaps(passages_df), "seq", "prev_monitor_id", "gap_seconds"
    )
    assert gaps == [
        (1, None, None),
        *((seq, "1", 0) for seq in range(2, num_copies + 1)),
        (num_copies + 1, "1", 9),
    ]
    matches_df = routes.route_prefix_counts(passages_df, ["1", "1", "2"])
    assert listed(matches_df, "step", "match_count") == [
        (1, num_copies),
        (2, num_copies - 1),
        (3, 1),
    ]
    assert listed(tracks.car_tracks(passages_df, ""), "track") == [
        ("1" * num_copies + "2",)
    ]


def test_detects_commute_for_skewed_plate_with_very_long_trip(strained_spark):
    commutes = [row for day in range(3) for row in drive("A", "1223", day * 86_400)]
    passages_df = passages(
        strained_spark, commutes + drive("A", "45" * 200, 3 * 86_400)
    )
    assert listed(trips.commuter_routes(passages_df)) == [
        ("A", "morning", "1,2,3", 3, 4)
    ]
