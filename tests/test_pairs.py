"""Tests that candidate pruning in the car pair searches does not drop any matching pair."""

import itertools
import random
from collections import defaultdict

import pytest

from gantrywatch.operators.companions import companion_cars
from gantrywatch.operators.similarity import similar_track_cars
from tests.rows import drive, sort_rows, listed, passage, passages

DAY = 86_400
MIDNIGHT = 16 * 3600


def make_companion_passages(
    car_a: str, car_b: str, monitors: str, start: int, apart: int = 5, pace: int = 60
) -> list[tuple]:
    return drive(car_a, monitors, start, pace) + drive(
        car_b, monitors, start + apart, pace
    )


def test_finds_companions_at_highest_traffic_monitors(spark):
    background = [
        passage(f"other {i}", monitor, day * DAY + 5000)
        for i in range(50)
        for monitor in "12"
        for day in (0, 1)
    ]
    detours = drive("A", "789", 9000) + drive("B", "456", DAY + 9000)
    rows = (
        background
        + detours
        + make_companion_passages("A", "B", "123", 0)
        + make_companion_passages("B", "A", "123", DAY)
    )
    assert listed(companion_cars(passages(spark, rows))) == [("A", "B", 2, 6)]


def test_finds_companions_when_plate_is_hot_key(strained_spark):
    hot_key_rows = drive("heavy", "123456" * 100, 10_000, pace=7)
    rows = (
        hot_key_rows
        + make_companion_passages("heavy", "B", "123", 0)
        + make_companion_passages("B", "heavy", "3456", DAY)
    )
    assert listed(companion_cars(passages(strained_spark, rows))) == [
        ("B", "heavy", 2, 7)
    ]


def test_pairs_just_outside_thresholds_are_not_companions(spark):
    rows = (
        make_companion_passages("A", "B", "123", 0)
        + make_companion_passages("A", "B", "123", DAY, apart=6)
        + make_companion_passages("A", "B", "1212", 2 * DAY)
    )
    assert companion_cars(passages(spark, rows)).isEmpty()


def test_cooccurrence_across_midnight_counts_toward_earlier_day(spark):
    rows = make_companion_passages(
        "A", "B", "123", MIDNIGHT - 121
    ) + make_companion_passages("A", "B", "123", MIDNIGHT + 3 * DAY - 121)
    rows += make_companion_passages(
        "C", "D", "456", MIDNIGHT - 120
    ) + make_companion_passages("C", "D", "456", MIDNIGHT + 3 * DAY - 120)
    assert listed(companion_cars(passages(spark, rows))) == [("A", "B", 2, 6)]


def test_stuck_clock_day_is_skipped_in_candidate_search_but_still_counted(spark):
    stuck_rows = [
        passage(car, monitor)
        for car in ["A", "B", *map(str, range(5000))]
        for monitor in "1234"
    ]
    assert listed(
        companion_cars(
            passages(spark, stuck_rows + make_companion_passages("A", "B", "123", DAY))
        )
    ) == [("A", "B", 2, 7)]


def test_two_stuck_clock_days_pair_only_cars_that_cooccur_on_both(spark):
    stuck_rows = [
        row
        for day in (-9000, 3000)
        for n in range(6000)
        for row in drive(f"{day}-{n}", "123", day * DAY, 0)
    ]
    normal_rows = [row for n in range(6000) for row in drive(f"3000-{n}", "456", 7 * n)]
    pair_rows = [
        row
        for day in (-9000, 3000)
        for row in make_companion_passages("A", "B", "123", day * DAY, apart=0, pace=0)
    ]
    assert listed(
        companion_cars(passages(spark, stuck_rows + normal_rows + pair_rows))
    ) == [("A", "B", 2, 6)]


def test_companions_match_brute_force_with_many_skewed_timestamps(spark):
    rng = random.Random(3)
    sightings = {
        (str(car), monitor, day * DAY + rng.randrange(-12, 25))
        for car in range(14)
        for day in range(3)
        for monitor in rng.sample("12345", 4)
    }
    matches = defaultdict(lambda: defaultdict(set))
    for (car, monitor, ts), (
        other_car,
        other_monitor,
        other_ts,
    ) in itertools.permutations(sightings, 2):
        if car < other_car and monitor == other_monitor and abs(ts - other_ts) <= 5:
            matches[car, other_car][min(ts, other_ts) // DAY].add(monitor)
    daily_counts = {
        pair: [len(monitors) for monitors in days.values() if len(monitors) >= 2]
        for pair, days in matches.items()
    }
    expected = sorted(
        (*pair, len(counts), sum(counts))
        for pair, counts in daily_counts.items()
        if len(counts) >= 2
    )
    rows = [passage(car, monitor, MIDNIGHT + ts) for car, monitor, ts in sightings]
    assert (
        expected
        and listed(
            companion_cars(passages(spark, rows), min_monitors=2, swamped_cars=1)
        )
        == expected
    )


@pytest.mark.parametrize("min_jaccard", [0.5, 0.8])
def test_similar_track_cars_match_brute_force(spark, min_jaccard):
    rng = random.Random(5)
    visited = {}
    for fleet in range(12):
        base_route = rng.sample(range(400), rng.choice([9, 10, 12, 20, 150]))
        for member in range(8):
            sampled_monitors = rng.sample(
                base_route,
                len(base_route) - rng.choice([0, 0, 1, 2, len(base_route) // 5]),
            )
            visited[f"{fleet}-{member}"] = {
                *map(str, sampled_monitors + rng.sample(range(400), rng.randrange(3)))
            }
    rows = [
        row
        for car, monitors in visited.items()
        for row in drive(car, [*monitors, *monitors, "", None])
    ]

    pairs = itertools.combinations(
        sorted(car for car in visited if len(visited[car]) >= 10), 2
    )
    scored_pairs = [
        (
            a,
            b,
            len(visited[a] & visited[b]),
            len(visited[a] & visited[b]) / len(visited[a] | visited[b]),
        )
        for a, b in pairs
    ]
    expected = sort_rows(pair for pair in scored_pairs if pair[3] >= min_jaccard)
    assert {0.8, 1.0} <= {pair[3] for pair in expected}
    assert listed(similar_track_cars(passages(spark, rows), min_jaccard)) == expected
