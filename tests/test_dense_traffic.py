"""Test that companion detection prunes coincidental candidate pairs in dense traffic."""

import random
import re

import pytest

from gantrywatch.operators import companions, joins
from tests.plans import single_partition_session, capture_plans
from tests.rows import drive, listed, passages

NUM_CARS = 900


@pytest.fixture
def expressway(spark):
    """Generate about 50 cars per 10 seconds, each on one of three days, plus a three-car convoy on two days."""
    rng = random.Random(6)
    starts = [
        (str(car), car % 3 * 86_400 + rng.randrange(60)) for car in range(NUM_CARS)
    ]
    starts += [
        (car, day * 86_400 + 20 + 4 * position)
        for position, car in enumerate("ABC")
        for day in (0, 1)
    ]
    return passages(
        spark, [row for car, start in starts for row in drive(car, "123", start)]
    )


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of sighting pairs generated by each step of the search."""
    counts = []
    original_meetings = companions._meetings

    def record_pair_count(*args):
        pairs_df = original_meetings(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(companions, "_meetings", record_pair_count)
    return counts


def test_companions_are_found_with_fewer_pairs_than_cars(expressway, meetings):
    assert listed(companions.companion_cars(expressway)) == [
        ("A", "B", 2, 6),
        ("B", "C", 2, 6),
    ]
    assert sum(meetings) < NUM_CARS


def test_convoys_are_found_with_fewer_pairs_than_cars(expressway, meetings):
    convoys_df = companions.convoy_groups(companions.companion_cars(expressway))
    assert listed(convoys_df) == [(car, "A", 3) for car in "ABC"]
    assert sum(meetings) < NUM_CARS


@pytest.fixture
def commuters() -> list[tuple]:
    """Generate 40 cars that pass their lowest-traffic monitor simultaneously on two days; only two stay together."""
    time_slots = [*range(39), 0]
    rows = []
    for day in (0, 86_400):
        rows += [row for car in range(40) for row in drive(str(car), "1", day)]
        rows += [
            row
            for car in range(40)
            for row in drive(str(car), "23", day + 600 + 200 * time_slots[car])
        ]
        rows += [
            row
            for car in range(50)
            for row in drive(f"{day} {car}", "23", day + 20_000)
        ]
    return rows


def test_candidates_that_cooccur_at_only_one_monitor_are_pruned(
    spark, commuters, meetings
):
    convoys_df = companions.convoy_groups(
        companions.companion_cars(passages(spark, commuters))
    )
    assert listed(convoys_df) == [("0", "0", 2), ("39", "0", 2)]
    assert sum(meetings) == 6


def test_companion_is_found_for_car_with_many_daily_passages(spark, commuters):
    shuttle_rows = drive("0", "23" * 200, 30_000)
    assert listed(
        companions.companion_cars(passages(spark, commuters + shuttle_rows))
    ) == [("0", "39", 2, 6)]


def test_sightings_avoid_sort_merge_join_when_table_is_too_large_to_broadcast(
    spark, commuters
):
    session = single_partition_session(spark)
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.gantrywatch.taskRows", "5000")
    pairs_df, plans = capture_plans(
        session, lambda: companions.companion_cars(passages(session, commuters))
    )
    assert listed(pairs_df) == [("0", "39", 2, 6)]
    assert not re.search(
        r"SortMergeJoin (\[day#|\[car#\d+\], \[\w+#\d+\], (Inner|LeftSemi))", plans
    )
