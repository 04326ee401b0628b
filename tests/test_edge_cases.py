"""Test the batch operators on ties, duplicates and empty inputs."""

import pytest
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.operators import (
    cleaning,
    health,
    packed,
    ranking,
    routes,
    sampling,
    tracks,
    trips,
)
from tests.rows import after, drive, frame, listed, passage, passages


def test_unregistered_camera_does_not_mask_missing_camera(spark):
    registry_df = frame(
        spark, schemas.REGISTRY, [("M", "1"), ("M", "2"), ("N", "1"), ("N", "1")]
    )
    df = passages(
        spark,
        [
            passage("A", monitor, camera_id=camera)
            for monitor in "MN"
            for camera in ("1", "11")
        ],
    )
    report_df = health.monitor_health(df, registry_df)
    expected = [("M", "2", False, True), ("N", "", True, False)]
    assert (
        listed(report_df, "monitor_id", "missing_ids", "is_normal", "counts_match")
        == expected
    )


def test_empty_registry_returns_zero_counts(spark):
    report_df = health.monitor_health(
        passages(spark, [passage()]), frame(spark, schemas.REGISTRY, [])
    )
    assert listed(health.health_summary(report_df)) == [(0, 0, 0, 0, "")]


def test_top_monitor_details_preserve_duplicate_passages(spark):
    df = passages(spark, [passage(), passage(), passage(monitor_id="0002")])
    top_df = health.top_monitors(
        df,
        frame(spark, schemas.REGISTRY, [("0001", "1"), ("0001", "2"), ("0002", "1")]),
        1,
    )
    assert (
        listed(health.top_monitor_details(df, top_df, 1))
        == [(1, 2, *passage()[:-1])] * 2
    )


@pytest.mark.parametrize(
    ("track", "route", "counts"),
    [
        ("1 2 3 4 1 2 3 1 4", "1 2 3 4 5", [3, 2, 2, 1, 0]),
        ("1 1 1", "1 1", [3, 2]),
        ("11 2 1 22", "1 2", [1, 0]),
        ("2", "1", [0]),
    ],
)
def test_routes_match_whole_ids_and_may_overlap(spark, track, route, counts):
    matches_df = routes.route_prefix_counts(
        passages(spark, drive("A", track.split())), route.split()
    )
    assert listed(matches_df, "step", "match_count") == list(enumerate(counts, 1))


def test_trips_split_on_gaps_over_30_minutes(spark):
    df = passages(
        spark,
        [
            passage("A", "2", 0),
            passage("A", "1", 0),
            passage("A", "3", 1800),
            passage("A", "4", 3601),
        ],
    )
    assert listed(trips.car_trips(df), "trip_no", "route", "seconds") == [
        (1, "1,2,3", 1800),
        (2, "4", 0),
    ]


def test_closely_spaced_reads_are_merged_into_one_visit(spark):
    rows = [
        passage(at=offset, camera_id=camera, speed=kmh)
        for offset, camera, kmh in [
            (0, "1", "40"),
            (5, "2", "x"),
            (10, "", "45"),
            (16, "1", None),
        ]
    ]
    visits_df = cleaning.collapse_double_reads(passages(spark, rows)).drop(
        "car", "monitor_id"
    )
    assert listed(visits_df) == [
        (after(0), after(10), 3, 2, 45),
        (after(16), after(16), 1, 1, None),
    ]


def test_sampling_car_twice_does_not_duplicate_passages(spark):
    df = passages(
        spark, [passage("A", "1", 0), passage("A", "2", 86_400, date="2024-03-14")]
    )
    details_df = sampling.sampled_details(df, sampling.stratified_sample(df, 1_000_000))
    assert listed(details_df, "monitor_id", "times_drawn", "first_drawn") == [
        ("1", 2, "2024-03-11_08"),
        ("2", 2, "2024-03-11_08"),
    ]
    assert listed(tracks.sampled_tracks(details_df)) == [("2024-03-14", "A", "1,2")]


def test_quotas_are_computed_in_doubles_from_left_to_right(spark):
    hourly_df = frame(
        spark, "hour_start bigint, car_count bigint", [(0, 29), (3600, 71)]
    )
    assert listed(sampling.sample_quotas(hourly_df, 100), "quota") == [(28,), (71,)]


def test_sample_depends_on_seed_and_not_on_partitioning(spark):
    df = passages(spark, [passage(f"car {n}") for n in range(200)])
    baseline, repartitioned, reseeded = (
        listed(sampling.stratified_sample(input_df, 20, seed))
        for input_df, seed in [(df, 1), (df.repartition(5), 1), (df, 2)]
    )
    assert [row[2] for row in baseline] == list(range(1, 21))
    assert baseline == repartitioned != reseeded


def test_sample_is_empty_when_size_is_below_day_count(spark):
    assert sampling.stratified_sample(
        passages(spark, drive("A", "123", pace=86_400)), 2
    ).isEmpty()


def test_merge_count_lists_sums_by_key(spark):
    count_lists = ["east=7|west=2", "west=11|north=4|east=1", "ramp=3|south", None]
    merged_df = packed.merge_count_lists(
        frame(
            spark, "road string, counts string", [("1", text) for text in count_lists]
        ),
        ["road"],
        "counts",
    )
    assert listed(merged_df) == [("1", "east=8|north=4|ramp=3|south=1|west=13", 29)]


def test_large_top_n_is_ranked_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    top_df = ranking.top_n_rows(
        session.range(30_000), [F.desc("id")], ranking.MAX_SMALL_TOP_N + 1
    )
    assert listed(top_df, "place", "id") == [
        (rank, 30_000 - rank) for rank in range(1, ranking.MAX_SMALL_TOP_N + 2)
    ]
