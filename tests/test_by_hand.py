"""Test the predefined queries against small hand-computed datasets, including ties and boundary values."""

import datetime

import pytest

from gantrywatch import schemas
from gantrywatch.queries import (
    enforcement,
    flow,
    health,
    network,
    planning,
    predictions,
    quality,
    reports,
    speed,
    tasks,
    tracks,
)
from tests.rows import after, drive, line, listed, passage, task, write_warehouse

DAY = 86_400
MIDNIGHT = 16 * 3600


def march(day: int) -> datetime.date:
    return datetime.date(2024, 3, day)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, rows, *columns: str, **tables) -> list[tuple]:
        extra_tables = {
            getattr(schemas, name.upper()): table_rows
            for name, table_rows in tables.items()
        }
        return listed(
            query(
                spark,
                write_warehouse(tmp_path, **{schemas.PASSAGES: rows}, **extra_tables),
            ),
            *columns,
        )

    return run_query


def test_misdated_passage_affects_route_matches_per_task_date_range(answer):
    rows = [
        *drive("A", "12"),
        passage("A", "9", 100, date="2024-03-12"),
        passage("A", "3", 120),
    ]
    rows += drive("B", "4" * 10)
    task_rows = [
        task(1, "any", roadFlow="1,2,3"),
        task(2, "any", roadFlow="1,,2,3", endDate="2024-03-12"),
        task(3, "any", roadFlow="9,3", startDate="2024-03-12", endDate="2024-03-12"),
        task(4, "any", roadFlow="1", endDate="2024-03-10"),
        task(5, "any", roadFlow=",".join("4" * 11)),
    ]
    counts = {1: [1, 1, 1], 2: [1, 1, 0], 3: [1, 0], 4: [0], 5: range(10, -1, -1)}
    expected = [
        (task_id, step, count)
        for task_id in counts
        for step, count in enumerate(counts[task_id], 1)
    ]
    assert (
        answer(
            tasks.all_tasks_route_counts,
            rows,
            "task_id",
            "step",
            "match_count",
            tasks=task_rows,
        )
        == expected
    )


def test_top_monitors_are_ranked_per_task(answer):
    rows = [*drive("A", ["10", "9", "9", "10", "x", "x", "x"]), passage("A", "9", DAY)]
    task_rows = [
        task(1, "a", topNum="1"),
        task(2, "b", topNum="5", endDate="2024-03-12"),
        task(3, "c", topNum="0"),
    ]
    registry = [("9", "1"), ("10", "1"), ("idle", "1"), ("x", "")]
    actual = answer(
        tasks.all_tasks_top_monitors, rows, tasks=task_rows, registry=registry
    )
    assert actual == [(1, 1, "10", 2), (2, 1, "9", 3), (2, 2, "10", 2)]


def test_misread_plate_is_corrected_only_on_matching_route(answer):
    known_rows = drive("AAA", "12345") + drive("AAA", "1245", DAY, pace=100)
    misread_rows = [passage("AAX", "3", DAY + 150)] * 3
    unrelated_rows = [
        passage("AXA", "8", DAY + 150),
        passage("XAA", "3", DAY + 100),
        passage("AAY", "5", DAY + 2101),
    ]
    assert answer(
        quality.misread_plates, known_rows + misread_rows + unrelated_rows
    ) == [("AAX", 1, "AAA", 9)]


def test_capture_rates_include_monitors_that_miss_most_cars(answer):
    rows = [
        row
        for n in range(100)
        for row in drive(f"c{n}", "123")
        if row[1] != "2" or n < 30
    ]
    rows += drive("few", "456") + drive("detour", "789") + drive("direct", "79")
    actual = answer(
        health.monitor_capture_rates, rows, road_map=[(1, "9", "7", 900, 50)]
    )
    assert actual == [("2", 30, 70, 0.3, False), ("5", 1, 0, 1, True)]


def test_offline_monitor_is_detected_on_shortest_path(answer):
    lengths = {"12": 500, "23": 500, "15": 500, "53": 501, "16": 1, "24": 1}
    road_map = [
        (section_id, *edge, metres, 50)
        for section_id, (edge, metres) in enumerate(lengths.items())
    ]
    rows = (
        [row for n in range(100) for row in drive(f"c{n}", "13")]
        + drive("turns off", "14")
        + drive("lost", "31")
    )
    assert answer(health.monitor_capture_rates, rows, road_map=road_map) == [
        ("2", 0, 101, 0, False)
    ]


@pytest.mark.parametrize("down", [10, 19])
def test_widespread_outage_flags_only_affected_monitors(answer, down):
    monitors = [f"{n:02}" for n in range(20)]
    rows = [
        passage("A", monitor, day * DAY)
        for day in range(7)
        for monitor in monitors[down * (day == 3) :]
    ] * 60
    rows += [passage("A", "00", day * DAY) for day in range(20, 40)]
    registry = [(monitor, "00001") for monitor in monitors]
    actual = answer(
        predictions.camera_fault_scores,
        rows,
        "monitor_id",
        "verdict",
        "silent_days",
        registry=registry,
    )
    assert [row[1:] for row in actual] == [("monitor_down", 1)] * down + [("ok", 0)] * (
        20 - down
    )


def test_outages_group_consecutive_days_without_passages(answer):
    rows = [
        passage(at=-2 * DAY, camera_id="a"),
        passage(camera_id="a"),
        *[passage(at=DAY, camera_id="x")] * 2,
    ]
    assert answer(
        health.camera_outages,
        rows,
        registry=[("0001", "a"), ("0001", "b"), ("0001", "b")],
    ) == [
        ("0001", "a", march(10), march(10), 1, 0),
        ("0001", "a", march(12), march(15), 4, 2),
        ("0001", "b", march(9), march(15), 7, 4),
    ]


def test_daily_state_counts_only_registered_cameras(answer):
    rows = [
        *drive("A", "12"),
        passage("A", "1", DAY, camera_id="x"),
        passage(date="2024-3-13"),
    ]
    actual = answer(
        health.daily_monitor_state,
        rows,
        registry=[("1", "00001"), ("2", "00001"), ("2", "00002")],
    )
    assert actual == [(march(11), 1, 2, 1, 1, 0), (march(12), 0, 0, 2, 3, 2)]


def test_clock_offset_is_estimated_from_bidirectional_travel_times(answer):
    rows = [
        row
        for n, pace in enumerate([60, 69, 70, 73, 74, 900])
        for row in drive(f"in{n}", "12", pace=pace)
    ]
    rows += [row for n in range(5) for row in drive(f"out{n}", "213", pace=50)]
    rows += [row for n in range(4) for row in drive(f"few{n}", "31")] * 2
    assert answer(health.monitor_clock_offsets, rows) == [
        ("1", 1, -10.75),
        ("2", 1, 10.75),
        ("3", 0, None),
    ]


def test_peak_hour_uses_earliest_tied_window_with_exclusive_end(answer):
    rows = [passage(at=offset) for offset in (0, 0, 3600, 3600, MIDNIGHT + 1)]
    assert answer(flow.monitor_peak_hour, rows) == [
        ("0001", march(11), after(-3300), 2, 4, 0.5),
        ("0001", march(12), after(MIDNIGHT), 1, 1, 1.0),
    ]


def test_rollup_counts_distinct_cars_per_level(answer):
    rows = [
        passage("A", "1", speed="10"),
        passage("A", "2", speed="30"),
        passage("", "2", speed="-1"),
    ]
    assert answer(flow.flow_rollup, [*rows, passage(road_id="")]) == [
        ("area", "01", None, None, 3, 1, 20),
        ("city", None, None, None, 3, 1, 20),
        ("monitor", "01", "1", "1", 1, 1, 10),
        ("monitor", "01", "1", "2", 2, 1, 30),
        ("road", "01", "1", None, 3, 1, 20),
    ]


def test_surge_must_exceed_twice_the_three_day_median(answer):
    counts = {
        "yes": [1, 90, 24, 50],
        "just twice": [25, 25, 25, 50],
        "small": [1, 1, 1, 49],
        "gap": [1, 0, 1, 99],
    }
    rows = [
        passage("A", name, day * DAY)
        for name in counts
        for day, n in enumerate(counts[name])
        for _ in range(n)
    ]
    assert answer(flow.flow_surges, rows) == [("yes", march(14), 50, 24, 50 / 24)]


def test_congestion_episode_spans_midnight(answer):
    window_speeds = {-1: [10, 20, 30], 0: [29] * 4, 1: [30] * 3, 2: [5, 5, -1]}
    rows = [
        passage(at=MIDNIGHT + 900 * i, speed=str(kmh))
        for i in window_speeds
        for kmh in window_speeds[i]
    ]
    episode = "0001", after(MIDNIGHT - 900), after(MIDNIGHT + 900), 7, 176 / 7
    assert answer(speed.congestion_episodes, rows) == [episode]


def test_frequent_routes_require_ten_cars_and_do_not_span_trips(answer):
    rows = [
        row
        for n in range(10)
        for row in drive(f"a{n}", "1223", pace=1800) + drive(f"b{n}", "456", pace=1801)
    ]
    rows += [row for n in range(9) for row in drive(f"c{n}", "789789")] + drive(
        "a0", "123", DAY
    )
    assert answer(tracks.frequent_routes, rows) == [("1->2->3", 3, 11, 10)]


def test_route_exits_are_counted_per_step(answer):
    rows = drive("A", ["0001", "0002", "0009"]) + drive("B", ["0001", "0001"])
    assert answer(tracks.route_exits, rows) == [
        (1, None, 1, 1 / 3),
        (1, "0001", 1, 1 / 3),
        (2, "0009", 1, 1.0),
    ]


def test_track_is_split_into_chunks_of_500_passages(answer):
    assert answer(tracks.car_track_pieces, drive("A", "1" * 500 + "2", pace=1)) == [
        ("A", 1, after(0), after(499), ["1"] * 500, list(range(500))),
        ("A", 2, after(500), after(500), ["2"], [0]),
    ]


def test_section_speeders_must_exceed_latest_speed_limit(answer):
    road_map = [
        (1, "1", "2", 9000, 10),
        (2, "1", "2", 1000, 72),
        (3, "1", "2", 0, 10),
        (4, "2", "3", 1000, None),
    ]
    rows = (
        drive("at the limit", "12", pace=50)
        + drive("A", "123", pace=40) * 2
        + drive("back", "21", pace=1)
    )
    actual = answer(
        enforcement.section_speeders,
        rows + drive("no time", "12", pace=0),
        road_map=road_map,
    )
    assert actual == [("A", after(0), "1", "2", 40, 2, 1000, 72, 90.0)]


def test_track_gaps_are_filled_with_shortest_path(answer):
    lengths = {"12": 300, "23": 400, "34": 600, "15": 1000, "54": 301}
    road_map = [
        (section_id, *edge, metres, 50)
        for section_id, (edge, metres) in enumerate(lengths.items())
    ]
    rows = (
        drive("A", "141", pace=18)
        + drive("B", "14", pace=17)
        + drive("C", "124", pace=1801)
        + drive("D", "12")
    )
    assert answer(enforcement.track_gap_routes, rows * 2, road_map=road_map) == [
        ("A", after(0), "1", "4", 18, 1300, ["2", "3"], False),
        ("A", after(18), "4", "1", 18, None, None, None),
        ("B", after(0), "1", "4", 17, 1300, ["2", "3"], True),
    ]


def test_stay_location_ties_are_broken_by_recency(answer):
    stops = {
        0: "9",
        14_400: "2",
        28_800: "3",
        43_199: "home",
        DAY: "x",
        DAY + 1: "home",
        5 * DAY: "x",
    }
    assert answer(
        enforcement.car_stay_places,
        [passage("A", monitor, at) for at, monitor in stops.items()] * 2,
    ) == [
        ("A", "day", "2", 1, after(14_400), 2),
        ("A", "night", "home", 2, after(DAY + 1), 2),
    ]


def test_occupancy_counts_car_in_one_area_for_30_minutes(answer):
    rows = [
        passage("A"),
        passage("A", area_id="02"),
        passage("B", at=1),
        passage("B", at=3000),
    ]
    expected = [
        (0, "02", 1),
        (1, "01", 1),
        (1, "02", 0),
        (2, "01", 0),
        (2, "02", 0),
        (4, "01", 1),
        (5, "01", 0),
    ]
    assert answer(enforcement.area_occupancy, rows) == [
        (after(900 * n), area, 1, new) for n, area, new in expected
    ]


def test_sections_are_ranked_per_hour_by_exact_total_delay(answer):
    road_map = [
        (7, "1", "2", 1000, 54),
        (3, "2", "3", 1000, 54),
        (4, "3", "4", 1000, 0),
        (1, "1", "2", 5, 5),
    ]
    rows = [
        row
        for pace in (60, 67, 67, 100, 1801)
        for row in drive(f"c{pace}", "1234", pace=pace)
    ]
    rows += drive("again", "1234", DAY, pace=67) + drive("last", "23", 7199, pace=1800)
    actual = answer(planning.section_travel_reliability, rows, road_map=road_map)
    assert [(*row[:7], *row[10:]) for row in actual] == [
        (3, 8, "2", "3", 4, 67, 100, 34, 1),
        (3, 9, "2", "3", 1, 1800, 1800, 1733, 1),
        (7, 8, "1", "2", 4, 67, 100, 34, 2),
    ]
    assert actual[0][7:10] == pytest.approx((200 / 3, 1.005, 1.5))


def test_map_gap_is_missing_road_when_most_traffic_is_direct(answer):
    rows = [
        row
        for n in range(5)
        for row in drive(f"a{n}", "13", pace=10 + n) + drive(f"b{n}", "46")
    ]
    rows += [
        row
        for n in range(5)
        for row in drive(f"c{n}", "1223", pace=600) + drive(f"d{n}", "456", pace=900)
    ]
    rows += (
        drive("a0", "13", DAY, pace=99)
        + drive("slow", "123", pace=901)
        + drive("alone", "78" * 9)
    )
    road_map = [
        (n, *edge, 100 + n, None)
        for n, edge in enumerate(["12", "23", "45", "56", "31", "31"])
    ]
    road_map += [(8, "1", "3", 0, 50), (9, "3", "1", -1, 50)]
    assert answer(planning.road_map_gaps, rows * 2, road_map=road_map) == [
        ("1", "3", 6, 5, 12, 5, True, 105),
        ("4", "6", 5, 5, 60, 5, False, None),
    ]


def test_detour_may_be_shorter_or_missing(answer):
    lengths = {"12": 300, "23": 400, "13": 1000, "32": 50, "34": 1, "44": 1}
    road_map = [
        (section_id, *edge, metres, 50)
        for section_id, (edge, metres) in enumerate(lengths.items())
    ]
    rows = drive("A", "134") * 2 + drive("B", "13") + drive("C", "23")
    assert answer(planning.section_closure_detours, rows, road_map=road_map) == [
        (0, "1", "2", 300, 0, 1050, ["3"], 0),
        (1, "2", "3", 400, 1, None, None, None),
        (2, "1", "3", 1000, 2, 700, ["2"], -600),
        (3, "3", "2", 50, 0, None, None, None),
        (4, "3", "4", 1, 1, None, None, None),
    ]


@pytest.mark.parametrize(
    "query", [planning.section_closure_detours, planning.section_travel_reliability]
)
def test_empty_road_map_returns_no_sections(answer, query):
    assert answer(query, drive("A", "12")) == []


def test_task_parameters_handle_malformed_json_scalars_empty_arrays_and_extra_commas(
    answer,
):
    dates = '"startDate":["2024-03-09"],"endDate":["2024-03-10","2024-03-01"]'
    defaults = None, None, None, 50, None, None
    cases = {
        f'{{{dates},"topNum":[7],"extractNum":["008"]}}': (
            march(9),
            march(10),
            7,
            8,
            None,
            None,
            True,
        ),
        f'{{{dates},"topNum":["7"]': (*defaults, False),
        f"{{{dates}}} and more": (*defaults, False),
        "{'topNum':['7']}": (*defaults, False),
        None: (*defaults, False),
        '{"startDate":"2024-03-09","endDate":["2024-03-10"],"topNum":7}': (
            None,
            march(10),
            *defaults[2:],
            False,
        ),
        '{"startDate":[],"TopNum":["7"],"extractNum":["-1"],"roadFlow":[],"cars":[null,"A"]}': (
            *defaults,
            False,
        ),
        '{"roadFlow":[",1,,2 ,1,"],"cars":[","],"topNum":["1234567890"]}': (
            *defaults[:4],
            ["1", "2 ", "1"],
            [],
            False,
        ),
        '{"startDate":["2024-03-10"],"endDate":["2024-03-09"]}': (
            march(10),
            march(9),
            *defaults[2:],
            False,
        ),
        '{"startDate":["2024-3-9"],"endDate":["2024-02-30"]}': (*defaults, False),
    }
    task_rows = [
        (task_id, *[None] * 6, raw_json) for task_id, raw_json in enumerate(cases)
    ]
    expected = [
        (task_id, *parameters) for task_id, parameters in enumerate(cases.values())
    ]
    assert answer(tasks.task_parameters, [], tasks=task_rows) == expected


def test_report_fields_keep_first_and_last_value_per_key_and_skip_malformed_entries(
    answer,
):
    payloads = {1: "a=1|a=|b|c=1=2||a=2,3|A= 4|=5|a=0|", 2: "", 3: None, 4: "a=1|a=1"}
    report_rows = [
        (report_id, "0001", after(0), payload, None)
        for report_id, payload in payloads.items()
    ]
    assert answer(reports.unpack_report_fields, [], status_reports=report_rows * 2) == [
        (1, "", "5", "5", 1),
        (1, "A", " 4", " 4", 1),
        (1, "a", "1", "0", 3),
        (4, "a", "1", "1", 2),
    ]


def test_monitor_traffic_handles_multiple_areas_and_missing_camera_ids(answer):
    camera_areas = [
        ("11", "10"),
        ("1", "9"),
        ("1", "9"),
        ("2", None),
        (None, ""),
        ("", "10"),
    ]
    rows = [
        passage(None, "M", camera_id=camera, area_id=area)
        for camera, area in camera_areas
    ]
    rows += [
        passage("A", "N", camera_id=None, area_id=""),
        passage("A", ""),
        passage("A", None),
    ]
    assert answer(health.monitor_traffic, rows) == [
        ("M", "9", "1,11,2", 3, 6),
        ("N", None, "", 0, 1),
    ]


def test_salting_skewed_road_preserves_counts(answer):
    rows = [passage(f"car {n}", "10" if n % 4 else "9") for n in range(4000)] + [
        passage(None, "9")
    ] * 500
    rows += [
        passage("A", "9", area_id="02"),
        passage("A", "9", road_id="2"),
        passage(area_id="03"),
        passage("A", ""),
    ]
    areas = [("01", "3_Dock:1"), ("01", "3_Dock:1"), ("02", "3_Dock:1"), ("03", None)]
    columns = "area_name", "road_id", "car_count", "monitor_infos"
    assert answer(flow.road_flow_salted, rows, *columns, areas=areas) == [
        ("3_Dock:1", "1", 4501, "10=3000|9=1501"),
        ("3_Dock:1", "2", 1, "9=1"),
    ]


def test_row_can_fail_multiple_quality_checks(answer):
    rows = [
        passage(None),
        passage(None),
        passage(""),
        passage(action_time="2024-03-10 32:00:00", speed="7.5"),
    ]
    rows += [
        passage("A", "", action_time="?", date=None, area_id="1"),
        passage("A", None, date=None, speed=None),
    ]
    actual = answer(
        quality.passage_quality_report, rows, areas=[("01", None), ("01", "twice")]
    )
    assert actual == [(None, 2, 0, 0, 1, 1, 1, 1), ("0001", 4, 1, 3, 0, 1, 1, 0)]


def test_lateness_is_in_whole_seconds_and_may_be_negative(answer):
    messages = [
        (n, after(delay), line(passage()))
        for n, delay in enumerate([-0.5, 0, 120.9, 121])
    ]
    assert answer(
        quality.feed_lateness, [], feed=[*messages, (9, after(0), "cut")]
    ) == [("0001", 4, 1, 1, 0, 121, 121)]


def test_flow_level_is_compared_with_previous_calendar_day(answer):
    rows = [
        passage(at=day * DAY)
        for day, count in {0: 150, 1: 151, 2: 170, 4: 171}.items()
        for _ in range(count)
    ]
    assert answer(
        flow.daily_road_levels, rows, "day", "car_count", "flow_level", "previous_level"
    ) == [
        (march(11), 150, "D LEVEL", None),
        (march(12), 151, "C LEVEL", "D LEVEL"),
        (march(13), 170, "B LEVEL", "C LEVEL"),
        (march(15), 171, "A LEVEL", None),
    ]


def test_speed_percentiles_are_not_interpolated(answer):
    rows = [
        passage(speed=raw_speed)
        for raw_speed in ("9", "0010", "10", "+20", "100", "101", "-1", "N/A")
    ]
    assert answer(speed.speed_percentiles, rows) == [
        ("0001", 6, 250 / 6, 9, 10, 101, 101)
    ]


def test_repeat_speeders_require_three_days_and_report_earliest_max_speed(answer):
    offences = [
        ("2", 0, "120"),
        ("3", DAY, "150"),
        ("10", DAY, "150"),
        ("1", 2 * DAY, "150"),
        ("1", 3 * DAY, "119"),
    ]
    rows = [
        passage("A", monitor, offset, speed=kmh) for monitor, offset, kmh in offences
    ]
    rows += [
        passage("B", monitor, offset, speed=kmh)
        for monitor, offset, kmh in offences[1:]
    ]
    assert answer(speed.repeat_speeders, rows * 2) == [
        ("A", 3, 4, 150, after(DAY), "10")
    ]


def test_car_counts_as_new_once_per_area(answer):
    rows = [passage(car, at=day * DAY) for car, day in zip("AAAAB", (0, 0, 1, 3, 1))]
    assert answer(
        flow.new_and_returning_cars, [*rows, passage(at=DAY, area_id="02")]
    ) == [
        ("01", march(11), 1, 1, 0, 0),
        ("01", march(12), 2, 1, 1, 1),
        ("01", march(14), 1, 0, 1, 0),
        ("02", march(12), 1, 1, 0, 0),
    ]


def test_overlap_matrix_omits_disjoint_area_pairs(answer):
    cars_by_area = {"01": "ABCC", "1": "BCD", "2": "D", "3": "E"}
    rows = [
        passage(car, area_id=area)
        for area in cars_by_area
        for car in cars_by_area[area]
    ]
    assert answer(flow.area_overlap_matrix, rows) == [
        ("01", "1", 3, 3, 2, 0.5),
        ("1", "2", 3, 1, 1, 1 / 3),
    ]


def test_origin_destination_matrix_includes_round_trips_and_excludes_single_monitor_trips(
    answer,
):
    rows = drive("A", "121", pace=1800) + drive("A", "131", DAY + 3599)
    rows += drive("B", "111") + drive("C", "12", pace=1801)
    assert answer(tracks.origin_destination_matrix, rows * 2) == [
        ("1", "1", 8, 2, 1, 1860)
    ]


def test_link_travel_times_report_share_of_outbound_traffic(answer):
    rows = [
        row
        for pace in (0, 10, 20, 1800, 1801)
        for row in drive(f"c{pace}", "12", pace=pace)
    ] + drive("B", "113")
    assert answer(tracks.link_travel_times, rows * 2) == [
        ("1", "2", 3, 0.75, 20, 1800),
        ("1", "3", 1, 0.25, 60, 60),
    ]


def make_area_passages(car: str, *stops: tuple[str, str, int]) -> list[tuple]:
    return [
        passage(car, monitor, offset, area_id=area) for monitor, area, offset in stops
    ] * 2


def test_area_crossings_are_grouped_by_arrival_hour(answer):
    rows = make_area_passages(
        "A",
        ("1", "x", 3599),
        ("2", "y", 3600),
        ("1", "x", 3700),
        ("2", "y", 5500),
        ("2", "x", 5501),
    )
    rows += make_area_passages("B", ("1", "x", 0), ("2", "y", 0), ("1", "x", 1801))
    assert answer(tracks.area_crossings, rows) == [
        (after(3600), "x", "y", 2, 1),
        (after(3600), "y", "x", 1, 1),
    ]


def test_plate_in_two_areas_within_30_seconds_is_suspected_clone(answer):
    rows = make_area_passages(
        "A",
        ("1", "x", 0),
        ("2", "y", 0),
        ("1", "x", 29),
        ("2", "y", 59),
        ("2", "x", 60),
    )
    rows += make_area_passages("B", ("1", "x", 0), ("2", "x", 1))
    assert answer(tracks.cloned_plate_suspects, rows) == [
        ("A", 2, 0, after(0), after(29))
    ]


def test_watchlist_history_includes_every_watched_plate(answer):
    rows = [
        passage("A", "1"),
        passage("A", "9", 60),
        passage("A", "10", 60),
        passage("A", "1"),
        passage("A", "", 99),
    ]
    assert answer(
        tracks.watchlist_history, rows, watchlist=[("A",), ("A",), ("A ",), ("",)]
    ) == [
        ("A", 4, 3, after(0), after(60), "9"),
        ("A ", 0, 0, None, None, None),
    ]


def test_convoys_are_connected_components_of_companion_pairs(answer):
    offsets = {"C": 0, "B": 5, "D": 10, "too far": 16}
    rows = [
        row
        for car in offsets
        for day in (0, 1)
        for row in drive(car, "123", day * DAY + offsets[car])
    ]
    rows += (
        drive("one day", "123")
        + drive("two monitors", "12")
        + drive("two monitors", "12", DAY)
    )
    assert answer(network.convoy_groups, rows) == [(car, "B", 3) for car in "BCD"]
