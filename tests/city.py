"""Synthetic test data for a small city, covering invalid values, ties and data skew."""

import datetime
import json
import random

from gantrywatch import schemas
from tests.rows import after, line, passage

DAY = 86_400
SKEWED_PLATE = "京A00000"
MONITORS = [f"{number:04}" for number in range(13)]
CARS = [f"沪B{number:05}" for number in range(36)]

# Values randomly injected in place of a field's original value. The last two plates sort differently by code
# point than by UTF-16 code unit.
INVALID_VALUES = {
    "date": [
        None,
        "",
        "20240311",
        "2024/03/12",
        "2024-03-1",
        "2024-03-10x",
        "2024-02-30",
        "2024-03-13",
        "2024-03-16",
    ],
    "monitor_id": [None, "", "1", "11", "0001 ", "0001,0002", "000001", "0099"],
    "camera_id": [None, "", "1", "11", "1234567"],
    "car": [
        None,
        "",
        "沪b00001",
        "沪B00001 ",
        'a"b',
        "a=b",
        "a|b",
        "o'c",
        "back\\slash",
        "x" * 2000,
        "Ａ1",
        "𝟘1",
    ],
    "action_time": [
        *(
            None,
            "",
            "2024-03-11T08:00:00",
            "2024-03-11 08:00",
            "2024-03-11 08:61:00",
            "2024-02-30 08:00:00",
        ),
        *(
            "0000-00-00 00:00:00",
            "2024-03-11 08:00:00 ",
            "２024-03-11 08:00:00",
            "2024-03-11 24:00:00",
        ),
        *("2024-03-14 32:10:00", "2024-02-28 99:59:59", "2024-03-10 02:30:00"),
        *("1969-12-31 23:59:58", "2034-03-11 08:00:00"),
    ],
    "speed": [
        None,
        "",
        "N/A",
        "72.5",
        " 72",
        "0072",
        "+130",
        "-1",
        "-0",
        "-200",
        "999999999",
        "4294967295",
        "７2",
    ],
    "road_id": [None, "", "01", "10"],
    "area_id": [None, "", "1", "00", "02", "09"],
}

AREAS = [
    ("01", "岚汀区"),
    ("01", "岚汀区"),
    ("02", "Dock_Zone:2"),
    ("03", "岚汀区"),
    ("03", "Second name"),
    ("09", None),
    ("00", ""),
    (None, "Nowhere"),
    ("12", "No traffic"),
]

EDGE_CASE_PARAMETERS = [
    None,
    "",
    "{}",
    "[1]",
    '{"startDate":["2024-',
    '{"startDate":["2024-03-09"],"endDate":["2024-03-15"],"topNum":["2"',
    '{"startDate":["2024-03-09"],"endDate":["2024-03-15"],"topNum":["2"]} and more',
    "{'startDate':['2024-03-09'],'endDate':['2024-03-15'],'topNum':['2']}",
    '{"startDate":"2024-03-09","endDate":["2024-03-15"],"topNum":[3],"cars":{"0":"a"}}',
    '{"startDate":[null],"endDate":[],"topNum":["ten"],"extractNum":[-4],"roadFlow":[""]}',
    '{"StartDate":["2024-03-09"],"endDate":["2024-02-30"],"topNum":["1234567890"],"extractNum":[7]}',
    '{"startDate":["2024-03-09","7"],"endDate":["today"],"topNum":[999999999],"roadFlow":[",0001,,0001,0001,"]}',
    '{"startDate":[""],"endDate":["2024-03-10x"],"topNum":["0"],"roadFlow":["1,11"],"cars":["a\\"b,o\'c,o\'c"]}',
    '{"startDate":["2024-03-12"],"endDate":["2024-03-10"],"topNum":["4"],"roadFlow":["0002"]}',
    '{"startDate":["2024-03-09"],"endDate":["2024-03-15"],"roadFlow":[","]}',
]

MALFORMED_LINES = [
    "",
    "\t" * 7,
    "a,b,c",
    "one\ttwo",
    "\t".join(schemas.PASSAGE_FIELDS),
    "\t".join("123456789"),
]

EDGE_CASE_RECORDS = [
    None,
    "",
    "|",
    "|a=1|b=|c=1=2|a=3|=4",
    "cameraCount",
    "cameraCount=|cameraCount=9",
    "CameraCount=1| a=1,2",
    "x=1|cameraCount=2=3|y",
    "cameraCounts=4|cameraCount=2",
]

EDGE_CASE_TALLIES = [
    None,
    "",
    "a|a=5|b",
    "=3|c=|d=1=2|e=x|f=1234567890|g=0",
    "1=999999999|11=999999999|1=999999999|1=999999999",
]


def generate_edge_case_city(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    passages = _inject_invalid_values(rng, _generate_traffic(rng, days=range(-2, 5)))
    return {
        schemas.PASSAGES: passages
        + [
            passage("tab\tand\nbreak\r"),
            passage("沪B0000O"),
            passage("沪B000I1", at=-4 * DAY),
        ],
        schemas.REGISTRY: _make_registry(),
        schemas.AREAS: AREAS,
        schemas.TASKS: _generate_tasks(rng),
        schemas.UPLOADS: _generate_uploads(rng, passages),
        schemas.FEED: _generate_feed(rng),
        schemas.WATCHLIST: [
            (car,)
            for car in [*CARS[:6], CARS[0], SKEWED_PLATE, "", "沪B00001 ", "never seen"]
        ],
        schemas.WATCHLIST_EDITS: [
            (
                edit_id,
                rng.choice([*CARS[3:9], *[SKEWED_PLATE] * 3, ""]),
                rng.random() < 0.5,
                after(rng.randrange(-2, 20) * 600),
            )
            for edit_id in rng.sample(range(1000), 60)
        ],
        schemas.PRESENCE_INDEX: [
            (
                2,
                "0001",
                "2024-03-11 08:00~2024-03-11 08:05",
                f"z=2024-03-11 08:01:00||cut=20|{SKEWED_PLATE}={after(0)}",
            ),
            (2, "0001", "2024-03-11 08:00~2024-03-11 08:05", "z=2024-03-11 08:01:00"),
            (7, "0002", "2024-01-01 00:00~2024-01-01 00:05", "b|a|b"),
            (7, "", "no range", None),
        ],
        schemas.ROAD_MAP: _make_road_map(),
        schemas.STATUS_REPORTS: _generate_reports(rng),
        schemas.CAR_LABELS: [
            (car, rng.choice(["private", "taxi", None]))
            for car in [*CARS, "never seen"]
        ],
    }


def _make_road_map() -> list[tuple]:
    """Build road sections between most adjacent monitors, with duplicates and invalid lengths or speed limits."""
    rng = random.Random(0)
    endpoints = [
        *zip(MONITORS, MONITORS[1:]),
        *zip(MONITORS[3:], MONITORS[2:]),
        (None, "0001"),
        ("0002", "0002"),
    ] * 2
    attributes = (
        (rng.choice([600, 2000, 2000, 0, None]), rng.choice([40, 72, 0, None]))
        for _ in endpoints
    )
    return [
        (section_id, *pair, *attrs)
        for section_id, (pair, attrs) in enumerate(zip(endpoints, attributes))
    ]


def _make_passage(rng: random.Random, car: str, monitor: str, event_time: int) -> tuple:
    monitor_num = int(monitor)
    speed = (
        rng.randrange(35)
        if monitor_num == 4
        else rng.choice([0, 59, 60, 89, 90, 119, 120, 150])
    )
    location = {
        "camera_id": f"{rng.randrange(2):05}",
        "road_id": str(monitor_num // 2 + rng.randrange(2)),
        "area_id": f"0{monitor_num % 3 + 1}",
    }
    return passage(car, monitor, event_time, speed=str(speed), **location)


def _generate_traffic(rng: random.Random, days: range) -> list[tuple]:
    """Generate three-car convoys, some crossing midnight, and one skewed plate with a third of the rows."""
    rows = []
    for day in days:
        for group in range(len(CARS) // 3):
            route = MONITORS[group % 2 : 5 + group]
            event_time = day * DAY + (
                16 * 3600 - 63 if group == 1 else group % 2 * 9 * 3600 + group * 7
            )
            for monitor in route:
                event_time += (
                    60
                    if monitor == route[0]
                    else rng.choices([60, 95, 0, 1800, 1801], [30, 30, 1, 1, 1])[0]
                )
                for car in CARS[3 * group : 3 * group + 3]:
                    if rng.random() < 0.95:
                        rows.append(
                            _make_passage(
                                rng, car, monitor, event_time + rng.randrange(8)
                            )
                        )
    for _ in range(len(rows) // 14):
        event_time = rng.randrange(days.start * DAY, days.stop * DAY)
        monitors = MONITORS[1:6] if rng.random() < 0.5 else rng.choices(MONITORS, k=5)
        rows += [
            _make_passage(
                rng, SKEWED_PLATE, monitor, event_time + step * rng.choice([3, 900])
            )
            for step, monitor in enumerate(monitors)
        ]
    surge = [
        _make_passage(rng, f"visitor {number}", "0012", 3 * DAY + number * 9)
        for number in range(70)
    ]
    return rows + surge + [passage(SKEWED_PLATE)] * (len(rows) // 10)


def _inject_invalid_values(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    dirty_rows = [
        tuple(
            rng.choice(INVALID_VALUES[field]) if rng.random() < 0.025 else value
            for field, value in zip(INVALID_VALUES, row, strict=True)
        )
        for row in rows
    ]
    dirty_rows += rng.sample(dirty_rows, len(dirty_rows) // 30)
    rng.shuffle(dirty_rows)
    return dirty_rows


def _make_registry() -> list[tuple]:
    cameras = [
        (monitor, f"{camera:05}")
        for monitor in MONITORS
        if monitor != "0002"
        for camera in range(2)
    ]
    inactive_cameras = [
        ("0003", "00007"),
        ("0003", "00008"),
        ("0050", "00001"),
        ("005", "00001"),
        ("0004", "11"),
    ]
    return [
        *cameras,
        *inactive_cameras,
        cameras[0],
        ("0002", None),
        ("0002", ""),
        (None, "00001"),
        ("", "00001"),
    ]


def _generate_tasks(rng: random.Random) -> list[tuple]:
    week = {"startDate": "2024-03-09", "endDate": "2024-03-15"}
    tasks = [
        ("monitor_state", {**week, "topNum": "3"}),
        ("car_sample", {**week, "extractNum": "400"}),
        ("top_roads", {**week, "startDate": "2024-03-10"}),
        ("route_conversion", {**week, "roadFlow": "0001,0002,0003,0099,0005,0006"}),
    ]
    for _ in range(40):
        start_day = rng.randrange(8, 16)
        start_idx = rng.randrange(8)
        params = {
            "startDate": f"2024-03-{start_day:02}",
            "endDate": f"2024-03-{rng.randrange(start_day, 17):02}",
            "topNum": str(rng.randrange(1, 20)),
            "roadFlow": ",".join(
                MONITORS[start_idx : start_idx + rng.randrange(1, 5)]
                + rng.choices(MONITORS[:3], k=2)
            ),
            "cars": ",".join(rng.choices([*CARS, SKEWED_PLATE, ""], k=3)),
        }
        tasks.append((rng.choice(["speeding", "overlap", "car_search", None]), params))
    serialized = [
        (task_type, json.dumps({key: [value] for key, value in task_params.items()}))
        for task_type, task_params in tasks
    ]
    serialized += [("monitor_state", text) for text in EDGE_CASE_PARAMETERS]
    return [
        (task_id, None, None, None, None, task_type, None, text)
        for task_id, (task_type, text) in enumerate(serialized, 1)
    ]


def _generate_uploads(rng: random.Random, existing_rows: list[tuple]) -> list[tuple]:
    """Generate uploads with new passages and repeated updates to the date and speed of existing ones."""
    updates = [
        (rng.choice(["2024-03-12", ""]), *row[1:5], str(rng.randrange(200)), *row[6:])
        for row in existing_rows[:60] * 3
    ]
    lines = [
        *map(
            line,
            updates
            + _inject_invalid_values(rng, _generate_traffic(rng, days=range(4, 5))),
        ),
        *MALFORMED_LINES,
    ]
    numbered_lines = zip(rng.sample(range(len(lines)), len(lines)), lines, strict=True)
    return [
        (rng.choice(["a", "a.tsv", "b 1=2%.tsv", "10", "9"]), line_number, text)
        for line_number, text in numbered_lines
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate three hours of out-of-order messages, with duplicates and delays around the on-time threshold."""
    events = []
    for car in [*CARS, *[SKEWED_PLATE] * 18]:
        event_time = rng.randrange(10) * 600
        for monitor in MONITORS[rng.randrange(2) : rng.randrange(3, 9)] * rng.choice(
            [1, 2]
        ):
            events.append((event_time, _make_passage(rng, car, monitor, event_time)))
            event_time += rng.choices([20, 100, 0, 1800, 1801], [12, 12, 1, 2, 2])[0]
    messages = [(rng.randrange(10_000), text) for text in [None, *MALFORMED_LINES]]
    for event_time, row in events:
        text = line(_inject_invalid_values(rng, [row])[0])
        delays = rng.choices(
            [0, 0.5, 60, 120, -120, 120.5, -120.5, 4000],
            [9, 9, 9, 4, 4, 1, 1, 1],
            k=rng.choice([1, 1, 1, 2]),
        )
        messages += [(event_time + delay, text) for delay in delays]
    rng.shuffle(messages)
    ids = rng.sample(range(10**10, 10**10 + len(messages)), len(messages))
    return [
        (message_id, after(arrival_time), text)
        for message_id, (arrival_time, text) in zip(ids, messages, strict=True)
    ]


def _generate_reports(rng: random.Random) -> list[tuple]:
    sent_at = datetime.datetime(2024, 3, 9)
    reports = [
        (
            report_id,
            rng.choice([*MONITORS[:4], None, ""]),
            sent_at,
            record,
            rng.choice(EDGE_CASE_TALLIES),
        )
        for report_id, record in enumerate(EDGE_CASE_RECORDS * 5)
    ]
    return reports + reports[:9]
