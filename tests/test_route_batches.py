"""Tests that batched route counts equal the result of filtering and matching tracks for each task separately."""

import itertools
import random

import pytest

from gantrywatch import schemas
from gantrywatch.operators.task_batches import all_tasks_route_counts
from gantrywatch.operators.timeline import SKEW_THRESHOLD_SETTING
from tests.plans import single_partition_session, capture_plans
from tests.rows import frame, listed, passage, passages, task

DAYS = ["2024-03-11", "2024-03-12", "2024-03-12?", "2024-03-13"]


@pytest.mark.parametrize("long_tracks", [[], [220, 400]])
def test_route_counts_handle_out_of_order_dates_and_use_window_only_for_long_tracks(
    spark, long_tracks
):
    session = single_partition_session(spark)
    rng = random.Random(4)
    session.conf.set(SKEW_THRESHOLD_SETTING, "300")
    tracks = [
        [(rng.choice("12"), rng.choice(DAYS)) for _ in range(n)]
        for n in [*range(1, 25), *long_tracks]
    ]
    rows = [
        passage(str(car), m, ts, date=day)
        for car, track in enumerate(tracks)
        for ts, (m, day) in enumerate(track)
    ]
    task_params = list(itertools.product(["2", "1121", "1212122111"], DAYS, DAYS))
    task_rows, expected = [], []
    for task_id, (route, start, end) in enumerate(task_params):
        task_rows.append(
            task(task_id, "any", roadFlow=",".join(route), startDate=start, endDate=end)
        )
        filtered_tracks = " ".join(
            "".join(monitor for monitor, day in track if start <= day <= end)
            for track in tracks
        )
        for step, monitor in enumerate(route, 1):
            expected.append(
                (
                    task_id,
                    step,
                    monitor,
                    sum(
                        filtered_tracks.startswith(route[:step], n)
                        for n in range(len(filtered_tracks))
                    ),
                )
            )

    input_dfs = passages(session, rows), frame(session, schemas.TASKS, task_rows)
    counts_df, plans = capture_plans(
        session, lambda: all_tasks_route_counts(*input_dfs)
    )
    assert listed(counts_df) == expected
    assert ("Window" in plans) == bool(long_tracks)
