"""Analyses that a task can request. Each returns its result tables by name; the caller stores them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from gantrywatch.functions.measures import parse_speed
from gantrywatch.operators import (
    filters,
    health,
    overlap,
    presence,
    roads,
    routes,
    sampling,
    speed,
    tracks,
)
from gantrywatch.plans.tasks import Task
from gantrywatch.schemas import PRESENCE_INDEX
from gantrywatch.scratch import materialize
from gantrywatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Results = dict[str, DataFrame]

# Number of top monitors included in the speeding analysis.
NUM_SPEEDING_MONITORS = 5


def monitor_state(warehouse: Warehouse, task: Task) -> Results:
    """Summarize monitor and camera health, and return the ``topNum`` busiest monitors with their passages."""
    passages = warehouse.passages(task.days())
    top_n = task.require("topNum", task.top_num)
    monitor_health = materialize(health.monitor_health(passages, warehouse.registry()))
    top_monitors = health.rank_busiest_monitors(monitor_health, top_n)
    return {
        "monitor_state": health.health_summary(monitor_health),
        "topn_monitor_car_count": top_monitors.select("monitor_id", "car_count"),
        "topn_monitor_detail_info": filters.select_detail_columns(
            health.top_monitor_details(passages, top_monitors, top_n)
        ),
    }


def speeding(warehouse: Warehouse, task: Task) -> Results:
    """Return the monitors with the most high-speed traffic, their fastest passages, and all invalid-speed passages."""
    passages = filters.filter_non_empty(warehouse.passages(task.days()), "monitor_id")
    has_speed = parse_speed("speed").isNotNull()
    profile = speed.speed_profile(passages.where(has_speed)).drop("unbanded")
    top_monitors = materialize(speed.top_speed_monitors(profile, NUM_SPEEDING_MONITORS))
    ranked_ids = [
        row.monitor_id
        for row in sorted(top_monitors.collect(), key=lambda row: row.place)
    ]
    logger.info(
        "Task %d: the monitors most often passed fast are %s.", task.task_id, ranked_ids
    )
    return {
        "top_speed_monitor": top_monitors,
        "top10_speed_detail": speed.top_passages_by_speed(
            passages, top_monitors, NUM_SPEEDING_MONITORS
        ),
        "invalid_speed_detail": filters.select_detail_columns(
            passages.where(~has_speed)
        ),
    }


def car_overlap(warehouse: Warehouse, task: Task) -> Results:
    """Find the cars common to two areas, and those common to two sets of monitors."""
    comparisons = {
        "area": overlap.area_predicates(*overlap.AREA_PAIR),
        "monitors": overlap.monitor_set_predicates(*overlap.MONITOR_SETS),
    }
    return {
        "car_overlap": overlap.find_cars_in_both(
            warehouse.passages(task.days()), comparisons
        )
    }


def car_sample(warehouse: Warehouse, task: Task) -> Results:
    """Sample ``extractNum`` cars, stratified by hour and seeded by task id, with their passages, tracks and visits."""
    passages = filters.filter_non_empty(warehouse.passages(task.days()), "monitor_id")
    sample = materialize(
        sampling.stratified_sample(passages, task.extract_num, seed=task.task_id)
    )
    sampled_passages = materialize(
        sampling.get_sampled_passages(passages, sample, task.extract_num)
    )
    return {
        "random_extract_car": sample,
        "random_extract_car_detail_info": sampled_passages,
        "car_track": tracks.sampled_tracks(sampled_passages),
        PRESENCE_INDEX: presence.presence_index(sampled_passages),
    }


def top_roads(warehouse: Warehouse, task: Task) -> Results:
    """Return the three busiest roads in each area."""
    flow = roads.road_flow(warehouse.passages(task.days()), warehouse.areas())
    return {"area_top_road": roads.area_top_roads(flow)}


def route_conversion(warehouse: Warehouse, task: Task) -> Results:
    """Compute the conversion rate from each monitor on the ``roadFlow`` route to the next."""
    counts = routes.route_prefix_counts(
        warehouse.passages(task.days()), task.require("roadFlow", task.route)
    )
    return {"route_conversion": routes.route_conversion(counts)}


def car_search(warehouse: Warehouse, task: Task) -> Results:
    """Return all passages for the plates listed in ``cars``."""
    return {
        "car_search_detail": filters.filter_cars(
            warehouse.passages(task.days()), task.require("cars", task.cars)
        )
    }


# Maps each ``task_type`` to its analysis.
ANALYSES: dict[str, Callable[[Warehouse, Task], Results]] = {
    "monitor_state": monitor_state,
    "speeding": speeding,
    "overlap": car_overlap,
    "car_sample": car_sample,
    "top_roads": top_roads,
    "route_conversion": route_conversion,
    "car_search": car_search,
}
