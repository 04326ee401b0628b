"""Queries over the whole task table."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import task_batches
from gantrywatch.operators.tasks import task_params
from gantrywatch.queries import sql
from gantrywatch.sources.warehouse import Warehouse


def task_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each task's parameters into typed columns, so invalid tasks can be detected before they run."""
    return task_params(Warehouse(spark, folder).tasks())


TASK_PARAMETERS_SQL = f"""{sql.WITH}
SELECT *, coalesce(start_date <= end_date, false) AS range_ok
FROM (
    SELECT task_id, {sql.day("start_date")} AS start_date, {sql.day("end_date")} AS end_date, top_num, extract_num,
        route, cars
    FROM requests)
"""


def task_car_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each task that lists plates, return those cars' passages within the task's date range."""
    warehouse = Warehouse(spark, folder)
    return task_batches.task_car_search(
        _read_requested_passages(warehouse, "cars"), warehouse.tasks()
    )


TASK_CAR_SEARCH_SQL = f"""{sql.WITH}
SELECT task_id, monitor_flow_action.*
FROM monitor_flow_action JOIN (SELECT DISTINCT task_id, start_date, end_date, unnest(cars) AS plate FROM requests)
    ON car = plate
WHERE date BETWEEN start_date AND end_date
"""


def all_tasks_top_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top N monitors by traffic volume for each task that requests them."""
    warehouse = Warehouse(spark, folder)
    passages = _read_requested_passages(warehouse, "top_num")
    return task_batches.all_tasks_top_monitors(
        passages, warehouse.registry(), warehouse.tasks()
    )


ALL_TASKS_TOP_MONITORS_SQL = f"""{sql.WITH},
daily AS (SELECT date, monitor_id, count(*) AS n FROM passages SEMI JOIN cameras USING (monitor_id) GROUP BY ALL),
totals AS (
    SELECT task_id, top_num, monitor_id, sum(n)::BIGINT AS car_count
    FROM requests JOIN daily ON date BETWEEN start_date AND end_date WHERE top_num IS NOT NULL GROUP BY ALL)
SELECT task_id, (row_number() OVER (PARTITION BY task_id ORDER BY car_count DESC, monitor_id))::INT AS place,
    monitor_id, car_count
FROM totals QUALIFY place <= top_num
"""


def all_tasks_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count at each route step for each task that specifies a route."""
    warehouse = Warehouse(spark, folder)
    return task_batches.all_tasks_route_counts(
        _read_requested_passages(warehouse, "route"), warehouse.tasks()
    )


ALL_TASKS_ROUTE_COUNTS_SQL = f"""{sql.WITH},
asked AS (
    SELECT task_id, start_date, end_date, generate_subscripts(route, 1)::INT AS step, unnest(route) AS monitor_id
    FROM requests WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
kept AS MATERIALIZED (
    SELECT start_date, end_date, car, monitor_id,
        row_number() OVER (ORDER BY start_date, end_date, car, t, monitor_id) AS n
    FROM sightings JOIN (SELECT DISTINCT start_date, end_date FROM asked) ON date BETWEEN start_date AND end_date),
runs(task_id, step, car, n) AS (
    SELECT task_id, step, car, n FROM asked JOIN kept USING (start_date, end_date, monitor_id) WHERE step = 1
    UNION ALL
    SELECT task_id, step, car, n
    FROM (SELECT task_id, step + 1 AS step, car, n + 1 AS n FROM runs) JOIN kept USING (car, n)
    SEMI JOIN asked USING (task_id, step, start_date, end_date, monitor_id))
SELECT task_id, step, monitor_id, count(n) AS match_count FROM asked LEFT JOIN runs USING (task_id, step) GROUP BY ALL
"""


def _read_requested_passages(warehouse: Warehouse, parameter: str) -> DataFrame:
    """Read passages, pruning dates that no task requests if the table is partitioned."""
    if not warehouse.is_partitioned():
        return warehouse.passages()
    return warehouse.passages_within(
        task_batches.get_covering_date_ranges(warehouse.tasks(), parameter)
    )
