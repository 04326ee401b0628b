"""Query entry points for the task-driven jobs.

Given a ``task_id``, a job runs that task and raises ``TaskError`` if it is unknown or lacks a parameter.
Otherwise it runs the first task of its type. If that task is missing or invalid, the job logs a warning
and returns an empty DataFrame.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.functions.lines import parse_passage_lines
from gantrywatch.operators.health import passages_per_monitor
from gantrywatch.operators.presence import presence_index
from gantrywatch.parallel import run_concurrently
from gantrywatch.plans import analyses
from gantrywatch.plans.maintenance import upsert_presence_index
from gantrywatch.plans.runner import run_task, store_results
from gantrywatch.plans.tasks import Task, TaskError, first_task, load_task
from gantrywatch.queries import sql
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.partitioned import empty_frame
from gantrywatch.sources.results import ResultStore
from gantrywatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Job = Callable[[Warehouse, Task], DataFrame]


def monitor_state_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Write the monitor health summary and the busiest monitors with their passages; return the summary."""
    schema = (
        "task_id bigint, normal_monitor_count bigint, normal_camera_count bigint, abnormal_monitor_count bigint,"
        " abnormal_camera_count bigint, abnormal_monitor_camera_infos string"
    )

    def run_monitor_state(warehouse: Warehouse, task: Task) -> DataFrame:
        return _stored(spark, task, analyses.monitor_state(warehouse, task))[
            "monitor_state"
        ]

    return _run_job(
        run_monitor_state, Warehouse(spark, folder), schema, "monitor_state", task_id
    )


MONITOR_STATE_JOB_SQL = f"""{sql.with_task("monitor_state")},
monitors AS (
    SELECT monitor_id, count(works) AS up, count(*) - count(works) AS down,
        string_agg(camera_id, ',' ORDER BY camera_id) FILTER (works IS NULL) AS silent
    FROM cameras LEFT JOIN (SELECT DISTINCT monitor_id, camera_id, true AS works
        FROM kept) USING (monitor_id, camera_id)
    GROUP BY monitor_id),
totals AS (
    SELECT count(*) FILTER (down = 0) AS normal_monitor_count, coalesce(sum(up), 0)::BIGINT AS normal_camera_count,
        count(*) FILTER (down > 0) AS abnormal_monitor_count, coalesce(sum(down), 0)::BIGINT AS abnormal_camera_count,
        coalesce(string_agg(monitor_id || ':' || silent, '~' ORDER BY monitor_id), '') AS abnormal_monitor_camera_infos
    FROM monitors)
SELECT task_id, totals.* FROM task, totals WHERE top_num IS NOT NULL
"""


def speeding_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Write and return the ten fastest passages at each of the five monitors with the most high-speed traffic."""
    schema = (
        "task_id bigint, monitor_id string, place int, date string, camera_id string, car string, action_time string,"
        " speed int, road_id string"
    )

    def run_speeding(warehouse: Warehouse, task: Task) -> DataFrame:
        return _stored(spark, task, analyses.speeding(warehouse, task))[
            "top10_speed_detail"
        ]

    return _run_job(
        run_speeding, Warehouse(spark, folder), schema, "monitor_state", task_id
    )


SPEEDING_JOB_SQL = f"""{sql.with_task("monitor_state")},
used AS (SELECT * FROM kept WHERE monitor_id <> '' AND kmh IS NOT NULL),
fastest AS (
    SELECT monitor_id FROM used GROUP BY monitor_id
    ORDER BY count(*) FILTER (kmh >= 120) DESC, count(*) FILTER (kmh BETWEEN 90 AND 119) DESC,
        count(*) FILTER (kmh BETWEEN 60 AND 89) DESC, count(*) FILTER (kmh BETWEEN 0 AND 59) DESC, monitor_id
    LIMIT 5)
SELECT task_id, monitor_id,
    (row_number() OVER (PARTITION BY monitor_id
        ORDER BY kmh DESC, action_time NULLS FIRST, car NULLS FIRST, camera_id NULLS FIRST, road_id NULLS FIRST, date
    ))::INT AS place,
    date, camera_id, car, action_time, kmh AS speed, road_id
FROM used JOIN fastest USING (monitor_id) QUALIFY place <= 10
"""


def overlap_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the cars common to two areas and the cars common to two sets of monitors."""

    def run_car_overlap(warehouse: Warehouse, task: Task) -> DataFrame:
        return _with_task_id(analyses.car_overlap(warehouse, task)["car_overlap"], task)

    return _run_job(
        run_car_overlap,
        Warehouse(spark, folder),
        "task_id bigint, kind string, car string",
        "monitor_state",
        task_id,
    )


OVERLAP_JOB_SQL = f"""{sql.with_task("monitor_state")}
SELECT task_id, 'area' AS kind, car FROM kept WHERE car <> '' GROUP BY ALL
HAVING bool_or(area_id = '01') AND bool_or(area_id = '02')
UNION ALL
SELECT task_id, 'monitors', car FROM kept WHERE car <> '' GROUP BY ALL
HAVING bool_or(monitor_id IN ('0000', '0001', '0002', '0003')) AND bool_or(monitor_id IN ('0004', '0005', '0006',
'0007'))
"""


def car_sample_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Write a sample of cars with their passages, tracks and visits; return each draw joined to its car's track."""
    schema = "task_id bigint, date_hour string, draw_no int, car string, track string"

    def run_car_sample(warehouse: Warehouse, task: Task) -> DataFrame:
        result_tables = _stored(spark, task, analyses.car_sample(warehouse, task))
        joined = result_tables["random_extract_car"].join(
            result_tables["car_track"], ["task_id", "car"]
        )
        return joined.select("task_id", "date_hour", "draw_no", "car", "track")

    return _run_job(
        run_car_sample, Warehouse(spark, folder), schema, "car_sample", task_id
    )


CAR_SAMPLE_JOB_SQL = f"""{sql.with_task("car_sample")},
used AS (SELECT * FROM kept WHERE monitor_id <> '' AND t IS NOT NULL),
{sql.sampling_ctes("used", "(SELECT extract_num FROM task)", "(SELECT task_id FROM task)")}
SELECT task_id, date_hour, draw_no, car, track
FROM draws JOIN (SELECT task_id, car, string_agg(monitor_id, ',' ORDER BY t, monitor_id) AS track FROM used
    GROUP BY ALL) USING (car)
"""


def area_top_roads_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Return the three busiest roads in each area, with their per-monitor passage counts and flow level."""
    schema = "area_name string, place int, road_id string, car_count bigint, monitor_infos string, flow_level string"

    def run_top_roads(warehouse: Warehouse, task: Task) -> DataFrame:
        return analyses.top_roads(warehouse, task)["area_top_road"]

    return _run_job(
        run_top_roads, Warehouse(spark, folder), schema, "top_roads", task_id
    )


AREA_TOP_ROADS_JOB_SQL = f"""{sql.with_task("top_roads")},
roads AS (
    SELECT area_name, road_id, sum(n)::BIGINT AS car_count,
        string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos
    FROM (
        SELECT area_name, road_id, monitor_id, count(*) AS n
        FROM kept JOIN area_names USING (area_id) WHERE road_id <> '' AND monitor_id <> '' GROUP BY ALL)
    GROUP BY area_name, road_id)
SELECT area_name, (row_number() OVER (PARTITION BY area_name ORDER BY car_count DESC, road_id))::INT AS place, road_id,
    car_count, monitor_infos, {sql.FLOW_LEVEL} AS flow_level
FROM roads QUALIFY place <= 3
"""


def route_conversion_job(
    spark: SparkSession, folder: str, task_id: int | None = None
) -> DataFrame:
    """Compute the funnel conversion rate between consecutive monitors on the task's route."""
    schema = "step int, prefix string, match_count bigint, rate double"

    def run_route_conversion(warehouse: Warehouse, task: Task) -> DataFrame:
        return analyses.route_conversion(warehouse, task)["route_conversion"]

    return _run_job(
        run_route_conversion,
        Warehouse(spark, folder),
        schema,
        "route_conversion",
        task_id,
    )


ROUTE_CONVERSION_JOB_SQL = f"""{sql.with_task("route_conversion")},
{sql.route_matches_cte("kept", "SELECT route FROM task")}
SELECT step, prefix, match_count, ((200 * match_count + earlier) // (2 * earlier)) / 100 AS rate
FROM (SELECT *, nullif(lag(match_count) OVER (ORDER BY step), 0) AS earlier FROM matched)
"""


def presence_index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a task's passages into a copy of the warehouse's presence index and return the copy."""
    warehouse = Warehouse(spark, folder)
    path = new_scratch_path(spark, schemas.PRESENCE_INDEX)
    base_index = upsert_presence_index(path, warehouse.table(schemas.PRESENCE_INDEX))
    try:
        task = first_task(warehouse.tasks(), "car_sample")
        return upsert_presence_index(
            path, _with_task_id(presence_index(warehouse.passages(task.days())), task)
        )
    except TaskError as error:
        logger.warning("%s", error)
        return base_index


PRESENCE_INDEX_UPSERT_SQL = f"""{sql.with_task("car_sample")}
SELECT task_id, monitor_id, range_time,
    coalesce(string_agg(DISTINCT entry, '|' ORDER BY entry) FILTER (entry <> ''), '') AS cars
FROM (
    SELECT task_id, monitor_id, range_time, unnest(string_split(coalesce(cars, ''), '|')) AS entry
    FROM monitor_range_time_car
    UNION ALL
    SELECT task_id, monitor_id, {sql.range_time("t")}, car || strftime({sql.time("t")}, '=%Y-%m-%d %H:%M:%S')
    FROM kept WHERE t IS NOT NULL AND monitor_id <> '' AND regexp_full_match(car, '[^|=]+'))
GROUP BY ALL
"""


def task_result_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write two tasks' per-monitor passage counts to one table, rerun the first with late data, and return the table."""
    warehouse = Warehouse(spark, folder)
    store = ResultStore(spark, new_scratch_path(spark, "results"))
    uploads = parse_passage_lines(warehouse.table(schemas.UPLOADS))
    result = empty_frame(spark, "task_id bigint, monitor_id string, car_count bigint")
    for task_type, late_passages in (
        ("monitor_state", None),
        ("top_roads", None),
        ("monitor_state", uploads),
    ):
        try:
            task = first_task(warehouse.tasks(), task_type)
            counts = passages_per_monitor(
                warehouse.passages(task.days(), late_passages)
            )
            result = store.write("monitor_car_count", task.task_id, counts).read()
        except TaskError as error:
            logger.warning("%s", error)
    return result.select("task_id", "monitor_id", "car_count")


TASK_RESULT_RERUN_SQL = f"""{sql.WITH}
SELECT task_id, monitor_id, count(*) AS car_count
FROM (FROM requests QUALIFY task_id = min(task_id) OVER (PARTITION BY task_type)) JOIN (
    SELECT unnest(['monitor_state', 'top_roads']) AS task_type, date, monitor_id FROM passages
    UNION ALL
    SELECT 'monitor_state', date, monitor_id FROM uploads) USING (task_type)
WHERE date BETWEEN start_date AND end_date AND monitor_id <> '' GROUP BY ALL
"""


def task_runner(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first task of each type and write its results; return row counts per task and result table."""
    store = ResultStore(spark, new_scratch_path(spark, "results"))
    schema = "task_id bigint, task_type string, result_table string, row_count bigint"

    def run_and_count_rows(warehouse: Warehouse, task: Task) -> DataFrame:
        result_tables = run_task(warehouse, store, task.task_id)
        row_counts = (
            df.select(F.lit(task.task_type), F.lit(name), F.count("*"))
            for name, df in result_tables.items()
        )
        return _with_task_id(
            reduce(DataFrame.union, row_counts).toDF(
                "task_type", "result_table", "row_count"
            ),
            task,
        )

    jobs = (
        partial(
            _run_job, run_and_count_rows, Warehouse(spark, folder), schema, task_type
        )
        for task_type in analyses.ANALYSES
    )
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


def _run_job(
    job: Job,
    warehouse: Warehouse,
    schema: str,
    task_type: str,
    task_id: int | None = None,
) -> DataFrame:
    if task_id is not None:
        return job(warehouse, load_task(warehouse.tasks(), task_id))
    try:
        return job(warehouse, first_task(warehouse.tasks(), task_type))
    except TaskError as error:
        logger.warning("%s", error)
        return empty_frame(warehouse.spark, schema)


def _stored(
    spark: SparkSession, task: Task, results: analyses.Results
) -> analyses.Results:
    return store_results(
        ResultStore(spark, new_scratch_path(spark, "results")), task.task_id, results
    )


def _with_task_id(rows: DataFrame, task: Task) -> DataFrame:
    return rows.select(F.lit(task.task_id).cast("long").alias("task_id"), "*")
