"""Traffic volumes by road, area, day and hour."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.functions.lines import parse_passage_lines
from gantrywatch.operators import flow, overlap, roads
from gantrywatch.plans.maintenance import DailyFlow
from gantrywatch.queries import sql
from gantrywatch.schemas import UPLOADS
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.warehouse import Warehouse


def road_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count traffic per area and road, with a breakdown by monitor."""
    warehouse = Warehouse(spark, folder)
    return roads.road_flow(warehouse.passages(), warehouse.areas())


ROAD_FLOW_SQL = f"""{sql.WITH}
SELECT area_name, road_id, area_name || ':' || road_id AS area_road, sum(cars)::BIGINT AS car_count,
    string_agg(monitor_id || '=' || cars, '|' ORDER BY monitor_id) AS monitor_infos
FROM (
    SELECT area_name, road_id, monitor_id, count(*) AS cars
    FROM passages JOIN area_names USING (area_id) WHERE road_id <> '' AND monitor_id <> '' GROUP BY ALL)
GROUP BY area_name, road_id
"""


def road_flow_salted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the same result as ``road_flow`` using two-phase aggregation with salted keys."""
    warehouse = Warehouse(spark, folder)
    return roads.road_flow_salted(warehouse.passages(), warehouse.areas())


ROAD_FLOW_SALTED_SQL = ROAD_FLOW_SQL


def daily_road_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each road's daily flow level alongside the previous day's level."""
    return roads.daily_road_levels(Warehouse(spark, folder).passages())


DAILY_ROAD_LEVELS_SQL = f"""{sql.WITH},
graded AS (
    SELECT filed AS day, road_id, count(*) AS car_count, {sql.FLOW_LEVEL} AS flow_level
    FROM passages WHERE filed IS NOT NULL AND road_id <> '' GROUP BY filed, road_id)
SELECT graded.*, earlier.flow_level AS previous_level
FROM graded LEFT JOIN graded earlier ON earlier.road_id = graded.road_id AND earlier.day = graded.day - 1
"""


def flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up traffic, distinct cars and mean speed at the monitor, road, area and city levels."""
    return flow.flow_rollup(Warehouse(spark, folder).passages())


FLOW_ROLLUP_SQL = f"""{sql.WITH}
SELECT ['monitor', 'road', 'area', 'city'][1 + bit_count(grouping(area_id, road_id, monitor_id))] AS level,
    area_id, road_id, monitor_id, count(*) AS car_count, count(DISTINCT nullif(car, '')) AS distinct_cars,
    avg(kmh) FILTER (kmh >= 0) AS avg_speed
FROM passages WHERE area_id <> '' AND road_id <> '' AND monitor_id <> ''
GROUP BY ROLLUP (area_id, road_id, monitor_id) HAVING count(*) > 0
"""


def flow_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a monitor's traffic spiked well above its recent baseline."""
    return flow.flow_surges(Warehouse(spark, folder).passages())


FLOW_SURGES_SQL = f"""{sql.WITH},
daily AS (SELECT monitor_id, filed AS day, count(*) AS car_count FROM passages WHERE monitor_id <> '' GROUP BY ALL),
judged AS (
    SELECT daily.monitor_id, daily.day, daily.car_count, median(earlier.car_count)::BIGINT AS usual_count
    FROM daily JOIN daily earlier ON earlier.monitor_id = daily.monitor_id AND daily.day - earlier.day BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3)
SELECT *, car_count / usual_count AS ratio FROM judged WHERE car_count >= 50 AND car_count > 2 * usual_count
"""


def monitor_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest 60-minute window per monitor and day, and its share of the day's traffic."""
    return flow.monitor_peak_hour(Warehouse(spark, folder).passages())


MONITOR_PEAK_HOUR_SQL = f"""{sql.WITH},
used AS (
    SELECT monitor_id, t, {sql.floor_to("t", 86400)} AS midnight FROM passages
    WHERE monitor_id <> '' AND t IS NOT NULL),
days AS (SELECT monitor_id, midnight, count(*) AS day_count FROM used GROUP BY ALL),
periods AS (
    SELECT monitor_id, midnight, begins, count(*) AS peak_count
    FROM (SELECT *, {sql.floor_to("t", 300)} - 300 * unnest(range(12)) AS begins FROM used)
    WHERE begins - midnight BETWEEN 0 AND 23 * 3600 GROUP BY ALL)
SELECT monitor_id, {sql.time("midnight")}::DATE AS day, {sql.time("begins")} AS peak_start, peak_count, day_count,
    peak_count / day_count AS peak_share
FROM periods JOIN days USING (monitor_id, midnight)
QUALIFY row_number() OVER (PARTITION BY monitor_id, midnight ORDER BY peak_count DESC, begins) = 1
"""


def new_and_returning_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct cars per area and day, split into new and returning cars."""
    return flow.new_and_returning_cars(Warehouse(spark, folder).passages())


NEW_AND_RETURNING_CARS_SQL = f"""{sql.WITH},
visits AS (SELECT DISTINCT area_id, car, filed FROM passages WHERE area_id <> '' AND car <> '' AND filed IS NOT NULL)
SELECT area_id, filed AS day, count(*) AS cars, count(*) - count(earlier) AS new_cars, count(earlier) AS returning_cars,
    count(*) FILTER (earlier = filed - 1) AS from_day_before
FROM (SELECT *, lag(filed) OVER (PARTITION BY area_id, car ORDER BY filed) AS earlier FROM visits)
GROUP BY area_id, filed
"""


def area_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cars common to each pair of areas and compute the pair's Jaccard similarity."""
    return overlap.area_overlap_matrix(Warehouse(spark, folder).passages())


AREA_OVERLAP_MATRIX_SQL = """
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY area_id) AS cars
    FROM (SELECT DISTINCT area_id, car FROM monitor_flow_action WHERE area_id <> '' AND car <> ''))
SELECT a.area_id AS area_a, b.area_id AS area_b, a.cars AS cars_a, b.cars AS cars_b, count(*) AS shared_cars,
    count(*) / (a.cars + b.cars - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.car = b.car AND a.area_id < b.area_id GROUP BY 1, 2, 3, 4
"""


def daily_flow_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary table of daily traffic per monitor, refresh it with late-arriving uploads and return it."""
    warehouse = Warehouse(spark, folder)
    summary = DailyFlow(warehouse, new_scratch_path(spark, "daily-flow"))
    summary.build()
    summary.refresh(parse_passage_lines(warehouse.table(UPLOADS)))
    return summary.read()


DAILY_FLOW_REFRESH_SQL = f"""{sql.WITH}
SELECT date, monitor_id, count(*) AS sightings, count(DISTINCT plate) AS cars,
    count(*) FILTER (only_late) AS late_sightings
FROM (
    SELECT date, monitor_id, nullif(camera_id, ''), nullif(car, '') AS plate, nullif(action_time, ''),
        bool_and(late) AS only_late
    FROM (SELECT *, false AS late FROM passages UNION ALL BY NAME SELECT *, true AS late FROM uploads)
    WHERE date <> '' AND monitor_id <> '' GROUP BY ALL)
GROUP BY ALL
"""
