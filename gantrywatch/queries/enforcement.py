"""Traffic enforcement queries: average-speed violations, impossible travel and car locations."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import sections, whereabouts
from gantrywatch.queries import sql
from gantrywatch.schemas import ROAD_MAP
from gantrywatch.sources.warehouse import Warehouse


def section_speeders(spark: SparkSession, folder: str) -> DataFrame:
    """Find drives between adjacent monitors whose average speed exceeds the section's speed limit."""
    warehouse = Warehouse(spark, folder)
    return sections.section_speeders(warehouse.passages(), warehouse.table(ROAD_MAP))


SECTION_SPEEDERS_SQL = f"""{sql.WITH}
SELECT car, {sql.time("t - gap")} AS from_time, from_monitor, to_monitor, gap AS seconds, section_id, distance_m,
    speed_limit, 3.6::DOUBLE * distance_m / gap AS avg_speed
FROM steps JOIN sections ON prev_monitor_id = from_monitor AND monitor_id = to_monitor
WHERE from_monitor <> to_monitor AND gap > 0 AND speed_limit > 0 AND 18 * distance_m::BIGINT > 5 * gap * speed_limit
"""


def track_gap_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps in tracks with the shortest path on the road map, and flag those that are impossible to drive."""
    warehouse = Warehouse(spark, folder)
    return sections.track_gap_routes(warehouse.passages(), warehouse.table(ROAD_MAP))


def car_stay_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's most frequent daytime and overnight stay locations."""
    return whereabouts.car_stay_places(Warehouse(spark, folder).passages())


CAR_STAY_PLACES_SQL = f"""{sql.WITH},
places AS (
    SELECT car, if({sql.time("t")}::DATE = {sql.time("t - gap")}::DATE, 'day', 'night') AS kind,
        prev_monitor_id AS monitor_id, count(*) AS stays, {sql.time("max(t - gap)")} AS last_start
    FROM steps WHERE gap >= 14400 GROUP BY car, kind, prev_monitor_id)
SELECT *, (sum(stays) OVER (PARTITION BY car, kind))::BIGINT AS all_stays FROM places
QUALIFY row_number() OVER (PARTITION BY car, kind ORDER BY stays DESC, last_start DESC) = 1
"""


def interception_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to 20 monitors for roadside checks to maximize coverage of distinct cars."""
    return whereabouts.interception_monitors(Warehouse(spark, folder).passages())


def area_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active cars in each area every 15 minutes, and how many entered since the previous snapshot."""
    return whereabouts.area_occupancy(Warehouse(spark, folder).passages())


AREA_OCCUPANCY_SQL = f"""{sql.WITH},
places AS (
    SELECT car, instant, first(area_id ORDER BY t DESC, area_id DESC) AS area_id
    FROM (SELECT *, {sql.floor_to("t", 900)} + 900 * unnest(range(3)) AS instant FROM passages)
    WHERE car <> '' AND area_id <> '' AND instant - t BETWEEN 0 AND 1800 GROUP BY car, instant)
SELECT {sql.time("instant")} AS at_time, area_id, count(*) AS cars, count(*) - count(stayed) AS entered
FROM places LEFT JOIN (SELECT car, instant + 900 AS instant, area_id, true AS stayed FROM places)
    USING (car, instant, area_id)
GROUP BY ALL
"""
