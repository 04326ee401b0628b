"""Road planning queries: road map gaps, travel time delays and the impact of road closures."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import sections
from gantrywatch.queries import sql
from gantrywatch.schemas import ROAD_MAP
from gantrywatch.sources.warehouse import Warehouse


def section_travel_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each section's median and p95 travel time with its travel time at the speed limit.

    Results are grouped by hour of day and ranked by total delay within each hour.
    """
    warehouse = Warehouse(spark, folder)
    return sections.section_travel_reliability(
        warehouse.passages(), warehouse.table(ROAD_MAP)
    )


SECTION_TRAVEL_RELIABILITY_SQL = f"""{sql.WITH},
timings AS (
    SELECT section_id, hour({sql.time("t")})::INT AS hour, from_monitor, to_monitor, count(*) AS moves,
        list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_seconds,
        list(gap ORDER BY gap)[(95 * count(*) + 99) // 100] AS p95_seconds,
        3.6::DOUBLE * distance_m / speed_limit AS limit_seconds,
        sum(greatest(5 * gap * speed_limit - 18 * distance_m::BIGINT, 0)) // (5 * speed_limit::BIGINT) AS delay
    FROM moves JOIN sections USING (from_monitor, to_monitor) WHERE speed_limit > 0
    GROUP BY section_id, hour, from_monitor, to_monitor, distance_m, speed_limit)
SELECT * EXCLUDE delay, median_seconds / limit_seconds AS median_ratio, p95_seconds / limit_seconds AS p95_ratio,
    delay::BIGINT AS delay_seconds, row_number() OVER (PARTITION BY hour ORDER BY delay DESC, section_id)::INT AS place
FROM timings
"""


def road_map_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find monitor pairs that at least five cars drive between directly but that have no section in the road map."""
    warehouse = Warehouse(spark, folder)
    return sections.road_map_gaps(warehouse.passages(), warehouse.table(ROAD_MAP))


ROAD_MAP_GAPS_SQL = f"""{sql.WITH},
gaps AS (
    SELECT from_monitor, to_monitor, count(*) AS moves, count(DISTINCT car) AS cars,
        list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_seconds
    FROM moves ANTI JOIN sections USING (from_monitor, to_monitor) GROUP BY from_monitor, to_monitor HAVING cars >= 5),
indirect AS (
    SELECT from_monitor AS a, lead(to_monitor) OVER w AS b FROM moves WINDOW w AS (PARTITION BY car ORDER BY t)
    QUALIFY lead(from_monitor) OVER w = to_monitor AND lead(t + gap) OVER w - t <= 1800)
SELECT * EXCLUDE reverse_distance_m, moves > indirect_drives AS likely_road, reverse_distance_m
FROM (
    SELECT gaps.*, (SELECT count(*) FROM indirect WHERE (a, b) = (gaps.from_monitor, gaps.to_monitor))
        AS indirect_drives, distance_m AS reverse_distance_m
    FROM gaps LEFT JOIN sections back ON back.from_monitor = gaps.to_monitor AND back.to_monitor = gaps.from_monitor)
"""


def section_closure_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest detour around each section if it closes, and the extra distance its traffic would drive."""
    warehouse = Warehouse(spark, folder)
    return sections.section_closure_detours(
        warehouse.passages(), warehouse.table(ROAD_MAP)
    )
