"""Monitor and camera health queries."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import health, moves, sections
from gantrywatch.queries import REPORT_DAYS, sql
from gantrywatch.schemas import ROAD_MAP
from gantrywatch.sources.warehouse import Warehouse


def monitor_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monitor's area, active cameras and passage count."""
    return health.monitor_traffic(Warehouse(spark, folder).passages())


MONITOR_TRAFFIC_SQL = """
SELECT monitor_id, max(nullif(area_id, '')) AS area_id,
    coalesce(string_agg(DISTINCT camera_id, ',' ORDER BY camera_id) FILTER (camera_id <> ''), '') AS camera_ids,
    count(DISTINCT nullif(camera_id, '')) AS camera_count, count(*) AS car_count
FROM monitor_flow_action WHERE monitor_id <> '' GROUP BY monitor_id
"""


def monitor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected cameras, missing cameras and health status of each registered monitor."""
    warehouse = Warehouse(spark, folder)
    return health.monitor_health(warehouse.passages(), warehouse.registry())


MONITOR_HEALTH_SQL = f"""{sql.WITH},
seen AS (SELECT DISTINCT monitor_id, camera_id, true AS works FROM passages),
traffic AS (
    SELECT monitor_id, count(*) AS cars, count(DISTINCT nullif(camera_id, '')) AS recording FROM passages GROUP BY 1)
SELECT monitor_id, string_agg(camera_id, ',' ORDER BY camera_id) AS expected_ids,
    coalesce(string_agg(camera_id, ',' ORDER BY camera_id) FILTER (works IS NULL), '') AS missing_ids,
    count(works) AS normal_cameras, count(*) - count(works) AS abnormal_cameras, count(*) = count(works) AS is_normal,
    count(*) = coalesce(max(recording), 0) AS counts_match, coalesce(max(cars), 0) AS car_count
FROM cameras LEFT JOIN seen USING (monitor_id, camera_id) LEFT JOIN traffic USING (monitor_id) GROUP BY monitor_id
"""


def camera_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return registered cameras with no passages, and active cameras missing from the registry."""
    warehouse = Warehouse(spark, folder)
    return health.camera_reconciliation(warehouse.passages(), warehouse.registry())


CAMERA_RECONCILIATION_SQL = f"""{sql.WITH},
seen AS (
    SELECT monitor_id, camera_id, count(*) AS cars FROM passages WHERE monitor_id <> '' AND camera_id <> ''
    GROUP BY ALL)
SELECT monitor_id, camera_id, 'silent' AS status, 0::BIGINT AS car_count
FROM cameras ANTI JOIN seen USING (monitor_id, camera_id)
UNION ALL
SELECT monitor_id, camera_id,
    if(monitor_id IN (SELECT monitor_id FROM cameras), 'unregistered_camera', 'unregistered_monitor'), cars
FROM seen ANTI JOIN cameras USING (monitor_id, camera_id)
"""


def top_monitor_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return all passages at the five busiest registered monitors."""
    warehouse = Warehouse(spark, folder)
    passages = warehouse.passages()
    return health.top_monitor_details(
        passages, health.top_monitors(passages, warehouse.registry())
    )


TOP_MONITOR_DETAILS_SQL = f"""{sql.WITH},
ranked AS (
    SELECT monitor_id, count(*) AS car_count, (row_number() OVER (ORDER BY count(*) DESC, monitor_id))::INT AS place
    FROM passages SEMI JOIN cameras USING (monitor_id) GROUP BY monitor_id)
SELECT place, car_count, date, monitor_id, camera_id, car, action_time, speed, road_id
FROM passages JOIN ranked USING (monitor_id) WHERE place <= 5
"""


def daily_monitor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count healthy and unhealthy monitors and cameras per day."""
    warehouse = Warehouse(spark, folder)
    return health.daily_monitor_state(warehouse.passages(), warehouse.registry())


DAILY_MONITOR_STATE_SQL = f"""{sql.WITH},
seen AS (SELECT DISTINCT filed, monitor_id, camera_id, true AS works FROM passages WHERE filed IS NOT NULL),
days AS (SELECT DISTINCT filed FROM seen),
monitors AS (
    SELECT filed, count(works) AS up, count(*) - count(works) AS down
    FROM (FROM days, cameras) LEFT JOIN seen USING (filed, monitor_id, camera_id) GROUP BY filed, monitor_id)
SELECT filed AS day, count(*) FILTER (down = 0) AS normal_monitor_count,
    coalesce(sum(up), 0)::BIGINT AS normal_camera_count,
    count(*) FILTER (down > 0) AS abnormal_monitor_count, coalesce(sum(down), 0)::BIGINT AS abnormal_camera_count,
    count(*) FILTER (up = 0) AS silent_monitor_count
FROM days LEFT JOIN monitors USING (filed) GROUP BY filed
"""


def camera_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in the report week during which each registered camera recorded no passages."""
    warehouse = Warehouse(spark, folder)
    return health.camera_outages(
        warehouse.passages(REPORT_DAYS), warehouse.registry(), *REPORT_DAYS
    )


CAMERA_OUTAGES_SQL = f"""{sql.WITH},
days AS (
    SELECT unnest(generate_series(DATE '{REPORT_DAYS[0]}', DATE '{REPORT_DAYS[1]}', INTERVAL 1 DAY))::DATE AS filed),
traffic AS (SELECT monitor_id, filed, count(*) AS cars FROM passages GROUP BY ALL),
silent AS (
    SELECT *, filed - (row_number() OVER (PARTITION BY monitor_id, camera_id ORDER BY filed))::INT AS outage
    FROM (FROM cameras, days) ANTI JOIN passages USING (monitor_id, camera_id, filed))
SELECT monitor_id, camera_id, min(filed) AS first_day, max(filed) AS last_day, count(*)::INT AS days,
    coalesce(sum(cars), 0)::BIGINT AS monitor_passages
FROM silent LEFT JOIN traffic USING (monitor_id, filed) GROUP BY monitor_id, camera_id, outage
"""


def monitor_capture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of passing cars that each monitor recorded."""
    warehouse = Warehouse(spark, folder)
    return sections.monitor_capture_rates(
        warehouse.passages(), warehouse.table(ROAD_MAP)
    )


MONITOR_CAPTURE_RATES_SQL = f"""{sql.WITH},
drives AS (
    SELECT lag(from_monitor) OVER w AS a, from_monitor AS monitor_id, to_monitor AS b
    FROM moves WINDOW w AS (PARTITION BY car ORDER BY t)
    QUALIFY lag(to_monitor) OVER w = from_monitor AND t - lag(t + gap) OVER w <= 1800 AND a <> b),
stretches AS (
    SELECT monitor_id, count(*) AS through, sum(count(*)) OVER (PARTITION BY a, b) AS any_way,
        (SELECT count(*) FROM moves WHERE from_monitor = a AND to_monitor = b) AS direct
    FROM drives ANTI JOIN road_section ON list_sort([a, b]) = list_sort([from_monitor, to_monitor])
    GROUP BY a, monitor_id, b),
unseen AS (
    SELECT first(one.to_monitor ORDER BY one.distance_m::BIGINT + two.distance_m, one.to_monitor) AS monitor_id, direct
    FROM (SELECT from_monitor AS a, to_monitor AS b, count(*) AS direct FROM moves GROUP BY ALL)
    ANTI JOIN drives USING (a, b) ANTI JOIN road_section ON list_sort([a, b]) = list_sort([from_monitor, to_monitor])
    JOIN sections one ON one.from_monitor = a
    JOIN sections two ON two.from_monitor = one.to_monitor AND two.to_monitor = b
    GROUP BY a, b, direct),
evidence AS (
    SELECT monitor_id, through, through * (any_way + direct) / any_way AS cars FROM stretches
    UNION ALL SELECT monitor_id, 0, direct FROM unseen)
SELECT monitor_id, seen, passed - seen AS missed, seen / passed AS capture_rate, passed < 20 AS thin_evidence
FROM (SELECT monitor_id, sum(through)::BIGINT AS seen, round(sum(cars), 6) AS passed FROM evidence GROUP BY ALL)
"""


def monitor_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each monitor's clock offset from the travel times to and from its neighbours."""
    return moves.monitor_clock_offsets(Warehouse(spark, folder).passages())


MONITOR_CLOCK_OFFSETS_SQL = f"""{sql.WITH},
timings AS (SELECT from_monitor, to_monitor, median(gap) AS usual FROM moves GROUP BY ALL HAVING count(*) >= 5),
leads AS (
    SELECT inward.to_monitor AS monitor_id, (inward.usual - outward.usual) / 2 AS ahead
    FROM timings inward JOIN timings outward
        ON inward.to_monitor = outward.from_monitor AND inward.from_monitor = outward.to_monitor)
SELECT monitor_id, count(ahead)::INT AS neighbours, median(ahead) AS offset_seconds
FROM (SELECT DISTINCT monitor_id FROM sightings) LEFT JOIN leads USING (monitor_id) GROUP BY monitor_id
"""
