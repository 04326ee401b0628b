"""Speed distribution, speeding and congestion queries."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import speed
from gantrywatch.queries import sql
from gantrywatch.sources.warehouse import Warehouse


def speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each monitor's passages by speed band and rank monitors by their high-speed counts."""
    return speed.ranked_speed_profile(
        speed.speed_profile(Warehouse(spark, folder).passages())
    )


SPEED_PROFILE_SQL = f"""{sql.WITH}
SELECT *, row_number() OVER (ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id) AS place
FROM (
    SELECT monitor_id, count(*) FILTER (kmh >= 120) AS high, count(*) FILTER (kmh BETWEEN 90 AND 119) AS medium,
        count(*) FILTER (kmh BETWEEN 60 AND 89) AS normal, count(*) FILTER (kmh BETWEEN 0 AND 59) AS low,
        count(*) FILTER (kmh IS NULL OR kmh < 0) AS unbanded
    FROM passages WHERE monitor_id <> '' GROUP BY monitor_id)
"""


def speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact speed percentiles for each monitor."""
    return speed.speed_percentiles(Warehouse(spark, folder).passages())


SPEED_PERCENTILES_SQL = f"""{sql.WITH}
SELECT monitor_id, len(speeds) AS car_count, list_avg(speeds) AS avg_speed, speeds[(car_count * 15 + 99) // 100] AS p15,
    speeds[(car_count + 1) // 2] AS p50, speeds[(car_count * 85 + 99) // 100] AS p85, speeds[-1] AS max_speed
FROM (SELECT monitor_id, list(kmh ORDER BY kmh) AS speeds FROM passages WHERE monitor_id <> '' AND kmh >= 0 GROUP BY 1)
"""


def repeat_speeders(spark: SparkSession, folder: str) -> DataFrame:
    """Return cars recorded in the high speed band on three or more days, with their fastest passage."""
    return speed.repeat_speeders(Warehouse(spark, folder).passages())


REPEAT_SPEEDERS_SQL = f"""{sql.WITH}
SELECT car, count(DISTINCT {sql.floor_to("t", 86400)})::INT AS days, count(DISTINCT (monitor_id, t)) AS offences,
    max(kmh) AS top_speed, {sql.time("first(t ORDER BY kmh DESC, t)")} AS top_time,
    first(monitor_id ORDER BY kmh DESC, t, monitor_id) AS top_monitor_id
FROM sightings WHERE kmh >= 120 GROUP BY car HAVING days >= 3
"""


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end time of each congestion episode at each monitor."""
    return speed.congestion_episodes(Warehouse(spark, folder).passages())


CONGESTION_EPISODES_SQL = f"""{sql.WITH},
quarters AS (
    SELECT monitor_id, {sql.floor_to("t", 900)} AS q, count(*) AS cars, sum(kmh) AS total
    FROM passages WHERE monitor_id <> '' AND t IS NOT NULL AND kmh >= 0 GROUP BY ALL HAVING cars >= 3 AND avg(kmh) < 30)
SELECT monitor_id, {sql.time("min(q)")} AS start_time, {sql.time("max(q) + 900")} AS end_time,
    sum(cars)::BIGINT AS car_count, sum(total) / sum(cars) AS avg_speed
FROM (SELECT *, q - 900 * row_number() OVER (PARTITION BY monitor_id ORDER BY q) AS episode FROM quarters)
GROUP BY monitor_id, episode
"""
