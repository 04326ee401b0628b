"""Graph queries over the monitor network and the relationships between cars."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import companions, network, similarity
from gantrywatch.queries import MAIN_MONITOR, sql
from gantrywatch.sources.warehouse import Warehouse

_COMPANIONS_CTE = f"""{sql.WITH},
reads AS (SELECT DISTINCT car, monitor_id, t FROM sightings),
shared AS (
    SELECT a.car AS car_a, b.car AS car_b, count(DISTINCT a.monitor_id) AS monitors
    FROM reads a JOIN (SELECT *, t + unnest(range(-5, 6)) AS near FROM reads) b
        ON a.monitor_id = b.monitor_id AND a.t = b.near AND a.car < b.car
    GROUP BY a.car, b.car, {sql.floor_to("least(a.t, b.t)", 86400)} HAVING monitors >= 3),
companions AS (
    SELECT car_a, car_b, count(*)::INT AS shared_days, sum(monitors)::BIGINT AS monitor_days
    FROM shared GROUP BY ALL HAVING shared_days >= 2)
"""


def companion_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cars that repeatedly travel together."""
    return companions.companion_cars(Warehouse(spark, folder).passages())


COMPANION_CARS_SQL = f"{_COMPANIONS_CTE} SELECT * FROM companions"


def convoy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group cars into convoys, the connected components of the companion-car graph."""
    return companions.convoy_groups(companion_cars(spark, folder))


CONVOY_GROUPS_SQL = f"""{_COMPANIONS_CTE},
ties AS (SELECT car_a, car_b FROM companions UNION ALL SELECT car_b, car_a FROM companions),
reach(car, other) AS (SELECT car_a, car_a FROM ties UNION SELECT car, car_b FROM reach JOIN ties ON other = car_a)
SELECT car, min(other) AS convoy, count(*) AS convoy_size FROM reach GROUP BY car
"""


def similar_track_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cars whose sets of visited monitors have a high Jaccard similarity."""
    return similarity.similar_track_cars(Warehouse(spark, folder).passages())


SIMILAR_TRACK_CARS_SQL = """
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY car) AS size
    FROM (SELECT DISTINCT car, monitor_id FROM monitor_flow_action WHERE car <> '' AND monitor_id <> '')
    QUALIFY size >= 10)
SELECT a.car AS car_a, b.car AS car_b, count(*)::INT AS shared_monitors,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.monitor_id = b.monitor_id AND a.car < b.car
GROUP BY a.car, b.car, a.size, b.size HAVING jaccard >= 0.8
"""


def monitor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each monitor's centrality in the traffic flow graph."""
    return network.monitor_importance(Warehouse(spark, folder).passages())


def fastest_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time from the main monitor to every other monitor."""
    return network.fastest_travel_times(
        Warehouse(spark, folder).passages(), MAIN_MONITOR
    )


def feeder_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a car at each monitor reaches the main monitor within ten moves."""
    return network.feeder_probability(Warehouse(spark, folder).passages(), MAIN_MONITOR)


def traffic_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster monitors into zones so that most traffic stays within a zone."""
    return network.traffic_zones(Warehouse(spark, folder).passages())
