"""Streaming queries, each run until it has processed the warehouse's entire recorded feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gantrywatch import schemas
from gantrywatch.queries import MAIN_ROUTE, sql
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.warehouse import Warehouse
from gantrywatch.streaming import alerts, boards, incidents, ingest, journeys, speed
from gantrywatch.streaming.feed import open_feed
from gantrywatch.streaming.job import LiveJob


def replay(
    warehouse: Warehouse, job_class: type[LiveJob], *job_args: object
) -> DataFrame:
    """Replay the recorded feed through a streaming job with no prior state and return its result."""
    spark = warehouse.spark
    feed = open_feed(spark, warehouse.path(schemas.FEED))
    return job_class(
        spark, new_scratch_path(spark, job_class.__name__), *job_args
    ).catch_up(feed)


def live_road_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each monitor's passage count and average speed over one-minute sliding arrival-time windows.

    The same run also writes watchlist alerts.
    """
    warehouse = Warehouse(spark, folder)
    return replay(
        warehouse, speed.LiveRoad, partial(warehouse.table, schemas.WATCHLIST)
    )


def _sliding_speed_sql(source_table: str, epoch_col: str) -> str:
    return f"""{sql.WITH}
SELECT {sql.time("begins")} AS window_start, {sql.time("begins + 60")} AS window_end, monitor_id, count(*) AS car_count,
    sum(kmh)::BIGINT AS speed_sum, trunc(avg(kmh))::BIGINT AS avg_speed
FROM (SELECT monitor_id, kmh, {sql.floor_to(epoch_col, 10)} - 10 * unnest(range(6)) AS begins FROM {source_table})
WHERE monitor_id <> '' AND kmh IS NOT NULL GROUP BY begins, monitor_id
"""


LIVE_ROAD_JOB_SQL = _sliding_speed_sql("messages", "arrived")


def stream_event_time_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each monitor's passage count and average speed over one-minute sliding event-time windows."""
    return replay(Warehouse(spark, folder), speed.EventTimeSpeed)


STREAM_EVENT_TIME_SPEED_SQL = _sliding_speed_sql("timely", "t")


def stream_passage_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each message into the typed table or the quarantine table, and return the rows of both."""
    return replay(Warehouse(spark, folder), ingest.PassageIngest)


STREAM_PASSAGE_INGEST_SQL = f"""{sql.WITH}
SELECT *, {sql.REJECT_REASON} AS reject_reason
FROM (
    SELECT message_id, filed AS date, nullif(monitor_id, '') AS monitor_id, nullif(camera_id, '') AS camera_id,
        nullif(car, '') AS car, {sql.time("t")} AS action_time, kmh AS speed, nullif(road_id, '') AS road_id,
        nullif(area_id, '') AS area_id
    FROM messages)
UNION ALL BY NAME
SELECT message_id, 'fields' AS reject_reason FROM road_realtime_log ANTI JOIN messages USING (message_id)
"""


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate on-time feed lines, since stations may resend them."""
    return replay(Warehouse(spark, folder), ingest.Deduplicate)


def stream_car_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest sighting of each car."""
    return replay(Warehouse(spark, folder), ingest.CarLastSeen)


STREAM_CAR_LAST_SEEN_SQL = f"""{sql.WITH}
SELECT car, {sql.time("t")} AS last_time, monitor_id, message_id, count(*) OVER (PARTITION BY car) AS sightings
FROM messages WHERE car <> '' AND monitor_id <> '' AND t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car ORDER BY t DESC, message_id DESC) = 1
"""


def stream_presence_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cars that passed each monitor in each five-minute window."""
    return replay(Warehouse(spark, folder), ingest.PresenceIndex)


STREAM_PRESENCE_INDEX_SQL = f"""{sql.WITH}
SELECT monitor_id, {sql.range_time("t")} AS range_time,
    string_agg(car || strftime({sql.time("t")}, '=%Y-%m-%d %H:%M:%S'), '|' ORDER BY t, car) AS cars, count(*) AS visits
FROM (SELECT DISTINCT monitor_id, car, t FROM messages WHERE monitor_id <> '' AND regexp_full_match(car, '[^|=]+'))
WHERE t IS NOT NULL GROUP BY ALL
"""


def stream_watchlist_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return watchlist alerts, applying the plate additions and removals made up to each message's arrival time."""
    warehouse = Warehouse(spark, folder)
    table_loaders = (
        partial(warehouse.table, name)
        for name in (schemas.WATCHLIST, schemas.WATCHLIST_EDITS)
    )
    return replay(warehouse, alerts.EditedWatchlistAlerts, *table_loaders)


STREAM_WATCHLIST_EDITS_SQL = f"""{sql.WITH}
SELECT message_id, car, monitor_id, edit_id
FROM (
    SELECT messages.*, edit_id, listed
    FROM messages LEFT JOIN control_car_edit edit ON edit.car = messages.car AND edited_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY edited_at DESC, edit_id DESC) = 1)
WHERE car <> '' AND coalesce(listed, car IN (FROM control_car))
"""


def stream_monitor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered cameras that sent no messages in each hourly window."""
    warehouse = Warehouse(spark, folder)
    return replay(warehouse, boards.SilentCameras, warehouse.registry)


STREAM_MONITOR_STATE_SQL = f"""{sql.WITH},
heard AS (
    SELECT DISTINCT {sql.time(sql.floor_to("arrived", 3600))} AS hour_start, monitor_id, camera_id,
        true AS works FROM messages)
SELECT hour_start, monitor_id, string_agg(camera_id, ',' ORDER BY camera_id) FILTER (works IS NULL) AS missing_ids,
    count(*) - count(works) AS abnormal_cameras, count(works) AS normal_cameras
FROM (FROM cameras, (SELECT DISTINCT hour_start FROM heard)) LEFT JOIN heard USING (hour_start, monitor_id, camera_id)
GROUP BY hour_start, monitor_id HAVING abnormal_cameras > 0
"""


def stream_area_top_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's three busiest roads per 15-minute tumbling window."""
    warehouse = Warehouse(spark, folder)
    return replay(warehouse, boards.AreaTopRoads, warehouse.areas)


STREAM_AREA_TOP_ROADS_SQL = f"""{sql.WITH}
SELECT window_start, area_name,
    (row_number() OVER (PARTITION BY window_start, area_name ORDER BY car_count DESC, road_id))::INT AS place,
    road_id, car_count
FROM (
    SELECT {sql.time(sql.floor_to("arrived", 900))} AS window_start, area_name, road_id, count(*) AS car_count
    FROM messages JOIN area_names USING (area_id) WHERE road_id <> '' GROUP BY ALL)
QUALIFY place <= 3
"""


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each car's passages into trips, including trips still in progress."""
    return replay(Warehouse(spark, folder), journeys.Trips)


STREAM_TRIPS_SQL = f"""{sql.WITH},
marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY car ORDER BY t) > 1800, true) AS opens
    FROM timely WHERE car <> '' AND monitor_id <> '')
SELECT car, {sql.time("min(t)")} AS start_time, {sql.time("max(t)")} AS end_time,
    first(monitor_id ORDER BY t, monitor_id) AS origin, last(monitor_id ORDER BY t, monitor_id) AS destination,
    count(*) AS passage_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY car ORDER BY t) AS trip FROM marked) GROUP BY car, trip
"""


def stream_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the traversals of each prefix of the main route."""
    return replay(Warehouse(spark, folder), journeys.RouteCounts, MAIN_ROUTE)


STREAM_ROUTE_COUNTS_SQL = f"""{sql.WITH},
{sql.route_matches_cte("(SELECT DISTINCT car, t, monitor_id FROM timely)", f"SELECT {list(MAIN_ROUTE)} AS route")}
SELECT * FROM matched
"""


def stream_area_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first time each car was seen in both target areas within 30 minutes."""
    return replay(Warehouse(spark, folder), journeys.AreaOverlap)


STREAM_AREA_OVERLAP_SQL = f"""{sql.WITH}
SELECT car, {sql.time("min(greatest(a.t, b.t))")} AS first_match
FROM timely a JOIN timely b USING (car)
WHERE car <> '' AND a.area_id = '01' AND b.area_id = '02' AND abs(a.t - b.t) <= 1800 GROUP BY car
"""


def live_incident_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when speeds at each monitor fall below half the historical median, and when they recover."""
    warehouse = Warehouse(spark, folder)
    return replay(warehouse, incidents.Incidents, warehouse.passages)


LIVE_INCIDENT_JOB_SQL = f"""{sql.WITH},
usual AS (
    SELECT monitor_id, hour({sql.time("t")}) AS hour, list(kmh ORDER BY kmh)[(count(*) + 1) // 2] AS median
    FROM passages WHERE kmh >= 0 GROUP BY monitor_id, hour),
judged AS (
    SELECT monitor_id, t, kmh, coalesce(kmh < median / 2, false) AS slow
    FROM (SELECT DISTINCT line, monitor_id, t, kmh, hour({sql.time("t")}) AS hour FROM timely)
    LEFT JOIN usual USING (monitor_id, hour) WHERE monitor_id <> '' AND kmh >= 0),
runs AS (
    SELECT *, min(if(slow, NULL, t)) OVER (PARTITION BY monitor_id ORDER BY t DESC, kmh DESC) AS cleared
    FROM judged QUALIFY slow)
SELECT monitor_id, {sql.time("min(t)")} AS start_time, {sql.time("list(t ORDER BY t)[3]")} AS alert_time,
    {sql.time("cleared")} AS cleared_time, count(*) AS car_count, avg(kmh) AS avg_speed
FROM runs GROUP BY monitor_id, cleared HAVING count(*) >= 3
"""
