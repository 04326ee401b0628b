"""Queries over vehicle tracks, trips, moves and routes."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import moves, routes, tracks, trips, watchlist
from gantrywatch.queries import MAIN_MONITOR, MAIN_ROUTE, REPORT_DAYS, sql
from gantrywatch.schemas import WATCHLIST
from gantrywatch.sources.warehouse import Warehouse


def cohort_tracks_job(
    spark: SparkSession,
    folder: str,
    monitor_id: str = MAIN_MONITOR,
    date_range: tuple[str, str] = REPORT_DAYS,
) -> DataFrame:
    """Return the full track within ``date_range`` of each car that passed the monitor in that range."""
    return tracks.cohort_tracks(
        Warehouse(spark, folder).passages(date_range), monitor_id
    )


COHORT_TRACKS_JOB_SQL = f"""{sql.WITH}
SELECT car, count(*) AS passage_count, string_agg(monitor_id, '->' ORDER BY t, monitor_id) AS track
FROM sightings WHERE date BETWEEN '{REPORT_DAYS[0]}' AND '{REPORT_DAYS[1]}'
GROUP BY car HAVING bool_or(monitor_id = '{MAIN_MONITOR}')
"""


def cohort_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all passages, at any monitor, of the cars that passed the main monitor."""
    return tracks.cohort_passages(Warehouse(spark, folder).passages(), MAIN_MONITOR)


COHORT_PASSAGES_SQL = f"""{sql.WITH}
SELECT * FROM monitor_flow_action WHERE car IN (SELECT car FROM sightings WHERE monitor_id = '{MAIN_MONITOR}')
"""


def car_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's track as an ordered list of monitors with time offsets."""
    return tracks.timed_tracks(Warehouse(spark, folder).passages())


CAR_TRACKS_SQL = f"""{sql.WITH}
SELECT car, {sql.time("min(t)")} AS first_time, {sql.time("max(t)")} AS last_time,
    list(monitor_id ORDER BY t, monitor_id) AS monitors, list(t - earliest ORDER BY t) AS offsets
FROM (SELECT *, min(t) OVER (PARTITION BY car) AS earliest FROM sightings) GROUP BY car
"""


def car_track_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's full track with time offsets, split into chunks to bound the row size."""
    return tracks.track_pieces(Warehouse(spark, folder).passages())


CAR_TRACK_PIECES_SQL = f"""{sql.WITH},
pieces AS (SELECT *, (seq - 1) // {tracks.TRACK_CHUNK_SIZE} + 1 AS piece_no FROM steps)
SELECT car, piece_no, {sql.time("min(t)")} AS first_time, {sql.time("max(t)")} AS last_time,
    list(monitor_id ORDER BY seq) AS monitors, list(t - earliest ORDER BY seq) AS offsets
FROM (SELECT *, min(t) OVER (PARTITION BY car, piece_no) AS earliest FROM pieces) GROUP BY car, piece_no
"""


def passage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passage with the car's previous monitor and the elapsed time in seconds."""
    return tracks.passage_gaps(Warehouse(spark, folder).passages())


PASSAGE_GAPS_SQL = f"""{sql.WITH}
SELECT car, seq, monitor_id, {sql.time("t")} AS passed_at, prev_monitor_id, gap AS gap_seconds FROM steps
"""


def car_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each car's track into trips."""
    return trips.car_trips(Warehouse(spark, folder).passages())


CAR_TRIPS_SQL = f"""{sql.WITH}
SELECT car, trip_no::INT AS trip_no, {sql.time("min(t)")} AS start_time, {sql.time("max(t)")} AS end_time,
    max(t) - min(t) AS seconds, arg_min(monitor_id, seq) AS origin, arg_max(monitor_id, seq) AS destination,
    count(*) AS passage_count, string_agg(monitor_id, ',' ORDER BY seq) AS route
FROM trip_steps GROUP BY car, trip_no
"""


def origin_destination_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips between each pair of monitors by hour of departure."""
    return trips.origin_destination_matrix(Warehouse(spark, folder).passages())


ORIGIN_DESTINATION_MATRIX_SQL = f"""{sql.WITH}
SELECT origin, destination, hour({sql.time("begins")})::INT AS hour, count(*) AS trips, count(DISTINCT car) AS cars,
    avg(lasts) AS avg_seconds
FROM (
    SELECT car, arg_min(monitor_id, seq) AS origin, arg_max(monitor_id, seq) AS destination, min(t) AS begins,
        max(t) - min(t) AS lasts
    FROM trip_steps GROUP BY car, trip_no HAVING count(DISTINCT monitor_id) > 1)
GROUP BY ALL
"""


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes of three to five stops driven by at least ten distinct cars."""
    return trips.frequent_routes(Warehouse(spark, folder).passages())


FREQUENT_ROUTES_SQL = f"""{sql.WITH},
paths AS (SELECT car, list(monitor_id ORDER BY seq) AS path FROM trip_steps WHERE new_stop GROUP BY car, trip_no),
cuts AS (SELECT *, unnest(range(len(path) - stops + 1)) AS skipped FROM paths, (VALUES (3), (4), (5)) lengths(stops))
SELECT array_to_string(path[skipped + 1:skipped + stops], '->') AS route, stops, count(*) AS occurrences,
    count(DISTINCT car) AS cars
FROM cuts GROUP BY ALL HAVING cars >= 10
"""


def commuter_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return cars that drive the same route in the same peak period on three or more days."""
    return trips.commuter_routes(Warehouse(spark, folder).passages())


COMMUTER_ROUTES_SQL = f"""{sql.WITH},
trips AS (
    SELECT car, {sql.time("min(t)")} AS begins, string_agg(monitor_id, ',' ORDER BY seq) AS route,
        CASE WHEN hour(begins) BETWEEN 6 AND 9 THEN 'morning'
            WHEN hour(begins) BETWEEN 16 AND 19 THEN 'evening' END AS peak
    FROM trip_steps WHERE new_stop GROUP BY car, trip_no HAVING count(DISTINCT monitor_id) > 1),
habits AS (SELECT car, peak, route, count(DISTINCT begins::DATE)::INT AS route_days FROM trips GROUP BY ALL),
activity AS (SELECT car, peak, count(DISTINCT begins::DATE)::INT AS active_days FROM trips GROUP BY ALL)
SELECT * FROM habits JOIN activity USING (car, peak) WHERE route_days >= 3
QUALIFY row_number() OVER (PARTITION BY car, peak ORDER BY route_days DESC, route) = 1
"""


def link_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the traffic share and travel time percentiles for each monitor-to-monitor link."""
    return moves.link_travel_times(Warehouse(spark, folder).passages())


LINK_TRAVEL_TIMES_SQL = f"""{sql.WITH}
SELECT from_monitor, to_monitor, n AS moves, n / sum(n) OVER (PARTITION BY from_monitor) AS share,
    gaps[(n + 1) // 2] AS median_seconds, gaps[(n * 9 + 9) // 10] AS p90_seconds
FROM (SELECT from_monitor, to_monitor, count(*) AS n, list(gap ORDER BY gap) AS gaps FROM moves GROUP BY ALL)
"""


_AREA_CHANGES_CTE = f"""{sql.WITH},
changes AS (
    SELECT car, t, t - lag(t) OVER w AS gap, lag(area_id) OVER w AS from_area, area_id AS to_area
    FROM sightings WHERE area_id <> '' WINDOW w AS (PARTITION BY car ORDER BY t, monitor_id, area_id)
    QUALIFY from_area <> to_area AND lag(monitor_id) OVER w <> monitor_id)
"""


def area_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Count hourly crossings between each pair of areas."""
    return moves.area_crossings(Warehouse(spark, folder).passages())


AREA_CROSSINGS_SQL = f"""{_AREA_CHANGES_CTE}
SELECT {sql.time(sql.floor_to("t", 3600))} AS hour_start, from_area, to_area, count(*) AS crossings,
    count(DISTINCT car) AS cars
FROM changes WHERE gap BETWEEN 1 AND 1800 GROUP BY ALL
"""


def cloned_plate_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return plates seen in two different areas less than 30 seconds apart."""
    return moves.cloned_plate_suspects(Warehouse(spark, folder).passages())


CLONED_PLATE_SUSPECTS_SQL = f"""{_AREA_CHANGES_CTE}
SELECT car, count(*) AS conflicts, min(gap) AS min_gap_seconds, {sql.time("min(t)")} AS first_time,
    {sql.time("max(t)")} AS last_time
FROM changes WHERE gap < 30 GROUP BY car
"""


def route_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Count exits from the main route by step and next monitor."""
    return routes.route_exits(Warehouse(spark, folder).passages(), MAIN_ROUTE)


ROUTE_EXITS_SQL = f"""{sql.WITH},
runs AS (
    SELECT list(monitor_id) OVER (PARTITION BY car ORDER BY seq ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS run
    FROM steps),
matches AS (
    SELECT step::INT AS step, run[step + 1] AS next_monitor_id, count(*) OVER (PARTITION BY step) AS total
    FROM runs, range(1, 5) numbers(step) WHERE run[:step] = {list(MAIN_ROUTE)}[:step])
SELECT step, next_monitor_id, count(*) AS exits, count(*) / max(total) AS share
FROM matches WHERE next_monitor_id IS DISTINCT FROM {list(MAIN_ROUTE)}[step + 1] GROUP BY step, next_monitor_id
"""


def watchlist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sighting count and last known location of each plate on the watchlist."""
    warehouse = Warehouse(spark, folder)
    return watchlist.watchlist_history(warehouse.passages(), warehouse.table(WATCHLIST))


WATCHLIST_HISTORY_SQL = f"""{sql.WITH}
SELECT car, count(t) AS sightings, count(DISTINCT monitor_id) AS monitors, {sql.time("min(t)")} AS first_time,
    {sql.time("max(t)")} AS last_time, last(monitor_id ORDER BY t, monitor_id) AS last_monitor_id
FROM (SELECT DISTINCT car FROM control_car WHERE car <> '') LEFT JOIN sightings USING (car) GROUP BY car
"""
