"""Queries for type normalization, time keys and data quality."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch import schemas
from gantrywatch.operators import cleaning, misreads
from gantrywatch.plans.loading import store_normalized
from gantrywatch.queries import sql
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.warehouse import Warehouse


def normalize_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Write passages to a typed table and a quarantine table, and return their union with typed columns."""
    valid_df, quarantined_df = store_normalized(
        Warehouse(spark, folder).passages(), new_scratch_path(spark, "normalized")
    )
    return cleaning.normalize_passages(quarantined_df).unionByName(
        valid_df, allowMissingColumns=True
    )


NORMALIZE_PASSAGES_SQL = rf"""{sql.WITH}
SELECT *, {sql.REJECT_REASON} AS reject_reason
FROM (
    SELECT coalesce(filed, {sql.day("dashed")}) AS date,
        lpad(nullif(monitor_id, ''), greatest(4, length(monitor_id))::INT, '0') AS monitor_id,
        lpad(nullif(camera_id, ''), greatest(5, length(camera_id))::INT, '0') AS camera_id,
        nullif(car, '') AS car, {sql.time("t")} AS action_time, kmh AS speed, nullif(road_id, '') AS road_id,
        lpad(nullif(area_id, ''), greatest(2, length(area_id))::INT, '0') AS area_id
    FROM (SELECT *, regexp_replace(date, '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3') AS dashed FROM passages))
"""


def passage_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return passages with the day, hour, minute and five-minute grouping keys used by reports."""
    return cleaning.add_time_keys(Warehouse(spark, folder).passages()).drop(
        "date", "action_time", "speed", "road_id", "area_id"
    )


PASSAGE_TIME_KEYS_SQL = f"""{sql.WITH}
SELECT monitor_id, camera_id, car, {sql.time("t")} AS passed_at, strftime(passed_at, '%Y%m%d') AS date_key,
    strftime(passed_at, '%Y-%m-%d_%H') AS date_hour, strftime(passed_at, '%Y%m%d%H%M') AS minute_key,
    {sql.range_time("t")} AS range_time
FROM passages WHERE t IS NOT NULL
"""


def passage_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows, missing or unparseable values, date mismatches and unknown areas per monitor."""
    warehouse = Warehouse(spark, folder)
    return cleaning.quality_report(warehouse.passages(), warehouse.areas())


PASSAGE_QUALITY_REPORT_SQL = f"""{sql.WITH}
SELECT nullif(monitor_id, '') AS monitor_id, count(*) AS row_count,
    count(*) - count(DISTINCT [{", ".join(f"passages.{field}" for field in schemas.PASSAGE_FIELDS)}]) AS extra_copies,
    count(*) - count(nullif(car, '')) AS missing_car, count(*) - count(t) AS bad_time,
    count(*) - count(kmh) AS bad_speed,
    count(t) FILTER (date IS DISTINCT FROM action_time[:10]) AS misfiled,
    count(*) - count(*) FILTER (area_id IN (SELECT area_id FROM area_info WHERE area_id <> '')) AS unknown_area
FROM passages GROUP BY 1
"""


def collapse_double_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated rows and multi-camera reads of the same passage into one row per visit."""
    return cleaning.collapse_double_reads(Warehouse(spark, folder).passages())


COLLAPSE_DOUBLE_READS_SQL = f"""{sql.WITH},
marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY car, monitor_id ORDER BY t) > 5, true) AS opens FROM sightings)
SELECT car, monitor_id, {sql.time("min(t)")} AS first_time, {sql.time("max(t)")} AS last_time, count(*) AS read_count,
    count(DISTINCT nullif(camera_id, '')) AS camera_count, max(kmh) AS top_speed
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY car, monitor_id ORDER BY t) AS visit FROM marked)
GROUP BY car, monitor_id, visit
"""


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute message arrival delay statistics for each monitor."""
    return cleaning.feed_lateness(Warehouse(spark, folder).table(schemas.FEED))


FEED_LATENESS_SQL = f"""{sql.WITH}
SELECT monitor_id, n AS messages, early, late, delays[(n + 1) // 2] AS p50_delay,
    delays[(n * 99 + 99) // 100] AS p99_delay,
    delays[-1] AS max_delay
FROM (
    SELECT monitor_id, count(*) AS n, count(*) FILTER (arrived < t) AS early,
        count(*) FILTER (arrived - t > 120) AS late,
        list_sort(list(arrived - t)) AS delays
    FROM messages WHERE monitor_id <> '' AND t IS NOT NULL GROUP BY monitor_id)
"""


def misread_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rare plates that differ by one character from a known car's plate and are consistent with its track."""
    return misreads.misread_plates(Warehouse(spark, folder).passages())


MISREAD_PLATES_SQL = f"""{sql.WITH},
roads AS (SELECT list(DISTINCT [from_monitor, to_monitor]) AS driven FROM moves),
plates AS (
    SELECT car, list(DISTINCT {{t: t, place: monitor_id}}) AS stops, len(stops) AS n FROM sightings GROUP BY car),
variants AS (
    SELECT *, left(car, i) AS head, substr(car, i + 2) AS tail
    FROM (SELECT *, unnest(range(length(car))) AS i FROM plates)),
placed AS (
    SELECT *, list_max([own FOR own IN track IF own <= stop]) AS earlier,
        list_min([own FOR own IN track IF own > stop]) AS later
    FROM (
        SELECT rare.car, rare.n AS sightings, known.car AS likely_car, known.n AS likely_sightings,
            unnest(rare.stops) AS stop, known.stops AS track
        FROM variants rare JOIN variants known USING (head, tail) WHERE rare.n <= 2 AND known.n >= 5))
SELECT car, sightings, likely_car, likely_sightings FROM placed, roads
WHERE (stop.t - earlier.t <= 1800 AND (earlier.place = stop.place OR list_contains(driven, [earlier.place, stop.place]))
        OR later.t - stop.t <= 1800 AND (later.place = stop.place OR list_contains(driven, [stop.place, later.place])))
    AND (stop.t - earlier.t < 5 AND earlier.place <> stop.place) IS NOT TRUE
    AND (later.t - stop.t < 5 AND later.place <> stop.place) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY car ORDER BY likely_sightings DESC, likely_car) = 1
"""
