"""Data exports for external systems and SQL reports for analysts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.plans import adhoc, loading
from gantrywatch.queries import REPORT_DAYS, sql
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.text import read_lines
from gantrywatch.sources.warehouse import Warehouse


def export_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the passages and the registry as tab-separated files, and return the lines read back from them."""
    paths = loading.export_text_files(
        Warehouse(spark, folder), new_scratch_path(spark, "export")
    )
    exported_dfs = (
        read_lines(spark, path).select(F.lit(table).alias("source"), "line")
        for table, path in paths.items()
    )
    return reduce(DataFrame.union, exported_dfs)


EXPORT_TEXT_FILES_SQL = rf"""
SELECT source,
    array_to_string(list_transform(fields, lambda field: regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g')),
    chr(9)) AS line
FROM (
    SELECT 'monitor_flow_action' AS source, [{", ".join(schemas.PASSAGE_FIELDS)}] AS fields FROM monitor_flow_action
    UNION ALL
    SELECT 'monitor_camera_info', [monitor_id, camera_id] FROM monitor_camera_info)
"""

# Example analyst query in Spark SQL: aggregate road traffic with salted keys and join it to monitor health.
ROADS_AT_RISK_QUERY = """
WITH salted AS (
    SELECT hashed_prefix(concat_string_string(area_name, road_id, ':'), :buckets, car) AS key, monitor_id
    FROM area_passages WHERE road_id <> '' AND monitor_id <> ''),
partial AS (SELECT key, monitor_id, count(*) AS n FROM salted GROUP BY key, monitor_id),
unsalted AS (SELECT remove_random_prefix(key) AS area_road, monitor_id, n FROM partial),
monitors AS (SELECT area_road, monitor_id, sum(n) AS n FROM unsalted GROUP BY area_road, monitor_id),
roads AS (
    SELECT area_road, sum(n) AS car_count, collect_list(struct(monitor_id, n)) AS entries,
        sum(if(abnormal_cameras >= :silent_cameras, n, 0)) AS at_faulty_monitors
    FROM monitors LEFT JOIN monitor_health USING (monitor_id) GROUP BY area_road)
SELECT area_road, car_count, count_list(entries) AS monitor_infos, at_faulty_monitors FROM roads
"""


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count each road's traffic, in total and at monitors with an inactive camera, using parameterized SQL."""
    return adhoc.run_sql(
        Warehouse(spark, folder),
        ROADS_AT_RISK_QUERY,
        {"buckets": 10, "silent_cameras": 1},
    )


SQL_OVER_VIEWS_SQL = f"""{sql.WITH},
faulty AS (SELECT monitor_id FROM cameras ANTI JOIN passages USING (monitor_id, camera_id))
SELECT area_road, sum(n)::BIGINT AS car_count,
    string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos,
    sum(if(monitor_id IN (FROM faulty), n, 0))::BIGINT AS at_faulty_monitors
FROM (
    SELECT area_name || ':' || road_id AS area_road, monitor_id, count(*) AS n
    FROM passages JOIN area_names USING (area_id) WHERE road_id <> '' AND monitor_id <> '' GROUP BY ALL)
GROUP BY area_road
"""

# Build a count list per day, then merge the lists by exploding and re-aggregating their entries.
CAMERA_TRAFFIC_QUERY = """
WITH counted AS (
    SELECT monitor_id, date, camera_id, count(*) AS n
    FROM IDENTIFIER(:passages) SEMI JOIN IDENTIFIER(:registry) USING (monitor_id, camera_id)
    WHERE date BETWEEN :first_day AND :last_day AND (filed_day BETWEEN :first_day AND :last_day OR filed_day = 'other')
        AND monitor_id <> '' AND camera_id <> '' AND NOT camera_id RLIKE '[|=]'
    GROUP BY ALL),
daily AS (
    SELECT monitor_id, date, car_count, count_list(entries) AS camera_counts
    FROM (SELECT monitor_id, date, sum(n) AS car_count, collect_list(struct(camera_id, n)) AS entries
        FROM counted GROUP BY ALL)),
added AS (SELECT monitor_id, id, sum(n) AS n FROM daily, LATERAL count_entries(camera_counts) GROUP BY ALL),
merged AS (SELECT monitor_id, sum(n) AS car_count, collect_list(struct(id, n)) AS entries FROM added GROUP BY ALL)
SELECT * FROM daily UNION ALL SELECT monitor_id, NULL, car_count, count_list(entries) FROM merged
"""


def camera_traffic_report(
    warehouse: Warehouse, date_range: tuple[str, str] = REPORT_DAYS
) -> DataFrame:
    """Count each monitor's passages per registered camera by ``date``, plus ``date_range`` totals with a null date.

    The report queries a loaded warehouse by its catalog table names, and can run in any later session.
    """
    passages_table, registry_table = (
        f"{warehouse.catalog_database}.{name}"
        for name in (schemas.PASSAGES, schemas.REGISTRY)
    )
    parameters = {
        "passages": passages_table,
        "registry": registry_table,
        "first_day": date_range[0],
        "last_day": date_range[1],
    }
    return adhoc.run_sql(warehouse, CAMERA_TRAFFIC_QUERY, parameters)
