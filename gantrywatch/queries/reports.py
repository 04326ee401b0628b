"""Queries over the status reports sent by monitors."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import packed
from gantrywatch.queries import sql
from gantrywatch.schemas import STATUS_REPORTS
from gantrywatch.sources.warehouse import Warehouse


def unpack_report_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the pipe-delimited key-value records into one row per report and field."""
    return packed.report_fields(Warehouse(spark, folder).table(STATUS_REPORTS))


UNPACK_REPORT_FIELDS_SQL = """
SELECT report_id, split_part(piece, '=', 1) AS field, arg_min(split_part(piece, '=', 2), n) AS first_text,
    arg_max(split_part(piece, '=', 2), n) AS last_text, count(*)::INT AS occurrences
FROM (
    SELECT report_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n
    FROM (SELECT DISTINCT report_id, string_split(infos, '|') AS pieces FROM monitor_report))
WHERE regexp_full_match(piece, '[^=]*=[^=]+') GROUP BY ALL
"""


def rewrite_report_field(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key-value records with ``cameraCount`` set to the monitor's registered camera count."""
    warehouse = Warehouse(spark, folder)
    return packed.set_registered_camera_count(
        warehouse.table(STATUS_REPORTS), warehouse.registry()
    )


REWRITE_REPORT_FIELD_SQL = rf"""{sql.WITH}
SELECT report_id, rewritten AS infos, rewritten IS DISTINCT FROM original AS changed
FROM (
    SELECT DISTINCT report_id, infos AS original,
        regexp_replace(infos, '(^|\|)cameraCount(=[^|]*)?(\||$)', '\1cameraCount=' || coalesce(n, 0) || '\3')
        AS rewritten
    FROM monitor_report LEFT JOIN (SELECT monitor_id, count(*) AS n FROM cameras
        GROUP BY monitor_id) USING (monitor_id))
"""


def merge_camera_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the per-camera counts across each monitor's reports."""
    return packed.camera_tallies(Warehouse(spark, folder).table(STATUS_REPORTS))


MERGE_CAMERA_TALLIES_SQL = r"""
SELECT monitor_id, string_agg(id || '=' || weight, '|' ORDER BY id) AS tally, sum(weight)::BIGINT AS total
FROM (
    SELECT monitor_id, split_part(piece, '=', 1) AS id,
        sum(coalesce(try_cast(split_part(piece, '=', 2) AS INT), 1)) AS weight
    FROM (SELECT monitor_id, unnest(string_split(camera_tally, '|')) AS piece
        FROM (SELECT DISTINCT * FROM monitor_report))
    WHERE monitor_id <> '' AND regexp_full_match(piece, '[^=]+(=\d{1,9})?') GROUP BY ALL)
GROUP BY monitor_id
"""
