"""DuckDB SQL fragments shared by the ``*_SQL`` statements. Column ``t`` holds a time in Unix epoch seconds."""

from gantrywatch.schemas import PASSAGE_FIELDS

EPOCH_SECONDS = r"""CASE
    WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d') AND action_time[:4] <> '0000'
    THEN (try_cast(action_time[:10] AS DATE) - DATE '1970-01-01') * 86400
        + action_time[12:13]::INT * 3600 + action_time[15:16]::INT * 60 + action_time[18:19]::INT END"""

SPEED = r"CASE WHEN regexp_full_match(speed, '[+-]?\d{1,9}') THEN speed::INT END"

FLOW_LEVEL = """CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
    WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END"""

REJECT_REASON = """CASE
    WHEN date IS NULL THEN 'date' WHEN monitor_id IS NULL THEN 'monitor_id' WHEN car IS NULL THEN 'car'
    WHEN action_time IS NULL THEN 'action_time' WHEN speed IS NULL THEN 'speed' END"""


def day(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date, yielding NULL if it is invalid."""
    has_date_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND ({expr})[:4] <> '0000'"
    )
    return f"CASE WHEN {has_date_format} THEN try_cast({expr} AS DATE) END"


def time(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def floor_to(epoch_seconds: str, period: int) -> str:
    """Return SQL that rounds epoch seconds down to the start of a clock-aligned period."""
    return f"(floor(({epoch_seconds}) / {period})::BIGINT * {period})"


def range_time(epoch_seconds: str) -> str:
    """Return SQL that formats the five-minute window containing a time as a string."""
    start = floor_to(epoch_seconds, 300)
    return f"strftime({time(start)}, '%Y-%m-%d %H:%M~') || strftime({time(start + ' + 300')}, '%Y-%m-%d %H:%M')"


def _split_lines_sql(table: str) -> str:
    fields = ", ".join(
        f"parts[{index}] AS {field}" for index, field in enumerate(PASSAGE_FIELDS, 1)
    )
    return f"SELECT *, {fields} FROM (SELECT *, string_split(line, chr(9)) AS parts FROM {table}) WHERE len(parts) = 8"


def _task_parameter_sql(key: str) -> str:
    return f"""CASE WHEN json_valid(task_param) THEN
        CASE WHEN json_type(task_param, '$.{key}') = 'ARRAY' THEN json_extract_string(task_param, '$.{key}[0]') END
    END"""


def _typed_passages_sql(source: str) -> str:
    return f"SELECT *, {EPOCH_SECONDS} AS t, {SPEED} AS kmh, {day('date')} AS filed FROM {source}"


# Every statement starts with these CTEs; unreferenced ones are never evaluated.
WITH = rf"""
WITH RECURSIVE
passages AS ({_typed_passages_sql("monitor_flow_action")}),
uploads AS ({_typed_passages_sql(f"({_split_lines_sql('flow_upload_line')})")}),
messages AS (SELECT *, epoch_us(arrived_at) // 1000000 AS arrived FROM ({_typed_passages_sql(f"({_split_lines_sql('road_realtime_log')})")})),
timely AS (SELECT * FROM messages WHERE abs(epoch_us(arrived_at) - t * 1000000) <= 120000000),
cameras AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info WHERE monitor_id <> '' AND camera_id <> ''),
area_names AS (SELECT DISTINCT area_id, area_name FROM area_info WHERE area_name <> ''),
sightings AS (SELECT * FROM passages WHERE car <> '' AND monitor_id <> '' AND t IS NOT NULL),
steps AS (
    SELECT *, row_number() OVER w AS seq, lag(monitor_id) OVER w AS prev_monitor_id, t - lag(t) OVER w AS gap
    FROM sightings WINDOW w AS (PARTITION BY car ORDER BY t, monitor_id)),
moves AS (
    SELECT car, t - gap AS t, prev_monitor_id AS from_monitor, monitor_id AS to_monitor, gap
    FROM steps WHERE prev_monitor_id <> monitor_id AND gap BETWEEN 1 AND 1800),
sections AS (
    SELECT * FROM road_section WHERE distance_m > 0 AND from_monitor <> '' AND to_monitor <> ''
    QUALIFY section_id = max(section_id) OVER (PARTITION BY from_monitor, to_monitor)),
trip_steps AS (
    SELECT *, sum((gap IS NULL OR gap > 1800)::INT) OVER (PARTITION BY car ORDER BY seq) AS trip_no,
        gap IS NULL OR gap > 1800 OR prev_monitor_id <> monitor_id AS new_stop
    FROM steps),
requests AS (
    SELECT task_id, task_type, start_date, end_date,
        CASE WHEN regexp_full_match(top, '\d{{1,9}}') THEN top::INT END AS top_num,
        CASE WHEN regexp_full_match(size, '\d{{1,9}}') THEN size::INT ELSE 50 END AS extract_num,
        list_filter(string_split(monitors, ','), lambda piece: piece <> '') AS route,
        list_filter(string_split(plates, ','), lambda piece: piece <> '') AS cars
    FROM (
        SELECT *, {_task_parameter_sql("startDate")} AS start_date, {_task_parameter_sql("endDate")} AS end_date,
            {_task_parameter_sql("topNum")} AS top, {_task_parameter_sql("extractNum")} AS size,
            {_task_parameter_sql("roadFlow")} AS monitors, {_task_parameter_sql("cars")} AS plates
        FROM analysis_task))
"""


def with_task(task_type: str) -> str:
    """Extend ``WITH`` with ``task`` (the first task of a type, if it has both dates) and ``kept`` (its passages)."""
    return f"""{WITH},
task AS (
    SELECT * FROM (SELECT * FROM requests WHERE task_type = '{task_type}' ORDER BY task_id LIMIT 1)
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
kept AS (SELECT task_id, passages.* FROM passages JOIN task ON date BETWEEN start_date AND end_date)
"""


def sampling_ctes(source: str, sample_size: str, seed: str) -> str:
    """Return CTEs for a stratified sample of ``source``: hourly ``quotas`` and the sampled cars in ``draws``."""
    return f"""
car_hours AS (SELECT DISTINCT {time(floor_to("t", 3600))} AS begins, car FROM {source} WHERE car <> '' AND t IS NOT NULL),
quotas AS (
    SELECT *, least(car_count, floor(car_count / day_total * per_day))::BIGINT AS quota
    FROM (
        SELECT *, (sum(car_count) OVER (PARTITION BY begins::DATE))::BIGINT AS day_total,
            {sample_size} // count(DISTINCT begins::DATE) OVER () AS per_day
        FROM (SELECT begins, count(*) AS car_count FROM car_hours GROUP BY begins))),
draws AS (
    SELECT date_hour, car,
        (row_number() OVER (PARTITION BY begins ORDER BY md5({seed} || '|' || date_hour || '|' || car), car))::INT
        AS draw_no
    FROM (SELECT *, strftime(begins, '%Y-%m-%d_%H') AS date_hour FROM car_hours JOIN quotas USING (begins))
    QUALIFY draw_no <= quota)
"""


def route_matches_cte(source: str, route_sql: str) -> str:
    """Return a ``matched`` CTE with the ``step``, ``prefix`` and ``match_count`` of a route over ``source``."""
    return f"""
wanted AS (SELECT route, generate_subscripts(route, 1)::INT AS step, unnest(route) AS monitor_id FROM ({route_sql})),
placed AS (
    SELECT car, monitor_id, row_number() OVER (PARTITION BY car ORDER BY t, monitor_id) AS n FROM {source}
    WHERE car <> '' AND monitor_id <> '' AND t IS NOT NULL),
hits AS (
    SELECT step, n FROM placed JOIN wanted USING (monitor_id)
    QUALIFY step = row_number() OVER (PARTITION BY car, n - step ORDER BY step)),
matched AS (
    SELECT step, array_to_string(route[:step], ',') AS prefix, count(n) AS match_count
    FROM wanted LEFT JOIN hits USING (step) GROUP BY step, route)
"""
