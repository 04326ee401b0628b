"""Names and declared schemas of the input tables.

Passages are stored as raw strings, as sent by the stations. Each analysis casts only the fields it needs,
so a row with a malformed speed still counts as traffic.
"""

PASSAGES = "monitor_flow_action"
REGISTRY = "monitor_camera_info"
AREAS = "area_info"
TASKS = "analysis_task"
UPLOADS = "flow_upload_line"
FEED = "road_realtime_log"
WATCHLIST = "control_car"
WATCHLIST_EDITS = "control_car_edit"
PRESENCE_INDEX = "monitor_range_time_car"
STATUS_REPORTS = "monitor_report"
CAR_LABELS = "car_label"
ROAD_MAP = "road_section"

# The fields of a passage line and of a registry line, in file order.
PASSAGE_FIELDS = (
    "date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
)
REGISTRY_FIELDS = ("monitor_id", "camera_id")

# Result tables omit area_id from passage rows.
DETAIL_FIELDS = PASSAGE_FIELDS[:-1]

SCHEMAS = {
    PASSAGES: ", ".join(f"{field} string" for field in PASSAGE_FIELDS),
    REGISTRY: "monitor_id string, camera_id string",
    AREAS: "area_id string, area_name string",
    TASKS: (
        "task_id bigint, task_name string, create_time string, start_time string, finish_time string,"
        " task_type string, task_status string, task_param string"
    ),
    UPLOADS: "file_name string, line_no bigint, line string",
    FEED: "message_id bigint, arrived_at timestamp, line string",
    WATCHLIST: "car string",
    WATCHLIST_EDITS: "edit_id bigint, car string, listed boolean, edited_at timestamp",
    PRESENCE_INDEX: "task_id bigint, monitor_id string, range_time string, cars string",
    STATUS_REPORTS: "report_id bigint, monitor_id string, reported_at timestamp, infos string, camera_tally string",
    CAR_LABELS: "car string, car_usage string",
    ROAD_MAP: "section_id bigint, from_monitor string, to_monitor string, distance_m int, speed_limit int",
}
