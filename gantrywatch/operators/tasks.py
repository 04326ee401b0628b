"""Parsing of analysis task parameters.

``task_param`` is a JSON object of arrays. A parameter's value is the first element of its array, read as a string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.functions.text import parse_count, pieces
from gantrywatch.functions.times import parse_day
from gantrywatch.operators.sampling import DEFAULT_SAMPLE_SIZE

# The keys of ``task_param`` that jobs read.
PARAMETER_KEYS = ("startDate", "endDate", "topNum", "extractNum", "roadFlow", "cars")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_task_requests(tasks: DataFrame) -> DataFrame:
    """Parse each task's parameters into the columns that jobs use.

    Missing or malformed values become null, except ``extract_num``, which defaults to ``DEFAULT_SAMPLE_SIZE``.
    ``start_date`` and ``end_date`` remain strings because passages are filtered by string comparison.
    """
    schema = ", ".join(f"{key} array<string>" for key in PARAMETER_KEYS)
    # The parser stops at the first closing brace, so wrap the value in an array to also reject trailing text.
    is_single_json_value = (
        F.json_array_length(F.concat(F.lit("["), "task_param", F.lit(",0]"))) == 2
    )
    parsed = with_columns_no_pushdown(
        tasks,
        given=F.when(
            is_single_json_value,
            F.from_json("task_param", schema, _STRICT_JSON_OPTIONS),
        ),
    )
    params = {key: F.get(f"given.{key}", 0) for key in PARAMETER_KEYS}
    return parsed.select(
        "task_id",
        "task_type",
        params["startDate"].alias("start_date"),
        params["endDate"].alias("end_date"),
        parse_count(params["topNum"]).alias("top_num"),
        F.coalesce(parse_count(params["extractNum"]), F.lit(DEFAULT_SAMPLE_SIZE)).alias(
            "extract_num"
        ),
        pieces(params["roadFlow"], ",").alias("route"),
        pieces(params["cars"], ",").alias("cars"),
    )


def task_params(tasks: DataFrame) -> DataFrame:
    """Return each task's parameters as typed columns, with ``range_ok`` indicating a valid date range."""
    date_columns = {name: parse_day(name) for name in ("start_date", "end_date")}
    typed = parse_task_requests(tasks).drop("task_type").withColumns(date_columns)
    return typed.withColumn(
        "range_ok", F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))
    )
