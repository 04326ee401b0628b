"""Helpers for building small test tables. All license plates, names and faults are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gantrywatch.schemas import PASSAGES, SCHEMAS
from tests.comparison import to_arrow

MORNING = datetime.datetime(2024, 3, 11, 8)

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def after(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``MORNING`` (a Monday at 08:00 UTC)."""
    return MORNING + datetime.timedelta(seconds=seconds)


def passage(
    car: str | None = "A",
    monitor_id: str | None = "0001",
    at: int = 0,
    **overrides: str | None,
) -> tuple:
    """Build a valid passage row ``at`` seconds after ``MORNING``, then apply any field ``overrides``."""
    defaults = {
        "date": str(after(at).date()),
        "monitor_id": monitor_id,
        "camera_id": "00001",
        "car": car,
        "action_time": str(after(at)),
        "speed": "50",
        "road_id": "1",
        "area_id": "01",
    }
    assert overrides.keys() <= defaults.keys()
    return tuple({**defaults, **overrides}.values())


def drive(
    car: str, monitor_ids: Iterable[str], start: int = 0, pace: int = 60
) -> list[tuple]:
    """Build passage rows for one car at the given monitors, ``pace`` seconds apart."""
    return [
        passage(car, monitor_id, start + i * pace)
        for i, monitor_id in enumerate(monitor_ids)
    ]


def task(task_id: int, task_type: str, **parameters: str) -> tuple:
    """Build a task table row whose date range defaults to the date of ``MORNING``."""
    task_params = {"startDate": "2024-03-11", "endDate": "2024-03-11", **parameters}
    return (
        task_id,
        None,
        None,
        None,
        None,
        task_type,
        None,
        json.dumps({key: [value] for key, value in task_params.items()}),
    )


def line(row: tuple) -> str:
    """Format a row as a tab-separated line, with nulls as empty strings."""
    return "\t".join(value or "" for value in row)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string such as 'car string, n int'."""
    arrow_schema = pa.schema(
        (name, _TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def passages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the passage table schema."""
    return frame(spark, PASSAGES, rows)


def write_warehouse(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each warehouse table to ``folder`` as Parquet. Tables not in ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def listed(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first and timestamps in UTC."""
    table = to_arrow(rows.select(*columns) if columns else rows)
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by ``listed``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
